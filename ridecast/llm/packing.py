"""Token sequences of nearly equal length, by multiway Karmarkar-Karp differencing.

Documents become token ids with an end token each.  What exceeds a sequence is
cut off as full sequences; the remaining pieces are dealt into groups of about
five hundred sequences, and each group is balanced by itself.

Differencing starts with one partial partition per piece.  The two with the
largest imbalances are merged so that these oppose each other, the fullest
window of one with the emptiest of the other, until one partition is left.  If
a window exceeds the capacity, the group gets more windows and starts again.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm import words as w
from ridecast.llm.storage import stored

CAPACITY = 4096
#: Tokens of pieces that are balanced together.
GROUP_TOKENS = 500 * CAPACITY
#: Words that a Python process remembers with their ids.
KNOWN_WORDS = 2_000_000


#: How byte-level vocabularies write bytes: visible Latin-1 characters as they are, the others from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_CHARS = {b: b for b in _VISIBLE} | {b: 256 + n for n, b in enumerate(_HIDDEN)}

#: Punctuation that is looked up apart from the word it follows.
TAIL = np.zeros(256, bool)
TAIL[list(b".,;:!?%$&*#+")] = True
ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


class WordTokenizer:
    """Token ids of texts, for tokenizers that treat words apart from each other.

    Every distinct word is encoded once and then looked up by its bytes.  Where
    the tokenizer ignores case and splits letters from punctuation, words are
    looked up in lower case and without the punctuation after them, and words
    of letters go to its merge rules directly.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one process per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.splits = encode("Word?!") == encode("word") + encode("?!") and encode("caf\u00e9") == self.merge("caf\u00e9")
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.ends = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def merge(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARS)
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def encode_word(self, word: str) -> list[int]:
        if self.splits and word.isalpha() and word == word.lower() and max(word) < "\u0100":
            return self.merge(word)
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def separated(self, words: w.Words) -> tuple[bytes, np.ndarray]:
        """The words to look up, separated by spaces, and where each text's begin."""
        data = words.data
        if not self.splits or b"<|" in data.tobytes():  # special tokens are written in lower case
            return data.tobytes(), words.first
        data = w.LOWER[data]
        body = np.maximum.accumulate(np.where(TAIL[data], 0, np.arange(len(data))))[words.ends - 1] + 1
        cut = (body < words.ends) & (body > words.starts) & ALNUM[data[body - 1]]
        more = np.concatenate([[0], np.cumsum(cut)])
        return np.insert(data, body[cut], 32).tobytes(), words.first + more[words.first]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        data, first = self.separated(w.split_words(texts))
        found = data.split()
        if new := list(set(found).difference(self.known)):
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            encoded = [self.encode_word(word.decode()) for word in new]
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        found = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        sizes = self.ends[found + 1] - self.ends[found]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(begins[-1]) + np.repeat(self.ends[found] - begins[:-1], sizes)
        return self.ids[at], begins[first]


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and cut them at multiples of the capacity."""
    tokenizer = _TOKENIZERS.setdefault(hash(definition), None) or WordTokenizer(definition)
    _TOKENIZERS[hash(definition)] = tokenizer
    for block in w.chunks(batches, 1, 1 << 20):
        ids, bounds = tokenizer.encode(block.column(1))
        rows = []
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            tokens = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
            for start in range(0, len(tokens), capacity):
                part = tokens[start : start + capacity]
                rows.append((row, start, len(part), zlib.crc32(part.tobytes()), len(tokens)))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        columns[0] = block.column(0).take(columns[0])
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def difference(sizes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal ``sizes`` into ``count`` windows of nearly equal sums; gives each one's window, and the sums."""
    if count == 1:
        return np.zeros(len(sizes), np.int64), np.array([sizes.sum()])
    # a partition is its windows' loads, fullest first, and a tree node per window: piece, or pair of nodes
    heap = [(-int(size), number, None, None) for number, size in enumerate(sizes)]
    heapq.heapify(heap)
    first, second, ticket = [np.full(len(sizes), -1)], [np.full(len(sizes), -1)], len(sizes)
    nodes = len(sizes)

    def opened(entry):
        if entry[2] is not None:
            return entry[2:]
        loads, tree = np.zeros(count, np.int64), np.full(count, -1)
        loads[0], tree[0] = -entry[0], entry[1]
        return loads, tree

    while len(heap) > 1:
        (loads, tree), (other, others) = opened(heapq.heappop(heap)), opened(heapq.heappop(heap))
        loads, others = loads + other[::-1], others[::-1]
        both = (tree >= 0) & (others >= 0)
        merged = np.maximum(tree, others)
        if both.any():
            first.append(tree[both])
            second.append(others[both])
            merged[both] = nodes + np.arange(both.sum())
            nodes += int(both.sum())
        order = np.argsort(-loads, kind="stable")
        loads, merged = loads[order], merged[order]
        loads = loads - loads[-1]
        heapq.heappush(heap, (-int(loads[0]), ticket, loads, merged))
        ticket += 1
    window = np.full(nodes, -1)
    tree = opened(heap[0])[1]
    window[tree[tree >= 0]] = np.flatnonzero(tree >= 0)
    first, second = np.concatenate(first), np.concatenate(second)
    for node in range(nodes - 1, len(sizes) - 1, -1):
        window[first[node]] = window[second[node]] = window[node]
    window = window[: len(sizes)]
    return window, np.bincount(window, sizes, count).astype(np.int64)


def _balance(group: pa.Table, capacity: int) -> pa.Table:
    """Give each piece of a group its sequence and offset."""
    group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
    sizes = group["length"].to_numpy()
    full = int((sizes == capacity).sum())
    window, rest = np.arange(len(sizes)), sizes[full:]
    if len(rest):
        count = -(-int(rest.sum()) // capacity)
        while (most := (dealt := difference(rest, count))[1].max()) > capacity:
            # as many more as it takes if the fullest window stays as far above the mean
            total = int(rest.sum())
            count = max(count + 1, -(-total // max(1, capacity - int(most - total / count))))
        window[full:] = full + dealt[0]
    order = np.argsort(window, kind="stable")
    ends = np.cumsum(sizes[order])
    begins = ends - sizes[order]
    new = np.append(True, np.diff(window[order]) != 0)
    offset = np.zeros(len(sizes), np.int64)
    offset[order] = begins - np.maximum.accumulate(np.where(new, begins, 0))
    sequence = (group["part"].to_numpy().astype(np.int64) << 32) + window
    return group.drop(["part"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer definition whose ids don't depend
    on neighbouring words.  Returns a row per piece of a document: ``doc_id``,
    ``start`` (its tokens before the piece), ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit integers), ``doc_tokens`` (with the end token),
    ``sequence_id`` and ``offset`` in the sequence.  An empty or null text is
    its end token alone; rows with the same or no id are packed like any other.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    ids = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {ids}, start long, length long, ids_crc32 long, doc_tokens long"
    texts = docs.select(doc_id, text)
    pieces = stored(texts.mapInArrow(lambda batches: _pieces(batches, definition, end_id, capacity), schema), "pieces")
    groups = 1 + (pieces.agg(F.sum("length")).first()[0] or 0) // GROUP_TOKENS
    # equal rows differ in the file position, which spreads them, too
    part = F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(lambda group: _balance(group, capacity), f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token sequences of at most 4096 ids, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, end_id=2)
