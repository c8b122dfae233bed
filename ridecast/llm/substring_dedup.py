"""Removal of passages that repeat anywhere in a corpus, by partitioned suffix trees.

Every window of ``width`` words is the top of one suffix.  A suffix is filed
under a prefix of 8 to ``width`` words: the words up to the end of the least
8-word gram (by code) among its first ``width`` words.  Equal windows have the
same least gram, so they meet in the same group, and neighbouring windows of a
text mostly share it, which keeps the filed rows small.  The number of groups
follows the size of the corpus.  A first pass counts the suffixes of each
group; where a common phrase makes one too large for a task's memory, its
suffixes are filed under all their ``width`` words instead, in as many pieces as
it takes.

In a group the suffixes are sorted by prefix and window: that order is the
suffix tree cut at ``width`` words, with hashed edge labels.  An inner node at
that depth is a repeat, its leaves are the places where it starts, and all but
the earliest leaf are repeats of earlier text.  Adjoining starts merge into
maximal repeated passages.

Each task first compares the suffixes of its own block of texts and files only
the earliest of equal ones.  A passage that a third of all texts share thus
sends one row per block to its group, however common it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.llm import words as w

#: Words of the grams that decide a suffix's group.
GRAM = 8
#: Bytes of text whose suffixes make up one group, and one block that a task compares by itself.
GROUP_BYTES = 12 << 20
BLOCK_BYTES = 4 << 20
#: Bytes that a word takes with the space after it, about.
WORD_BYTES = 6

#: Adjoining windows of one text that share a least gram.
HEAD = np.dtype([("id", "i8"), ("gram", "u8"), ("start", "i4"), ("count", "i4")])
#: A passage of one text that repeats earlier text: its words start to stop.
RUN = np.dtype([("id", "i8"), ("start", "i4"), ("stop", "i4")])


def _later(order: np.ndarray, same: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have an equal one with a smaller (id, start).

    ``order`` sorts equal windows next to each other; ``same`` marks, in that
    order, those equal to the one before.
    """
    shared = same.copy()
    shared[:-1] |= same[1:]
    order, same = order[shared], same[shared]
    found = np.zeros(len(ids), bool)
    if len(order):
        bounds = np.flatnonzero(~same)
        sizes = np.diff(np.append(bounds, len(order)))
        ids, starts = ids[order], starts[order]
        first = np.repeat(np.minimum.reduceat(ids, bounds), sizes)
        begun = np.where(ids == first, starts, np.iinfo(starts.dtype).max)
        begun = np.repeat(np.minimum.reduceat(begun, bounds), sizes)
        found[order] = (ids != first) | (starts != begun)
    return found


def _runs(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Merge windows, sorted by id and start, into runs of words."""
    if not len(ids):
        return np.zeros(0, RUN)
    new = np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + width))
    runs = np.zeros(new.sum(), RUN)
    runs["id"], runs["start"] = ids[new], starts[new]
    runs["stop"] = starts[np.append(new[1:], True)] + width
    return runs


def _places(texts: pa.Array, width: int) -> tuple[w.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts`` with their codes, where windows of one text start, and each window's least gram."""
    words = w.split_words(texts)
    codes = w.word_codes(words)
    text = w.text_of_word(words)
    at = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1 :]) if len(text) >= width else text[:0]
    gram = min(GRAM, width)
    grams = w.sliding_least(w.gram_codes(codes, gram), width - gram + 1)[at] if len(at) else np.zeros(0, np.uint64)
    return words, codes, at, grams


def _count_suffixes(batches: Iterator[pa.RecordBatch], width: int, groups: int) -> Iterator[pa.RecordBatch]:
    """How many suffixes each block of texts has in each group."""
    for block in w.chunks(batches, 0, BLOCK_BYTES):
        grams = _places(block.column(0), width)[3]
        part, count = np.unique((grams % np.uint64(groups)).astype(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(count.astype(np.int64))], ["part", "suffixes"])


def _groups_of(grams: np.ndarray, windows: np.ndarray, groups: int, large: np.ndarray) -> np.ndarray:
    """The group of each suffix; ``large`` holds the groups to split, in ascending order, and their pieces."""
    part = (grams % np.uint64(groups)).astype(np.int64)
    if large.shape[1] and len(part):
        at = np.minimum(np.searchsorted(large[0], part), large.shape[1] - 1)
        pieces = np.where(large[0][at] == part, large[1][at], 1).astype(np.uint64)
        part += groups * (windows % pieces).astype(np.int64)
    return part


def _file_suffixes(batches: Iterator[pa.RecordBatch], width: int, groups: int, large: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Compare the suffixes of each block of texts and file the earliest of equal ones by group."""
    for number, block in enumerate(w.chunks(batches, 1, BLOCK_BYTES)):
        ids = block.column(0).to_numpy(zero_copy_only=False)
        words, codes, at, grams = _places(block.column(1), width)
        if not len(at):
            continue
        text = w.text_of_word(words)
        start = (at - words.first[text[at]]).astype(np.int32)
        windows = w.gram_codes(codes, width)[at]
        parts = _groups_of(grams, windows, groups, large)
        ids = ids[text[at]]
        order = np.argsort(windows, kind="stable")
        same = np.append(False, windows[order[1:]] == windows[order[:-1]])
        later = _later(order, same, ids, start)
        # one run of windows per text, gram, group and gap left by the removed ones
        kept = np.flatnonzero(~later)
        new = np.append(True, (np.diff(at[kept]) != 1) | (np.diff(parts[kept]) != 0) | (grams[kept][1:] != grams[kept][:-1]))
        first = np.flatnonzero(new)
        heads = np.zeros(len(first), HEAD)
        heads["id"], heads["gram"], heads["start"] = ids[kept][first], grams[kept][first], start[kept][first]
        heads["count"] = np.diff(np.append(first, len(kept)))
        group = parts[kept][first]
        by_group = np.argsort(group, kind="stable")
        order = np.argsort(np.repeat(group, heads["count"]), kind="stable")
        codes = windows[kept][order]
        heads, group = heads[by_group], group[by_group]
        cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        ends = np.append(cuts[1:], len(group))
        sizes = np.add.reduceat(heads["count"], cuts)
        to = np.cumsum(sizes)
        # six bytes of the window's code go along; with the gram's code they tell windows apart
        short = np.ascontiguousarray(codes.view(np.uint8).reshape(-1, 8)[:, :6])
        runs = _runs(ids[later], start[later], width)
        rows = [(int(group[a]), heads[a:b].tobytes(), short[t - s : t].tobytes(), None) for a, b, s, t in zip(cuts, ends, sizes, to)]
        rows.append((number % groups, None, None, runs.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
            ["part", "heads", "codes", "runs"],
        )


def _bytes(column: pa.ChunkedArray) -> bytes:
    return b"".join(x for x in column.to_pylist() if x)


def _repeats(table: pa.Table, width: int) -> pa.Table:
    """Build one group's tree and give the passages below its deep inner nodes, without the earliest ones."""
    heads = np.frombuffer(_bytes(table["heads"]), HEAD)
    short = np.frombuffer(_bytes(table["codes"]), np.uint8).reshape(-1, 6)
    codes = np.zeros((len(short), 8), np.uint8)
    codes[:, :6] = short
    codes = codes.view(np.uint64).ravel()
    count = heads["count"]
    ids, grams = np.repeat(heads["id"], count), np.repeat(heads["gram"], count)
    start = np.repeat(heads["start"] - (np.cumsum(count) - count).astype(np.int32), count) + np.arange(len(ids), dtype=np.int32)
    order = np.lexsort((codes, grams))
    same = np.zeros(len(order), bool)
    same[1:] = (codes[order[1:]] == codes[order[:-1]]) & (grams[order[1:]] == grams[order[:-1]])
    later = np.flatnonzero(_later(order, same, ids, start))
    later = later[np.lexsort((start[later], ids[later]))]
    runs = np.concatenate([_runs(ids[later], start[later], width), np.frombuffer(_bytes(table["runs"]), RUN)])
    return pa.table({name: pa.array(np.ascontiguousarray(runs[name])) for name in RUN.names})


def _large_groups(texts: DataFrame, width: int, groups: int) -> np.ndarray:
    """Groups with over twice the usual number of suffixes, ascending, and how many pieces each is split into.

    The list has at most one entry, two numbers, for each ``GROUP_BYTES`` of text.
    """
    usual = max(1, GROUP_BYTES // WORD_BYTES)
    counted = texts.select("text").mapInArrow(partial(_count_suffixes, width=width, groups=groups), "part long, suffixes long")
    large = counted.groupBy("part").agg(F.sum("suffixes").alias("suffixes")).where(F.col("suffixes") > 2 * usual)
    rows = sorted((r["part"], -(-r["suffixes"] // usual)) for r in large.collect())
    return np.array(rows, np.int64).reshape(-1, 2).T


def repeated_passages(docs: DataFrame, width: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least ``width`` words that also start earlier in the corpus.

    Returns ``id``, ``start`` and ``stop``: words start (counted from 0) to
    stop - 1 of document ``id``, each of them in a window of ``width`` words
    that also occurs in a document with a smaller id, or earlier in the same
    one.  Passages of one document may overlap.  Rows without id or text have
    none; rows that share an id are compared with others, not with each other.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    filed = texts.mapInArrow(
        partial(_file_suffixes, width=width, groups=groups, large=_large_groups(texts, width, groups)), "part long, heads binary, codes binary, runs binary"
    )
    return filed.groupBy("part").applyInArrow(lambda group: _repeats(group, width), "id long, start int, stop int")


def _cut(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut the runs in the last column out of the texts; count words and removed words."""
    for block in w.chunks(batches, column):
        words = w.split_words(block.column(column))
        runs = block.column(block.num_columns - 1)
        change = np.zeros(len(words.starts) + 1, np.int32)
        if runs.null_count < len(runs):
            flat = runs.flatten()
            first = np.repeat(words.first[:-1], pc.fill_null(pc.list_value_length(runs), 0).to_numpy(zero_copy_only=False))
            np.add.at(change, first + flat.field("start").to_numpy(), 1)
            np.add.at(change, first + flat.field("stop").to_numpy(), -1)
        removed = np.cumsum(change[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(removed)])[words.first]
        # a removed word goes with the space after it, up to the next word or the end of the text
        following = np.append(words.starts[1:], len(words.data))
        following = np.minimum(following, words.texts[1:][w.text_of_word(words)] - 1)
        change = np.zeros(len(words.data) + 1, np.int8)
        change[words.starts[removed]] += 1
        change[following[removed]] -= 1
        keep = np.cumsum(change[:-1], dtype=np.int8) == 0
        keep[words.texts[1:] - 1] = False
        offsets = np.concatenate([[0], np.cumsum(keep)])[words.texts].astype(np.int32)
        texts = pa.StringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(words.data[keep]))
        nulls = block.column(column).is_null()
        columns = block.columns[:-1]
        columns[column] = pa.array([None if n else t for n, t in zip(nulls.to_pylist(), texts.to_pylist())], pa.string()) if block.column(column).null_count else texts
        columns += [pa.array(np.diff(words.first)), pa.array(np.diff(total))]
        yield pa.RecordBatch.from_arrays(columns, [str(i) for i in range(len(columns))])


def remove_repeats(docs: DataFrame, width: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from each text the words that :func:`repeated_passages` finds, so that one copy of each stays.

    All columns stay; ``text`` loses the repeated words with the white space
    after them.  ``n_words`` (words before) and ``n_removed`` are added and
    replace columns of these names.  A null text stays null and has 0 words; a
    row without id stays as it is; texts shorter than ``width`` words have
    nothing to remove; an empty table gives an empty one.
    """
    docs = docs.drop("n_words", "n_removed")
    runs = repeated_passages(docs, width, doc_id, text)
    runs = runs.groupBy(F.col("id").alias("__id")).agg(F.collect_list(F.struct("start", "stop")).alias("__runs"))
    joined = docs.join(runs, docs[doc_id].cast("long") == runs["__id"], "left").drop("__id")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    names = [f"c{i}" for i in range(len(schema))]
    plain = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, schema)])
    column = docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _cut(batches, column):
            yield batch.rename_columns(names)

    return joined.mapInArrow(cut, plain).toDF(*schema.names)


def kept_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once repeats of 20 words are removed: counts and a digest of the kept words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
