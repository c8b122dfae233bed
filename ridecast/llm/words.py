"""Words of many texts at once, as byte positions and 64-bit codes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, exactly as it is written.  All texts of an Arrow
column are handled together in numpy, so the cost per word is a few vector
operations and not a Python call.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: True for the bytes that separate words.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Also turns ASCII punctuation into spaces.
PLAIN = LOWER.copy()
PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32

_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256).astype(np.uint64)
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts."""

    data: np.ndarray  #: bytes of all texts, each text followed by one space
    texts: np.ndarray  #: where each text begins in ``data``, and the end of the last
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: the byte after each word
    first: np.ndarray  #: index of each text's first word, and the number of words


def chunks(batches: Iterable[pa.RecordBatch], column: int, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes + 1)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """Find the words of every text, after mapping its bytes by ``table``; a null text has none."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), nothing, space)
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8) if joined.buffers()[2] else np.zeros(0, np.uint8)
    data = data[offsets[0] : offsets[-1]]
    if table is not None:
        data = table[data]
    inside = np.concatenate([[False], ~SEPARATOR[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    bounds = offsets - offsets[0]
    return Words(data, bounds, edges[0::2], edges[1::2], np.searchsorted(edges[0::2], bounds))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly; different codes stay different."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def byte_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of ``data[start:end]`` for each pair; equal bytes have equal codes.

    Starts must ascend.  The bytes are the coefficients of a polynomial over
    64-bit integers; differences of running sums give every range's value.
    """
    global _POWERS, _INVERSES
    codes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(starts, low + _BLOCK)))
        high = ends[at:to].max()
        if high - low >= len(_POWERS):
            size = max(2 * _BLOCK, int(high - low) + 1)
            _POWERS, _INVERSES = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_LETTERS[data[low:high]] * _POWERS[: high - low], out=sums[1:])
        codes[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * _INVERSES[starts[at:to] - low]
        at = to
    return mix(codes)


def word_codes(words: Words) -> np.ndarray:
    """A 64-bit code of each word."""
    return byte_codes(words.data, words.starts, words.ends)


def gram_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code of each run of ``size`` consecutive codes."""
    count = max(0, len(codes) - size + 1)
    grams = np.zeros(count, np.uint64)
    for j in range(size):
        grams *= np.uint64(0xD1342543DE82EF95)
        grams += codes[j : j + count]
    return mix(grams)


def text_of_word(words: Words) -> np.ndarray:
    """The index of the text that each word belongs to."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive values."""
    done = 1
    while 2 * done <= span:
        values = np.minimum(values[:-done], values[done:]) if len(values) > done else values[:0]
        done *= 2
    rest = span - done
    if rest:
        values = np.minimum(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values
