"""Stretches of a text that repeat with a period, found by recompression.

A run is a stretch of words in which words ``period`` apart are equal, at least
three periods and 24 words long, that no neighbouring word extends.  Menus,
tables and stuck generators leave such runs; one period says all of it.

The words of a batch of texts are compressed into a grammar by turns: blocks of
one repeated symbol become a symbol, then pairs of a left and a right symbol
do, where a bit of the symbol that changes from turn to turn decides which it is.
Equal stretches are compressed alike except at their ends.  So how far two
places agree takes a few steps per level: up while whole symbols are equal,
and down again where they differ.

A run of period q holds a place i on the grid of multiples of 2q whose word
equals that at i + q.  Extending the two to both sides gives the run exactly.
The grids of all periods have about n log n places, of which few have equal words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm import words as w

LEAST_WORDS, LEAST_PERIODS = 24, 3
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Level(NamedTuple):
    """The symbols of one level of the grammar, and how they form those of the next; the last level forms none."""

    symbols: np.ndarray
    blocks: bool  #: whether the next level's symbols are blocks of equal ones, not pairs
    parent: np.ndarray  #: the next level's symbol that holds each symbol
    left: np.ndarray  #: first and last part of each of the next level's symbols
    right: np.ndarray


def grammar(codes: np.ndarray, length: int) -> list[Level]:
    """Compress ``codes`` until ``length`` symbols are left, or as far as it goes."""
    levels, turn = [], 0
    while len(codes) > length and turn < 64:
        for blocks in (True, False):
            begins = np.ones(len(codes), bool)
            if blocks:
                begins[1:] = codes[1:] != codes[:-1]
            else:
                side = (codes >> np.uint64(turn)) & np.uint64(1) == 1
                begins[1:] = side[:-1] | ~side[1:]
            left = np.flatnonzero(begins)
            right = np.append(left[1:], len(codes)) - 1
            levels.append(Level(codes, blocks, np.cumsum(begins) - 1, left, right))
            joined = np.flatnonzero(right > left)
            last = right[joined]
            second = (last - left[joined]).astype(np.uint64) if blocks else codes[last]
            formed = codes[left]
            formed[joined] = w.mix(w.mix(formed[joined] + np.uint64(2 * turn + blocks)) + second)
            codes = formed
        turn += 1
    return [*levels, Level(codes, False, *[np.zeros(0, np.int64)] * 3)]


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on; backwards if not ``ahead``.

    The words before the first and after the last place that is reached have to
    be unlike all others.
    """
    step = 1 if ahead else -1
    found = np.zeros(len(a), np.int64)
    origin, at = a, np.arange(len(a))
    waiting = []

    def advance(level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols that can be passed at once: the rest of the shorter block."""
        if not level.blocks:
            return np.ones(len(a), np.int64)
        far = level.right if ahead else level.left
        return 1 + np.minimum(np.abs(far[level.parent[a]] - a), np.abs(far[level.parent[b]] - b))

    for level, above in zip(levels, levels[1:]):
        near = level.left if ahead else level.right
        stopped, ready = [], []
        while len(at):
            aligned = (near[level.parent[a]] == a) & (near[level.parent[b]] == b)
            same = level.symbols[a] == level.symbols[b]
            same[aligned] = above.symbols[level.parent[a[aligned]]] == above.symbols[level.parent[b[aligned]]]
            stopped.append((at[~same], a[~same], b[~same]))
            up, on = aligned & same, ~aligned & same
            ready.append((at[up], level.parent[a[up]], level.parent[b[up]]))
            at, a, b = at[on], a[on], b[on]
            passed = step * advance(level, a, b)
            a, b = a + passed, b + passed
        waiting.append(stopped)
        at, a, b = (np.concatenate(x) for x in zip((at, a, b), *ready))
    for number in range(len(levels) - 1, -1, -1):
        level = levels[number]
        if number < len(waiting):
            at, a, b = (np.concatenate(x) for x in zip((at, a, b), *waiting[number]))
        moving = np.arange(len(at))
        while len(moving):
            moving = moving[level.symbols[a[moving]] == level.symbols[b[moving]]]
            passed = step * advance(level, a[moving], b[moving])
            a[moving] += passed
            b[moving] += passed
        if number:
            near = levels[number - 1].left if ahead else levels[number - 1].right
            a, b = near[a], near[b]
    found[at] = np.abs(a - origin[at])
    return found


def find_runs(codes: np.ndarray, longest: int, texts: int = 1) -> np.ndarray:
    """Start, end and least period of every run, one row each, by start and end.

    ``codes`` holds ``texts`` sequences of at most ``longest`` codes, with a code that
    occurs nowhere else before, between and after them.
    """
    hits = [np.zeros((2, 0), np.int64)]
    for period in range(1, longest // LEAST_PERIODS + 1):
        # words of a run that have an equal one a period later: at least so many in a row
        grid = max(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period)
        here = np.flatnonzero(codes[:-period:grid] == codes[period::grid]) * grid
        hits.append(np.stack([here, np.full(len(here), period)]))
    place, period = np.concatenate(hits, axis=1)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    levels = grammar(codes, 2 * texts + 2)
    start = place - agreement(levels, place - 1, place + period - 1, False)
    end = place + period + agreement(levels, place, place + period, True)
    kept = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    rows = np.unique(np.stack([start, end, period], axis=1)[kept], axis=0)
    # a run also has the multiples of its period
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[first]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in w.chunks(batches, 1):
        words = w.split_words(block.column(1))
        count, texts = np.diff(words.first), len(block)
        # a separator before each text and one after the last
        place = np.arange(len(words.starts)) + 1 + w.text_of_word(words)
        codes = w.mix(np.arange(len(words.starts) + texts + 1, dtype=np.uint64) + np.uint64(1 << 40))
        codes[place] = w.word_codes(words)
        runs = find_runs(codes, int(count.max(initial=0)), texts)
        text = np.searchsorted(words.first[:-1] + np.arange(texts), runs[:, 0], "right") - 1
        start, end = runs[:, :2].T - 1 - text
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, start + runs[:, 2], 1)
        np.add.at(change, end, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        # each kept word with the byte after it, made a space, but for the last of its text
        data = words.data.copy()
        data[words.ends] = 32
        edges = np.zeros(len(data) + 1, np.int8)
        edges[words.starts[kept]] += 1
        edges[words.ends[kept] + 1] -= 1
        keep = np.cumsum(edges[:-1], dtype=np.int8) == 1
        owner = w.text_of_word(words)[kept]
        keep[words.ends[kept[np.append(owner[1:] != owner[:-1], True)[: len(kept)]]]] = False
        offsets = np.concatenate([[0], np.cumsum(keep)])[words.texts].astype(np.int32)
        left = pa.StringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(data[keep]))
        fields = [pa.array(x) for x in (start - words.first[text], end - start, runs[:, 2])]
        bounds = pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32))
        found = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays([block.column(0), pa.array(count), found, left], ["id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the runs of every text and leave one period of each.

    Returns one row per row of ``docs``: ``id`` as it is, ``n_words``, ``runs`` (number of
    the first word from 0, length and least period in words; by start, then
    length) and ``text``, the words that no run holds after its first period,
    joined by one space.  Words are separated by white space and compared as
    they are written, by 64-bit codes.  A null text has no words, which leaves
    an empty text.  Each text is handled whole, within one task.
    """
    ids = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _collapse, f"id {ids}, n_words bigint, runs {RUNS}, text string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with the most periods, and digests of all runs and of what is left.

    Of runs with equally many periods the first counts.
    """
    found = collapse_runs(docs)
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    order = lambda a, b: F.when(more(a, b) != 0, -F.signum(more(a, b))).otherwise(F.signum(a["start"] - b["start"])).cast("int")
    found = found.withColumn("most", F.get(F.array_sort("runs", order), F.lit(0)))
    lines = F.transform(
        F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"]))),
        lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]),
    )
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
