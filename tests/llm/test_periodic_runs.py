"""Periodic runs against a brute-force search.  All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from ridecast.llm import periodic_runs
from ridecast.llm import words as w


def all_runs(x):
    """Start, end and least period of each run, by trying every period at every place."""
    found = {}
    for period in range(1, len(x) // 3 + 1):
        i = 0
        while i < len(x) - period:
            start = i
            while i < len(x) - period and x[i] == x[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((*place, period) for place, period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_runs_equal_brute_force(letters):
    dice = random.Random(letters)
    for _ in range(200):
        text = []
        while len(text) < dice.randint(1, 300):
            text += dice.choices(range(letters), k=dice.randint(1, 9)) * dice.randint(1, 12)
        codes = w.mix(np.array([100, *text, 101], np.uint64))
        assert [(a - 1, b - 1, p) for a, b, p in periodic_runs.find_runs(codes, len(text)).tolist()] == all_runs(text)


def test_texts_keep_one_period(spark):
    line = "\t".join(f"w{i}" for i in range(10))
    texts = {
        1: f"so  {line}\n{line} {line} end", 2: "ha " * 5000, 3: " ".join(f"x{i}" for i in range(40)), 4: None, 5: "", 6: " \n", 7: "ha " * 23,
        8: f"{line} {line} {line} {'ha ' * 30}", 9: "ha Ha " * 12,
    }
    # the other columns clash with names that the operator uses
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in [*texts.items(), (None, "ha " * 24)]], "doc_id long, text string, runs int, id string")
    rows = {r.id: r for r in periodic_runs.collapse_runs(docs.repartition(2)).collect()}
    found = {i: [tuple(run) for run in r.runs] for i, r in rows.items()}
    assert found == {1: [(1, 30, 10)], 2: [(0, 5000, 1)], 3: [], 4: [], 5: [], 6: [], 7: [], 8: [(0, 30, 10), (30, 30, 1)], 9: [(0, 24, 2)], None: [(0, 24, 1)]}
    ten = line.replace("\t", " ")
    assert [rows[i].text for i in (1, 2, 3, 4, 5, 6, 8, 9)] == [f"so {ten} end", "ha", texts[3], "", "", "", f"{ten} ha", "ha Ha"]
    assert rows[7].text == " ".join(["ha"] * 23) and rows[7].n_words == 23
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_digests_name_the_run_with_most_periods(spark):
    line = " ".join(f"w{i}" for i in range(8))
    text = " ".join([line] * 3 + ["ha"] * 24 + ["so"] * 24)
    rows = {r.doc_id: r for r in periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 3, 24, 24, 1, 24000, digest("0,24,8\n24,24,1\n48,24,1\n"), digest(f"{line} ha so"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
