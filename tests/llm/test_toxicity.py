"""Kneser-Ney counts and likelihoods against a plain version.  All texts and insults are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ridecast.llm import toxicity
from ridecast.llm import words as w


@pytest.fixture(scope="module")
def texts():
    dice, rows = random.Random(6), []
    words = ["".join(dice.choices("bdglmnrt", k=2)) + str(i % 9) for i in range(300)]
    for i in range(900):
        text = dice.choices(words, k=dice.randint(1, 40))
        toxic = i % 5 == 0
        if toxic:
            text.insert(dice.randint(0, len(text)), dice.choice(["Zonkhead!", "grubface"]))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def code(word):
    return int(w.word_codes(w.split_words(pa.array([word]), w.PLAIN)).view(np.int64)[0])


def test_likelihoods_equal_a_plain_version(spark, texts):
    follows, uses = defaultdict(set), {0: Counter(), 1: Counter()}
    for _, text, toxic in texts:
        words = re.findall(r"[^\s!]+", text.lower())
        uses[toxic].update(set(words))
        for before, word in zip([None, *words], words):
            follows[word].add(before)
    contexts = sum(map(len, follows.values()))

    def chance(word, toxic):
        n = uses[toxic]
        freed = sum(min(x, 2) for x in n.values())
        return (max(n[word] - 2, 0) + freed * len(follows[word]) / contexts) / sum(n.values())

    want = {word: math.log(chance(word, 1) / chance(word, 0)) for word in follows}
    table, other = toxicity.ratios(toxicity.count(spark.createDataFrame(texts, "doc_id long, text string, toxic int").repartition(3), "toxic"))
    found = {r.word: r.ratio for r in table.collect()}
    for word, ratio in want.items():
        assert found.get(code(word), other) == pytest.approx(ratio, abs=1e-9)
    assert want["zonkhead"] > 3


def test_short_and_wholly_toxic_texts(spark, texts, monkeypatch):
    new = {1000: "Grubface", 1001: "grubface " * 5, 1002: "bd0", 1003: None, 1004: "", 1005: "zonkhead grubface " * 500, 1006: texts[1][1]}
    docs = spark.createDataFrame([*texts, *[(i, t, 7) for i, t in new.items()]], "doc_id long, text string, score int")
    examples = spark.createDataFrame([(i, t) for i, _, t in texts if i % 3] + [(1003, 1), (1004, None), (5000, 0)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, examples, "toxic").collect()}
    assert len(scores) == len(texts) + len(new)
    assert min(scores[1000], scores[1001], scores[1005]) > 0.7 > 0.3 > max(scores[i] for i in (1002, 1003, 1004, 1006))
    held_out = [(scores[i] >= 0.7) == bool(toxic) for i, _, toxic in texts if i % 3 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)
    # several passes over the texts, and a join instead of a broadcast, give the same
    monkeypatch.setattr(toxicity, "PASS_WORDS", 100)
    monkeypatch.setattr(toxicity, "BROADCAST_EXAMPLES", 0)
    again = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, examples, "toxic").collect()}
    assert again == pytest.approx(scores, abs=1e-4)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "so what")], "doc_id long, text string")
    examples = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs, examples, "toxic").collect()] == [0.5]
    assert toxicity.score_toxicity(docs.limit(0), examples, "toxic").isEmpty()
