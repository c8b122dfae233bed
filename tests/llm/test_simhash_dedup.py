"""Fingerprints and their groups against all pairs.  All texts and fingerprints are made up."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from ridecast.llm import simhash_dedup


def majority(text, size):
    """The fingerprint bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    codes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(c >> k & 1 for c in codes) > len(codes))


def groups(codes):
    """The least id that each id reaches over pairs at most two bits apart."""
    ids = sorted(codes)
    values = np.array([codes[i] for i in ids], np.uint64)
    linked = np.bitwise_count(values[:, None] ^ values) <= 2
    least = np.arange(len(ids))
    while True:
        found = np.where(linked, least, len(ids)).min(axis=1)
        if (found == least).all():
            return {i: ids[k] for i, k in zip(ids, least)}
        least = found


def test_fingerprints_are_majorities():
    dice = random.Random(1)
    texts = [None, "", " \n", "One", "one TWO", "É é\tx", *(" ".join(dice.choices("a bb Ccc dd é".split(), k=k)) for k in range(3, 90))]
    for size in (1, 3, 5):
        assert simhash_dedup.fingerprints(pa.array(texts), size).tolist() == [majority(t, size) for t in texts]


def test_groups_equal_all_pairs(spark, monkeypatch):
    # several tasks, and shards that are dealt over some of them
    monkeypatch.setattr(simhash_dedup, "GROUP_ROWS", 9000)
    monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", 4)
    dice, codes = random.Random(2), {0: 0, 1: 3, 2: (1 << 64) - 1, 3: (1 << 64) - 2}
    for family in range(12):
        base = dice.getrandbits(64)
        for _ in range(40):
            changed = base
            for bit in dice.sample(range(64) if family % 2 else range(9), dice.randint(0, 4)):
                changed ^= 1 << bit
            if changed not in codes.values():
                codes[len(codes)] = changed
    signed = lambda x: x - (1 << 64 if x >> 63 else 0)
    table = spark.createDataFrame([(i, signed(x)) for i, x in codes.items()], "id long, fingerprint long")
    links = [(r.a, r.b) for r in simhash_dedup.near_fingerprints(table).collect()]
    found = {i: i for i in codes}
    for a, b in links:
        low, high = sorted((found[a], found[b]))
        found = {i: low if g == high else g for i, g in found.items()}
    assert found == groups(codes)


def test_documents_are_grouped(spark):
    dice = random.Random(3)
    base = [dice.choice("ba da ga lu mi no re ti".split()) + str(i % 50) for i in range(400)]
    texts = {5: " ".join(base), 3: "\n".join(base).upper(), 4: " ".join([*base, "end"]), 7: None, 6: "", 8: "one", 9: "ONE", 10: " ".join(dice.choices(base, k=300))}
    rows = [(i, t, 1, "x") for i, t in [*texts.items(), (None, "no id")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, id string")
    found = {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    codes = {i: majority(t, 5) for i, t in texts.items()}
    assert found == {i: (codes[i], g) for i, g in groups(codes).items()} and found[3][1] == found[5][1] == 3
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0
