"""Repeated passages against a plain search, with groups that a common phrase makes too large."""

import random

import pytest

from ridecast.llm import substring_dedup

WIDTH = 20


def plainly_removed(texts):
    """Removed word numbers per document, by looking up every window among the earlier ones."""
    seen, removed = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").split()
        found = removed.setdefault(doc_id, set())
        for i in range(len(words) - WIDTH + 1):
            window = tuple(words[i : i + WIDTH])
            if window in seen:
                found.update(range(i, i + WIDTH))
            seen.add(window)
    return removed


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share a line of 12 words amid other words; some repeat whole passages or one word."""
    draw = random.Random(5)
    words = lambda n: " ".join(f"w{draw.randrange(3000)}" for _ in range(n))
    line, passage = words(12), words(60)
    made = {i: f"{words(15)} {line} {words(15)}" for i in range(300)}
    made |= {i: f"{words(9)} {passage} {words(5)}" for i in range(300, 340)}
    return made | {340: made[7], 341: "so " * 50, 342: None, 343: "", 344: words(19), 345: f"{words(30)} {made[8]}"}


@pytest.mark.parametrize("group_bytes", [12 << 20, 1500])
def test_repeats_equal_a_plain_search(spark, texts, monkeypatch, group_bytes):
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", group_bytes)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    removed = {i: set() for i in texts}
    for r in substring_dedup.repeated_passages(docs, WIDTH).collect():
        removed[r.id].update(range(r.start, r.stop))
    assert removed == plainly_removed(texts)


def test_a_common_phrase_is_split_into_pieces(spark, texts, monkeypatch):
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 1500)
    docs = spark.createDataFrame([(t,) for t in texts.values() if t], "text string")
    parts, pieces = substring_dedup._large_groups(docs, WIDTH, 80)
    assert len(parts) >= 1 and list(parts) == sorted(parts) and min(pieces) >= 3
