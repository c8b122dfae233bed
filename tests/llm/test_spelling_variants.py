"""Spelling variants against a comparison of all words.  All words are made up."""

import random
from collections import Counter

from ridecast.llm import spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_near_words_equal_all_pairs(spark):
    dice = random.Random(4)
    words = {"".join(dice.choices("abé", k=dice.randint(2, 8))) for _ in range(700)}
    # some as long as the trie takes, and longer
    for size in (63, 64, 65, 90):
        base = "".join(dice.choices("ab", k=size))
        words |= {base, base[1:], base[:40] + "c" + base[41:], base + "a", "a" * size}
    found = {tuple(r) for r in spelling_variants.near_words(spark.createDataFrame([(x,) for x in words], "word string").repartition(3)).collect()}
    assert found == {(a, b) for a in words for b in words if near(a, b)}


def test_words_follow_the_more_frequent_form(spark):
    uses = Counter({"harbour": 40, "harbor": 12, "harbr": 5, "harbar": 3, "house": 9, "mouse": 9, "élan": 9, "short": 2, "ÉLANS": 4, "éLANS": 4, "lonely": 3})
    texts = [" ".join([x] * n) for x, n in uses.items()] + [None, "", "123 ... a1b"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(docs).collect()}
    assert found == {
        "harbour": (None, "harbour", 40, 1, None), "harbor": ("harbour", "harbour", 12, 3, 40),
        "harbr": ("harbor", "harbour", 5, 2, 12), "harbar": ("harbor", "harbour", 3, 2, 12), "house": (None, "house", 9, 1, None), "mouse": (None, "mouse", 9, 1, None),
        "Élans": (None, "Élans", 4, 1, None), "élans": (None, "élans", 4, 1, None), "lonely": (None, "lonely", 3, 0, None),
    }
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0
