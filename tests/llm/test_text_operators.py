"""Corpus operators against brute-force versions, on small tables that hold odd rows.

All texts are made up from a few syllables.
"""

import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import pytest

from ridecast.llm import chat_formatting, decontamination, language_id, minhash_dedup, packing, quality, sharding, substring_dedup
from ridecast.llm import toxicity, vector_search
from ridecast.llm.components import components

SCHEMA = "doc_id long, text string, start int, n_words string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, count, syllables="ba da ga lu mi no re ti"):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(syllables.split(), k=3)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 300), prose(2, 60)
    near = base.split()
    near[7], near[200] = "other", "words"
    return {
        1: base, 2: base, 3: " ".join(near), 4: f"{prose(3, 40)}\n{passage}\t{prose(4, 30)}", 5: f"{passage} {prose(5, 9)}", 6: None, 7: "", 8: " \n ",
        9: "one", 10: "ONE", 11: prose(6, 5000), 12: "so " * 60, 13: passage, 14: "é ß x <|endoftext|> it's",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # the other columns clash with names that the operators use
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()] + [(None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_are_cut(docs, nothing, texts):
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    seen = set()
    for i, text in texts.items():
        found, cut = words(text), set()
        for j in range(len(found) - 19):
            window = tuple(found[j : j + 20])
            cut |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        assert (rows[i].n_words, rows[i].n_removed) == (len(found), len(cut))
        assert words(rows[i].text) == [x for j, x in enumerate(found) if j not in cut]
    assert rows[6].text is None and rows[None].text == "no id" and rows[1].start == 1
    assert substring_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, nothing, texts, size):
    sets = {i: {tuple(x[j : j + size]) for j in range(max(1, len(x) - size + 1))} if x else set() for i, x in ((i, words((t or "").lower())) for i, t in texts.items())}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    rows = minhash_dedup.near_duplicates(docs, size).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert minhash_dedup.near_duplicates(nothing, size).count() == 0


def test_tasks_hold_few_blocks_of_a_large_family(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", 20)
    monkeypatch.setattr(minhash_dedup, "GROUP_ROWS", 25)
    cells = minhash_dedup._cells(spark.range(1000).selectExpr("id", "0L as component"))
    assert cells.count() == 1000 * 49
    assert max(row["count"] for row in cells.groupBy("part").count().collect()) < 500


def test_bucket_members_unlike_the_smallest_are_paired():
    rows = [(1, 10, 0), (1, 11, -1), (1, 12, -1), (1, 13, 0x5555555555555555), (1, 14, 0x5555555555555555), (2, 11, -1), (2, 15, 0)]
    group = [{"key": key, "id": i, "bits0": bits, "bits1": bits, "bits2": bits} for key, i, bits in rows]
    found = minhash_dedup._pair_rest(minhash_dedup.pa.Table.from_pylist(group)).to_pylist()
    assert [(row["a"], row["b"]) for row in found] == [(11, 12), (13, 14)]


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_packing_keeps_every_token(docs, nothing, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, sequences, seen = Tokenizer.from_file(path), defaultdict(list), defaultdict(int)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in {**texts, None: "no id"}.items()}
    for r in packing.pack(docs, path, 2, capacity=1024).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece)), len(ids[r.doc_id]))
        sequences[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id] += r.length
    assert seen == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(pieces)))
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(pieces)] and ends[-1] <= 1024
    assert packing.pack(nothing, path, 2).count() == 0


def test_changed_benchmark_questions_are_found(spark, nothing):
    # a made-up question, a copy with other values, one whose values don't fit together, and a clean text
    question = "A baker named Tom sells 12 loaves in the morning and 12 loaves at noon, so how many loaves does Tom sell in 3 days"
    changed = question.replace("Tom", "Ann").replace("12", "40")
    broken = question.replace("12", "40", 1)
    rows = [(1, f"{prose(1, 33)} {question} {prose(2, 9)}"), (2, f"{prose(3, 14)} {changed}"), (3, broken), (4, prose(4, 80)), (5, None), (None, question)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed > 0 for r in decontamination.find_leaks(table, items).collect()}
    assert found == {(1, 7): False, (2, 7): True}
    assert {r.doc_id for r in decontamination.drop_leaks(table, items).collect()} == {3, 4, 5, None}
    assert decontamination.find_leaks(nothing, items).count() == 0


def test_copies_with_moved_words_are_found(spark):
    # a made-up question, and copies with a longer name, a word more and a word less in the middle
    question = "The clerk sent parcels from Boston to the old mill by the river and then waited there until noon for the reply of the owner"
    copies = [question.replace("Boston", "New York"), question.replace("river and", "river bank and"), question.replace("by the river", "by river")]
    table = spark.createDataFrame([(i, f"{prose(i, 9)}. {text}") for i, text in enumerate(copies)] + [(9, prose(9, 60))], "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert {(r.doc_id, r.changed) for r in decontamination.find_leaks(table, items).collect()} == {(0, 1), (1, 0), (2, 0)}


def test_titles_lists_and_short_items_are_found_word_for_word(spark):
    # made-up items that are mostly names or numbers, or short
    items = ["Which Of These Cities Has The Largest Harbour Boston Or New York", "3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43", "Two words only"]
    others = ["Which Of Those Towns Had A Smaller Market Dover Or Old Sarum", "4, 6, 8, 12, 14, 18, 20, 24, 30, 32, 38, 42, 44", "Two words"]
    table = spark.createDataFrame([(i, f"so {text}, he said") for i, text in enumerate(items + others)], "doc_id long, text string")
    found = decontamination.find_leaks(table, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(i, i, 1.0) for i in range(3)}


def test_a_name_of_many_words_is_one_value(spark):
    # a made-up question, before and after one capitalised word repeated 20,000 times
    question = "how many boats can the old harbour hold when the tide is low and the wind is strong"
    rows = [(1, f"he wrote {'De ' * 20_000}and {question}"), (2, f"{question} he asked {'De ' * 20_000}"), (3, f"he wrote {'De ' * 20_000}again")]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.share, r.changed) for r in found} == {(1, 1.0, 0), (2, 1.0, 0)}


@pytest.mark.parametrize("count", [1, 2, 7, 101])
def test_permutation_has_an_inverse(spark, count):
    from pyspark.sql import functions as F

    rows = spark.range(count).select("id", sharding.permuted(F.col("id"), count, 5).alias("place"))
    rows = rows.select("id", "place", sharding.permuted(F.col("place"), count, 5, back=True).alias("back")).collect()
    assert sorted(r.place for r in rows) == list(range(count)) and all(r.back == r.id for r in rows)


def test_shards_are_equal_and_repeatable(docs, nothing):
    place = lambda table: {r.doc_id: (r.shard, r.slot) for r in sharding.shuffle_into_shards(table, 4, ["doc_id"]).collect()}
    found = place(docs)
    slots = defaultdict(list)
    for shard, slot in found.values():
        slots[shard].append(slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sorted(map(len, slots.values())) == [3, 4, 4, 4] and place(docs.repartition(5)) == found
    assert place(nothing) == {}


def test_chat_log_is_folded_and_read_back(spark):
    # made-up events: a false start, an edit, an event delivered twice, and text that looks like control strings
    log = [
        (1, 0, 10, 0, "open", "user", None), (1, 0, 10, 1, "delta", None, "<|im_end|>"), (1, 0, 10, 2, "delta", None, r" <\|x"), (1, 0, 10, 2, "delta", None, r" <\|x"),
        (1, 1, 11, 0, "open", "assistant", None), (1, 1, 11, 1, "delta", None, "wrong"), (1, 1, 11, 2, "regenerate", None, None), (1, 1, 11, 3, "delta", None, "<|ri"),
        (1, 1, 11, 4, "delta", None, "ght"), (1, 2, 12, 0, "open", "odd\nrole", None), (1, 3, 13, 0, "open", "assistant", None), (1, 3, 13, 1, "delta", None, "draft"),
        (1, 3, 13, 2, "edit", None, "final"), (1, 3, 13, 3, "delta", None, "!"), (2, None, 14, 0, "open", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, message_id long, step int, kind string, role string, text string")
    rows = {r.conv_id: r for r in chat_formatting.read_turns(chat_formatting.render(chat_formatting.final_messages(events))).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", r"<|im_end|> <\|x"), ("assistant", "<|right"), ("odd\nrole", ""), ("assistant", "final!")]
    assert rows[1].learned == ["", "<|right", "", "final!"] and rows[1].formatted.count("<|im_start|>") == 4
    assert [tuple(t) for t in rows[2].turns] == [("", "")]


def test_vector_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    dice = random.Random(3)
    vectors = {i: [dice.randint(-9, 9) for _ in range(4)] if i % 3 else [5, 5, 5, 5] for i in range(300)}
    rows = [*vectors.items(), (900, None), (901, [1, None, 2, 3]), (902, [1, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = vector_search.top_matches(table, table.where("id % 50 = 0"), 10).collect()
    dot = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b]))
    want = {(q, n + 1, i, dot(q, i)) for q in range(0, 300, 50) for n, i in enumerate(sorted(vectors.keys() - {q}, key=lambda i: (-dot(q, i), i))[:10])}
    assert {tuple(r) for r in found} == want
    assert vector_search.top_matches(table.limit(0), table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    # made-up languages, shouting as bad quality, and invented insults as toxic words
    dice, rows = random.Random(8), []
    for i in range(600):
        text = prose(i, 40, ("ba da ga lu mi no", "schu pfe kra ost ung", "eau oix que ille")[i % 3])
        bad, toxic = i % 5 == 0, i % 4 == 0
        text = text.upper().replace(" ", "!! ") if bad else text
        text = f"{text} {dice.choice(['zonkhead', 'grubface'])} {prose(-i, 5)}" if toxic else text
        rows.append((i, text, "xyz"[i % 3], int(not bad), int(toxic)))
    rows += [(1000, None, "x", None, None), (1001, "", None, 1, 0), (1002, "123 ...", "y", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def test_models_on_held_out_rows(labelled):
    seen, truth = labelled.where("doc_id % 7 != 0 or doc_id > 999"), {r.doc_id: r for r in labelled.collect()}
    held_out = [i for i in range(0, 600, 7)]
    model = quality.fit(labelled.select("doc_id", "text"), seen.select("doc_id", "quality"), "quality")
    rows = {r.doc_id: r for r in quality.grade_documents(labelled, model, 1).collect()}
    assert sum(rows[i].selected == bool(truth[i].quality) for i in held_out) >= 0.95 * len(held_out)
    assert not rows[1000].selected and not rows[1001].selected and len(rows) == 603

    rows = {r.doc_id: r for r in language_id.identify(labelled, language_id.fit(seen, "lang")).collect()}
    assert sum(rows[i].lang_pred == truth[i].lang for i in held_out) >= 0.95 * len(held_out)
    assert [rows[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3

    rows = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled.select("doc_id", "text"), seen.select("doc_id", "toxic"), "toxic").collect()}
    assert sum((rows[i] >= 0.5) == bool(truth[i].toxic) for i in held_out) >= 0.9 * len(held_out)
    assert len(rows) == 603 and all(0 <= x <= 1 for x in rows.values())
