"""The corpus pipeline and its stages on small made-up tables, and on empty ones."""

import os
import random

import corpus_pipeline
import pytest

from ridecast.llm import decontamination, language_id, quality


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of good, bad, copied and leaked documents, and beside them the same tables without rows."""
    dice, root = random.Random(9), tmp_path_factory.mktemp("corpus")
    prose = lambda n: " ".join("".join(dice.choices("ba da ga lu mi no re ti".split(), k=3)) for _ in range(n))
    item, passage = prose(30), prose(60)
    texts = {i: prose(120) if i % 4 else prose(40).upper().replace(" ", "!! ") for i in range(200)}
    texts |= {301: f"{texts[1]} end", 302: f"{prose(50)} {item} {prose(50)}", 303: f"{prose(50)} {passage}", 304: f"{passage} {prose(50)}", 305: None, 306: ""}
    # the other columns clash with names that the stages use
    docs = spark.createDataFrame([(i, t, 1, True) for i, t in texts.items()], "doc_id long, text string, n_words int, selected boolean")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 200, 2)] + [(i, 1) for i in range(1, 200, 4)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, item), (2, "Yes")], "item_id long, text string")
    for name, table in {"documents": docs, "labels": labels, "benchmark": items}.items():
        table.write.parquet(f"{root}/full/{name}.parquet")
        table.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return str(root)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/full/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, f"{folder}/full")
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept[name] = {r.doc_id: r for r in docs.collect()}
    good, near, cut, clean = kept.values()
    assert set(good) == {i for i in range(200) if i % 4} | {301, 302, 303, 304}
    assert set(good) - set(near) == {301}
    assert len(cut[303].text.split()) == 110 and len(cut[304].text.split()) == 50 and cut[303].n_words == 1
    assert set(cut) - set(clean) == {302}


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, f"{folder}/full")
    assert packed.select("doc_id").distinct().count() == 152
    assert corpus_pipeline.run(spark, f"{folder}/empty").isEmpty()


def test_nothing_to_learn_from(spark, folder):
    docs = spark.createDataFrame([(1, "yes indeed", None), (2, "Yes!", None), (3, "", None)], "doc_id long, text string, lang string")
    model = quality.fit(docs, spark.read.parquet(f"{folder}/empty/labels.parquet"), "quality")
    assert {r.doc_id: (r.expected_grade, r.selected) for r in quality.grade_documents(docs, model, 1).collect()} == {1: (None, True), 2: (None, True), 3: (None, False)}
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(docs, "lang")).collect()} == {"und"}
    # a benchmark item of one word is only found where it is the whole text
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/full/benchmark.parquet"))
    assert [(r.doc_id, r.item_id) for r in leaks.collect()] == [(2, 2)]
