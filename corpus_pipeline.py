"""Prepare a corpus for training: grade, deduplicate, decontaminate and pack a table of documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps of ``docs``;
``sf_dir`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm import decontamination, minhash_dedup, packing, quality, substring_dedup
from ridecast.llm.storage import stored


def _renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with names that differ from those of the columns that operators add."""
    return docs.toDF(*[f"_{name}" for name in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality grade is probably 0."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality")
    apart = _renamed(docs)
    return quality.grade_documents(apart, model, 1, text="_text").where("selected").select(apart.columns).toDF(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    found = minhash_dedup.near_duplicates(docs)
    dropped = found.where("id != component_id").select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier in the corpus; documents of which nothing is left go."""
    apart = _renamed(docs)
    cut = substring_dedup.remove_repeats(apart, doc_id="_doc_id", text="_text").where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("_n_chars", F.length("_text").cast(docs.schema["n_chars"].dataType))
    return cut.select(apart.columns).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_near_duplicate),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
