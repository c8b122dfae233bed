"""Toxicity of texts by two Kneser-Ney language models.

One model is counted from texts marked as toxic, one from ordinary texts.  A word's
probability in a class is its discounted count there; what the discount frees
goes to all words by their continuation counts, the number of different words
that they follow, which both classes share.  So an expression that was hardly seen is
as likely in both, but for the share that each class leaves to such words.

A text is scored by its log-likelihood ratio per word, and by the evidence: how far
the ratios of single words exceed what a topic or language with more toxic texts
than others gives to most of its words.  Both are sums over words, so a single insult
counts in a text of one word and in one of thousands.  A logistic function, fitted
on examples that were not counted, makes a probability of them.

A word counts once per text, and a text once however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm import words as w
from ridecast.llm.storage import stored

DISCOUNT = 2.0
#: Log-likelihood ratio from which a word is evidence.
EVIDENT = 2.0
#: The logistic function is fitted on a tenth of the examples, or about so many if that is less.
CALIBRATION_TEXTS = 20_000
#: Up to so many examples are sent to every task that reads texts; more are joined by a shuffle.
BROADCAST_EXAMPLES = 5_000_000
#: Words whose ratios a task holds at once, 12 bytes each; more take several passes over the texts.
PASS_WORDS = 1 << 24


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch: each word after each other word, and in how many texts of either class a word is."""
    for block in w.chunks(batches, 1, 1 << 23):
        words = w.split_words(block.column(1), w.PLAIN)
        codes, text = w.word_codes(words), w.text_of_word(words)
        before = np.concatenate([np.zeros(1, np.uint64), codes[:-1]])[: len(codes)]
        before[words.first[:-1][np.diff(words.first) > 0]] = 0
        known, word = np.unique(codes, return_inverse=True)
        pairs = np.unique(np.stack([codes, before], axis=1).view("u8,u8").ravel())
        once = np.unique(word * len(block) + text)
        toxic = block.column(0).to_numpy(zero_copy_only=False)[once % len(block)] == 1
        uses = [np.bincount(once[side] // len(block), minlength=len(known)) for side in (~toxic, toxic)]
        nothing = np.zeros(len(pairs), np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([pairs["f0"], known]).view(np.int64)),
                pa.array(np.concatenate([pairs["f1"], known]).view(np.int64), mask=np.repeat([False, True], [len(pairs), len(known)])),
                *[pa.array(np.concatenate([nothing, x])) for x in uses],
            ],
            ["word", "before", "ordinary", "toxic"],
        )


def count(examples: DataFrame, toxic: str, text: str = "text") -> DataFrame:
    """Per ``word`` (a 64-bit code): ``contexts``, the different words that it follows, and its ``ordinary`` and ``toxic`` texts."""
    rows = examples.select(F.col(toxic).cast("int").alias("toxic"), F.col(text).alias("text")).dropna()
    entries = rows.mapInArrow(_count, "word long, before long, ordinary long, toxic long")
    entries = entries.groupBy("word", "before").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    return entries.groupBy("word").agg(F.count("before").alias("contexts"), F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def ratios(counts: DataFrame) -> tuple[DataFrame, float]:
    """``word`` and ``ratio``, the log of its toxic over its ordinary probability, and the ratio of all words not listed."""
    sides = ("ordinary", "toxic")
    freed = lambda side: F.sum(F.least(F.col(side), F.lit(DISCOUNT)))
    sums = counts.agg(F.sum("contexts"), *[F.sum(side) for side in sides], *[freed(side) for side in sides]).first()
    if not sums[1] or not sums[2]:
        return counts.select("word", F.lit(0.0).alias("ratio")).limit(0), 0.0
    contexts, *rest = map(float, sums)
    totals, free = dict(zip(sides, rest[:2])), dict(zip(sides, rest[2:]))
    chance = {s: (F.greatest(F.col(s) - DISCOUNT, F.lit(0.0)) + free[s] * F.col("contexts") / contexts) / totals[s] for s in sides}
    # a word within the discount in both classes has its probabilities from the shared counts alone
    listed = counts.where(F.greatest(*sides) > DISCOUNT)
    return listed.select("word", F.log(chance["toxic"] / chance["ordinary"]).alias("ratio")), float(np.log(free["toxic"] / totals["toxic"] / free["ordinary"] * totals["ordinary"]))


def log_ratios(docs: DataFrame, table: DataFrame, other: float, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``total`` (log-likelihood ratio of the text), ``evidence`` and ``n_words``; zeros for a text without words."""
    ids = docs.schema[doc_id].dataType.simpleString()
    table = stored(table, "word-ratios")
    passes = 1 + table.count() // PASS_WORDS
    found = []
    for number in range(passes):
        part = table.where(F.pmod("word", F.lit(passes)) == number).toArrow()
        codes = part["word"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        codes, values = np.append(codes[order], 0), np.append(part["ratio"].to_numpy()[order], other).astype(np.float32)

        def score(batches: Iterator[pa.RecordBatch], codes=codes, values=values, first=number == 0) -> Iterator[pa.RecordBatch]:
            for block in w.chunks(batches, 1):
                words = w.split_words(block.column(1), w.PLAIN)
                code, count = w.word_codes(words), np.diff(words.first)
                at = np.searchsorted(codes[:-1], code)
                ratio = np.where(codes[at] == code, values[at], np.float32(other))
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.float64)])[words.first])
                total = sums(ratio - np.float32(other)) + (other * count if first else 0)
                evidence = sums(np.where(codes[at] == code, np.maximum(ratio - EVIDENT, 0), 0))
                yield pa.RecordBatch.from_arrays([block.column(0), *map(pa.array, (total, evidence, count * first))], ["doc_id", "total", "evidence", "n_words"])

        found.append(docs.select(doc_id, text).mapInArrow(score, f"doc_id {ids}, total double, evidence double, n_words long"))
    if passes == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("total", "evidence", "n_words")])


def _features(total, evidence, n_words, log1p, most) -> list:
    """What the logistic function weighs, beside a constant, from numbers or columns."""
    words = most(n_words)
    return [total / words, evidence / words, log1p(evidence), log1p(n_words)]


def calibrated(total: np.ndarray, evidence: np.ndarray, n_words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The constant and the weights of :func:`_features` that turn sums into probabilities; zeros without examples."""
    rows = np.stack([np.ones(len(total)), *_features(total, evidence, n_words, np.log1p, lambda n: np.maximum(n, 1))], axis=1)
    weights, ridge = np.zeros(5), np.diag([1e-3, *[1e-1] * 4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, rows.T @ (toxic - p) - ridge @ weights)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return weights


def score_toxicity(docs: DataFrame, examples: DataFrame, toxic: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, for every row of ``docs``.

    ``examples`` has ids of documents and a column that is 1 for toxic and 0 for
    ordinary ones; rows without either are left out.  All are counted but those that
    the probabilities are fitted on, chosen by a hash of the id.  Texts without words are
    scored by that alone.  Without examples of both classes every score is 0.5.
    """
    examples = stored(examples.select(doc_id, F.col(toxic).cast("int").alias("__toxic")).dropna(), "examples")
    known = examples.count()
    near = F.broadcast if known <= BROADCAST_EXAMPLES else lambda table: table
    share = min(0.1, CALIBRATION_TEXTS / max(known, 1))
    aside = F.pmod(F.xxhash64(F.col(doc_id), F.lit("calibration")), F.lit(1 << 20)) < int(share * (1 << 20))
    # of copies, the one with the least id counts
    texts = docs.select(doc_id, F.xxhash64(text).alias("__text")).join(near(examples.where(~aside)), doc_id)
    counted = stored(texts.groupBy("__text").agg(F.min(F.struct(doc_id, "__toxic")).alias("first")).select("first.*"), "counted-examples")
    counts = stored(count(docs.select(doc_id, text).join(near(counted), doc_id), "__toxic", text), "word-counts")
    sums = stored(log_ratios(docs, *ratios(counts), doc_id, text), "log-ratios")
    fitted = sums.join(near(examples.where(aside).withColumnRenamed(doc_id, "doc_id")), "doc_id").select("total", "evidence", "n_words", "__toxic").toArrow()
    constant, *weights = map(float, calibrated(*(fitted[name].to_numpy().astype(float) for name in fitted.column_names)))
    features = _features(F.col("total"), F.col("evidence"), F.col("n_words"), F.log1p, lambda n: F.greatest(n, F.lit(1)))
    value = sum((weight * feature for weight, feature in zip(weights, features)), F.lit(constant))
    return sums.select("doc_id", (1 / (1 + F.exp(-value))).alias("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones; the other third is held out."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = score_toxicity(docs, labels.where(~held_out), "toxic")
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
