"""Languages of texts by error-correcting output codes over byte trigrams.

Every language has a codeword.  One binary classifier per bit judges a text by
the mean weight of its letter trigrams.  The language whose codeword fits all
judgements with the least total loss wins, so single wrong bits are corrected;
a runner-up that fits nearly as well marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.llm import words as w

BITS = 13
BUCKETS = 1 << BITS
#: The classifiers are fitted on at most so many texts of each language, chosen by a hash of their id.
TEXTS_PER_LANGUAGE = 500
UNKNOWN = "und"

_TABLE = w.PLAIN.copy()
_TABLE[[*range(9, 14), *range(48, 58)]] = 32


class Model(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  #: a row of -1 and 1 per language
    weights: np.ndarray  #: a row per bit
    bias: np.ndarray


def codewords(count: int) -> np.ndarray:
    """Codewords that differ in many bits: all splits of up to 5 languages in two, else the best of random ones."""
    if count <= 5:
        splits = range(1, 1 << max(0, count - 1))
        return np.array([[1 if split >> k & 1 else -1 for split in splits] for k in range(count)]).reshape(count, len(splits))
    random, length = np.random.default_rng(7), 8 * int(np.ceil(np.log2(count)))
    tries = [random.choice([-1, 1], (count, length)) for _ in range(200)]
    return max(tries, key=lambda code: -(code @ code.T - 2 * length * np.eye(count)).max())


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram at each byte (BUCKETS where there is none), and where each text begins."""
    words = w.split_words(texts, _TABLE)
    data = words.data.astype(np.uint32)
    grams = np.full(len(data), BUCKETS, np.int32)
    if len(data) > 2:
        code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        grams[:-2] = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        grams[:-2][code == 0x202020] = BUCKETS
    for back in (1, 2):
        grams[np.maximum(words.texts[1:] - back, 0)] = BUCKETS
    return grams, words.texts


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's share of trigrams by bucket."""
    for block in w.chunks(batches, 1):
        grams, bounds = _trigrams(block.column(1))
        rows = [np.bincount(grams[a:b], minlength=BUCKETS + 1)[:BUCKETS] for a, b in zip(bounds[:-1], bounds[1:])]
        rows = [(row / max(1, row.sum())).astype(np.float32).tobytes() for row in rows]
        yield pa.RecordBatch.from_arrays([block.column(0), pa.array(rows, pa.binary())], ["lang", "profile"])


def _few_by_hash(rows: DataFrame, doc_id: str) -> DataFrame:
    """About twice TEXTS_PER_LANGUAGE rows of each language, those with the least hashes, so that ranking them is cheap."""
    shares = [(r["lang"], min(1.0, 2 * TEXTS_PER_LANGUAGE / r["count"])) for r in rows.groupBy("lang").count().collect()]
    if not shares:
        return rows
    share = F.create_map(*[F.lit(x) for pair in shares for x in pair])[F.col("lang")]
    return rows.where(F.xxhash64(doc_id) / F.lit(2.0**64) + 0.5 <= share)


def fit(examples: DataFrame, lang: str, doc_id: str = "doc_id", text: str = "text", steps: int = 80) -> Model:
    """Fit one classifier per codeword bit; rows without language or text are left out."""
    rows = examples.select(doc_id, F.col(lang).alias("lang"), F.col(text).alias("text")).dropna(subset=["lang", "text"])
    rows = _few_by_hash(rows, doc_id)
    order = Window.partitionBy("lang").orderBy(F.xxhash64(doc_id), doc_id)
    chosen = rows.select("lang", doc_id).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TEXTS_PER_LANGUAGE)
    chosen = chosen.select(doc_id).distinct()
    table = rows.join(chosen, doc_id).select("lang", "text").mapInArrow(_profiles, "lang string, profile binary").toArrow()
    languages, label = np.unique(np.array(table["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    code = codewords(len(languages))
    profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), np.float32).reshape(len(label), BUCKETS)
    target = code[label].astype(np.float32) if len(label) else np.zeros((0, code.shape[1]), np.float32)
    weights, bias = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1 if len(label) else 1):
        pull = -target / (1 + np.exp(target * (profiles @ weights + bias)))
        gradient = profiles.T @ pull / len(label)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        bias -= 0.5 * pull.mean(axis=0)
    return Model([str(x) for x in languages], code, np.append(weights, np.zeros((1, code.shape[1]), np.float32), 0).T.copy(), bias)


def identify(docs: DataFrame, model: Model, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The language of each text: ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous``.

    ``score`` is the winner's share of the likelihood.  A text is ambiguous if
    the share of the winner is below 0.6.  A null text and one without a letter
    are ``und`` with score 0; so is every text if no language was learned.
    """
    ids = docs.schema[doc_id].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in w.chunks(batches, 1, 1 << 20):
            grams, bounds = _trigrams(block.column(1))
            count = np.maximum(np.add.reduceat(grams < BUCKETS, bounds[:-1], dtype=np.int64), 1)
            margins = np.stack([np.add.reduceat(row[grams], bounds[:-1]) / count for row in model.weights] or [count * 0.0]) + (model.bias[:, None] if len(model.bias) else 0)
            code = model.codewords if len(model.bias) else np.zeros((len(model.languages), 1))
            loss = np.logaddexp(0, -code[:, :, None] * margins).sum(axis=1)
            fit = np.exp(loss.min(axis=0, initial=np.inf) - loss)
            best, share = (loss.argmin(axis=0), fit.max(axis=0) / fit.sum(axis=0)) if len(loss) else (count * 0, count * 0.0)
            known = [bool(model.languages) and t is not None and any(map(str.isalpha, t)) for t in block.column(1).to_pylist()]
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            share = np.where(known, share, 0.0)
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(names, pa.string()), pa.array(share), pa.array(share < 0.6)], ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(doc_id, text).mapInArrow(judge, f"doc_id {ids}, lang_pred string, score double, ambiguous boolean")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest is marked as held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs.where(~_held_out(F.col("doc_id"))), "lang")
    return identify(docs, model).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
