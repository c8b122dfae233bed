"""Quality grades of documents by ordinal regression on rated examples.

A document's features are its words and their shapes (``Ab9!``: runs of upper
case, lower case, digits and each punctuation mark), hashed into buckets and
averaged.  All grades share one weight per bucket; ordered thresholds on the
weighted mean separate them (a cumulative-link model).  The model gives the
probability of each grade or better, and from these the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.llm import words as w

BUCKETS = 1 << 17
#: The model is fitted on at most so many rated documents, chosen by a hash of their id.
RATED_DOCUMENTS = 6000

_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[[*range(97, 123), *range(128, 256)]] = 97
_CLASSES[65:91] = 65
_CLASSES[48:58] = 48


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets per word, as rows, and where each text's words begin."""
    words = w.split_words(texts)
    plain = w.byte_codes(w.LOWER[words.data], words.starts, words.ends)
    kinds = _CLASSES[words.data]
    keep = np.ones(len(kinds), bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    at = np.concatenate([[0], np.cumsum(keep)])
    shapes = w.byte_codes(kinds[keep], at[words.starts], at[words.ends])
    both = np.stack([plain % np.uint64(BUCKETS), w.mix(shapes + np.uint64(1)) % np.uint64(BUCKETS)])
    return both.astype(np.int32), words.first


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets with their mean count per word."""
    for block in w.chunks(batches, 1):
        buckets, first = _buckets(block.column(1))
        found = [np.unique(buckets[:, a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
        shares = [counts / max(1, b - a) for (_, counts), a, b in zip(found, first[:-1], first[1:])]
        columns = [block.column(0), pa.array([x for x, _ in found], pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["grade", "buckets", "shares"])


def fit(docs: DataFrame, ratings: DataFrame, grade: str, doc_id: str = "doc_id", text: str = "text", steps: int = 150) -> Model:
    """Fit the model on rated documents; higher grades are better.

    ``ratings`` has an id and an integer grade; nulls are left out.  If only one
    grade occurs, every document gets it.
    """
    rated = ratings.select(F.col(doc_id).alias("__id"), F.col(grade).cast("double").alias("__grade")).dropna()
    rated = rated.orderBy(F.xxhash64("__id"), "__id").limit(RATED_DOCUMENTS)
    texts = docs.join(F.broadcast(rated), docs[doc_id] == F.col("__id")).select("__grade", text)
    table = texts.mapInArrow(_bags, "grade double, buckets array<int>, shares array<double>").toArrow().combine_chunks()
    grades, level = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return Model(np.zeros(BUCKETS, np.float32), np.zeros(0), grades)
    sizes = np.diff(table["buckets"].chunk(0).offsets.to_numpy())
    row = np.repeat(np.arange(len(level)), sizes)
    bucket, share = table["buckets"].chunk(0).flatten().to_numpy(), table["shares"].chunk(0).flatten().to_numpy()

    count = len(grades) - 1
    better = np.array([(level > k).mean() for k in range(count)])
    parameters = np.concatenate([np.zeros(BUCKETS), -np.log(better / (1 - better))])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        value = np.bincount(row, share * parameters[bucket], len(level))
        limits = np.concatenate([[-np.inf], np.sort(parameters[BUCKETS:]), [np.inf]])
        above = 1 / (1 + np.exp(np.clip(limits[level] - value, -500, 500)))
        beyond = 1 / (1 + np.exp(np.clip(limits[level + 1] - value, -500, 500)))
        likely = np.maximum(above - beyond, 1e-12)
        slope = np.bincount(bucket, share * (above + beyond - 1)[row], BUCKETS) / len(level) + 1e-6 * parameters[:BUCKETS]
        lower = np.bincount(level, above * (1 - above) / likely, count + 1)[1:]
        upper = np.bincount(level, beyond * (1 - beyond) / likely, count + 1)[:-1]
        gradient = np.concatenate([slope, (lower - upper) / len(level)])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(parameters[:BUCKETS].astype(np.float32), np.sort(parameters[BUCKETS:]), grades)


def grade_documents(docs: DataFrame, model: Model, least_grade: float, text: str = "text") -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``least_grade`` or better) and ``selected``.

    A document is selected if that probability is 0.5 or more.  A text without
    words (or null) gets the lowest grade and is not selected.  If the model knows
    no grade, ``expected_grade`` is null and every text with words is selected.
    Columns of these names are replaced.
    """
    docs = docs.drop("expected_grade", "tail_probability", "selected")
    column = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField("expected_grade", T.DoubleType()), T.StructField("tail_probability", T.DoubleType())])
    names = [f"c{i}" for i in range(len(schema))]

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in w.chunks(batches, column):
            if not len(model.grades):
                yield pa.RecordBatch.from_arrays([*block.columns, pa.nulls(len(block), pa.float64()), pa.array(np.ones(len(block)))], names)
                continue
            buckets, first = _buckets(block.column(column))
            sums = np.concatenate([[0], np.cumsum(model.weights[buckets].sum(axis=0, dtype=np.float64))])[first]
            count = np.diff(first)
            value = np.diff(sums) / np.maximum(count, 1)
            tails = np.where(count == 0, 0, 1 / (1 + np.exp(model.thresholds[:, None] - value)))
            expected = model.grades[0] + np.diff(model.grades) @ tails
            wanted = int(np.searchsorted(model.grades, least_grade))
            tail = np.ones(len(count)) if wanted == 0 else tails[wanted - 1] if wanted <= len(tails) else np.zeros(len(count))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(expected), pa.array(tail)], names)

    graded = docs.mapInArrow(grade, T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, schema)])).toDF(*schema.names)
    return graded.withColumn("selected", (F.col("tail_probability") >= 0.5) & (F.length(F.trim(F.coalesce(text, F.lit("")))) > 0))


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its expected quality grade, the probability of a good grade and whether it is selected."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality")
    return grade_documents(docs, model, 1).drop("text")
