"""Exact top-k search by inner product with KD-trees on shards of the vectors.

Vectors are dealt to shards by the median splits of a sample, so that a shard
holds neighbours.  Each shard splits its vectors further at medians and keeps
the tight bounding box of every leaf.  The largest inner product that a box
allows decides the order in which leaves are visited, and when a query can stop.

The search takes two rounds.  First every query looks at the shard it belongs
to, which gives the score of its k-th best match there.  Then it visits the
others with that score as its bar, and most leaves fall under it unseen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.llm.storage import stored

#: Vectors per shard, about, per leaf of its tree, and queries per block.
SHARD_ROWS, LEAF_ROWS, BLOCK_QUERIES = 8192, 128, 2048
#: Vectors that the shards' splits are computed from.
SAMPLE_ROWS = 5000


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _splits(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Axis and median of each inner node of a tree over the sample, top down."""
    nodes, splits = [sample], []
    for _ in range(depth):
        below = []
        for rows in nodes:
            axis = int(np.ptp(rows, axis=0).argmax()) if len(rows) else 0
            median = int(np.median(rows[:, axis])) if len(rows) else 0
            splits.append((axis, median))
            below += [rows[rows[:, axis] <= median], rows[rows[:, axis] > median]]
        nodes = below
    return splits


def _shard(vector: str, splits: list[tuple[int, int]], depth: int):
    """The shard of a vector, by walking down the splits."""
    node = F.lit(0)
    axes, medians = F.array(*(F.lit(a) for a, _ in splits)), F.array(*(F.lit(m).cast("long") for _, m in splits))
    for _ in range(depth):
        node = 2 * node + 1 + F.when(F.get(F.col(vector), F.get(axes, node)) > F.get(medians, node), 1).otherwise(0)
    return (node - ((1 << depth) - 1)).cast("int")


def leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a KD-tree, split at the median of the widest axis."""
    done, left = [], [np.arange(len(vectors))]
    while left:
        rows = left.pop()
        axis = np.ptp(vectors[rows], axis=0).argmax()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
        else:
            order = rows[np.argpartition(vectors[rows, axis], len(rows) // 2)]
            left += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return done


def _search(group: pa.Table, k: int) -> pa.Table:
    """The k best matches of each query of a block among the vectors of a shard."""
    asks = group["query"].to_numpy(zero_copy_only=False).astype(bool)
    ids, bars = group["id"].to_numpy(), group["bar"].to_numpy()
    everything = _matrix(group["vector"]).astype(np.float64)  # exact for sums below 2**53
    vectors, known, queries = everything[~asks], ids[~asks], everything[asks]
    found = []
    if len(vectors):
        tree = leaves(vectors)
        low, high = (np.stack([f(vectors[rows], axis=0) for rows in tree]) for f in (np.min, np.max))
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        for query, number, bar, bound in zip(queries, ids[asks], bars[asks], bounds):
            scores, matches = np.zeros(0), np.zeros(0, np.int64)
            for leaf in np.argsort(-bound):
                if bound[leaf] < bar:
                    break
                score, other = vectors[tree[leaf]] @ query, known[tree[leaf]]
                fits = (score >= bar) & (other != number)
                scores, matches = np.append(scores, score[fits]), np.append(matches, other[fits])
                if len(scores) >= k:
                    best = np.lexsort((matches, -scores))[:k]
                    scores, matches = scores[best], matches[best]
                    bar = max(bar, scores[-1])
            found.append((np.full(len(scores), number), matches, scores.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def _best(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product, ties to the smaller id.

    Both tables have ``id`` (long) and ``vector`` (array of long); a vector with
    the query's own id is no match.  Vectors that are null, hold a null or have
    another length than the first query take no part.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    first = queries.where("vector is not null").select(F.size("vector")).first()
    usable = lambda table: table.where((F.size("vector") == (first[0] if first else 0)) & ~F.exists("vector", F.isnull) & F.col("id").isNotNull())
    vectors, queries = stored(usable(vectors.select("id", "vector")), "vectors"), usable(queries.select("id", "vector"))
    # of equal vectors, only the k + 1 smallest ids can be among the best
    copies = Window.partitionBy("vector").orderBy("id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    count = vectors.count()
    depth = max(0, int(np.ceil(np.log2(max(1, count / SHARD_ROWS)))))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    splits = _splits(_matrix(sample["vector"]), depth) if depth and count else []
    shard = _shard("vector", splits, depth) if splits else F.lit(0)
    vectors = stored(vectors.withColumn("shard", shard), "shards")
    blocks = 1 + queries.count() // BLOCK_QUERIES
    queries = stored(queries.withColumns({"shard": shard, "block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")}), "queries")

    def search(asked: DataFrame) -> DataFrame:
        spread = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        rows = spread.select("shard", "block", "id", "vector", F.lit(0.0).alias("bar"), F.lit(False).alias("query"))
        rows = rows.unionByName(asked.select("shard", "block", "id", "vector", "bar", F.lit(True).alias("query")))
        return rows.groupBy("shard", "block").applyInArrow(lambda group: _search(group, k), "query_id long, vec_id long, score long")

    near = stored(search(queries.withColumn("bar", F.lit(float("-inf")))), "near-matches")
    bars = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("bar"))
    others = F.filter(F.sequence(F.lit(0), F.lit((1 << depth) - 1)), lambda s: s != F.col("shard"))
    far = queries.join(bars, queries["id"] == bars["query_id"], "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    far = far.withColumn("shard", F.explode(others))
    matches = near.unionByName(search(far)) if depth else near
    return _best(matches, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, by the inner product of 1024ths."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite).select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector"))
    return top_matches(rows, rows.where("id % 100 = 0"))
