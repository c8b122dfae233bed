"""Top-k selections with a total order: value descending, then key ascending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(totals: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The k rows with the greatest ``value`` (ties to the smaller key) with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each partition
    keeps its own k best rows and only those reach the final merge.
    """
    if k < 1:
        raise ValueError("k must be positive")
    best = totals.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc()))
    return best.select(rank.cast("int").alias("rank"), key, value)


def top_k_per_group(totals: DataFrame, group: str, key: str, value: str, k: int) -> DataFrame:
    """``top_k`` within each group; Spark pushes the rank limit below the window's shuffle."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(key).asc())
    ranked = totals.select(group, F.row_number().over(w).cast("int").alias("rank"), key, value)
    return ranked.where(F.col("rank") <= k)


def key_frequencies(df: DataFrame, key: str, name: str = "row_count") -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
