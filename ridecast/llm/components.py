"""Connected components of a graph of links, each named by its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.storage import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the least of them and the node itself.

    ``links`` has ``a`` > ``b``.  With ``larger_only`` a node's larger neighbours
    move, otherwise the node and its smaller ones.
    """
    if larger_only:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.withColumnRenamed("least", "b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node: ``id`` and ``component``, the smallest id that it reaches.

    ``links`` has columns ``a`` and ``b`` in either order; repeated links, links
    to itself and null ends don't matter.  Every pass rewires the links towards
    the least member of each neighbourhood, until each component is a star
    around its smallest id; the number of passes grows with the logarithm of
    the longest path.  Each pass is stored, so none is computed again.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        links = stored(_star(_star(links, True), False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
