"""A reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in the order of their keys.  A Feistel network over the
numbers, with cycle walking back into their range, gives each row its place in
the shuffled order, from which shard and slot follow by division.  Any row's
place can so be computed from its number alone, and back.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.session import materialize

ROUNDS = 4


def _network(place: Column, low: int, high: int, seed: int, back: bool) -> Column:
    """One pass through the network, a permutation of 0 .. low * high - 1."""
    left, right = F.pmod(place, F.lit(low)), F.floor(place / F.lit(low)) if high > 1 else F.lit(0).cast("long")
    step = lambda half, other, size, number: F.pmod(
        half + (-1 if back else 1) * F.pmod(F.xxhash64(other.cast("long"), F.lit(seed), F.lit(number)), F.lit(size)), F.lit(size)
    )
    halves = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    for number in reversed(range(ROUNDS)) if back else range(ROUNDS):
        # a lambda binds the halves once; nested expressions would repeat them
        turn = (lambda n: lambda x: F.struct(step(x["left"], x["right"], low, n).alias("left"), x["right"].alias("right")))(number)
        if number % 2:
            turn = (lambda n: lambda x: F.struct(x["left"].alias("left"), step(x["right"], x["left"], high, n).alias("right")))(number)
        halves = F.transform(F.array(halves), turn)[0]
    return F.transform(F.array(halves), lambda x: x["right"] * low + x["left"])[0]


def permuted(number: Column, count: int, seed: int = 0, back: bool = False) -> Column:
    """The place of row ``number`` (0 .. count - 1) in the shuffled order; with ``back``, the number of the row at a place."""
    low = max(1, isqrt(max(count - 1, 0)) + 1)
    high = max(1, -(-count // low))
    place = _network(number, low, high, seed, back)
    beyond = low * high - count
    if not beyond:
        return place
    # a walk leaves the range at most once for each place beyond it; few rows walk at all
    walk = lambda x: F.aggregate(F.sequence(F.lit(1), F.lit(beyond)), x, lambda at, _: F.when(at < count, at).otherwise(_network(at, low, high, seed, back)))
    return F.transform(F.array(place), lambda x: F.when(x < count, x).otherwise(walk(x)))[0]


def numbered(table: DataFrame, order_by: list[str], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the order of ``order_by``, without gaps.

    Ranges of keys are sorted side by side and stored; their sizes give the
    number at which each begins.  Equal keys may stand in any order, and a key
    that holds much of the table is spread over several ranges.
    """
    spread = table.withColumn("__spread", F.monotonically_increasing_id())
    ranges = materialize(spread.repartitionByRange(*order_by, "__spread").sortWithinPartitions(*order_by, "__spread").drop("__spread"))
    at = F.monotonically_increasing_id()
    ranges = ranges.withColumns({"__range": F.shiftright(at, 33), "__at": at.bitwiseAND((1 << 33) - 1)})
    # one row per partition
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranges.groupBy("__range").count().select("__range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__begin"))
    return ranges.join(F.broadcast(begins), "__range").withColumn(name, F.col("__begin") + F.col("__at")).drop("__range", "__at", "__begin")


def shuffle_into_shards(table: DataFrame, shards: int, order_by: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (from 0 without gaps) to every row.

    Row counts differ by one at most.  The result depends on the rows and the
    seed, not on files or partitions; rows equal in ``order_by`` may swap
    places.  Columns called shard or slot are replaced.
    """
    rows = numbered(table.drop("shard", "slot"), order_by, "__number")
    place = permuted(F.col("__number"), rows.count(), seed)
    rows = rows.withColumn("__place", place)
    return rows.withColumns({"shard": F.pmod("__place", F.lit(shards)).cast("int"), "slot": F.floor(F.col("__place") / shards).cast("long")}).drop("__number", "__place")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in 16 shards that differ by one row at most, with the size and checksum of its text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    docs = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shuffle_into_shards(docs, 16, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
