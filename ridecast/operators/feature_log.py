"""The lag-feature table as an insert log, and the current table derived from it.

Each write batch (all rows sharing one ``written_at``) inserts rows keyed by
(``pickup_location_id``, ``pickup_hour``).  Exact repeats of a row (retried
inserts) count once.  A key written with two or more different rows in one
batch is a conflict and all its rows in that batch are rejected.  The current
row of a key is its accepted row from the latest batch; a key with no
accepted row is absent.

Each step is skew-safe on its own: repeated rows are removed by an aggregate
that Spark combines map-side, so a huge group of retried copies costs one row
per task before any shuffle; conflicts are judged per (key, batch);
and the newest accepted row per key is a ``max_by`` aggregate, again combined
map-side, so a key rewritten by very many batches never lands whole in one
task.  Keys include the hour, so a busy location is spread over many
partitions throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.operators.lags import feature_names

KEY = ("pickup_location_id", "pickup_hour")
BATCH = "written_at"
FEATURE_COLUMNS = (
    "pickup_location_id",
    "pickup_hour",
    *feature_names(),
    "hour_of_day",
    "day_of_week",
    "target",
    "written_at",
)


def judged_log(log: DataFrame, keys=KEY, batch: str = BATCH) -> DataFrame:
    """Distinct log rows with ``conflicts`` = different rows of their key in their batch."""
    distinct = log.dropDuplicates()
    per_batch = Window.partitionBy(*keys, batch)
    return distinct.withColumn("conflicts", F.count(F.lit(1)).over(per_batch).cast("int"))


def log_rejects(log: DataFrame, keys=KEY, batch: str = BATCH) -> DataFrame:
    """Rows set aside because their key has several different rows in one batch."""
    return judged_log(log, keys, batch).where(F.col("conflicts") >= 2)


def current_table(log: DataFrame, keys=KEY, batch: str = BATCH) -> DataFrame:
    """One row per key: its accepted row from the latest batch holding one."""
    others = [c for c in log.columns if c not in keys and c != batch]
    row = F.struct(*others)
    # repeats of one row have equal least and greatest rows; conflicting rows do not
    per_batch = log.groupBy(*keys, batch).agg(F.min(row).alias("_least"), F.max(row).alias("_row"))
    newest = per_batch.where(F.col("_least") == F.col("_row")).groupBy(*keys).agg(
        F.max_by("_row", batch).alias("_row"), F.max(batch).alias(batch)
    )
    return newest.select(*[F.col(f"_row.{c}").alias(c) if c in others else F.col(c) for c in log.columns])


def current_of_judged(judged: DataFrame, keys=KEY, batch: str = BATCH) -> DataFrame:
    """As :func:`current_table`, from the rows that :func:`judged_log` returned."""
    accepted = judged.where(F.col("conflicts") == 1).drop("conflicts")
    others = [c for c in accepted.columns if c not in keys]
    newest = accepted.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(batch)).alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in accepted.columns])


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Each ``key``'s row with the greatest ``order`` value.

    Written as a ``max_by`` aggregate rather than a window so Spark combines
    map-side: a key holding a large share of the rows costs one partial row
    per task instead of one oversized sorted partition.
    """
    others = [c for c in df.columns if c != key]
    newest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return newest.select(*[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])
