"""Trip ingest: raw text rows to typed kept trips by archive month, plus a quarantine.

One scan of the raw rows produces both outputs: every row is written once to
a dataset partitioned by month, with ``reason`` null for kept trips and set
for quarantined ones.  Writes use dynamic partition overwrite, so a rerun for
a month replaces that month and leaves the others untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.functions.time import duration_seconds, floor_hour
from ridecast.operators.validate import annotate_trips, with_file_month

KEPT_COLUMNS = (
    "ride_id",
    "started_at",
    "ended_at",
    "pickup_location_id",
    "pickup_hour",
    "duration_seconds",
    "source_file",
    "month",
)

INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("pickup_location_id", T.LongType()),
        T.StructField("pickup_hour", T.TimestampNTZType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_started_at", T.StringType()),
        T.StructField("raw_ended_at", T.StringType()),
        T.StructField("raw_start_station_id", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


def ingest_rows(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Every raw row in the stored layout: typed fields when kept, raw text and reason when not."""
    a = with_file_month(annotate_trips(raw), listing)
    kept = F.col("reason").isNull()

    def if_kept(c):
        return F.when(kept, c)

    def if_rejected(c):
        return F.when(~kept, c)

    return a.select(
        "ride_id",
        if_kept(F.col("started_ts")).alias("started_at"),
        if_kept(F.col("ended_ts")).alias("ended_at"),
        if_kept(F.col("pickup_location_id")).alias("pickup_location_id"),
        if_kept(floor_hour(F.col("started_ts"))).alias("pickup_hour"),
        if_kept(duration_seconds(F.col("started_ts"), F.col("ended_ts"))).alias("duration_seconds"),
        "source_file",
        "reason",
        if_rejected(F.col("started_at")).alias("raw_started_at"),
        if_rejected(F.col("ended_at")).alias("raw_ended_at"),
        if_rejected(F.col("start_station_id")).alias("raw_start_station_id"),
        "month",
    )


def write_ingested(rows: DataFrame, path: str) -> None:
    """Write ingest rows partitioned by month, replacing only the months present."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def ingest_trips(raw: DataFrame, listing: DataFrame, path: str) -> None:
    """Validate raw trips and write kept and quarantined rows to ``path`` by month."""
    write_ingested(ingest_rows(raw, listing), path)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(path)


def read_kept(spark: SparkSession, path: str) -> DataFrame:
    """Typed kept trips of an ingest dataset."""
    return read_ingested(spark, path).where(F.col("reason").isNull()).select(*KEPT_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined rows of an ingest dataset with their raw text and reason."""
    return (
        read_ingested(spark, path)
        .where(F.col("reason").isNotNull())
        .select(
            "ride_id",
            "source_file",
            F.col("raw_started_at").alias("started_at"),
            F.col("raw_ended_at").alias("ended_at"),
            F.col("raw_start_station_id").alias("start_station_id"),
            "reason",
        )
    )
