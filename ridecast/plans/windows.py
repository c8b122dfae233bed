"""The stored table of all lag windows, and its monthly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.operators import lags, refresh, series, validate
from ridecast.session import materialize, new_workspace
from ridecast.sources.store import KeyedTable
from ridecast.sources.tables import read_trip_files, read_trips

WINDOWS_SCHEMA = T.StructType(
    [T.StructField("pickup_location_id", T.LongType()), T.StructField("target_hour", T.TimestampNTZType())]
    + [T.StructField(c, T.IntegerType()) for c in (*lags.feature_names(), "hour_of_day", "day_of_week", "target")]
)


def windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """The lag windows at ``path``, keyed by location and target hour, partitioned by the target hour's month."""
    return KeyedTable(spark, path, WINDOWS_SCHEMA, ("pickup_location_id", "target_hour"), "target_hour", "month")


def lag_feature_refresh(spark: SparkSession, root: str, month: str = "202406", output: str | None = None) -> DataFrame:
    """Bring the stored lag windows up to date with the archive of ``month`` (``yyyyMM``); return those it adds or changes.

    The table at ``output`` holds the windows of all earlier archives; it is built
    from them if it is absent.  A late trip in the new archive corrects the older
    windows that cover its hour.  A rerun for the same month writes the same
    windows again, and a month without an archive changes nothing.
    """
    trips = validate.with_file_month(read_trips(spark, root), read_trip_files(spark, root)).where(F.col("month") <= month)
    cells = validate.kept_trips(trips).groupBy("pickup_hour", "pickup_location_id").agg(
        F.count("*").alias("rides"), F.count(F.when(F.col("month") < month, 1)).alias("_earlier")
    )
    cells = materialize(cells)
    before = cells.where("_earlier > 0").select("pickup_hour", "pickup_location_id", F.col("_earlier").alias("rides"))
    updates = cells.where("rides > _earlier").drop("_earlier")
    table = windows_table(spark, output or f"{new_workspace(spark, 'windows')}/windows")
    if not table.exists():
        origin, _ = series.spine_bounds(before)
        table.overwrite(lags.lag_features(series.dense_series(before), origin=origin))
    changed = materialize(refresh.changed_windows(before, updates))
    table.upsert(changed.drop("change"))
    return changed
