"""The monthly feature run and its replay over every archived month.

A run reads the first ``.csv`` member of the previous month's archive,
validates and counts its trips, densifies the hourly series over that file's
hour range, picks the k busiest locations and stores each one's newest full
lag window, stamped with the run hour, into the feature table (upsert keyed
by location and stamped hour).  A location with ``window`` hours or fewer
yields no row; a month without an archive yields no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import lags, rank, series, validate
from ridecast.plans.features import feature_table, feature_table_schema
from ridecast.session import materialize, new_workspace
from ridecast.sources import archives
from ridecast.sources.store import KeyedTable
from ridecast.sources.tables import read_trip_files, read_trips

UTC = dt.timezone.utc


def run_hour(run_ts: dt.datetime) -> dt.datetime:
    """The UTC hour of a run time (naive values are read as UTC)."""
    ts = run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


def monthly_feature_rows(
    spark: SparkSession,
    root: str,
    months: list[str] | None = None,
    k: int = 3,
    window: int = lags.WINDOW,
) -> DataFrame:
    """The rows the monthly runs write, for ``months`` (``yyyyMM``; all archived months if None).

    All months are computed in one plan with the month as a grouping key:
    each month's run reads its archive's first ``.csv`` member, counts kept
    trips, densifies over that member's own hour range, ranks its k busiest
    locations and keeps each one's newest full window.  Output columns are
    the feature table's plus ``month``; ``pickup_hour`` is left to the caller.
    """
    members = archives.first_csv_members(read_trip_files(spark, root))
    if months is not None:
        members = members.where(F.col("month").isin(list(months)))
    # One member per archive: a short list, turned into a filter the parquet
    # scan applies itself (row groups of other files are skipped).
    names = [r.source_file for r in members.select("source_file").collect()]
    raw = read_trips(spark, root).where(F.col("source_file").isin(names)).join(F.broadcast(members), "source_file")
    cells = validate.kept_trips(raw).select("month", "pickup_hour", "pickup_location_id")
    counts = materialize(cells.groupBy("month", "pickup_hour", "pickup_location_id").agg(F.count(F.lit(1)).alias("rides")))
    totals = counts.groupBy("month", "pickup_location_id").agg(F.sum("rides").cast("bigint").alias("rides"))
    top = rank.top_k_per_group(totals, "month", "pickup_location_id", "rides", k)
    dense = series.dense_series(counts, keys=top, group=("month",))
    last = counts.groupBy("month").agg(F.max("pickup_hour").alias("_last"))
    # Only each month's last window is kept, so only its final window + 1
    # hours feed the lag window; counting positions within that tail still
    # drops months whose file spans window hours or fewer.
    tail = dense.join(F.broadcast(last), "month").where(
        F.col("pickup_hour") >= F.col("_last") - F.make_dt_interval(F.lit(0), F.lit(window))
    )
    windows = lags.lag_features(tail.drop("_last"), window=window, group=("month",))
    newest = windows.join(F.broadcast(last), "month").where(F.col("target_hour") == F.col("_last"))
    return newest.select(
        "month", "pickup_location_id", *lags.feature_names(window), "hour_of_day", "day_of_week", "target"
    )


def run_hour_of_month(month) -> "F.Column":
    """00:00 UTC on the first day of the month after ``month`` (a yyyyMM column): the backfill run time."""
    start = F.add_months(F.to_date(month, "yyyyMM"), 1)
    return F.make_timestamp(F.year(start), F.month(start), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def _stamped(rows: DataFrame, stamp) -> DataFrame:
    return rows.select("pickup_location_id", stamp.alias("pickup_hour"), *feature_table_schema().names[2:])


def run_feature_job(
    spark: SparkSession, root: str, table: KeyedTable, as_of, run_ts: dt.datetime, k: int = 3, window: int = lags.WINDOW
) -> DataFrame:
    """Create the feature table if absent and upsert one monthly run; return the run's stored rows."""
    stamp = F.lit(run_hour(run_ts)).cast("timestamp")
    rows = _stamped(monthly_feature_rows(spark, root, [archives.previous_month(as_of)], k, window), stamp)
    table.create()
    table.upsert(rows)
    return table.read().where(F.col("pickup_hour") == stamp)


def feature_job(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = "2024-07-15",
    run_ts: dt.datetime = dt.datetime(2024, 7, 15, 9, 41, 7, tzinfo=UTC),
    k: int = 3,
    window: int = lags.WINDOW,
    output: str | None = None,
) -> DataFrame:
    """One monthly feature run into the feature table at ``output`` (a fresh workspace by default)."""
    table = feature_table(spark, output or f"{new_workspace(spark, 'features')}/features")
    return run_feature_job(spark, root, table, as_of, run_ts, k, window)


def feature_job_backfill(
    spark: SparkSession, root: str, k: int = 3, window: int = lags.WINDOW, output: str | None = None
) -> DataFrame:
    """Replay the monthly run for every archived month, oldest first, each at 00:00 UTC of the next month.

    Every month's rows are computed together in one distributed plan and
    stored once; each month's run then upserts its own rows, oldest first.
    A run's keys carry its own run hour, so runs never replace each other and
    a replay leaves the table unchanged.
    """
    table = feature_table(spark, output or f"{new_workspace(spark, 'features')}/features")
    table.create()
    rows = materialize(monthly_feature_rows(spark, root, None, k, window))
    stamped = rows.withColumn("_stamp", run_hour_of_month(F.col("month")))
    for month in sorted(r[0] for r in read_trip_files(spark, root).select("month").distinct().collect()):
        table.upsert(_stamped(stamped.where(F.col("month") == month), F.col("_stamp")))
    return table.read()
