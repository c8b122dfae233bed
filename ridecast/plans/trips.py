"""Queries over the raw trip table: validation, counts, dense series and lag windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.keys import station_location
from ridecast.operators import lags, rank, series, validate
from ridecast.plans import ingest
from ridecast.session import materialize, new_workspace
from ridecast.sources import archives
from ridecast.sources.tables import read_trip_files, read_trips

HOUR = "pickup_hour"
KEY = "pickup_location_id"


def _kept_cells(spark: SparkSession, root: str) -> DataFrame:
    return validate.trip_locations(read_trips(spark, root))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return series.hourly_counts(_kept_cells(spark, root))


def _stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts written once to the checkpoint folder, for plans that read them several times."""
    return materialize(_counts(spark, root))


def _kept_with_month(spark: SparkSession, root: str) -> DataFrame:
    kept = validate.kept_trips(read_trips(spark, root)).select("source_file", HOUR, KEY)
    return validate.with_file_month(kept, read_trip_files(spark, root))


def trips_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Validate every raw trip, write kept trips by archive month with a quarantine, return the kept rows."""
    path = output or new_workspace(spark, "trips")
    ingest.ingest_trips(read_trips(spark, root), read_trip_files(spark, root), path)
    return ingest.read_kept(spark, path)


def trips_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw rows with the first validation rule each fails."""
    return validate.rejected_trips(read_trips(spark, root))


def ingest_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: rows received, kept, and rejected per reason."""
    a = validate.annotate_trips(read_trips(spark, root)).select("source_file", "reason")
    per_file = a.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("kept"),
        *[F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r) for r in validate.REASONS],
    )
    report = validate.with_file_month(per_file, read_trip_files(spark, root))
    return report.select("source_file", "month", "rows", "kept", *validate.REASONS)


def station_key_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw start station code (null included) with its location and trip count."""
    raw = read_trips(spark, root).select(F.col("start_station_id").alias("raw_id"))
    counted = raw.groupBy("raw_id").agg(F.count(F.lit(1)).alias("trips"))
    return counted.select("raw_id", station_location(F.col("raw_id")).alias("location"), "trips")


def station_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Locations reached by two or more distinct raw codes among kept trips."""
    kept = validate.kept_trips(read_trips(spark, root)).select(KEY, "start_station_id")
    per_code = kept.groupBy(KEY, "start_station_id").agg(F.count(F.lit(1)).alias("n"))
    merged = per_code.groupBy(KEY).agg(
        F.array_sort(F.collect_list("start_station_id")).alias("raw_ids"),
        F.sum("n").cast("bigint").alias("trips"),
    )
    return merged.where(F.size("raw_ids") >= 2)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept trips per start hour and location."""
    return _counts(spark, root)


def trip_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last trip hour, hours between them (both included) and kept rows."""
    return series.time_bounds(_kept_cells(spark, root))


def hour_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every hour from the first to the last trip hour with its calendar fields."""
    return series.hour_spine(_kept_cells(spark, root))


def dense_hourly_series(spark: SparkSession, root: str, first: dt.datetime | None = None, last: dt.datetime | None = None) -> DataFrame:
    """Gap-free hourly counts for every location over the global hour range, or its part from ``first`` to ``last``."""
    return series.dense_series(series.within(_stored_counts(spark, root), first, last))


def location_ride_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per location: kept rides, active hours, first and last hour."""
    return series.location_totals(_kept_cells(spark, root))


def _top_by_rides(counts: DataFrame, k: int) -> DataFrame:
    totals = counts.groupBy(KEY).agg(F.sum("rides").cast("bigint").alias("rides"))
    return rank.top_k(totals, KEY, "rides", k)


def top_locations_by_rides(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k locations with the most kept rides, ties to the smaller id."""
    return _top_by_rides(_counts(spark, root), k)


def top_location_series(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Dense series of the k busiest locations over the spine of all locations."""
    counts = _stored_counts(spark, root)
    return series.dense_series(counts, keys=_top_by_rides(counts, k))


def _all_lag_features(counts: DataFrame, window: int, step: int = 1) -> DataFrame:
    origin, _ = series.spine_bounds(counts)
    return lags.lag_features(series.dense_series(counts), window=window, step=step, origin=origin)


def lag_features(
    spark: SparkSession, root: str, window: int = lags.WINDOW, first: dt.datetime | None = None, last: dt.datetime | None = None
) -> DataFrame:
    """Every full lag window of every location from the dense hourly series, or its part from ``first`` to ``last``."""
    return _all_lag_features(series.within(_stored_counts(spark, root), first, last), window)


def strided_lag_features(spark: SparkSession, root: str, step: int = 24, window: int = lags.WINDOW) -> DataFrame:
    """Lag windows kept every ``step``-th hour per location."""
    return _all_lag_features(_stored_counts(spark, root), window, step)


def top_location_lag_features(spark: SparkSession, root: str, k: int = 3, window: int = lags.WINDOW) -> DataFrame:
    """Lag windows of the k busiest locations, over the global spine."""
    counts = _stored_counts(spark, root)
    dense = series.dense_series(counts, keys=_top_by_rides(counts, k))
    origin, _ = series.spine_bounds(counts)
    return lags.lag_features(dense, window=window, origin=origin)


def latest_lag_windows(spark: SparkSession, root: str, window: int = lags.WINDOW) -> DataFrame:
    """Each location's newest complete lag window over all trips."""
    return lags.newest_windows(_stored_counts(spark, root), window)


def monthly_top_locations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per archive month, the k locations with the most kept trips."""
    per_month = _kept_with_month(spark, root).where(F.col("month").isNotNull())
    totals = per_month.groupBy("month", KEY).agg(F.count(F.lit(1)).alias("rides"))
    return rank.top_k_per_group(totals, "month", KEY, "rides", k)


def approx_top_locations(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter locations: every location with at least ``share`` of kept rides, in one scan.

    Counts come from one scan with map-side partial aggregation per location,
    so the per-task state is one counter per location seen (the memory a
    heavy-hitter sketch would need for this key space) and the reported counts
    are exact, well inside the allowed error.  The total is the sum of the same
    counts, which are stored first, so the trips are read once.
    """
    totals = materialize(_kept_cells(spark, root).groupBy(KEY).agg(F.count(F.lit(1)).alias("approx_rides")))
    total = totals.agg(F.sum("approx_rides")).first()[0] or 0
    return totals.where(F.col("approx_rides") >= F.lit(share) * F.lit(total))


def approx_active_locations(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per archive month: kept rows and a HyperLogLog estimate of distinct locations."""
    per_month = _kept_with_month(spark, root).where(F.col("month").isNotNull())
    return per_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("kept"),
        F.approx_count_distinct(KEY, rsd).cast("bigint").alias("approx_locations"),
    )


def archive_member_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per archive: the member the feature run reads and its row count against all CSV members."""
    per_file = read_trips(spark, root).groupBy(F.col("source_file").alias("member")).agg(F.count(F.lit(1)).alias("n"))
    members = read_trip_files(spark, root).join(per_file, "member", "left")
    csv = archives.is_csv_member(F.col("member"))
    position = F.when(csv, F.col("position"))
    return members.groupBy("archive").agg(
        F.min("month").alias("month"),
        F.min_by("member", position).alias("first_member"),
        F.count(position).cast("int").alias("csv_members"),
        F.coalesce(F.min_by("n", position), F.lit(0)).cast("bigint").alias("rows_first"),
        F.coalesce(F.sum(F.when(csv, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_all"),
    )


def previous_month_trips(spark: SparkSession, root: str, as_of: dt.date | str = "2024-07-15") -> DataFrame:
    """Raw trip rows of the archives covering the calendar month before ``as_of``."""
    month = archives.previous_month(as_of)
    members = archives.members_of_month(read_trip_files(spark, root), month)
    # The month's members are a short list; as a literal filter it reaches the parquet scan.
    names = [r.source_file for r in members.select("source_file").collect()]
    raw = read_trips(spark, root)
    return raw.where(F.col("source_file").isin(names)).select(*raw.columns, F.lit(month).alias("month"))


def location_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean rides per location by hour of day and weekday over the dense series.

    Zero hours count, so the profile is the seasonal baseline a demand model
    should beat: one row per (location, weekday, hour) with the number of
    spine hours averaged and their mean rides.
    """
    counts = _stored_counts(spark, root)
    slot = (series.day_of_week(F.col(HOUR)).alias("day_of_week"), F.hour(HOUR).alias("hour_of_day"))
    # At most 168 slots; every location gets each of them with no rides, then its counted rides are added.
    slots = series.hour_spine(counts).groupBy("day_of_week", "hour_of_day").agg(F.count(F.lit(1)).alias("hours"))
    every = slots.agg(F.collect_list(F.struct("day_of_week", "hour_of_day", "hours"))).scalar()
    empty = counts.select(KEY).distinct().select(KEY, F.inline(every)).withColumn("rides", F.lit(0).cast("bigint"))
    counted = counts.select(KEY, *slot, F.lit(None).cast("bigint").alias("hours"), "rides")
    return empty.unionByName(counted).groupBy(KEY, "day_of_week", "hour_of_day").agg(
        F.max("hours").alias("hours"), (F.sum("rides") / F.max("hours")).alias("mean_rides")
    )
