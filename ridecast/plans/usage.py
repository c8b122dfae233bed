"""Questions about how bikes are used: where they are needed each day, and figures for any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.functions.keys import station_location
from ridecast.operators import validate
from ridecast.session import new_workspace
from ridecast.sources.tables import read_trip_files, read_trips

#: Size of the quantile sketches: ranks are off by less than half a percent.
QUANTILE_SKETCH = 800
#: Size of the distinct-count sketches, as a power of two: counts are off by about one percent.
DISTINCT_SKETCH = 14
SUMMARY_SCHEMA = "trips bigint, routes binary, seconds binary, month string"


def daily_bike_needs(spark: SparkSession, root: str) -> DataFrame:
    """How many bikes each location must hold at the start of each day so that every departure finds one.

    A trip takes a bike at its start and brings it at its end, each on its own date; without
    a valid end station it arrives nowhere.  Of moves at the same time, arrivals come first.
    """
    kept = validate.kept_trips(read_trips(spark, root))
    move = lambda place, at, taken: F.struct(place.alias("location_id"), at.alias("at"), F.lit(taken).alias("taken"))
    moves = kept.select(
        F.inline(F.array(move(F.col("pickup_location_id"), F.col("started_ts"), 1), move(station_location(F.col("end_station_id")), F.col("ended_ts"), -1)))
    ).where("location_id is not null")
    counted = moves.groupBy("location_id", F.to_date("at").alias("ride_date"), "at").agg(
        F.count(F.when(F.col("taken") == 1, 1)).alias("departures"), F.count(F.when(F.col("taken") == -1, 1)).alias("arrivals")
    )
    day = Window.partitionBy("location_id", "ride_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    missing = F.sum(F.col("departures") - F.col("arrivals")).over(day)
    return counted.withColumn("missing", missing).groupBy("location_id", "ride_date").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.greatest(F.max("missing"), F.lit(0).cast("bigint")).alias("bikes_needed")
    )


def summarize_months(trips: DataFrame, listing: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Store a summary of the kept trips per archive month at ``path``, replacing those of the same months.

    Only the trip files of ``months`` count, or all; each summary has a fixed size.
    """
    members = validate.file_months(listing)
    if months is not None:
        names = [r.source_file for r in members.where(F.col("month").isin(months)).select("source_file").collect()]
        trips = trips.where(F.col("source_file").isin(names))
    kept = validate.with_file_month(validate.kept_trips(trips), listing).where("month is not null")
    end = station_location(F.col("end_station_id"))
    route = F.when(end.isNotNull(), F.xxhash64("pickup_location_id", end))
    summaries = kept.groupBy("month").agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(route, DISTINCT_SKETCH).alias("routes"),
        F.kll_sketch_agg_double("duration_seconds", QUANTILE_SKETCH).alias("seconds"),
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def month_ranges(summaries: DataFrame) -> DataFrame:
    """Trips, distinct routes and duration quantiles of every range of months, from the stored summaries alone."""
    months = summaries.agg(F.array_sort(F.collect_set("month"))).scalar()
    month = F.col("month")
    starts = summaries.withColumn("months", months).withColumn("first_month", F.explode(F.filter("months", lambda m: m <= month)))
    ranges = starts.withColumn("last_month", F.explode(F.filter("months", lambda m: m >= month)))
    merged = ranges.groupBy("first_month", "last_month").agg(
        F.sum("trips").alias("trips"), F.hll_union_agg("routes").alias("routes"), F.kll_merge_agg_double("seconds").alias("seconds")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("seconds", F.lit(q))
    return merged.select(
        "first_month", "last_month", "trips", F.hll_sketch_estimate("routes").alias("approx_routes"),
        quantile(0.5).alias("approx_median_seconds"), quantile(0.95).alias("approx_p95_seconds"),
    )


def month_range_report(spark: SparkSession, root: str, output: str | None = None, months: list[str] | None = None) -> DataFrame:
    """Usage figures for every range of months; ``months`` names those whose summaries at ``output`` are made anew."""
    path = output or f"{new_workspace(spark, 'usage')}/months"
    summarize_months(read_trips(spark, root), read_trip_files(spark, root), path, months)
    return month_ranges(spark.read.schema(SUMMARY_SCHEMA).parquet(path))
