"""Trip validation: which raw rows become counted trips, and why others do not.

A trip is kept when both times parse as local wall-clock text, it lasts more
than zero and at most five hours, and its start station code is a number.
Every rejected row carries the first rule it fails, in this order:

``missing_time``     started_at or ended_at is null (empty text is not null)
``bad_time``         a time does not parse (see ``functions.time``)
``bad_duration``     ended_at - started_at is not in (0, 5 hours]
``missing_station``  start_station_id is null
``bad_station``      the trimmed code is not a plain decimal number

All rules are per-row column expressions, so validation is a narrow
transformation fused into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions.keys import station_location
from ridecast.functions.time import duration_seconds, floor_hour, parse_local_time

REASONS = ("missing_time", "bad_time", "bad_duration", "missing_station", "bad_station")
MAX_DURATION = "INTERVAL '5' HOUR"


def _reason(started_raw: Column, ended_raw: Column, station_raw: Column) -> Column:
    """First failing rule, written over the already parsed ``started_ts``,
    ``ended_ts`` and ``pickup_location_id`` columns."""
    duration = F.col("ended_ts") - F.col("started_ts")
    return (
        F.when(started_raw.isNull() | ended_raw.isNull(), F.lit("missing_time"))
        .when(F.col("started_ts").isNull() | F.col("ended_ts").isNull(), F.lit("bad_time"))
        .when(
            (duration <= F.expr("INTERVAL '0' SECOND")) | (duration > F.expr(MAX_DURATION)),
            F.lit("bad_duration"),
        )
        .when(station_raw.isNull(), F.lit("missing_station"))
        .when(F.col("pickup_location_id").isNull(), F.lit("bad_station"))
    )


def annotate_trips(raw: DataFrame) -> DataFrame:
    """Add the parsed fields and ``reason`` (null for a kept trip) to raw trips.

    The parsed fields come out of a one-element ``inline`` so that each regex
    and cast runs once per row: Catalyst cannot substitute generated columns
    back into the filters that later select kept or rejected rows, which it
    otherwise does for plain projections, repeating every parse in the
    filter condition.
    """
    parsed = F.struct(
        parse_local_time(F.col("started_at")).alias("started_ts"),
        parse_local_time(F.col("ended_at")).alias("ended_ts"),
        station_location(F.col("start_station_id")).alias("pickup_location_id"),
    )
    with_parsed = raw.select("*", F.inline(F.array(parsed)))
    return with_parsed.withColumn(
        "reason", _reason(F.col("started_at"), F.col("ended_at"), F.col("start_station_id"))
    )


def kept_trips(raw: DataFrame) -> DataFrame:
    """Kept trips with typed times, location, pickup hour and duration.

    Output: every raw column, plus ``started_ts``, ``ended_ts`` (timestamp_ntz),
    ``pickup_location_id`` (bigint), ``pickup_hour`` (timestamp_ntz) and
    ``duration_seconds`` (double).  Repeated rows stay repeated.
    """
    annotated = annotate_trips(raw).where(F.col("reason").isNull()).drop("reason")
    return annotated.withColumn("pickup_hour", floor_hour(F.col("started_ts"))).withColumn(
        "duration_seconds", duration_seconds(F.col("started_ts"), F.col("ended_ts"))
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Rejected raw rows with their raw time and station text and the first failing rule."""
    return (
        annotate_trips(raw)
        .where(F.col("reason").isNotNull())
        .select("ride_id", "source_file", "started_at", "ended_at", "start_station_id", "reason")
    )


def trip_locations(raw: DataFrame) -> DataFrame:
    """Only ``pickup_hour`` and ``pickup_location_id`` of kept trips: the counting input.

    Selecting just these lets Catalyst prune the parquet scan to the three raw
    columns validation needs.
    """
    return kept_trips(raw).select("pickup_hour", "pickup_location_id")


def file_months(listing: DataFrame) -> DataFrame:
    """``member -> month`` from the archive listing, one row per member.

    The listing is tiny (a few members per month), so the join below is
    planned as a broadcast hash join by Spark's own size check
    (``spark.sql.autoBroadcastJoinThreshold``) and falls back to a shuffle
    join if a listing ever grows beyond it.
    """
    return listing.groupBy("member").agg(F.min("month").alias("month")).withColumnRenamed(
        "member", "source_file"
    )


def with_file_month(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Attach the archive month of each row's ``source_file`` (null if unlisted)."""
    return trips.join(file_months(listing), "source_file", "left")
