"""Hourly counts and the gap-free hourly series per location.

Counting is a hash aggregate with map-side partial aggregation, so a hot
location (one station may start a third of all trips) costs one small partial
row per task and hour instead of a skewed shuffle of raw trips.

The dense series is built without a cross join or a join at all: the global
first and last hour are one scalar subquery, and each location's non-empty
cells expand over the gaps between them, so the grid is produced already
partitioned by location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.time import day_of_week

HOUR = "pickup_hour"
KEY = "pickup_location_id"
ONE_HOUR = "INTERVAL '1' HOUR"


def hourly_counts(trips: DataFrame, hour: str = HOUR, key: str = KEY) -> DataFrame:
    """Kept trips per (hour, location); repeated rows count each time."""
    return trips.groupBy(hour, key).agg(F.count(F.lit(1)).alias("rides"))


def time_bounds(trips: DataFrame, hour: str = HOUR) -> DataFrame:
    """One row: first and last hour, whole hours between them (both included) and the row count.

    With no rows the hours are null and ``hours`` is 0.
    """
    b = trips.agg(F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"), F.count(F.lit(1)).alias("kept"))
    hours = F.coalesce(
        (F.col("last_hour") - F.col("first_hour")).cast("interval hour").cast("bigint") + F.lit(1),
        F.lit(0).cast("bigint"),
    )
    return b.select("first_hour", "last_hour", hours.alias("hours"), "kept")


def with_every_hour(spans: DataFrame, first: str, last: str, hour: str) -> DataFrame:
    """One row per hour from ``first`` to ``last``, two columns of zone-less hours that it replaces with ``hour``.

    A span is cut into days and these into hours, so no array grows with more
    than the number of days, however long the span is.  Without bounds there are no rows.
    """
    others = [c for c in spans.columns if c not in (first, last)]
    days = spans.select(*others, last, F.explode(F.sequence(first, last, F.expr("INTERVAL '24' HOUR"))).alias("_day"))
    end = F.least(F.col("_day") + F.expr("INTERVAL '23' HOUR"), F.col(last))
    return days.select(*others, F.explode(F.sequence("_day", end, F.expr(ONE_HOUR))).alias(hour))


def within(counts: DataFrame, first: dt.datetime | None, last: dt.datetime | None, hour: str = HOUR) -> DataFrame:
    """The rows of ``counts`` from hour ``first`` to hour ``last``, both included; None leaves a side open.

    One trip with a wrong but valid date, years before all others, would
    otherwise stretch the series of every location back to it.
    """
    if first is not None:
        counts = counts.where(F.col(hour) >= F.lit(first.isoformat(" ")).cast("timestamp_ntz"))
    if last is not None:
        counts = counts.where(F.col(hour) <= F.lit(last.isoformat(" ")).cast("timestamp_ntz"))
    return counts


def spine_bounds(counts: DataFrame, hour: str = HOUR):
    """First and last hour of ``counts`` as two columns of one scalar subquery."""
    bounds = counts.agg(F.struct(F.min(hour).alias("lo"), F.max(hour).alias("hi"))).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def hour_spine(counts: DataFrame, hour: str = HOUR) -> DataFrame:
    """Every hour from the first to the last counted hour with its calendar fields."""
    bounds = counts.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi"))
    spine = with_every_hour(bounds, "lo", "hi", hour)
    return spine.select(
        hour,
        F.hour(hour).alias("hour_of_day"),
        day_of_week(F.col(hour)).alias("day_of_week"),
    )


def dense_series(
    counts: DataFrame,
    keys: DataFrame | None = None,
    hour: str = HOUR,
    key: str = KEY,
    value: str = "rides",
    group: tuple[str, ...] = (),
) -> DataFrame:
    """Gap-free series: every spine hour for every location, zero where nothing was counted.

    ``counts`` holds (hour, key, value) for non-empty cells.  The spine runs
    from the least to the greatest hour over *all* of ``counts``; ``keys``
    optionally restricts the locations (for example to the top few) after the
    bounds are taken, so a restricted location still spans the global range.
    With ``group`` columns (for example an archive month), each group has its
    own spine and its own locations, and all groups are built in one plan.

    Each location's non-empty cells, ordered by hour, expand to themselves
    plus the zero hours up to the next cell (the first cell also covers the
    hours back to the spine start, the last up to its end), so every spine
    hour is produced exactly once with no join and no lookup.  The only
    shuffle moves the non-empty cells by location; the dense grid is never
    shuffled, and a per-location window afterwards (lag features) reuses this
    partitioning.
    """
    group = tuple(group)
    cells = counts.select(*group, key, hour, value)
    if group:
        bounds = counts.groupBy(*group).agg(F.min(hour).alias("_lo"), F.max(hour).alias("_hi"))
        cells = cells.join(bounds, list(group))
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        lo, hi = spine_bounds(counts, hour)
    if keys is not None:
        cells = cells.join(F.broadcast(keys.select(*group, key).distinct()), [*group, key], "left_semi")
    # The cells are small but expand into the whole grid, so the partition
    # count is fixed from the session's shuffle setting rather than left to
    # adaptive coalescing, which would size it by the cells alone and run the
    # expansion and any later window in a handful of tasks.
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = cells.repartition(partitions, *group, key)
    w = Window.partitionBy(*group, key).orderBy(hour)
    one_hour = F.expr(ONE_HOUR)
    start = F.when(F.lag(hour).over(w).isNull(), lo).otherwise(F.col(hour))
    end = F.coalesce(F.lead(hour).over(w) - one_hour, hi)
    spans = cells.select(
        *group, key, F.col(hour).alias("_cell"), F.col(value).alias("_value"), start.alias("_start"), end.alias("_end")
    )
    filled = with_every_hour(spans, "_start", "_end", hour)
    dense_value = F.when(F.col(hour) == F.col("_cell"), F.col("_value")).otherwise(F.lit(0))
    return filled.select(*group, hour, key, dense_value.cast("bigint").alias(value))


def location_totals(trips: DataFrame, hour: str = HOUR, key: str = KEY) -> DataFrame:
    """Per location: rides, distinct active hours, first and last hour."""
    counts = hourly_counts(trips, hour, key)
    return counts.groupBy(key).agg(
        F.sum("rides").cast("bigint").alias("rides"),
        F.count(F.lit(1)).alias("active_hours"),
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
    )
