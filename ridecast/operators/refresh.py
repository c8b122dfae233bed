"""Which lag windows change when the hourly counts do.

A window covers its target hour and the hours before it.  So a changed count
changes the windows of its location from its own hour on, as far as a window
reaches; a later last hour adds windows to every location, an earlier first hour
too, and a new location has windows over the whole range.  Only these
stretches are filled up with zero hours and turned into windows; the rest of the
history is not read into a series again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.operators.lags import WINDOW, lag_features
from ridecast.operators.series import HOUR, KEY, ONE_HOUR, spine_bounds


def _hours(n: int) -> "F.Column":
    return F.make_dt_interval(F.lit(0), F.lit(n))


def _stretches(before: DataFrame, updates: DataFrame, window: int, open_window: bool) -> DataFrame:
    """``KEY``, ``_from`` and ``_to`` (target hours that change), ``_old_from`` and ``_old_to`` (those the location had)."""
    (old_lo, old_hi), (new_lo, new_hi) = spine_bounds(before), spine_bounds(updates)
    ahead = _hours(1 if open_window else 0)
    known = before.select(KEY, F.lit(True).alias("_known")).unionByName(updates.select(KEY, F.lit(False).alias("_known")))
    keys = known.groupBy(KEY).agg(F.max("_known").alias("_known")).select(
        KEY,
        "_known",
        (F.least(old_lo, new_lo) + _hours(window)).alias("_least"),
        (F.greatest(old_hi, new_hi) + ahead).alias("_greatest"),
        (old_lo + _hours(window)).alias("_old_from"),
        (old_hi + ahead).alias("_old_to"),
        old_hi.alias("_old_hi"),
        (new_hi > old_hi).alias("_longer"),
    )
    stretch = lambda a, b: F.struct(a.alias("_from"), b.alias("_to"))
    new_hours = F.when(F.col("_longer"), stretch(F.col("_old_hi") + F.expr(ONE_HOUR), F.col("_greatest")))
    earlier = stretch(F.col("_least"), F.col("_old_from") - F.expr(ONE_HOUR))
    everything = F.array(stretch(F.col("_least"), F.col("_greatest")))
    ranges = F.when(F.col("_known"), F.array(new_hours, earlier)).otherwise(everything)
    old = [F.when(F.col("_known"), F.col(c)).alias(c) for c in ("_old_from", "_old_to")]
    limits = ["_least", "_greatest"]
    by_range = keys.select(KEY, *old, *limits, F.inline(ranges))
    by_count = updates.join(keys, KEY).select(KEY, *old, *limits, F.col(HOUR).alias("_from"), (F.col(HOUR) + _hours(window)).alias("_to"))
    found = by_range.unionByName(by_count).where("_from is not null").withColumn("_from", F.greatest("_from", "_least")).withColumn("_to", F.least("_to", "_greatest"))
    return found.where("_from <= _to").drop(*limits)


def changed_windows(before: DataFrame, updates: DataFrame, window: int = WINDOW, open_window: bool = False) -> DataFrame:
    """The lag windows that the hourly counts ``before`` don't give, or give with other values, once ``updates`` hold.

    Both hold ``pickup_hour``, ``pickup_location_id`` and ``rides`` of hours with rides,
    each once; an update gives the new number for its hour and has to differ from the
    old one.  Returns the columns of ``lags.lag_features`` and ``change``: ``new`` or
    ``changed``.  With ``open_window``, each location also has a window for the hour
    after the last one, whose target is null until that hour is counted.
    Without updates nothing changes.
    """
    stretches = _stretches(before, updates, window, open_window)
    in_order = Window.partitionBy(KEY).orderBy("_from", "_to")
    reached = F.max("_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = stretches.withColumn("_apart", F.when(F.col("_from") <= reached + F.expr(ONE_HOUR), 0).otherwise(1))
    numbered = apart.withColumn("_part", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    group = ("_part", "_old_from", "_old_to")
    merged = numbered.groupBy(KEY, *group).agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    hours = merged.select(KEY, *group, F.explode(F.sequence(F.col("_from") - _hours(window), "_to", F.expr(ONE_HOUR))).alias(HOUR))

    stage = lambda df, n: df.select(KEY, HOUR, F.struct(F.lit(n).alias("n"), F.col("rides").alias("rides")).alias("_count"))
    counts = stage(before, 0).unionByName(stage(updates, 1)).groupBy(KEY, HOUR).agg(F.max("_count").getField("rides").alias("_rides"))
    _, last = spine_bounds(before.select(HOUR).unionByName(updates.select(HOUR)))
    rides = F.when(F.col(HOUR) <= last, F.coalesce("_rides", F.lit(0)))
    dense = hours.join(counts, [KEY, HOUR], "left").select(KEY, *group, HOUR, rides.alias("rides"))
    windows = lag_features(dense, window=window, group=group)
    had = F.coalesce(F.col("target_hour").between(F.col("_old_from"), F.col("_old_to")), F.lit(False))
    return windows.withColumn("change", F.when(had, "changed").otherwise("new")).drop(*group)
