"""Sliding lag windows over a dense hourly series.

For a target hour T the row holds the previous ``window`` values, oldest
first (``feature_1`` = T - window hours, ``feature_<window>`` = T - 1 hour),
the calendar fields of T and ``target`` = the value at T.  Because the series
is dense, a lag of n rows is exactly n hours.  All lags share one window
specification, so Spark plans a single exchange and sort per location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.time import day_of_week
from ridecast.operators.series import spine_bounds

WINDOW = 28


def feature_names(window: int = WINDOW) -> list[str]:
    return [f"feature_{j}" for j in range(1, window + 1)]


def lag_features(
    dense: DataFrame,
    key: str = "pickup_location_id",
    hour: str = "pickup_hour",
    value: str = "rides",
    window: int = WINDOW,
    step: int = 1,
    target_name: str = "target_hour",
    origin=None,
    group: tuple[str, ...] = (),
) -> DataFrame:
    """Every full window per location, keeping every ``step``-th one from the first.

    Positions count each location's hours from 0; the row at position p is
    kept when p >= window and (p - window) is a multiple of ``step``, so a
    location with n hours yields ceil((n - window) / step) rows, none when
    n <= window.

    ``origin`` (optional) is the first hour shared by every location's
    series, as produced by ``series.dense_series``; positions are then whole
    hours since it, which saves a ``row_number`` frame in the window.
    ``group`` columns (for example an archive month) keep separate series
    per group and location.
    """
    if window < 1 or step < 1:
        raise ValueError("window and step must be positive")
    group = tuple(group)
    w = Window.partitionBy(*group, key).orderBy(hour)
    lags = [
        F.lag(F.col(value), window - j + 1).over(w).cast("int").alias(f"feature_{j}")
        for j in range(1, window + 1)
    ]
    if origin is None:
        position = (F.row_number().over(w) - 1).alias("_position")
    else:
        position = (F.col(hour) - origin).cast("interval hour").cast("bigint").alias("_position")
    framed = dense.select(
        *group, key, F.col(hour).alias(target_name), *lags, F.col(value).cast("int").alias("target"), position
    )
    kept = framed.where(F.col("_position") >= window)
    if step > 1:
        kept = kept.where(((F.col("_position") - window) % step) == 0)
    return kept.select(
        *group,
        key,
        target_name,
        *feature_names(window),
        F.hour(target_name).alias("hour_of_day"),
        day_of_week(F.col(target_name)).alias("day_of_week"),
        "target",
    )


def newest_windows(
    counts: DataFrame, window: int = WINDOW, ahead: int = 0, key: str = "pickup_location_id", hour: str = "pickup_hour", value: str = "rides"
) -> DataFrame:
    """Each location's window for the last counted hour, or for the hour ``ahead`` (0 or 1) after it, whose target is null.

    ``counts`` holds the hours with rides; other hours count 0.  Series of
    ``window`` hours or fewer give no rows.
    """
    first, last = spine_bounds(counts, hour)
    back = (F.col("_last") - F.col(hour)).cast("interval hour").cast("int") + ahead
    recent = counts.select(key, value, hour, last.alias("_last"), first.alias("_first")).withColumn("_back", back)

    def value_at(hours_back: int):
        return F.coalesce(F.sum(F.when(F.col("_back") == hours_back, F.col(value))), F.lit(0)).cast("int")

    # The counts of a location hold its few busy hours; a missing hour had no rides.
    windows = recent.groupBy(key).agg(
        F.first("_last").alias("_last"),
        F.first("_first").alias("_first"),
        *[value_at(window - i).alias(name) for i, name in enumerate(feature_names(window))],
        (F.lit(None).cast("int") if ahead else value_at(0)).alias("target"),
    )
    full = windows.where(F.col("_last") >= F.col("_first") + F.make_dt_interval(F.lit(0), F.lit(window)))
    full = full.withColumn("target_hour", F.col("_last") + F.make_dt_interval(F.lit(0), F.lit(ahead)))
    return full.select(
        key,
        "target_hour",
        *feature_names(window),
        F.hour("target_hour").alias("hour_of_day"),
        day_of_week(F.col("target_hour")).alias("day_of_week"),
        "target",
    )
