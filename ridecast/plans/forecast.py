"""Forecasts of hours that are still to come."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.time import day_of_week
from ridecast.model import regressor
from ridecast.operators.lags import WINDOW, feature_names, newest_windows
from ridecast.plans import models, trips
from ridecast.session import materialize

KEY = "pickup_location_id"
#: Hours forecast in one plan; each adds a pass of the model to it.
HOURS_PER_PLAN = 12


def forecast_ahead(model: PipelineModel, windows: DataFrame, hours: int) -> DataFrame:
    """Forecast ``hours`` hours from each window's target hour on, feeding every forecast into the windows after it.

    ``windows`` has one row per location, as ``lags.newest_windows`` gives them.  The rides
    of an hour that has a forecast enter the later windows as that forecast, not
    rounded.  Returns ``pickup_location_id``, ``target_hour``, ``horizon`` (from 1), ``forecast`` (0 or more) and
    ``predicted_rides``, the forecast without its fraction.
    """
    if hours < 1:
        raise ValueError("hours must be positive")
    names = feature_names(WINDOW)
    start, done = F.col("target_hour"), F.array().cast("array<double>")
    rows = windows.select(KEY, "target_hour", *[F.col(c).cast("double").alias(c) for c in names], done.alias("forecasts"))
    for passed in range(hours):
        at = start + F.make_dt_interval(F.lit(0), F.lit(passed))
        scored = regressor.score(model, rows.withColumn("hour_of_day", F.hour(at)).withColumn("day_of_week", day_of_week(at)))
        scored = scored.withColumn("forecast", F.greatest(F.col("prediction"), F.lit(0.0)))
        moved = [F.col(later).alias(name) for name, later in zip(names, [*names[1:], "forecast"])]
        rows = scored.select(KEY, "target_hour", *moved, F.concat("forecasts", F.array("forecast")).alias("forecasts"))
        if (passed + 1) % HOURS_PER_PLAN == 0:
            rows = materialize(rows)
    found = rows.select(KEY, "target_hour", F.posexplode("forecasts").alias("passed", "forecast"))
    return found.select(
        KEY,
        (start + F.make_dt_interval(F.lit(0), F.col("passed"))).alias("target_hour"),
        (F.col("passed") + 1).alias("horizon"),
        "forecast",
        F.col("forecast").cast("bigint").alias("predicted_rides"),
    )


def next_day_forecast(
    spark: SparkSession, root: str, hours: int = 24, version: int | None = None, registry_path: str | None = None
) -> DataFrame:
    """Rides of every location in each of the ``hours`` hours after the last trip hour.

    The model is the one trained on every lag window of all trips (see
    ``models.pinned_model``).  Without more than 28 hours of trips there is no forecast.
    """
    model, _, _ = models.pinned_model(spark, root, models.FULL_HISTORY_MODEL, version, registry_path)
    counts = materialize(trips.hourly_counts(spark, root))
    return forecast_ahead(model, newest_windows(counts, ahead=1), hours)
