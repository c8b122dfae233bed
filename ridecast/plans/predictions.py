"""Queries over the stored predictions and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.operators import reports
from ridecast.operators.series import spine_bounds
from ridecast.plans.trips import hourly_counts
from ridecast.session import materialize, new_workspace
from ridecast.sources.store import KeyedTable
from ridecast.sources.tables import read_table

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("predicted_rides", T.LongType()),
        T.StructField("prediction_time", T.TimestampType()),
    ]
)
PREDICTION_KEY = ("location_id", "prediction_time")


def read_predictions(spark: SparkSession, root: str, predictions_path: str | None = None) -> DataFrame:
    """The predictions stored below ``root``, or those at ``predictions_path`` where an inference job has put them."""
    if predictions_path:
        return predictions_table(spark, predictions_path).read()
    return read_table(spark, root, "ride_predictions").select(*PREDICTIONS_SCHEMA.names)


def predictions_table(spark: SparkSession, path: str) -> KeyedTable:
    """The predictions table at ``path``, keyed by (location_id, prediction_time)."""
    return KeyedTable(spark, path, PREDICTIONS_SCHEMA, PREDICTION_KEY, "prediction_time")


def latest_predictions_report(spark: SparkSession, root: str, predictions_path: str | None = None) -> DataFrame:
    """The newest prediction run, highest predicted demand first, labelled with its UTC time."""
    return reports.latest_report(read_predictions(spark, root, predictions_path))


def compare_locations_report(spark: SparkSession, root: str, k: int = 3, predictions_path: str | None = None) -> DataFrame:
    """The three most often predicted locations side by side over time."""
    return reports.compare_report(read_predictions(spark, root, predictions_path), k)


def location_trend_report(spark: SparkSession, root: str, location: int = 6140, n: int = 24, predictions_path: str | None = None) -> DataFrame:
    """One location's ``n`` most recent predictions, numbered from oldest to newest."""
    if n < 6 or n > 168 or n % 6:
        raise ValueError("n must be 6 to 168 in steps of 6")
    return reports.trend(read_predictions(spark, root, predictions_path), location, n)


def prediction_frequencies(spark: SparkSession, root: str, predictions_path: str | None = None) -> DataFrame:
    """How often and over what period each location was predicted."""
    return reports.frequencies(read_predictions(spark, root, predictions_path))


def predictions_pivot(spark: SparkSession, root: str, predictions_path: str | None = None) -> DataFrame:
    """Stored predictions as one row per prediction time and one column per location."""
    return reports.pivot_series(read_predictions(spark, root, predictions_path))


def store_predictions(spark: SparkSession, existing: DataFrame, output: str | None = None) -> KeyedTable:
    """Copy ``existing`` predictions into a keyed table under a fresh workspace."""
    table = predictions_table(spark, output or f"{new_workspace(spark, 'predictions')}/predictions")
    table.overwrite(existing)
    return table


def merge_predictions(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Upsert a prediction batch (a repeated key rejects it whole) and return the stored table."""
    table.upsert(batch)
    return table.read()


def model_info_report(spark: SparkSession, root: str, name: str = "bike_demand_gbt") -> DataFrame:
    """A model's registered versions in ascending order with description, MAE and input count."""
    runs = read_table(spark, root, "model_runs").where(F.col("name") == F.lit(name))
    keys = F.coalesce(F.array_sort(F.map_keys("metrics")), F.array().cast("array<string>"))
    inputs = F.json_array_length(F.get_json_object("input_schema", "$.columnar_schema")).cast("int")
    return runs.select(
        "name",
        "version",
        "description",
        F.try_element_at("metrics", F.lit("mae")).alias("mae"),
        keys.alias("metric_keys"),
        inputs.alias("input_count"),
        "created_at",
    ).orderBy("version")


def prediction_accuracy_report(spark: SparkSession, root: str, zone: str = "America/New_York") -> DataFrame:
    """Every stored prediction beside the rides that started in its target hour, with the mean errors of its location and run.

    A prediction is for the local hour of its run.  An hour without trips at the
    location counts 0 rides; outside the hours that the trips cover the count is
    unknown, and the means skip the row.
    """
    counts = materialize(hourly_counts(spark, root))
    first, last = spine_bounds(counts)
    # the instant as UTC wall clock, moved to the zone's wall clock; neither depends on the session's zone
    epoch = F.unix_micros("prediction_time")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(epoch / 1000000).cast("decimal(18,6)"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    hour = F.make_timestamp_ntz(F.year(local), F.month(local), F.dayofmonth(local), F.hour(local), F.lit(0), F.lit(0))
    preds = read_predictions(spark, root).withColumn("target_hour", hour)
    rides = counts.select(F.col("pickup_location_id").alias("location_id"), F.col("pickup_hour").alias("target_hour"), F.col("rides").cast("long").alias("rides"))
    covered = F.col("target_hour").between(first, last)
    joined = preds.join(rides, ["location_id", "target_hour"], "left").withColumn("actual_rides", F.when(covered, F.coalesce("rides", F.lit(0))))
    joined = joined.withColumn("error", F.col("predicted_rides") - F.col("actual_rides"))
    by_location = joined.groupBy("location_id").agg(F.avg(F.abs("error")).alias("location_mae"))
    by_run = joined.groupBy("prediction_time").agg(F.avg(F.abs("error")).alias("run_mae"))
    return joined.join(by_location, "location_id").join(by_run, "prediction_time").select(
        "location_id", "prediction_time", "target_hour", "predicted_rides", "actual_rides", "error", "location_mae", "run_mae"
    )
