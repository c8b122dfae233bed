"""The feature table as it was: monthly releases, and what each stored prediction could have read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from ridecast.functions.time import utc_text
from ridecast.operators import feature_log
from ridecast.operators.lags import feature_names
from ridecast.plans.features import feature_table_schema, read_feature_log
from ridecast.plans.predictions import read_predictions
from ridecast.session import new_workspace
from ridecast.sources.releases import ReleasedTable

KEY = feature_log.KEY
INPUTS = (*feature_names(), "hour_of_day", "day_of_week")
RELEASE_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("change", T.StringType()), *feature_table_schema().fields, T.StructField("written_at", T.TimestampType())]
)


def _month(instant) -> "F.Column":
    """``yyyyMM`` of an instant in UTC."""
    return F.regexp_replace(F.substring(utc_text(instant), 1, 7), "-", "")


def released_features(spark: SparkSession, path: str) -> ReleasedTable:
    return ReleasedTable(spark, path, "features", RELEASE_SCHEMA, KEY)


def feature_table_releases(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Release the feature table once per month (UTC) in which its log was written; return what each version changed.

    Version n holds what the log gives up to the n-th such month.  A rerun with a
    longer log only adds versions.
    """
    log = read_feature_log(spark, root).withColumn("month", _month(F.col("written_at")))
    months = [r.month for r in log.select("month").distinct().orderBy("month").collect()]
    # within a month the newest accepted row of a key counts, and replaces that of the months before
    newest = feature_log.current_table(log, keys=(*KEY, "month"))
    first = F.min("month").over(Window.partitionBy(*KEY))
    change = F.when(F.col("month") == first, "new").otherwise("changed")
    version = F.array_position(F.lit(months).cast("array<string>"), F.col("month")).cast("int")
    table = released_features(spark, output or new_workspace(spark, "releases"))
    table.release(newest.withColumn("change", change).withColumn("version", version), dict(enumerate(months, 1)))
    return table.changes().select("version", *RELEASE_SCHEMA.names)


def prediction_inputs_audit(spark: SparkSession, root: str) -> DataFrame:
    """For every stored prediction, the feature row that inference would have read then, and whether it was corrected since.

    That is the row of the newest hour, in its newest version, among those accepted
    by the prediction's time.  Rows and predictions of a location are lined up in time month by
    month; each month starts from the best row of those before, so a busy location
    is spread over its months.
    """
    log = read_feature_log(spark, root)
    accepted = feature_log.judged_log(log).where("conflicts = 1")
    row = F.struct("pickup_hour", "written_at", *INPUTS)
    rows = accepted.select(F.col("pickup_location_id").alias("location_id"), F.col("written_at").alias("_at"), row.alias("_row"))
    asked = read_predictions(spark, root).withColumn("_at", F.col("prediction_time"))
    line = asked.unionByName(rows, allowMissingColumns=True).withColumn("_month", _month(F.col("_at")))
    earlier = Window.partitionBy("location_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    starts = line.groupBy("location_id", "_month").agg(F.max("_row").alias("_best")).withColumn("_before", F.max("_best").over(earlier))
    # a row written at the very time of a prediction counts
    so_far = Window.partitionBy("location_id", "_month").orderBy("_at", F.col("prediction_time").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("_seen", F.max("_row").over(so_far)).where("prediction_time is not null")
    found = found.join(starts.drop("_best"), ["location_id", "_month"]).select(
        "location_id", "prediction_time", "predicted_rides", F.greatest("_seen", "_before").alias("_row")
    )
    found = found.select("location_id", "prediction_time", "predicted_rides", "_row.*")
    now = feature_log.current_table(log).select(F.col("pickup_location_id").alias("location_id"), "pickup_hour", F.struct(*INPUTS).alias("_now"))
    corrected = F.when(F.col("pickup_hour").isNotNull(), ~F.col("_now").eqNullSafe(F.struct(*INPUTS)))
    return found.join(now, ["location_id", "pickup_hour"], "left").select(
        "location_id", "prediction_time", "predicted_rides", "pickup_hour", "written_at", *INPUTS, corrected.alias("corrected_later")
    )
