"""How well the demand model would have done, had it been retrained every month."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.time import utc_text
from ridecast.model import regressor
from ridecast.operators import feature_log
from ridecast.plans import features, models
from ridecast.session import new_workspace, written_copy

#: Months that are trained side by side; each boosting step is a small job that leaves most of a cluster idle.
PARALLEL_FITS = 4
BACKTEST_SCHEMA = "month string, version int, train_rows bigint, test_rows bigint, mae double, baseline_mae double"


def features_as_of(log: DataFrame, moment: dt.datetime) -> DataFrame:
    """The feature table as it stood at ``moment``, with the hours before it: nothing written later plays a part."""
    then = F.lit(moment).cast("timestamp")
    return feature_log.current_table(log.where((F.col("written_at") < then) & (F.col("pickup_hour") < then)))


def monthly_backtest(
    spark: SparkSession,
    root: str,
    name: str = models.DEFAULT_MODEL,
    registry_path: str | None = None,
    settings: regressor.BoostingSettings = regressor.BoostingSettings(),
) -> DataFrame:
    """Retrain at the start of each month (UTC) on what was stored by then; test each version on that month's rows.

    Every version is saved and registered with its mean absolute error, numbered
    on from the versions known before.  ``baseline_mae`` is the error of predicting the
    rides of the hour before.  Months without training or test rows are left out.
    """
    registry = models.registry_from(spark, root, registry_path or new_workspace(spark, "registry"))
    log = features.read_feature_log(spark, root)
    month = F.regexp_replace(F.substring(utc_text(F.col("pickup_hour")), 1, 7), "-", "")
    tests = written_copy(features.training_matrix(spark, root).withColumn("month", month), "test-rows")
    months = [r.month for r in tests.select("month").distinct().orderBy("month").collect()]

    def prepared(month: str):
        start = dt.datetime(int(month[:4]), int(month[4:]), 1, tzinfo=dt.timezone.utc)
        train = written_copy(features.complete_rows(features_as_of(log, start)), "training-rows")
        return month, train, train.count()

    def evaluated(version: int, month: str, train: DataFrame, train_rows: int):
        path = registry.model_path(name, version)
        regressor.save(regressor.fit(train, settings, row_count=train_rows), path)
        scored = regressor.score(regressor.load(path), tests.where(F.col("month") == month))
        error = lambda guess: F.avg(F.abs(F.col("target") - F.col(guess)))
        return (month, version, train_rows, *scored.agg(F.count("*"), error("prediction"), error("feature_28")).first())

    first = registry.next_version(name)
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        sets = [found for found in pool.map(prepared, months) if found[2]]
        rows = list(pool.map(lambda numbered: evaluated(numbered[0], *numbered[1]), enumerate(sets, first)))
    for (_, train, _), (month, version, *_, mae, _) in zip(sets, rows):
        example = train.orderBy("pickup_hour", "pickup_location_id").limit(5)
        registry.append(models.run_row(name, version, f"Boosted trees on the rows stored before {month}", {"mae": mae}, example))
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)
