"""The monthly cycle on connected tables: build features, train, predict and report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators.feature_log import latest_per_key
from ridecast.plans import feature_runs, features, models, predictions
from ridecast.session import new_workspace


def monthly_forecast_cycle(
    spark: SparkSession,
    root: str,
    run_ts: dt.datetime = dt.datetime(2024, 7, 31, 23, 55, 7, tzinfo=dt.timezone.utc),
    name: str = models.DEFAULT_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Run one monthly cycle at ``run_ts`` and report its predictions with the model version and feature hour behind them.

    The feature table, the predictions table and the model registry lie below
    ``output``.  Where they are absent they start from the tables at ``root``;
    otherwise the cycle goes on with what earlier cycles stored, so each one
    registers the next model version.
    """
    base = output or new_workspace(spark, "cycle")
    features_path, predictions_path, registry_path = f"{base}/features", f"{base}/predictions", f"{base}/registry"
    table = features.feature_table(spark, features_path)
    if not table.exists():
        table.overwrite(features.current_features(spark, root))
    as_of = run_ts.astimezone(dt.timezone.utc).date()
    feature_runs.run_feature_job(spark, root, table, as_of, run_ts)
    version = models.training_job(spark, root, name, registry_path, features_path).first()["version"]
    models.inference_all_locations(
        spark, root, run_ts, name, output=predictions_path, version=version, registry_path=registry_path, features_path=features_path
    )
    report = predictions.latest_predictions_report(spark, root, predictions_path)
    scored = latest_per_key(table.read(), features.KEY, features.HOUR)
    scored = scored.select(F.col(features.KEY).alias("location_id"), F.col(features.HOUR).alias("feature_hour"))
    return report.join(scored, "location_id", "left").select(*report.columns, F.lit(version).alias("model_version"), "feature_hour")
