"""Queries over the stored lag-feature table (kept as an insert log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.functions.hashing import HASH_SPACE, row_hash, unit_noise
from ridecast.functions.time import utc_text
from ridecast.operators import feature_log, rank
from ridecast.operators.lags import feature_names
from ridecast.session import materialize, new_workspace
from ridecast.sources.store import KeyedTable
from ridecast.sources.tables import read_table

KEY = "pickup_location_id"
HOUR = "pickup_hour"
INPUT_COLUMNS = (*feature_names(), "hour_of_day", "day_of_week", "pickup_location_id")
SEED = 42
TEST_SHARE = 0.1


def feature_table_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(KEY, T.LongType()), T.StructField(HOUR, T.TimestampType())]
        + [T.StructField(c, T.IntegerType()) for c in feature_names()]
        + [
            T.StructField("hour_of_day", T.IntegerType()),
            T.StructField("day_of_week", T.IntegerType()),
            T.StructField("target", T.IntegerType()),
        ]
    )


def read_feature_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_log").select(*feature_log.FEATURE_COLUMNS)


def feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """The feature table at ``path``, keyed by (location, stamped hour), partitioned by the stamped hour's month."""
    return KeyedTable(spark, path, feature_table_schema(), (KEY, HOUR), HOUR, "month")


def current_features(spark: SparkSession, root: str, features_path: str | None = None) -> DataFrame:
    """The current feature table: newest accepted row per (location, hour).

    It comes from the insert log below ``root``, or is read from ``features_path``
    where a feature job has stored it.
    """
    if features_path:
        return feature_table(spark, features_path).read()
    return feature_log.current_table(read_feature_log(spark, root))


def feature_log_upsert(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Materialise the current feature table from the log, quarantining conflicting rows.

    Writes ``<output>/features`` (keyed by location and hour, partitioned by
    event date) and ``<output>/rejects``; both are full rewrites, so a rerun
    leaves them unchanged.  Returns the stored current table.
    """
    out = output or new_workspace(spark, "feature-table")
    judged = materialize(feature_log.judged_log(read_feature_log(spark, root)))
    schema = T.StructType(feature_table_schema().fields + [T.StructField("written_at", T.TimestampType())])
    table = KeyedTable(spark, f"{out}/features", schema, (KEY, HOUR), HOUR, "month")
    table.overwrite(feature_log.current_of_judged(judged))
    judged.where(F.col("conflicts") >= 2).write.mode("overwrite").parquet(f"{out}/rejects")
    return table.read()


def feature_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Log rows rejected because their key has several different rows in one batch."""
    return feature_log.log_rejects(read_feature_log(spark, root))


def feature_latest_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Each location's newest row of the current feature table."""
    return feature_log.latest_per_key(current_features(spark, root), KEY, HOUR)


def top_locations_by_rows(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k locations with the most rows in the current feature table."""
    counts = rank.key_frequencies(current_features(spark, root), KEY, "row_count")
    return rank.top_k(counts, KEY, "row_count", k)


def complete_rows(features: DataFrame) -> DataFrame:
    """Rows with no missing value in any column (NaN counts as missing)."""
    return features.dropna(how="any")


def training_matrix(spark: SparkSession, root: str, features_path: str | None = None) -> DataFrame:
    """Complete current rows as the 31 model inputs in order, the label and the row's hour."""
    return complete_rows(current_features(spark, root, features_path)).select(*INPUT_COLUMNS, "target", HOUR)


def scoring_input(spark: SparkSession, root: str) -> DataFrame:
    """Each location's newest stored window without the label, keyed by ``location_id``."""
    latest = feature_latest_per_location(spark, root)
    return latest.select(
        *feature_names(), "hour_of_day", "day_of_week", F.col(KEY).alias("location_id"), HOUR
    )


def holdout_flag(df: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> "F.Column":
    """True for rows held out for testing: a seeded hash of (location, hour) below the share."""
    h = row_hash("holdout", seed, F.col(KEY), utc_text(F.col(HOUR)))
    return h < F.lit(int(test_share * HASH_SPACE))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 90/10 train/test label per training row, from the row's key alone."""
    m = training_matrix(spark, root)
    split = F.when(holdout_flag(m), F.lit("test")).otherwise(F.lit("train"))
    return m.select(KEY, HOUR, split.alias("split"))


def mean_absolute_error(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``rows`` and ``mae`` (null without rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col(label).cast("double") - F.col(prediction).cast("double"))).alias("mae"),
    )


def holdout_mae(spark: SparkSession, root: str) -> DataFrame:
    """MAE of the previous-hour stand-in prediction (``feature_28``) over the training rows."""
    return mean_absolute_error(training_matrix(spark, root), "target", "feature_28")


def noisy_count(raw, noise) -> "F.Column":
    """``raw + noise`` clipped at zero, then truncated toward zero; null stays null."""
    shifted = raw + noise
    return F.when(shifted < 0, F.lit(0.0)).otherwise(shifted).cast("bigint")


def prediction_noise(amplitude: int = 2, seed: int = SEED, key: str = KEY, time: str = HOUR) -> "F.Column":
    return unit_noise("noise", seed, amplitude, F.col(key), utc_text(F.col(time)))


def prediction_postprocess(spark: SparkSession, root: str, amplitude: int = 2) -> DataFrame:
    """Stand-in raw prediction (mean of non-null lags) turned into a stored ride count."""
    cur = current_features(spark, root)
    lags = [F.col(c) for c in feature_names()]
    total = sum((F.coalesce(c, F.lit(0)).cast("bigint") for c in lags[1:]), F.coalesce(lags[0], F.lit(0)).cast("bigint"))
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in lags[1:]), F.when(lags[0].isNotNull(), 1).otherwise(0))
    raw = F.when(present > 0, total.cast("double") / present)
    out = cur.select(KEY, HOUR, raw.alias("raw"), prediction_noise(amplitude).alias("noise"))
    return out.withColumn("predicted_rides", noisy_count(F.col("raw"), F.col("noise")))
