"""End-to-end jobs and named queries.

Every query function takes ``(spark, root)``, where ``root`` is a folder of
parquet tables (``trips``, ``trip_files``, ``feature_log``,
``ride_predictions``, ``model_runs``), and returns a DataFrame.  Jobs that
write tables write them under a fresh workspace in the session's shared
checkpoint folder and return what they stored.
"""
