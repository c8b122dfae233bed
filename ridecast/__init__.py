"""Hourly bike-share demand analytics on Spark.

The library turns raw trip exports into gap-free hourly ride series per
location, builds lag-window features, keeps features and predictions in keyed
parquet tables, trains and applies boosted-tree regressors with Spark MLlib and
answers reporting queries over the stored predictions.

Sub-packages:

* ``functions`` - column expressions (time parsing, station keys, hashing).
* ``sources`` - table, CSV and ZIP archive readers and the keyed table store.
* ``operators`` - DataFrame to DataFrame building blocks.
* ``model`` - training, scoring, evaluation and the model registry table.
* ``plans`` - end-to-end jobs and named queries over a folder of tables.
* ``streaming`` - Structured Streaming versions of the ingest and upsert jobs.
"""

__version__ = "0.1.0"
