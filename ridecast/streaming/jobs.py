"""Streaming jobs over landing folders of parquet files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridecast.functions.time import utc_date
from ridecast.operators import feature_log, refresh, reports, series, validate
from ridecast.plans.features import feature_table_schema
from ridecast.plans.ingest import ingest_rows
from ridecast.plans.predictions import PREDICTIONS_SCHEMA
from ridecast.plans.windows import windows_table
from ridecast.session import child_names, delete_path, new_workspace, path_exists, write_marker
from ridecast.sources.store import KeyedTable
from ridecast.sources.tables import TRIPS_SCHEMA

FEATURE_LOG_SCHEMA = T.StructType(feature_table_schema().fields + [T.StructField("written_at", T.TimestampType())])
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("pickup_hour", T.TimestampNTZType()),
        T.StructField("pickup_location_id", T.LongType()),
        T.StructField("rides", T.LongType()),
    ]
)
LOG_STORE_SCHEMA = T.StructType(
    FEATURE_LOG_SCHEMA.fields
    + [T.StructField("batch_id", T.LongType()), T.StructField("event_month", T.DateType())]
)
COMPLETE = "_COMPLETE"
SNAPSHOT_SCHEMA = T.StructType(
    PREDICTIONS_SCHEMA.fields
    + [T.StructField("position", T.IntegerType()), T.StructField("as_of", T.StringType())]
)


def _month(ts) -> "F.Column":
    return F.trunc(utc_date(ts), "MM")


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files appearing in ``folder`` or its sub-folders as a stream of rows (oldest files first)."""
    reader = spark.readStream.schema(schema).format("parquet").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def run_available(writer: DataStreamWriter, timeout: float | None = None) -> StreamingQuery:
    """Process every file that has landed, then stop (``availableNow`` trigger)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


@contextmanager
def stored_batch(batch: DataFrame, schema: T.StructType) -> Iterator[DataFrame]:
    """The columns of ``schema`` of a micro-batch, written once and read back; the copy is deleted at the end.

    A micro-batch that comes out of the state store loads, updates and saves its
    state in every query that reads it, also while several of them fill a cache.
    """
    path = new_workspace(batch.sparkSession, "micro-batch")
    batch.select(*schema.names).write.parquet(path)
    try:
        yield batch.sparkSession.read.schema(schema).parquet(path)
    finally:
        delete_path(batch.sparkSession, path)


def trips_ingest_stream(
    spark: SparkSession, landing: str, read_listing: Callable[[], DataFrame], output: str, checkpoint: str
) -> DataStreamWriter:
    """Validate raw trip rows as files land and store them by month (kept and quarantined).

    ``read_listing`` is called for every micro-batch, so an archive that is listed
    while the stream runs gives its trips their month.  Each micro-batch has its
    own folder in ``output``, which a replay after a restart replaces whole.  Late
    trips are written under their file's month like any other row.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = ingest_rows(batch, read_listing())
        rows.write.mode("overwrite").partitionBy("month").parquet(f"{output}/batch={batch_id}")

    rows = landing_stream(spark, landing, TRIPS_SCHEMA)
    return rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)


def counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, COUNTS_SCHEMA, ("pickup_hour", "pickup_location_id"), "pickup_hour", "month")


def hourly_counts_stream(spark: SparkSession, landing: str, output: str, checkpoint: str) -> DataStreamWriter:
    """Maintain kept-trip counts per (hour, location) as trip files land.

    A running count per cell is kept in the state store (no watermark, so a
    row that started weeks before rows already seen still updates its hour).
    Each micro-batch upserts the absolute counts of the cells it changed, so
    replaying a batch after a restart writes the same values again.
    """
    cells = validate.trip_locations(landing_stream(spark, landing, TRIPS_SCHEMA))
    counts = series.hourly_counts(cells)
    table = counts_table(spark, output)

    def merge(batch: DataFrame, batch_id: int) -> None:
        with stored_batch(batch, COUNTS_SCHEMA) as updates:
            table.upsert(updates)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )


def lag_windows_stream(spark: SparkSession, landing: str, output: str, checkpoint: str) -> DataStreamWriter:
    """Keep every location's lag windows, and the one for the coming hour, current as trip files land.

    The running counts are those of :func:`hourly_counts_stream`.  Each micro-batch
    rewrites the windows that cover a changed hour, adds those of new hours and
    locations, and closes the open window of the hour before.  The counts in
    ``output/counts`` follow after the windows in ``output/windows``, so a micro-batch
    that was killed in between finds them as they were and does the same again.
    """
    counts, windows = counts_table(spark, f"{output}/counts"), windows_table(spark, f"{output}/windows")

    def merge(batch: DataFrame, batch_id: int) -> None:
        with stored_batch(batch, COUNTS_SCHEMA) as updates:
            windows.upsert(refresh.changed_windows(counts.read(), updates, open_window=True).drop("change"))
            counts.upsert(updates)

    cells = validate.trip_locations(landing_stream(spark, landing, TRIPS_SCHEMA))
    writer = series.hourly_counts(cells).writeStream.outputMode("update").foreachBatch(merge)
    return writer.option("checkpointLocation", checkpoint)


def current_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, FEATURE_LOG_SCHEMA, ("pickup_location_id", "pickup_hour"), "pickup_hour", "month")


def feature_table_stream(spark: SparkSession, landing: str, output: str, checkpoint: str) -> DataStreamWriter:
    """Keep the current feature table up to date from insert-log rows as they land.

    Each micro-batch appends its distinct rows to ``output/log`` under its own
    batch id (a replayed batch overwrites its own folder), partitioned by the
    month of their hour, then recomputes the current row of only the keys it
    touched from their whole log (reading only those months), with the
    same rules as the batch job: conflicts inside a write batch are rejected
    (and kept in ``output/rejects``), and a late batch with an older
    ``written_at`` never displaces a newer accepted row.
    """
    log_path = f"{output}/log"
    current = current_feature_table(spark, f"{output}/current")
    rejects = KeyedTable(
        spark,
        f"{output}/rejects",
        T.StructType(FEATURE_LOG_SCHEMA.fields + [T.StructField("conflicts", T.IntegerType())]),
        feature_log.KEY,
        "pickup_hour",
        "month",
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*FEATURE_LOG_SCHEMA.names).dropDuplicates().withColumn("event_month", _month(F.col("pickup_hour")))
        rows.write.mode("overwrite").partitionBy("event_month").parquet(f"{log_path}/batch_id={batch_id}")
        keys = rows.select(*feature_log.KEY, "event_month").distinct()
        months = [r[0] for r in keys.select("event_month").distinct().collect()]
        log = spark.read.schema(LOG_STORE_SCHEMA).parquet(log_path).where(F.col("event_month").isin(months))
        touched = log.join(keys, [*feature_log.KEY, "event_month"], "left_semi").select(*FEATURE_LOG_SCHEMA.names)
        touched = touched.persist()
        try:
            current.replace_keys(keys, feature_log.current_table(touched))
            rejected = feature_log.log_rejects(touched)
            rejects.replace_keys(keys, rejected, unique=False)
        finally:
            touched.unpersist()

    return (
        landing_stream(spark, landing, FEATURE_LOG_SCHEMA)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )


def _snapshot_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of the snapshot at ``path`` that were written to the end, oldest first."""
    numbers = [int(name.removeprefix("version=")) for name in child_names(spark, path) if name.startswith("version=")]
    return sorted(n for n in numbers if path_exists(spark, f"{path}/version={n}/{COMPLETE}"))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the snapshot at ``path``; no rows before the first."""
    versions = _snapshot_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{path}/version={versions[-1]}")


def latest_predictions_stream(spark: SparkSession, landing: str, output: str, checkpoint: str) -> DataStreamWriter:
    """Keep the newest prediction run's report current as prediction rows land.

    The snapshot only ever holds the rows at the greatest time seen; each
    micro-batch merges its rows with it and keeps those at the newest time, so
    an older run arriving late never replaces it, and a replayed batch merges
    to the same snapshot.  Every micro-batch writes a new version; one that was
    killed while writing is ignored and written anew.  Versions before the last
    two are deleted if this process wrote them.
    """
    written: list[int] = []
    snapshot_path = f"{output}/snapshot"

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = read_snapshot(spark, snapshot_path).select(*PREDICTIONS_SCHEMA.names)
        merged = stored.unionByName(batch.select(*PREDICTIONS_SCHEMA.names)).dropDuplicates(
            ["location_id", "prediction_time"]
        )
        report = reports.latest_report(merged)
        version = max(_snapshot_versions(spark, snapshot_path), default=-1) + 1
        report.write.mode("overwrite").parquet(f"{snapshot_path}/version={version}")
        write_marker(spark, f"{snapshot_path}/version={version}/{COMPLETE}")
        written.append(version)
        while len(written) > 2:
            delete_path(spark, f"{snapshot_path}/version={written.pop(0)}")

    return (
        landing_stream(spark, landing, PREDICTIONS_SCHEMA)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
