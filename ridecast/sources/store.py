"""Keyed parquet tables with upsert, partitioned by the UTC date (or month) of their event time.

A table is a folder of parquet files partitioned by ``event_date``.  Its
primary key includes the event time, so a batch can only change the dates it
carries: an upsert reads those date partitions (partition pruning), drops the
stored rows whose key the batch holds, adds the batch rows, stages the result
and then overwrites just those dates (dynamic partition overwrite).  Reruns of
the same batch therefore leave the table unchanged.

A write killed before its result is staged leaves the table as it was.  One
killed later leaves the whole staged result behind, and the next write (or
``recover``) completes it first.  Until then readers may miss the dates being
replaced.  The protocol assumes a single writer per table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.functions.time import utc_date
from ridecast.session import child_names, delete_path, path_exists, write_marker

PARTITION = "event_date"
STAGING = "_staging-"
#: Markers in a staging folder: its result is whole; it is in the table; a date that has no rows left.
STAGED, APPLIED, EMPTIED = "_STAGED", "_APPLIED", "_EMPTIED-"
# Caps file size when one partition value holds many rows.
MAX_RECORDS_PER_FILE = 5_000_000


class DuplicateKeyError(ValueError):
    """A batch holds the same primary key more than once."""


@dataclass(frozen=True)
class KeyedTable:
    """A parquet table at ``path`` with primary ``keys`` and an instant-typed ``event_time``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    event_time: str
    period: str = "day"

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(PARTITION, T.DateType())])

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def create(self) -> None:
        """Create the empty table if it is absent; an existing table is left alone."""
        if not self.exists():
            empty = self.spark.createDataFrame([], self._stored_schema())
            empty.write.mode("errorifexists").partitionBy(PARTITION).parquet(self.path)

    def read(self) -> DataFrame:
        """The stored rows, without the partition column."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        return stored.select(*self.schema.names)

    def _event_date(self, col):
        """Partition value: the event's (UTC) date, or the first day of its month for ``period="month"``."""
        if isinstance(self.schema[self.event_time].dataType, T.TimestampNTZType):
            day = F.to_date(col)
        else:
            day = utc_date(col)
        return F.trunc(day, "MM") if self.period == "month" else day

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(
            PARTITION, self._event_date(F.col(self.event_time))
        )

    def check_unique(self, batch: DataFrame) -> None:
        """Raise ``DuplicateKeyError`` if any key occurs twice in ``batch``."""
        repeated = batch.groupBy(*self.keys).count().where(F.col("count") > 1).limit(1)
        if repeated.count() > 0:
            raise DuplicateKeyError(f"batch repeats a key of {list(self.keys)}; nothing was written")

    def _by_partition(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition value into few, full files; Spark splits a large partition over several tasks."""
        return df.hint("rebalance", PARTITION)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows``."""
        staged = self._by_partition(self._with_partition(rows))
        writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        writer.partitionBy(PARTITION).parquet(self.path)

    def upsert(self, batch: DataFrame) -> None:
        """Insert ``batch``; a stored row with the same key is replaced.

        A batch that repeats a key is rejected whole and the table stays as it was.
        """
        rows = self._with_partition(batch).persist()
        try:
            self.check_unique(rows)
            self._rewrite(rows.select(*self.keys, PARTITION), rows)
        finally:
            rows.unpersist()

    def replace_keys(self, keys: DataFrame, rows: DataFrame, unique: bool = True) -> None:
        """Drop every stored row whose key is in ``keys`` and insert ``rows`` (keys may end up absent).

        With ``unique=False`` the table may hold several rows per key (an
        audit table such as a quarantine), all replaced together.
        """
        rows = self._with_partition(rows).persist()
        try:
            if unique:
                self.check_unique(rows)
            dated = keys.select(*self.keys).distinct().withColumn(PARTITION, self._event_date(F.col(self.event_time)))
            self._rewrite(dated, rows)
        finally:
            rows.unpersist()

    def recover(self) -> None:
        """Complete the writes that were killed after staging their whole result.

        Their staging folders stay, marked as applied.
        """
        for name in child_names(self.spark, self.path):
            if name.startswith(STAGING):
                markers = child_names(self.spark, f"{self.path}/{name}")
                if STAGED in markers and APPLIED not in markers:
                    self._apply(f"{self.path}/{name}")

    def _rewrite(self, keys: DataFrame, rows: DataFrame) -> None:
        self.create()
        self.recover()
        stored = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        # a batch covers few dates; as literals they prune the scan of the stored table
        dates = [r[0] for r in keys.select(PARTITION).union(rows.select(PARTITION)).distinct().collect()]
        kept = stored.where(F.col(PARTITION).isin(dates)).join(keys.select(*self.keys), list(self.keys), "left_anti")
        staging = f"{self.path}/{STAGING}{uuid.uuid4().hex[:12]}"
        self._by_partition(kept.unionByName(rows)).write.mode("errorifexists").option(
            "maxRecordsPerFile", MAX_RECORDS_PER_FILE
        ).partitionBy(PARTITION).parquet(staging)
        filled = child_names(self.spark, staging)
        for date in dates:
            if date is not None and f"{PARTITION}={date}" not in filled:
                write_marker(self.spark, f"{staging}/{EMPTIED}{date}")
        write_marker(self.spark, f"{staging}/{STAGED}")
        self._apply(staging)
        delete_path(self.spark, staging)

    def _apply(self, staging: str) -> None:
        """Replace the table's dates by the staged ones; doing so again changes nothing."""
        result = self.spark.read.schema(self._stored_schema()).parquet(staging)
        result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(self.path)
        for name in child_names(self.spark, staging):
            if name.startswith(EMPTIED):
                nothing = self.spark.createDataFrame([], self.schema)
                nothing.write.mode("overwrite").parquet(f"{self.path}/{PARTITION}={name.removeprefix(EMPTIED)}")
        write_marker(self.spark, f"{staging}/{APPLIED}")
