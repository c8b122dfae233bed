"""A table whose numbered versions stay readable, stored as what each version changed.

Layout: ``<path>/<name>/changes/version=<n>/`` holds the rows that version n adds
or replaces, ``<path>/<name>/versions/`` one row per version.  A version is
listed once its rows are stored whole, so a release that was killed midway is invisible,
and the next one replaces its rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.session import path_exists

VERSIONS_SCHEMA = "version int, label string"


@dataclass(frozen=True)
class ReleasedTable:
    """The versions of table ``name`` below ``path``; rows are told apart by ``keys`` and never vanish."""

    spark: SparkSession
    path: str
    name: str
    schema: T.StructType
    keys: tuple[str, ...]

    def versions(self) -> DataFrame:
        """``version`` and ``label`` of every release."""
        path = f"{self.path}/{self.name}/versions"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)
        return self.spark.read.schema(VERSIONS_SCHEMA).parquet(path)

    def changes(self) -> DataFrame:
        """``version`` and the rows it added or replaced, for every release."""
        schema = T.StructType([*self.schema.fields, T.StructField("version", T.IntegerType())])
        if self.versions().isEmpty():
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).parquet(f"{self.path}/{self.name}/changes")
        return stored.join(F.broadcast(self.versions().select("version")), "version", "left_semi")

    def release(self, changes: DataFrame, labels: dict[int, str]) -> None:
        """Store the changed rows of new versions (column ``version``); versions that are listed already are left alone."""
        known = {r.version for r in self.versions().collect()}
        new = {version: label for version, label in labels.items() if version not in known}
        if not new:
            return
        rows = changes.where(F.col("version").isin(list(new))).select(*self.schema.names, "version")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version")
        writer.parquet(f"{self.path}/{self.name}/changes")
        listed = self.spark.createDataFrame(sorted(new.items()), VERSIONS_SCHEMA)
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/{self.name}/versions")

    def read(self, version: int) -> DataFrame:
        """The whole table as of ``version``; a version that was never released is an error."""
        if self.versions().where(F.col("version") == version).isEmpty():
            raise ValueError(f"{self.name} has no version {version} in {self.path}")
        others = [c for c in self.schema.names if c not in self.keys]
        rows = self.changes().where(F.col("version") <= version)
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "version").alias("_row"))
        return newest.select(*[c if c in self.keys else F.col(f"_row.{c}").alias(c) for c in self.schema.names])
