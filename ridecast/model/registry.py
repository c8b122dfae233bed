"""The model registry: a parquet table of runs plus a folder of saved models.

Layout under the registry folder::

    runs/                      name, version, description, metrics, input_schema,
                               input_example, created_at (one row per run)
    models/<name>/v<version>/  the saved PipelineModel

A run's version is one more than the greatest registered version of its name.
Appending a run rewrites the small runs table through a staging folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.session import path_exists

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("input_schema", T.StringType()),
        T.StructField("input_example", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

_TYPE_NAMES = {"int": "int32", "bigint": "int64", "double": "float64", "string": "string"}


def input_schema_json(df: DataFrame, inputs) -> str:
    """JSON list of the model inputs in order with their types."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    return json.dumps({"columnar_schema": [{"name": c, "type": _TYPE_NAMES.get(types[c], types[c])} for c in inputs]})


def input_example_json(rows: DataFrame, inputs) -> DataFrame:
    """One-row DataFrame holding the JSON of ``rows`` (a few example inputs) as ``input_example``."""
    data = F.collect_list(F.array(*[F.col(c).cast("double") for c in inputs]))
    payload = F.struct(F.array(*[F.lit(c) for c in inputs]).alias("columns"), data.alias("data"))
    return rows.agg(F.to_json(payload).alias("input_example"))


class ModelRegistry:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def runs_path(self) -> str:
        return f"{self.path}/runs"

    def model_path(self, name: str, version: int) -> str:
        return f"{self.path}/models/{name}/v{version}"

    def runs(self) -> DataFrame:
        if not path_exists(self.spark, self.runs_path):
            return self.spark.createDataFrame([], RUNS_SCHEMA)
        return self.spark.read.schema(RUNS_SCHEMA).parquet(self.runs_path)

    def seed(self, runs: DataFrame) -> None:
        """Start an absent registry from existing runs (for example an exported registry table)."""
        if path_exists(self.spark, f"{self.runs_path}/_SUCCESS"):
            return
        runs.select(*RUNS_SCHEMA.names).write.mode("overwrite").parquet(self.runs_path)

    def next_version(self, name: str) -> int:
        """One more than the greatest registered version; the number of an interrupted save stays unused."""
        version = 1 + (self.latest_version(name) or 0)
        while path_exists(self.spark, self.model_path(name, version)):
            version += 1
        return version

    def latest_version(self, name: str) -> int | None:
        return self.runs().where(F.col("name") == name).agg(F.max("version")).first()[0]

    def versions(self, name: str) -> DataFrame:
        return self.runs().where(F.col("name") == name).orderBy("version")

    def append(self, run: DataFrame) -> None:
        """Add run rows; the rows already registered are not touched."""
        rows = run.select(*[F.col(f.name).cast(f.dataType) for f in RUNS_SCHEMA.fields])
        rows.write.mode("append").parquet(self.runs_path)
