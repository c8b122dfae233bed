"""Named parquet tables in one folder, and their schemas.

A folder of tables holds one ``<name>.parquet`` per table.  Raw trip exports
are read with every column as text so that dirty values reach validation
unchanged instead of failing or silently turning into nulls at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIP_TEXT_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
)
TRIP_COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")

# Raw trip rows as exported: text for every field the exports write as text.
TRIPS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TRIP_TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in TRIP_COORDINATE_COLUMNS]
    + [T.StructField("member_casual", T.StringType()), T.StructField("source_file", T.StringType())]
)

TRIP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("member", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip rows with the all-text schema."""
    return spark.read.schema(TRIPS_SCHEMA).parquet(table_path(root, "trips"))


def read_trip_files(spark: SparkSession, root: str) -> DataFrame:
    """The listing of monthly archives and their members."""
    return spark.read.schema(TRIP_FILES_SCHEMA).parquet(table_path(root, "trip_files"))
