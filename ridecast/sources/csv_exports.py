"""Read unpacked trip CSV exports (files with a header line) as raw text rows.

Every field is read as text so that dirty values reach validation as they
are; white space is kept, an unquoted empty field is null and a quoted ``""``
is empty text.  Columns are taken by their header names, so their order does
not matter, unknown ones are ignored and missing ones are null.
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.sources.zip_archives import CSV_COLUMNS, header_columns


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the columns of their first line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value"
    )
    found = defaultdict(list)
    for file, header in lines.groupBy("file").agg(F.min_by("value", F.struct("block", "line"))).collect():
        found[tuple(header_columns(header, file))].append(unquote(file))
    return found


def read_trip_exports(spark: SparkSession, path: str, source: Column | None = None, multi_line: bool = True) -> DataFrame:
    """Trip rows of the CSV files at ``path`` (a file, folder or glob), plus ``source_file``.

    ``source`` names each row's export, by default with the name of its file.
    An export without start time, end time or start station column fails the
    job.  Fields may hold line breaks, which makes each file one task; without
    such fields, ``multi_line=False`` lets Spark split large files.
    """
    source = F.col("_metadata.file_name") if source is None else source
    rows = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in (*CSV_COLUMNS, "source_file")]))
    for columns, files in _headers(spark, path).items():
        # numbered names, since an export may repeat an unknown column
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(columns))])
        reader = spark.read.schema(schema).options(
            header=True, multiLine=multi_line, escape='"', nullValue="\u0000", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        known = [F.col(f"c{columns.index(c)}").alias(c) if c in columns else F.lit(None).cast("string").alias(c) for c in CSV_COLUMNS]
        rows = rows.unionByName(reader.csv(files).select(*known, source.alias("source_file")))
    return rows
