"""Read trip rows straight from zipped monthly export archives.

``binaryFile`` lists the archives (with the content column pruned, so nothing
is read yet), tasks read the member list at each archive's end, and the
members are then spread over tasks, so that those of one archive are decoded
in parallel.  A task opens the archive as a seekable file through
``pyarrow.fs`` (local, HDFS, S3, GCS paths) and streams one member record by
record in Arrow batches; neither an archive nor a member is ever held whole
in memory.  ``read="content"`` instead ships each archive's bytes inside the
``binaryFile`` row, for file systems pyarrow cannot open (limited to 2 GB per
archive).  Records are parsed by Spark's own CSV parser (``from_csv``) on the
JVM side, keeping an unquoted empty field as null and a quoted ``""`` as empty
text.

Members whose name ends in ``.csv`` (case-sensitive) are trip files.  With
``members="first"`` only the first of each archive is read, as the monthly
feature run does, and ``members="all"`` reads every one.  To read others,
filter :func:`archive_members` and pass the rest to :func:`member_records`;
members left out are never opened.
"""

from __future__ import annotations

import io
import os
import re
import sys
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.sources.tables import TRIP_COORDINATE_COLUMNS, TRIP_TEXT_COLUMNS

CSV_COLUMNS = (*TRIP_TEXT_COLUMNS, *TRIP_COORDINATE_COLUMNS, "member_casual")
RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("record", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)
BATCH_ROWS = 20_000

# The decoder runs in Python workers; shipping this module's code with the
# task means executors need only pandas, not this package, installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _records(stream):
    """CSV records of a text stream; a quoted field may span lines."""
    pending = None
    for line in stream:
        line = line.rstrip("\r\n")
        pending = line if pending is None else f"{pending}\n{line}"
        if pending.count('"') % 2 == 0:
            yield pending
            pending = None
    if pending is not None:
        yield pending


#: Columns that no export can do without.
REQUIRED_COLUMNS = ("started_at", "ended_at", "start_station_id")

_FIELD = re.compile(r'(?:^|,)("(?:[^"]|"")*"|[^,]*)')


def header_columns(header: str, name: str) -> list[str]:
    """The column names of a header line; fails if a required one is missing."""
    columns = [c.strip().strip('"') for c in header.lstrip("\ufeff").split(",")]
    if missing := [c for c in REQUIRED_COLUMNS if c not in columns]:
        raise ValueError(f"{name} lacks the columns {missing}")
    return columns


def _in_order(record: str, places: list[int | None]) -> str:
    """A record with its fields, as they are written, in another order."""
    fields = _FIELD.findall(record)
    return ",".join(fields[p] if p is not None and p < len(fields) else "" for p in places)


def _member_batches(archive: str, name: str, handle):
    text = io.TextIOWrapper(handle, encoding="utf-8", errors="strict", newline="")
    records = _records(text)
    header = next(records, None)
    if header is None:
        return
    columns = header_columns(header, f"{archive}:{name}")
    places = None if tuple(columns) == CSV_COLUMNS else [columns.index(c) if c in columns else None for c in CSV_COLUMNS]
    batch, number = [], 0
    for rec in records:
        if rec == "":
            continue
        number += 1
        batch.append(rec if places is None else _in_order(rec, places))
        if len(batch) >= BATCH_ROWS:
            yield pd.DataFrame({"archive": archive, "source_file": name, "record": range(number - len(batch) + 1, number + 1), "text": batch})
            batch = []
    if batch:
        yield pd.DataFrame({"archive": archive, "source_file": name, "record": range(number - len(batch) + 1, number + 1), "text": batch})


def file_system(path: str):
    """The ``pyarrow`` file system of a Hadoop-style URI or a local path, and the path on it."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _open_archive(path: str):
    """A seekable handle on the archive at ``path``."""
    filesystem, inner = file_system(path)
    return filesystem.open_input_file(inner)


def _trip_members(archive: zipfile.ZipFile, members: str) -> list[zipfile.ZipInfo]:
    found = [m for m in archive.infolist() if m.filename.endswith(".csv")]
    return found[:1] if members == "first" else found


def _check_members(members: str) -> None:
    if members not in ("first", "all"):
        raise ValueError("members is 'first' or 'all'")


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)


def archive_members(spark: SparkSession, folder: str, members: str = "all") -> DataFrame:
    """The trip files in the ``.zip`` archives of ``folder``: path, archive, source_file, size_bytes (unpacked)."""
    _check_members(members)

    def listed(batches):
        for pdf in batches:
            for path in pdf["path"]:
                with _open_archive(path) as handle, zipfile.ZipFile(handle) as archive:
                    rows = [(path, os.path.basename(path), m.filename, m.file_size) for m in _trip_members(archive, members)]
                yield pd.DataFrame(rows, columns=["path", "archive", "source_file", "size_bytes"])

    return _listed(spark, folder).select("path").mapInPandas(listed, "path string, archive string, source_file string, size_bytes long")


def member_records(members: DataFrame) -> DataFrame:
    """Raw CSV records of the given rows of :func:`archive_members`, about one member to a task."""

    def decode(batches):
        for pdf in batches:
            for path, archive, name in zip(pdf["path"], pdf["archive"], pdf["source_file"]):
                with _open_archive(path) as handle, zipfile.ZipFile(handle) as source, source.open(name) as member:
                    yield from _member_batches(archive, name, member)

    return members.repartition(max(1, members.count())).mapInPandas(decode, RECORDS_SCHEMA)


def _shipped_records(spark: SparkSession, folder: str, members: str) -> DataFrame:
    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as source:
                    for found in _trip_members(source, members):
                        with source.open(found) as member:
                            yield from _member_batches(os.path.basename(path), found.filename, member)

    return _listed(spark, folder).select("path", "content").mapInPandas(decode, RECORDS_SCHEMA)


def archive_records(spark: SparkSession, folder: str, members: str = "first", read: str = "stream") -> DataFrame:
    """Raw CSV records of the ``.zip`` archives in ``folder``: archive, member, record number, text."""
    _check_members(members)
    if read not in ("stream", "content"):
        raise ValueError("read is 'stream' or 'content'")
    if read == "content":
        return _shipped_records(spark, folder, members)
    return member_records(archive_members(spark, folder, members))


def trip_rows(records: DataFrame) -> DataFrame:
    """Raw records with every CSV field as text, plus archive, member and record number."""
    text_schema = ", ".join(f"{c} STRING" for c in CSV_COLUMNS)
    # Unquoted empty fields come back from the CSV parser as ``nullValue`` and
    # quoted "" as empty text; a NUL sentinel keeps the two apart.
    options = {"nullValue": "\u0000", "escape": '"'}
    parsed = records.select("archive", "source_file", "record", F.from_csv("text", text_schema, options).alias("r"))
    return parsed.select("archive", "source_file", "record", *[F.col(f"r.{c}").alias(c) for c in CSV_COLUMNS])


def scan_archives(spark: SparkSession, folder: str, members: str = "first", read: str = "stream") -> DataFrame:
    """Trip rows of the ``.zip`` archives in ``folder``, as :func:`trip_rows` gives them."""
    return trip_rows(archive_records(spark, folder, members, read))
