"""The monthly archive listing: which member a run reads and which month it covers.

A monthly export is a ZIP archive of several CSV members; the feature run
reads the first member whose name ends in ``.csv`` (case-sensitive, so an
upper-case ``.CSV`` summary or a ``README.txt`` is skipped).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_csv_member(member) -> "F.Column":
    return member.endswith(".csv")


def previous_month(as_of: dt.date | str) -> str:
    """``yyyyMM`` of the calendar month before ``as_of``'s month (January -> December)."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    year, month = (as_of.year - 1, 12) if as_of.month == 1 else (as_of.year, as_of.month - 1)
    return f"{year:04d}{month:02d}"


def next_month_start(month: str) -> dt.date:
    """First day of the month after ``yyyyMM``."""
    year, mon = int(month[:4]), int(month[4:6])
    return dt.date(year + 1, 1, 1) if mon == 12 else dt.date(year, mon + 1, 1)


def archive_summary(listing: DataFrame) -> DataFrame:
    """Per archive: month, its first ``.csv`` member (by position) and how many ``.csv`` members it has."""
    csv = is_csv_member(F.col("member"))
    return listing.groupBy("archive").agg(
        F.min("month").alias("month"),
        F.min_by(F.when(csv, F.col("member")), F.when(csv, F.col("position"))).alias("first_member"),
        F.count(F.when(csv, F.lit(1))).cast("int").alias("csv_members"),
    )


def first_csv_members(listing: DataFrame) -> DataFrame:
    """``source_file, month`` of the member each archive's feature run reads."""
    return (
        archive_summary(listing)
        .where(F.col("first_member").isNotNull())
        .select(F.col("first_member").alias("source_file"), "month")
    )


def members_of_month(listing: DataFrame, month: str) -> DataFrame:
    """``source_file, month`` of every member of the archives covering ``month``."""
    return (
        listing.where(F.col("month") == F.lit(month))
        .select(F.col("member").alias("source_file"), "month")
        .distinct()
    )
