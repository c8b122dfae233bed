"""Time expressions that do not depend on the session time zone.

Trip times are local wall-clock text without a zone, so they are parsed to
``timestamp_ntz`` and every derived value (hour floor, calendar fields, hour
spine) stays zone-less: every day has 24 hours, even across a daylight-saving
change.  Run stamps (``timestamp`` columns) are instants; they are shown and
compared through their UTC wall clock, computed from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.functions.keys import trim_space

# Accepted local time text: date, a space, time, and an optional fraction of
# one to six digits.  Anything else (bare years, other date orders, a zone
# suffix, 'T' separators) is rejected before the cast.
LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_local_time(text: Column) -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` text to ``timestamp_ntz``.

    Null when the text does not have that exact shape or names an impossible
    calendar time (2024-02-30, hour 25).  Each row is parsed on its own, so the
    result never depends on row order.
    """
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(LOCAL_TIME_PATTERN), trimmed.try_cast("timestamp_ntz"))


def floor_hour(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to its hour without consulting a time zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_of_week(ts: Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def utc_wall_clock(ts: Column) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock ``timestamp_ntz``.

    Built from epoch microseconds and zone-less interval arithmetic, so the
    result is the same in every session time zone, including the repeated hour
    of a daylight-saving fall-back.
    """
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC; the fraction is cut off, not rounded."""
    return F.substring(utc_wall_clock(ts).cast("string"), 1, 19)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (the partition value of keyed tables)."""
    return F.to_date(utc_wall_clock(ts))


def duration_seconds(start: Column, end: Column) -> Column:
    """``end - start`` of two ``timestamp_ntz`` values in seconds, fraction kept."""
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double")
