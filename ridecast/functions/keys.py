"""Station code to integer location."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent.  Spark's own cast would
# also accept 'NaN', 'inf', '1d' and '1f', which are not station numbers.
def trim_space(text: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks).

    Spark's ``trim`` removes only the space character; exported codes are
    also padded with tabs.
    """
    return F.regexp_replace(text, r"^\s+|\s+$", "")


STATION_CODE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def station_location(code: Column) -> Column:
    """Raw station text to its integer location, or null when it is not a number.

    The trimmed text is read as a double and rounded to the nearest integer
    with halves to even (5904.5 -> 5904, 5905.5 -> 5906), so several codes such
    as 5905.14 and 5905.12 merge into one location.
    """
    trimmed = trim_space(code)
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(STATION_CODE_PATTERN), F.bround(number, 0).try_cast("bigint"))
