"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""
from ridecast.functions.keys import STATION_CODE_PATTERN, station_location
from ridecast.functions.time import (
    LOCAL_TIME_PATTERN,
    day_of_week,
    floor_hour,
    parse_local_time,
    utc_text,
    utc_wall_clock,
)

__all__ = [
    "LOCAL_TIME_PATTERN",
    "STATION_CODE_PATTERN",
    "day_of_week",
    "floor_hour",
    "parse_local_time",
    "station_location",
    "utc_text",
    "utc_wall_clock",
]
