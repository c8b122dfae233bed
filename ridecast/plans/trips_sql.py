"""Reference SQL (DuckDB dialect) for the trip queries.

Each constant states in plain SQL what the matching function of
``ridecast.plans.trips`` returns, over views named after the tables
(``trips``, ``trip_files``).  The test suite runs both and compares them.
"""

from __future__ import annotations

WINDOW = 28


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _time(col: str) -> str:
    t = _trim(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END"
    )


def _location(col: str) -> str:
    t = _trim(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN TRY_CAST(round_even(TRY_CAST({t} AS DOUBLE), 0) AS BIGINT) END"
    )


# Every trips row with its parsed fields and the first failing rule (null when kept).
JUDGED_TRIPS_CTE = f"""
parsed AS (
  SELECT t.*, {_time('started_at')} AS s_ts, {_time('ended_at')} AS e_ts,
         {_location('start_station_id')} AS loc
  FROM trips t
),
judged AS (
  SELECT *, CASE
    WHEN started_at IS NULL OR ended_at IS NULL THEN 'missing_time'
    WHEN s_ts IS NULL OR e_ts IS NULL THEN 'bad_time'
    WHEN epoch_us(e_ts) - epoch_us(s_ts) <= 0 OR epoch_us(e_ts) - epoch_us(s_ts) > 18000000000 THEN 'bad_duration'
    WHEN start_station_id IS NULL THEN 'missing_station'
    WHEN loc IS NULL THEN 'bad_station'
  END AS reason
  FROM parsed
),
kept AS (
  SELECT *, date_trunc('hour', s_ts) AS pickup_hour, loc AS pickup_location_id
  FROM judged WHERE reason IS NULL
),
file_month AS (
  SELECT member AS source_file, min(month) AS month FROM trip_files GROUP BY member
)"""

_COUNTS = """
counts AS (
  SELECT pickup_hour, pickup_location_id, count(*) AS rides FROM kept GROUP BY pickup_hour, pickup_location_id
),
spine AS (
  SELECT unnest(generate_series((SELECT min(pickup_hour) FROM counts), (SELECT max(pickup_hour) FROM counts),
                                INTERVAL 1 HOUR)) AS pickup_hour
),
locations AS (SELECT DISTINCT pickup_location_id FROM counts),
dense AS (
  SELECT s.pickup_hour, l.pickup_location_id, coalesce(c.rides, 0) AS rides
  FROM spine s CROSS JOIN locations l
  LEFT JOIN counts c ON c.pickup_hour = s.pickup_hour AND c.pickup_location_id = l.pickup_location_id
),
totals AS (
  SELECT pickup_location_id, count(*) AS rides FROM kept GROUP BY pickup_location_id
),
top3 AS (
  SELECT pickup_location_id, rides,
         row_number() OVER (ORDER BY rides DESC, pickup_location_id) AS rank
  FROM totals QUALIFY rank <= 3
)"""

_LAGS = ",\n    ".join(
    f"CAST(lag(rides, {WINDOW - j + 1}) OVER w AS INTEGER) AS feature_{j}" for j in range(1, WINDOW + 1)
)
_FEATURES = ", ".join(f"feature_{j}" for j in range(1, WINDOW + 1))


def _lag_rows(source: str) -> str:
    return f"""
lagged AS (
  SELECT pickup_location_id, pickup_hour AS target_hour,
    {_LAGS},
    CAST(hour(pickup_hour) AS INTEGER) AS hour_of_day,
    CAST(isodow(pickup_hour) - 1 AS INTEGER) AS day_of_week,
    CAST(rides AS INTEGER) AS target,
    row_number() OVER w - 1 AS position
  FROM {source}
  WINDOW w AS (PARTITION BY pickup_location_id ORDER BY pickup_hour)
)"""


_LAG_COLUMNS = f"pickup_location_id, target_hour, {_FEATURES}, hour_of_day, day_of_week, target"

TRIPS_INGEST_SQL = f"""
WITH {JUDGED_TRIPS_CTE}
SELECT k.ride_id, k.s_ts AS started_at, k.e_ts AS ended_at, k.pickup_location_id, k.pickup_hour,
       (epoch_us(k.e_ts) - epoch_us(k.s_ts)) / 1e6 AS duration_seconds, k.source_file, f.month
FROM kept k LEFT JOIN file_month f USING (source_file)
"""

TRIPS_QUARANTINE_SQL = f"""
WITH {JUDGED_TRIPS_CTE}
SELECT ride_id, source_file, started_at, ended_at, start_station_id, reason FROM judged WHERE reason IS NOT NULL
"""

INGEST_QUALITY_REPORT_SQL = f"""
WITH {JUDGED_TRIPS_CTE}
SELECT j.source_file, f.month, count(*) AS rows,
  count(*) FILTER (WHERE reason IS NULL) AS kept,
  count(*) FILTER (WHERE reason = 'missing_time') AS missing_time,
  count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
  count(*) FILTER (WHERE reason = 'bad_duration') AS bad_duration,
  count(*) FILTER (WHERE reason = 'missing_station') AS missing_station,
  count(*) FILTER (WHERE reason = 'bad_station') AS bad_station
FROM judged j LEFT JOIN file_month f USING (source_file)
GROUP BY j.source_file, f.month
"""

STATION_KEY_NORMALIZE_SQL = f"""
SELECT start_station_id AS raw_id, {_location('start_station_id')} AS location, count(*) AS trips
FROM trips GROUP BY start_station_id
"""

STATION_ID_COLLISIONS_SQL = f"""
WITH {JUDGED_TRIPS_CTE}
SELECT pickup_location_id, list_sort(list(DISTINCT start_station_id)) AS raw_ids, count(*) AS trips
FROM kept GROUP BY pickup_location_id HAVING count(DISTINCT start_station_id) >= 2
"""

HOURLY_COUNTS_SQL = f"""
WITH {JUDGED_TRIPS_CTE}, {_COUNTS.strip()}
SELECT pickup_hour, pickup_location_id, rides FROM counts
"""

TRIP_TIME_BOUNDS_SQL = f"""
WITH {JUDGED_TRIPS_CTE}
SELECT min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
  coalesce((epoch_us(max(pickup_hour)) - epoch_us(min(pickup_hour))) // 3600000000 + 1, 0) AS hours,
  count(*) AS kept
FROM kept
"""

HOUR_SPINE_SQL = f"""
WITH {JUDGED_TRIPS_CTE}, {_COUNTS.strip()}
SELECT pickup_hour, CAST(hour(pickup_hour) AS INTEGER) AS hour_of_day,
       CAST(isodow(pickup_hour) - 1 AS INTEGER) AS day_of_week
FROM spine
"""

DENSE_HOURLY_SERIES_SQL = f"""
WITH {JUDGED_TRIPS_CTE}, {_COUNTS.strip()}
SELECT pickup_hour, pickup_location_id, rides FROM dense
"""

LOCATION_RIDE_TOTALS_SQL = f"""
WITH {JUDGED_TRIPS_CTE}
SELECT pickup_location_id, count(*) AS rides, count(DISTINCT pickup_hour) AS active_hours,
       min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour
FROM kept GROUP BY pickup_location_id
"""

TOP_LOCATIONS_BY_RIDES_SQL = f"""
WITH {JUDGED_TRIPS_CTE}, {_COUNTS.strip()}
SELECT CAST(rank AS INTEGER) AS rank, pickup_location_id, rides FROM top3
"""

TOP_LOCATION_SERIES_SQL = f"""
WITH {JUDGED_TRIPS_CTE}, {_COUNTS.strip()}
SELECT pickup_hour, pickup_location_id, rides FROM dense WHERE pickup_location_id IN (SELECT pickup_location_id FROM top3)
"""

LAG_FEATURES_SQL = f"""
WITH {JUDGED_TRIPS_CTE}, {_COUNTS.strip()}, {_lag_rows('dense').strip()}
SELECT {_LAG_COLUMNS} FROM lagged WHERE position >= {WINDOW}
"""

STRIDED_LAG_FEATURES_SQL = f"""
WITH {JUDGED_TRIPS_CTE}, {_COUNTS.strip()}, {_lag_rows('dense').strip()}
SELECT {_LAG_COLUMNS} FROM lagged WHERE position >= {WINDOW} AND (position - {WINDOW}) % 24 = 0
"""

TOP_LOCATION_LAG_FEATURES_SQL = f"""
WITH {JUDGED_TRIPS_CTE}, {_COUNTS.strip()}, {_lag_rows('dense').strip()}
SELECT {_LAG_COLUMNS} FROM lagged
WHERE position >= {WINDOW} AND pickup_location_id IN (SELECT pickup_location_id FROM top3)
"""

LATEST_LAG_WINDOWS_SQL = f"""
WITH {JUDGED_TRIPS_CTE}, {_COUNTS.strip()}, {_lag_rows('dense').strip()}
SELECT {_LAG_COLUMNS} FROM lagged
WHERE position >= {WINDOW} AND target_hour = (SELECT max(pickup_hour) FROM spine)
"""

MONTHLY_TOP_LOCATIONS_SQL = f"""
WITH {JUDGED_TRIPS_CTE},
per_month AS (
  SELECT f.month, k.pickup_location_id, count(*) AS rides
  FROM kept k JOIN file_month f USING (source_file) GROUP BY f.month, k.pickup_location_id
)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY rides DESC, pickup_location_id) AS INTEGER) AS rank,
       pickup_location_id, rides
FROM per_month QUALIFY rank <= 3
"""

APPROX_TOP_LOCATIONS_SQL = f"""
WITH {JUDGED_TRIPS_CTE}
SELECT pickup_location_id, count(*) AS approx_rides FROM kept GROUP BY pickup_location_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM kept)
"""

ARCHIVE_MEMBER_SCAN_SQL = """
WITH per_file AS (SELECT source_file, count(*) AS n FROM trips GROUP BY source_file),
summary AS (
  SELECT archive, min(month) AS month,
    arg_min(member, position) FILTER (WHERE member LIKE '%.csv') AS first_member,
    CAST(count(*) FILTER (WHERE member LIKE '%.csv') AS INTEGER) AS csv_members
  FROM trip_files GROUP BY archive
)
SELECT s.archive, s.month, s.first_member, s.csv_members,
  coalesce((SELECT sum(n) FROM per_file p WHERE p.source_file = s.first_member), 0)::BIGINT AS rows_first,
  coalesce((SELECT sum(p.n) FROM per_file p JOIN trip_files f ON f.member = p.source_file
            WHERE f.archive = s.archive AND f.member LIKE '%.csv'), 0)::BIGINT AS rows_all
FROM summary s
"""

PREVIOUS_MONTH_TRIPS_SQL = """
SELECT t.*, m.month FROM trips t
JOIN (SELECT DISTINCT member, month FROM trip_files WHERE month = '202406') m ON t.source_file = m.member
"""

LOCATION_HOUR_PROFILE_SQL = f"""
WITH {JUDGED_TRIPS_CTE}, {_COUNTS.strip()}
SELECT pickup_location_id, CAST(isodow(pickup_hour) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(pickup_hour) AS INTEGER) AS hour_of_day, count(*) AS hours, avg(rides) AS mean_rides
FROM dense GROUP BY ALL
"""
