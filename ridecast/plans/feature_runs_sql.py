"""Reference SQL (DuckDB dialect) for ``ridecast.plans.feature_runs.feature_job`` with its example run."""

from __future__ import annotations

from ridecast.plans.trips_sql import JUDGED_TRIPS_CTE

_FEATURES = ", ".join(f"CAST(lag(rides, {29 - j}) OVER w AS INTEGER) AS feature_{j}" for j in range(1, 29))
_NAMES = ", ".join(f"feature_{j}" for j in range(1, 29))

FEATURE_JOB_SQL = f"""
WITH first_member AS (
  SELECT arg_min(member, position) AS member FROM trip_files WHERE month = '202406' AND member LIKE '%.csv'
),
trips_of_run AS (SELECT * FROM trips WHERE source_file = (SELECT member FROM first_member)),
{JUDGED_TRIPS_CTE.replace('FROM trips t', 'FROM trips_of_run t')},
counts AS (SELECT pickup_hour, pickup_location_id, count(*) AS rides FROM kept GROUP BY ALL),
spine AS (
  SELECT unnest(generate_series((SELECT min(pickup_hour) FROM counts), (SELECT max(pickup_hour) FROM counts),
                                INTERVAL 1 HOUR)) AS pickup_hour
),
top AS (
  SELECT pickup_location_id FROM counts GROUP BY pickup_location_id
  ORDER BY sum(rides) DESC, pickup_location_id LIMIT 3
),
dense AS (
  SELECT s.pickup_hour, t.pickup_location_id, coalesce(c.rides, 0) AS rides
  FROM spine s CROSS JOIN top t
  LEFT JOIN counts c ON c.pickup_hour = s.pickup_hour AND c.pickup_location_id = t.pickup_location_id
),
lagged AS (
  SELECT pickup_location_id, pickup_hour, {_FEATURES},
    CAST(hour(pickup_hour) AS INTEGER) AS hour_of_day, CAST(isodow(pickup_hour) - 1 AS INTEGER) AS day_of_week,
    CAST(rides AS INTEGER) AS target, row_number() OVER w - 1 AS position
  FROM dense WINDOW w AS (PARTITION BY pickup_location_id ORDER BY pickup_hour)
)
SELECT pickup_location_id, TIMESTAMPTZ '2024-07-15 09:00:00+00' AS pickup_hour, {_NAMES}, hour_of_day, day_of_week, target
FROM lagged WHERE position >= 28 AND pickup_hour = (SELECT max(pickup_hour) FROM spine)
"""
