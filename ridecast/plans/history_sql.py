"""Reference SQL (DuckDB dialect) for feature table releases, the audit of predictions and daily bike needs."""

from __future__ import annotations

from ridecast.operators.lags import feature_names
from ridecast.plans.trips_sql import JUDGED_TRIPS_CTE, _location

_INPUTS = ", ".join((*feature_names(), "hour_of_day", "day_of_week"))
_ACCEPTED = """
accepted AS (
  SELECT * FROM (SELECT DISTINCT * FROM feature_log)
  QUALIFY count(*) OVER (PARTITION BY pickup_location_id, pickup_hour, written_at) = 1
)"""

FEATURE_TABLE_RELEASES_SQL = f"""
WITH {_ACCEPTED},
months AS (
  SELECT month, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS version
  FROM (SELECT DISTINCT strftime(written_at, '%Y%m') AS month FROM feature_log)
),
newest AS (
  SELECT *, strftime(written_at, '%Y%m') AS month FROM accepted
  QUALIFY row_number() OVER (PARTITION BY pickup_location_id, pickup_hour, strftime(written_at, '%Y%m') ORDER BY written_at DESC) = 1
)
SELECT version, month,
       CASE WHEN row_number() OVER (PARTITION BY pickup_location_id, pickup_hour ORDER BY month) = 1 THEN 'new' ELSE 'changed' END AS change,
       pickup_location_id, pickup_hour, {_INPUTS}, target, written_at
FROM newest JOIN months USING (month)
"""

PREDICTION_INPUTS_AUDIT_SQL = f"""
WITH {_ACCEPTED},
latest AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY pickup_location_id, pickup_hour ORDER BY written_at DESC) = 1
),
read AS (
  SELECT p.location_id, p.prediction_time, p.predicted_rides, a.* EXCLUDE (pickup_location_id, target)
  FROM ride_predictions p LEFT JOIN accepted a ON a.pickup_location_id = p.location_id AND a.written_at <= p.prediction_time
  QUALIFY row_number() OVER (PARTITION BY p.location_id, p.prediction_time ORDER BY a.pickup_hour DESC NULLS LAST, a.written_at DESC) = 1
)
SELECT location_id, prediction_time, predicted_rides, r.pickup_hour, r.written_at, {", ".join(f"r.{c}" for c in _INPUTS.split(", "))},
       CASE WHEN r.pickup_hour IS NOT NULL THEN {" OR ".join(f"r.{c} IS DISTINCT FROM l.{c}" for c in _INPUTS.split(", "))} END AS corrected_later
FROM read r LEFT JOIN latest l ON l.pickup_location_id = r.location_id AND l.pickup_hour = r.pickup_hour
"""

DAILY_BIKE_NEEDS_SQL = f"""
WITH {JUDGED_TRIPS_CTE},
moves AS (
  SELECT pickup_location_id AS location_id, s_ts AS moved_at, 1 AS taken FROM kept UNION ALL
  SELECT {_location('end_station_id')}, e_ts, -1 FROM kept
),
running AS (
  SELECT *, CAST(moved_at AS DATE) AS ride_date,
         sum(taken) OVER (PARTITION BY location_id, CAST(moved_at AS DATE) ORDER BY moved_at, taken ROWS UNBOUNDED PRECEDING) AS missing
  FROM moves WHERE location_id IS NOT NULL
)
SELECT location_id, ride_date, count(*) FILTER (taken = 1) AS departures, count(*) FILTER (taken = -1) AS arrivals,
       CAST(greatest(max(missing), 0) AS BIGINT) AS bikes_needed
FROM running GROUP BY ALL
"""
