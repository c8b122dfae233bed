"""Reference SQL (DuckDB dialect) for the stored lag windows.

The refreshed windows are all windows without and with June's archive, compared.
The open window of a location holds its newest window moved on by an hour.
"""

from __future__ import annotations

from ridecast.plans.trips_sql import LAG_FEATURES_SQL, LATEST_LAG_WINDOWS_SQL, WINDOW


def _windows(months: str) -> str:
    some = f"SELECT * FROM main.trips WHERE source_file IN (SELECT member FROM trip_files WHERE month {months})"
    return LAG_FEATURES_SQL.strip().replace("WITH ", f"WITH trips AS ({some}), ", 1)


LAG_FEATURE_REFRESH_SQL = f"""
WITH earlier AS ({_windows("< '202406'")}), updated AS ({_windows("<= '202406'")}),
added AS (SELECT * FROM updated EXCEPT SELECT * FROM earlier)
SELECT added.*, CASE WHEN earlier.target_hour IS NULL THEN 'new' ELSE 'changed' END AS change
FROM added LEFT JOIN earlier USING (pickup_location_id, target_hour)
"""

LIVE_LAG_FEATURES_SQL = f"""
WITH closed AS ({LAG_FEATURES_SQL}), latest AS ({LATEST_LAG_WINDOWS_SQL}),
coming AS (
  SELECT pickup_location_id, target_hour + INTERVAL 1 HOUR AS target_hour,
         {", ".join(f"feature_{i + 1} AS feature_{i}" for i in range(1, WINDOW))}, target AS feature_{WINDOW}
  FROM latest
)
SELECT * FROM closed UNION ALL
SELECT *, hour(target_hour), isodow(target_hour) - 1, NULL FROM coming
"""
