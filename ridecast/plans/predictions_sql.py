"""Reference SQL (DuckDB dialect) for the report queries of ``ridecast.plans.predictions``."""

from __future__ import annotations

LATEST_PREDICTIONS_REPORT_SQL = """
SELECT location_id, predicted_rides, prediction_time,
       CAST(row_number() OVER (ORDER BY predicted_rides DESC, location_id) AS INTEGER) AS position,
       strftime(prediction_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS as_of
FROM ride_predictions WHERE prediction_time = (SELECT max(prediction_time) FROM ride_predictions)
"""

COMPARE_LOCATIONS_REPORT_SQL = """
WITH top AS (
  SELECT location_id, row_number() OVER (ORDER BY count(*) DESC, location_id) AS rank
  FROM ride_predictions GROUP BY location_id QUALIFY rank <= 3
),
chosen AS (SELECT p.*, t.rank FROM ride_predictions p JOIN top t USING (location_id))
SELECT prediction_time,
  (SELECT location_id FROM top WHERE rank = 1) AS location_1,
  (SELECT location_id FROM top WHERE rank = 2) AS location_2,
  (SELECT location_id FROM top WHERE rank = 3) AS location_3,
  max(predicted_rides) FILTER (WHERE rank = 1) AS rides_1,
  max(predicted_rides) FILTER (WHERE rank = 2) AS rides_2,
  max(predicted_rides) FILTER (WHERE rank = 3) AS rides_3
FROM chosen GROUP BY prediction_time
"""

LOCATION_TREND_REPORT_SQL = """
WITH last AS (
  SELECT prediction_time, predicted_rides FROM ride_predictions WHERE location_id = 6140
  ORDER BY prediction_time DESC LIMIT 24
)
SELECT prediction_time, predicted_rides, CAST(row_number() OVER (ORDER BY prediction_time) AS INTEGER) AS position
FROM last
"""

PREDICTION_FREQUENCIES_SQL = """
SELECT location_id, count(*) AS runs, min(prediction_time) AS first_time, max(prediction_time) AS last_time
FROM ride_predictions GROUP BY location_id
"""

MODEL_INFO_REPORT_SQL = """
SELECT name, version, description, metrics['mae'] AS mae,
       coalesce(list_sort(map_keys(metrics)), []::VARCHAR[]) AS metric_keys,
       CAST(json_array_length(input_schema, '$.columnar_schema') AS INTEGER) AS input_count, created_at
FROM model_runs WHERE name = 'bike_demand_gbt'
"""
