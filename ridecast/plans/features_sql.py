"""Reference SQL (DuckDB dialect) for the feature-table queries of ``ridecast.plans.features``."""

from __future__ import annotations

_FEATURES = ", ".join(f"feature_{j}" for j in range(1, 29))
_INPUTS = f"{_FEATURES}, hour_of_day, day_of_week, pickup_location_id"


def _hash(purpose: str, key: str = "pickup_location_id", time: str = "pickup_hour") -> str:
    text = f"concat_ws('|', '{purpose}', '42', CAST({key} AS VARCHAR), strftime({time} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'))"
    return f"('0x' || substr(md5({text}), 1, 8))::BIGINT"


# The current feature table: distinct log rows, conflicting keys per batch dropped, newest batch per key.
CURRENT_FEATURES_CTE = """
distinct_log AS (SELECT DISTINCT * FROM feature_log),
judged AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY pickup_location_id, pickup_hour, written_at) AS INTEGER) AS conflicts
  FROM distinct_log
),
cur AS (
  SELECT * EXCLUDE (conflicts) FROM judged WHERE conflicts = 1
  QUALIFY row_number() OVER (PARTITION BY pickup_location_id, pickup_hour ORDER BY written_at DESC) = 1
),
complete AS (SELECT * FROM cur WHERE COLUMNS(*) IS NOT NULL)"""

FEATURE_LOG_UPSERT_SQL = f"WITH {CURRENT_FEATURES_CTE} SELECT * FROM cur"

FEATURE_LOG_REJECTS_SQL = f"WITH {CURRENT_FEATURES_CTE} SELECT * FROM judged WHERE conflicts >= 2"

FEATURE_LATEST_PER_LOCATION_SQL = f"""
WITH {CURRENT_FEATURES_CTE}
SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY pickup_location_id ORDER BY pickup_hour DESC) = 1
"""

TOP_LOCATIONS_BY_ROWS_SQL = f"""
WITH {CURRENT_FEATURES_CTE},
per_location AS (SELECT pickup_location_id, count(*) AS row_count FROM cur GROUP BY pickup_location_id)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, pickup_location_id) AS INTEGER) AS rank,
       pickup_location_id, row_count
FROM per_location QUALIFY rank <= 3
"""

TRAINING_MATRIX_SQL = f"WITH {CURRENT_FEATURES_CTE} SELECT {_INPUTS}, target, pickup_hour FROM complete"

SCORING_INPUT_SQL = f"""
WITH {CURRENT_FEATURES_CTE}
SELECT {_FEATURES}, hour_of_day, day_of_week, pickup_location_id AS location_id, pickup_hour FROM cur
QUALIFY row_number() OVER (PARTITION BY pickup_location_id ORDER BY pickup_hour DESC) = 1
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {CURRENT_FEATURES_CTE}
SELECT pickup_location_id, pickup_hour,
       CASE WHEN {_hash('holdout')} < 429496729 THEN 'test' ELSE 'train' END AS split
FROM complete
"""

HOLDOUT_MAE_SQL = f"""
WITH {CURRENT_FEATURES_CTE}
SELECT count(*) AS rows, avg(abs(CAST(target AS DOUBLE) - feature_28)) AS mae FROM complete
"""

_PRESENT = " + ".join(f"(feature_{j} IS NOT NULL)::INTEGER" for j in range(1, 29))
_TOTAL = " + ".join(f"coalesce(feature_{j}, 0)::BIGINT" for j in range(1, 29))

PREDICTION_POSTPROCESS_SQL = f"""
WITH {CURRENT_FEATURES_CTE},
raw AS (
  SELECT pickup_location_id, pickup_hour,
         CASE WHEN ({_PRESENT}) > 0 THEN ({_TOTAL})::DOUBLE / ({_PRESENT}) END AS raw,
         CAST({_hash('noise')} % 5 - 2 AS INTEGER) AS noise
  FROM cur
)
SELECT *, CAST(trunc(CASE WHEN raw + noise < 0 THEN 0.0 ELSE raw + noise END) AS BIGINT) AS predicted_rides FROM raw
"""
