"""Structured Streaming versions of the ingest, counting and upsert jobs.

Every job reads parquet files landing in a folder, keeps its progress (and
state, where it has any) in a checkpoint folder, and writes idempotently, so
a stopped job restarts from its checkpoint without losing or repeating rows.
``run_available`` processes whatever has landed and stops, which is how a
scheduled job (or a test) drives them; ``start`` keeps a query running.
"""

from ridecast.streaming.jobs import (
    feature_table_stream,
    hourly_counts_stream,
    lag_windows_stream,
    latest_predictions_stream,
    run_available,
    trips_ingest_stream,
)

__all__ = [
    "feature_table_stream",
    "hourly_counts_stream",
    "lag_windows_stream",
    "latest_predictions_stream",
    "run_available",
    "trips_ingest_stream",
]
