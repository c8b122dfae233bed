"""Intermediate tables that later stages read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridecast.session import new_workspace


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The stored copy ends the lineage, so a lost executor costs no earlier stage.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
