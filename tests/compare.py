"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables.

The Spark result is written to parquet and both sides are diffed inside
DuckDB with ``EXCEPT ALL`` in each direction, so results of millions of rows
compare as multisets without passing through Python.  Doubles are rounded to
``digits`` decimals on both sides.
"""

from __future__ import annotations

import tempfile

import duckdb
from pyspark.sql import types as T

TABLES = ("trips", "trip_files", "feature_log", "ride_predictions", "model_runs")


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _projection(schema: T.StructType, digits: int) -> str:
    cols = []
    for f in schema.fields:
        name = f'"{f.name}"'
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(f"round({name}, {digits}) AS {name}")
        else:
            cols.append(name)
    return ", ".join(cols)


def assert_same(spark_df, root: str, sql: str, digits: int = 6) -> None:
    out = tempfile.mkdtemp(prefix="ridecast-compare-") + "/result"
    spark_df.write.mode("errorifexists").parquet(out)
    con = connect(root)
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    names = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert names == spark_df.columns, (names, spark_df.columns)
    proj = _projection(spark_df.schema, digits)
    con.execute(f"CREATE TEMP TABLE got AS SELECT {proj} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE want_r AS SELECT {proj} FROM want")
    missing = con.execute("SELECT * FROM (SELECT * FROM want_r EXCEPT ALL SELECT * FROM got) LIMIT 3").fetchall()
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want_r) LIMIT 3").fetchall()
    n_missing = con.execute("SELECT count(*) FROM (SELECT * FROM want_r EXCEPT ALL SELECT * FROM got)").fetchone()[0]
    n_extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want_r)").fetchone()[0]
    assert not n_missing and not n_extra, f"{n_missing} missing, e.g. {missing}; {n_extra} extra, e.g. {extra}"
