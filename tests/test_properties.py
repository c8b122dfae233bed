"""Properties of the series, window, split and upsert operators on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridecast.operators import feature_log, lags, series
from ridecast.plans.features import holdout_flag
from ridecast.sources.store import KeyedTable

# Trips, stations, predictions and log rows below are made up for the tests.
T0 = dt.datetime(2024, 3, 9, 20)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cells = st.lists(
    st.tuples(st.integers(0, 60), st.integers(1, 4), st.integers(1, 9)), min_size=1, max_size=40
)


def _counts(spark, rows):
    agg = {}
    for h, loc, n in rows:
        agg[(h, loc)] = agg.get((h, loc), 0) + n
    data = [(T0 + dt.timedelta(hours=h), loc, n) for (h, loc), n in agg.items()]
    return spark.createDataFrame(data, "pickup_hour timestamp_ntz, pickup_location_id bigint, rides bigint")


@SETTINGS
@given(rows=cells)
def test_gap_filling_preserves_totals(spark, rows):
    counts = _counts(spark, rows)
    dense = series.dense_series(counts).collect()
    hours = max(r[0] for r in rows) - min(r[0] for r in rows) + 1
    locations = len({r[1] for r in rows})
    assert len(dense) == hours * locations
    assert len({(r.pickup_hour, r.pickup_location_id) for r in dense}) == len(dense)
    assert sum(r.rides for r in dense) == sum(r[2] for r in rows)


@SETTINGS
@given(rows=cells, window=st.integers(1, 6), partitions=st.integers(1, 5))
def test_lag_windows_chain_and_ignore_partitioning(spark, rows, window, partitions):
    dense = series.dense_series(_counts(spark, rows))
    out = lags.lag_features(dense.repartition(partitions), window=window)
    got = {(r.pickup_location_id, r.target_hour): r for r in out.collect()}
    again = {(r.pickup_location_id, r.target_hour): r for r in lags.lag_features(dense.coalesce(1), window=window).collect()}
    assert got == again
    for (loc, hour), r in got.items():
        before = got.get((loc, hour - dt.timedelta(hours=1)))
        if before is not None:
            assert r[f"feature_{window}"] == before.target


@SETTINGS
@given(keys=st.lists(st.tuples(st.integers(0, 50), st.integers(0, 500)), min_size=1, max_size=60, unique=True))
def test_split_is_a_function_of_the_key(spark, keys):
    data = [(loc, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)) for loc, h in keys]
    df = spark.createDataFrame(data, "pickup_location_id bigint, pickup_hour timestamp")
    a = {(r[0], r[1]): r[2] for r in df.select("*", holdout_flag(df).alias("t")).collect()}
    shuffled = df.repartition(3).orderBy(F.rand(7))
    b = {(r[0], r[1]): r[2] for r in shuffled.select("*", holdout_flag(shuffled).alias("t")).collect()}
    assert a == b and len(a) == len(keys)


@SETTINGS
@given(
    log=st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 3), st.integers(0, 3), st.integers(0, 2)), min_size=1, max_size=25
    )
)
def test_current_table_ignores_order_and_repeats(spark, log):
    schema = "pickup_location_id bigint, pickup_hour timestamp, target int, written_at timestamp"
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(loc, base + dt.timedelta(hours=h), v, base + dt.timedelta(days=w)) for loc, h, v, w in log]
    df = spark.createDataFrame(rows, schema)
    once = sorted(feature_log.current_table(df).collect())
    twice = sorted(feature_log.current_table(df.unionByName(df).orderBy(F.rand(3))).collect())
    assert once == twice
    assert len({(r[0], r[1]) for r in once}) == len(once)


def test_upsert_is_idempotent(spark, tmp_path):
    from ridecast.plans.predictions import PREDICTIONS_SCHEMA

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    table = KeyedTable(spark, str(tmp_path / "p"), PREDICTIONS_SCHEMA, ("location_id", "prediction_time"), "prediction_time")
    batch = spark.createDataFrame([(i, i, t + dt.timedelta(hours=i * 7)) for i in range(20)], PREDICTIONS_SCHEMA)
    table.upsert(batch)
    first = sorted(table.read().collect())
    table.upsert(batch)
    assert sorted(table.read().collect()) == first and len(first) == 20
