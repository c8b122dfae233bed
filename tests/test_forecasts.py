"""Recursive forecasts and the monthly backtest, with small models."""

import datetime as dt

import pytest
from ridecast.operators.lags import feature_names, newest_windows
from ridecast.plans import backtest, features, trips


def test_later_rows_never_reach_an_earlier_table(spark):
    # made-up log rows: one written in time, its later correction, one for a later hour
    at = lambda *x: dt.datetime(2024, *x, tzinfo=dt.timezone.utc)
    row = lambda hour, target, written: (1, hour, *[0] * 28, 0, 0, target, written)
    rows = [row(at(3, 5), 1, at(3, 6)), row(at(3, 5), 2, at(4, 2)), row(at(4, 1), 3, at(3, 7))]
    schema = features.feature_table_schema().add("written_at", "timestamp")
    log = spark.createDataFrame(rows, schema)
    assert [r.target for r in backtest.features_as_of(log, at(4, 1)).collect()] == [1]
    assert sorted(r.target for r in backtest.features_as_of(log, at(5, 1)).collect()) == [2, 3]
