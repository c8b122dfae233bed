"""Refreshed lag windows against a full rebuild.  Counts and trips are made up unless read from a table."""

import datetime as dt
import random

import pytest
from compare import assert_same

from ridecast.operators import lags, refresh, series
from ridecast.plans import trips, windows
from ridecast.plans.windows_sql import LAG_FEATURE_REFRESH_SQL
from ridecast.streaming.jobs import COUNTS_SCHEMA

START = dt.datetime(2024, 3, 9)


def _counts(spark, cells):
    rows = [(START + dt.timedelta(hours=h), key, n) for (h, key), n in cells.items()]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def _all_windows(spark, cells, window, open_window=False):
    """Every window, hour by hour."""
    found, hours = {}, [h for h, _ in cells]
    for key in {k for _, k in cells}:
        for t in range(min(hours) + window, max(hours) + 1 + open_window):
            at = START + dt.timedelta(hours=t)
            past = [cells.get((h, key), 0) for h in range(t - window, t)]
            found[key, at] = (*past, at.hour, at.weekday(), cells.get((t, key), 0) if t <= max(hours) else None)
    return found


@pytest.mark.parametrize("open_window", [False, True])
def test_changed_windows_equal_a_rebuild(spark, open_window):
    dice, window = random.Random(5), 4
    cases = [
        ({}, {(3, 1): 2, (12, 2): 1}),  # nothing before
        ({(20, 1): 1, (40, 2): 3}, {(25, 1): 1}),  # a late trip
        ({(20, 1): 1, (40, 2): 3}, {(20, 1): 2, (45, 3): 1, (10, 2): 1}),  # a new location, and longer at both ends
        ({(20, 1): 1, (22, 2): 1}, {(30, 1): 1}),  # too short before
        ({(20, 1): 1, (40, 1): 1}, {}),
        *(({(dice.randrange(60), k % 4): 1 for k in range(9)}, {(dice.randrange(70), k % 5): 7 for k in range(4)}) for _ in range(3)),
    ]
    for before, updates in cases:
        found = refresh.changed_windows(_counts(spark, before), _counts(spark, updates), window, open_window).collect()
        old = _all_windows(spark, before, window, open_window) if before else {}
        new = _all_windows(spark, before | updates, window, open_window)
        want = {(*place, *row, "changed" if place in old else "new") for place, row in new.items() if old.get(place) != row}
        assert len(found) == len(want) and {tuple(r) for r in found} == want, (before, updates)


def test_refresh_keeps_the_stored_windows_current(spark, sf001, tmp_path):
    out = str(tmp_path / "windows")
    changed = windows.lag_feature_refresh(spark, sf001, "202406", out)
    assert_same(changed, sf001, LAG_FEATURE_REFRESH_SQL)
    table, everything = windows.windows_table(spark, out).read(), trips.lag_features(spark, sf001)
    assert table.exceptAll(everything).isEmpty() and everything.exceptAll(table).isEmpty()
    windows.lag_feature_refresh(spark, sf001, "202406", out)
    table = windows.windows_table(spark, out).read()
    assert table.exceptAll(everything).isEmpty() and table.count() == everything.count()
    assert windows.lag_feature_refresh(spark, sf001, "202512", out).isEmpty()


def test_every_window_of_the_first_month_is_new(spark, odd):
    assert {r.change for r in windows.lag_feature_refresh(spark, odd, "202401").select("change").distinct().collect()} == {"new"}


def test_newest_windows_can_lie_an_hour_ahead(spark):
    counts = _counts(spark, {(0, 1): 5, (28, 1): 2, (27, 2): 3})
    rows = {r.pickup_location_id: r for r in lags.newest_windows(counts, ahead=1).collect()}
    assert (rows[1].feature_28, rows[1].feature_1, rows[2].feature_27, rows[2].target) == (2, 0, 3, None)
    assert rows[1].target_hour == START + dt.timedelta(hours=29) and rows[1].hour_of_day == 5
    assert lags.newest_windows(_counts(spark, {(0, 1): 5, (27, 1): 2}), ahead=1).isEmpty()
    assert series.dense_series(counts).count() == 58
