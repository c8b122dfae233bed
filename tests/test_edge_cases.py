"""Hand-built inputs for the rules that the generated tables exercise only by chance."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridecast.functions.time import utc_text
from ridecast.operators import lags, rank, reports, series, validate
from ridecast.plans.features import mean_absolute_error, noisy_count
from ridecast.sources import archives
from ridecast.sources.store import DuplicateKeyError, KeyedTable
from ridecast.sources.tables import TRIPS_SCHEMA

# Trips, stations, predictions and log rows below are made up for the tests.
DAY = "2024-01-01"


def _trips(spark, rows):
    full = [
        ("r%d" % i, "classic_bike", s, e, "name", code, None, None, None, None, None, None, "member", "f.csv")
        for i, (s, e, code) in enumerate(rows)
    ]
    return spark.createDataFrame(full, TRIPS_SCHEMA)


DIRTY = [
    (f"{DAY} 00:10:00", f"{DAY} 00:20:00", "5905.14", "kept"),
    (f"{DAY} 00:59:59", f"{DAY} 01:10:00", "5905.12", "kept"),
    (f"{DAY} 03:00:00", f"{DAY} 08:00:00", "5904.5", "kept"),
    (f"{DAY} 02:00:00", f"{DAY} 02:05:00", "5905.5", "kept"),
    (f" {DAY} 04:00:00.123456", f"{DAY} 04:10:00", "6140.05\t", "kept"),
    (f"{DAY} 03:00:00", f"{DAY} 08:00:01", "5905", "bad_duration"),
    (f"{DAY} 01:00:00", f"{DAY} 01:00:00", "5905", "bad_duration"),
    (f"{DAY} 01:00:00", f"{DAY} 00:50:00", "5905", "bad_duration"),
    (None, f"{DAY} 01:00:00", "5905", "missing_time"),
    ("", f"{DAY} 01:00:00", "5905", "bad_time"),
    (f"{DAY} 01:00:00", "junk", "5905", "bad_time"),
    ("2024", f"{DAY} 01:00:00", "5905", "bad_time"),
    ("2024-02-30 01:00:00", "2024-02-30 01:10:00", "5905", "bad_time"),
    (f"{DAY} 01:00:00.1234567", f"{DAY} 01:10:00", "5905", "bad_time"),
    (f"{DAY} 01:00:00", f"{DAY} 01:10:00", None, "missing_station"),
    (f"{DAY} 01:00:00", f"{DAY} 01:10:00", "JC013", "bad_station"),
    (f"{DAY} 01:00:00", f"{DAY} 01:10:00", "1d", "bad_station"),
    (f"{DAY} 01:00:00", f"{DAY} 01:10:00", "NaN", "bad_station"),
    (f"{DAY} 01:00:00", f"{DAY} 01:10:00", "inf", "bad_station"),
    (f"{DAY} 01:00:00", f"{DAY} 01:10:00", "", "bad_station"),
]


def test_validation_reasons(spark):
    raw = _trips(spark, [r[:3] for r in DIRTY])
    got = {r["ride_id"]: r["reason"] for r in validate.annotate_trips(raw).collect()}
    for i, row in enumerate(DIRTY):
        assert (got[f"r{i}"] or "kept") == row[3], row


def test_kept_trips_hours_and_locations(spark):
    raw = _trips(spark, [r[:3] for r in DIRTY])
    kept = validate.kept_trips(raw).select("pickup_hour", "pickup_location_id").collect()
    got = sorted((r[0].hour, r[1]) for r in kept)
    assert got == [(0, 5905), (0, 5905), (2, 5906), (3, 5904), (4, 6140)]
    counts = series.hourly_counts(validate.trip_locations(raw))
    dense = series.dense_series(counts)
    assert dense.count() == 5 * 4
    assert dense.where("rides = 0").count() == 20 - 4


def test_station_rounding_and_exponents(spark):
    from ridecast.functions.keys import station_location

    df = spark.createDataFrame([(c,) for c in ["5904.5", "5905.50", "5905.14", "1e3", "-0.4", " 6140.05 ", "+.5"]], "c string")
    got = [r[0] for r in df.select(station_location(F.col("c"))).collect()]
    assert got == [5904, 5906, 5905, 1000, 0, 6140, 0]


def _series(spark, values, start="2024-01-07 20:00:00"):
    t0 = dt.datetime.fromisoformat(start)
    rows = [(1, t0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "pickup_location_id bigint, pickup_hour timestamp_ntz, rides bigint")


def test_lag_window_example(spark):
    out = lags.lag_features(_series(spark, [5, 0, 2, 7, 1, 4]), window=3).orderBy("target_hour").collect()
    got = [(r.feature_1, r.feature_2, r.feature_3, r.hour_of_day, r.day_of_week, r.target) for r in out]
    assert got == [(5, 0, 2, 23, 6, 7), (0, 2, 7, 0, 0, 1), (2, 7, 1, 1, 0, 4)]


def test_lag_window_stride_and_short_series(spark):
    strided = lags.lag_features(_series(spark, [5, 0, 2, 7, 1, 4]), window=3, step=2).orderBy("target_hour")
    assert [r.target for r in strided.collect()] == [7, 4]
    assert lags.lag_features(_series(spark, [5, 0, 2]), window=3).count() == 0


def test_lag_positions_by_hour_offset_match_row_numbers(spark):
    s = _series(spark, list(range(40)))
    origin = F.lit(dt.datetime(2024, 1, 7, 20)).cast("timestamp_ntz")
    a = sorted(lags.lag_features(s, window=5, step=3).collect())
    b = sorted(lags.lag_features(s, window=5, step=3, origin=origin).collect())
    assert a == b and len(a) == 12


def test_spine_keeps_spring_forward_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        counts = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 1), 1, 1), (dt.datetime(2024, 3, 10, 4), 1, 2)],
            "pickup_hour timestamp_ntz, pickup_location_id bigint, rides bigint",
        )
        hours = [r[0].hour for r in series.hour_spine(counts).orderBy("pickup_hour").collect()]
        assert hours == [1, 2, 3, 4]
        raw = _trips(spark, [("2024-03-10 02:30:00", "2024-03-10 02:40:00", "7")])
        assert validate.kept_trips(raw).first()["pickup_hour"] == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_top_k_ties_go_to_smaller_keys(spark):
    totals = spark.createDataFrame([(k, 10) for k in [9, 4, 7, 2]], "pickup_location_id bigint, rides bigint")
    got = [tuple(r) for r in rank.top_k(totals, "pickup_location_id", "rides", 3).collect()]
    assert got == [(1, 2, 10), (2, 4, 10), (3, 7, 10)]


def test_previous_month():
    assert archives.previous_month("2024-01-15") == "202312"
    assert archives.previous_month("2024-03-31") == "202402"
    assert archives.next_month_start("202412") == dt.date(2025, 1, 1)


def _preds(spark, rows):
    return spark.createDataFrame(rows, "location_id bigint, predicted_rides bigint, prediction_time timestamp")


T0 = dt.datetime(2024, 5, 1, 10, 0, 30, 999999, tzinfo=dt.timezone.utc)
T1 = T0 + dt.timedelta(hours=1)


def test_latest_snapshot_and_latest_per_key(spark):
    from ridecast.operators.feature_log import latest_per_key

    p = _preds(spark, [(1, 5, T0), (1, 6, T1), (2, 7, T0)])
    snap = reports.latest_report(p).collect()
    assert [(r.location_id, r.position, r.as_of) for r in snap] == [(1, 1, "2024-05-01 11:00:30")]
    assert latest_per_key(p, "location_id", "prediction_time").count() == 2


def test_as_of_is_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        p = _preds(spark, [(1, 5, dt.datetime(2024, 11, 3, 5, 30, tzinfo=dt.timezone.utc))])
        assert p.select(utc_text(F.col("prediction_time"))).first()[0] == "2024-11-03 05:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_pivot_and_compare_fail_on_duplicate_pairs(spark):
    p = _preds(spark, [(1, 5, T0), (1, 6, T0), (2, 1, T0)])
    with pytest.raises(Exception):
        reports.pivot_series(p).collect()
    with pytest.raises(Exception):
        reports.compare_report(p).collect()


def test_compare_report_with_fewer_locations_and_gaps(spark):
    p = _preds(spark, [(1, 5, T0), (1, 6, T1), (2, 7, T0)])
    rows = {r.prediction_time: r for r in reports.compare_report(p).collect()}
    assert len(rows) == 2
    for r in rows.values():
        assert (r.location_1, r.location_2, r.location_3) == (1, 2, None)
    later = [r for r in rows.values() if r.rides_1 == 6][0]
    assert later.rides_2 is None


def test_trend_counts_rows_not_hours(spark):
    rows = [(6140, i, T0 + dt.timedelta(hours=2 * i)) for i in range(30)]
    out = reports.trend(_preds(spark, rows), 6140, 24).orderBy("position").collect()
    assert len(out) == 24 and out[0].predicted_rides == 6 and out[-1].position == 24


def test_noise_clip_truncate(spark):
    df = spark.createDataFrame([(2.9, 0), (0.5, -2), (1.2, 2), (None, 0)], "raw double, noise int")
    got = [r[0] for r in df.select(noisy_count(F.col("raw"), F.col("noise"))).collect()]
    assert got == [2, 0, 3, None]


def test_mean_absolute_error(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 5.0)], "target int, p double")
    assert mean_absolute_error(df, "target", "p").first()["mae"] == 1.0


def test_keyed_upsert(spark, tmp_path):
    from ridecast.plans.predictions import PREDICTIONS_SCHEMA

    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    table = KeyedTable(spark, str(tmp_path / "t"), PREDICTIONS_SCHEMA, ("location_id", "prediction_time"), "prediction_time")
    table.overwrite(spark.createDataFrame([(1, 5, t0), (2, 6, t0)], PREDICTIONS_SCHEMA))
    batch = spark.createDataFrame([(1, 9, t0), (1, 7, t1)], PREDICTIONS_SCHEMA)
    table.upsert(batch)
    want = sorted([(1, 9, t0), (1, 7, t1), (2, 6, t0)])

    def stored():
        return sorted((r[0], r[1], r[2].replace(tzinfo=dt.timezone.utc)) for r in table.read().collect())

    assert stored() == want
    table.upsert(batch)
    assert stored() == want
    with pytest.raises(DuplicateKeyError):
        table.upsert(spark.createDataFrame([(3, 1, t1), (3, 2, t1)], PREDICTIONS_SCHEMA))
    assert stored() == want


def test_archive_summary_first_csv(spark):
    listing = spark.createDataFrame(
        [("a.zip", 0, "notes.txt", "202401", 1), ("a.zip", 1, "a.csv", "202401", 1), ("a.zip", 2, "b.csv", "202401", 1),
         ("b.zip", 0, "S.CSV", "202402", 1)],
        "archive string, position int, member string, month string, size_bytes bigint",
    )
    got = {r.archive: (r.first_member, r.csv_members) for r in archives.archive_summary(listing).collect()}
    assert got == {"a.zip": ("a.csv", 2), "b.zip": (None, 0)}


def test_time_bounds_without_kept_rows(spark):
    raw = _trips(spark, [(None, f"{DAY} 01:00:00", "5905"), (f"{DAY} 01:00:00", "junk", "5905")])
    row = series.time_bounds(validate.trip_locations(raw)).first()
    assert (row.first_hour, row.last_hour, row.hours, row.kept) == (None, None, 0, 0)
    assert series.hour_spine(series.hourly_counts(validate.trip_locations(raw))).count() == 0


def test_a_trip_with_a_wrong_year_can_be_left_out_of_the_series(spark):
    from ridecast.operators import series

    hour = lambda text: dt.datetime.fromisoformat(text)
    cells = [(hour("2024-01-02 03:00:00"), 1, 2), (hour("2024-01-04 01:00:00"), 2, 1)]
    make = lambda rows: spark.createDataFrame(rows, "pickup_hour timestamp_ntz, pickup_location_id bigint, rides bigint")
    usual, stretched = make(cells), make([*cells, (hour("1900-01-01 00:00:00"), 3, 1)])
    want = sorted(series.dense_series(usual).collect())
    assert len(want) == 2 * 47 and sum(r.rides for r in want) == 3
    assert sorted(series.dense_series(series.within(stretched, hour("2023-01-01 00:00:00"), None)).collect()) == want
    assert series.within(stretched, None, hour("2000-01-01 00:00:00")).count() == 1
    hours = int((cells[1][0] - hour("1900-01-01 00:00:00")).total_seconds()) // 3600 + 1
    assert series.hour_spine(stretched).count() == hours
    assert series.dense_series(stretched).count() == 3 * hours
