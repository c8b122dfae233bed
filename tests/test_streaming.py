"""Streaming jobs on small landing folders built by the tests, with restarts between arrivals."""

import datetime as dt
import zipfile

import pytest

from ridecast.operators import feature_log, lags, reports, series, validate
from ridecast.plans.ingest import read_kept, read_quarantine
from ridecast.plans.windows import windows_table
from ridecast.sources.tables import TRIP_FILES_SCHEMA, TRIPS_SCHEMA
from ridecast.sources.zip_archives import CSV_COLUMNS, scan_archives
from ridecast.streaming import jobs

# Trips, stations, predictions and log rows below are made up for the tests.
UTC = dt.timezone.utc


def _trip(i, start, minutes, code, source="m1.csv"):
    s = dt.datetime.fromisoformat(start)
    e = (s + dt.timedelta(minutes=minutes)).isoformat(sep=" ")
    return (f"r{i}", "classic_bike", s.isoformat(sep=" "), e, "n", code, None, None, None, None, None, None, "member", source)


ARRIVALS = [
    [_trip(1, "2024-02-10 08:10:00", 10, "10.2"), _trip(2, "2024-02-10 08:20:00", 10, "10.4"), _trip(3, "2024-02-10 09:00:00", 0, "10")],
    [_trip(4, "2024-01-02 07:00:00", 5, "11", "m2.csv"), _trip(5, "2024-02-10 08:59:00", 1, "9.6")],
    [_trip(6, "2024-02-10 08:30:00", 3, "JC013"), _trip(7, "2024-01-02 07:30:00", 5, "11", "m2.csv")],
]


def _land(spark, folder, i, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/arrival-{i:03d}")


def test_trip_streams_survive_restarts(spark, tmp_path):
    base = str(tmp_path)
    members = [("a.zip", 0, "m1.csv", "202402", 1)]
    listing = lambda: spark.createDataFrame(members, TRIP_FILES_SCHEMA)
    for i, rows in enumerate(ARRIVALS):
        if i == 1:  # the second archive is listed once the stream has run
            members.append(("b.zip", 0, "m2.csv", "202401", 1))
        _land(spark, f"{base}/landing", i, rows, TRIPS_SCHEMA)
        jobs.run_available(jobs.trips_ingest_stream(spark, f"{base}/landing", listing, f"{base}/trips", f"{base}/ck1"))
        jobs.run_available(jobs.hourly_counts_stream(spark, f"{base}/landing", f"{base}/counts", f"{base}/ck2"))
    jobs.run_available(jobs.hourly_counts_stream(spark, f"{base}/landing", f"{base}/counts", f"{base}/ck2"))
    kept = read_kept(spark, f"{base}/trips")
    months = {r.ride_id: r.month for r in kept.collect()}
    assert months == {"r1": "202402", "r2": "202402", "r4": "202401", "r5": "202402", "r7": "202401"} and kept.count() == 5
    assert {r.ride_id: r.reason for r in read_quarantine(spark, f"{base}/trips").collect()} == {
        "r3": "bad_duration", "r6": "bad_station"}
    all_rows = spark.createDataFrame([r for a in ARRIVALS for r in a], TRIPS_SCHEMA)
    want = sorted(tuple(r) for r in series.hourly_counts(validate.trip_locations(all_rows)).collect())
    got = sorted(tuple(r) for r in jobs.counts_table(spark, f"{base}/counts").read().collect())
    assert got == want
    assert (dt.datetime(2024, 2, 10, 8), 10, 3) in got


def _log_row(loc, hour, lag, target, written):
    return (loc, hour, *([lag] * 28), hour.hour, hour.weekday(), target, written)


def test_feature_log_stream_handles_late_and_conflicting_batches(spark, tmp_path):
    base = str(tmp_path)
    h = dt.datetime(2024, 3, 1, 5, tzinfo=UTC)
    w1, w2, w3 = (dt.datetime(2024, 3, d, tzinfo=UTC) for d in (2, 3, 4))
    arrivals = [
        [_log_row(1, h, 1, 1, w2), _log_row(2, h, 5, 5, w1)],
        [_log_row(1, h, 9, 9, w1), _log_row(2, h, 6, 6, w3), _log_row(2, h, 6, 6, w3)],
        [_log_row(2, h, 7, 7, w3), _log_row(3, h, None, 2, w1)],
    ]
    for i, rows in enumerate(arrivals):
        _land(spark, f"{base}/landing", i, rows, jobs.FEATURE_LOG_SCHEMA)
        jobs.run_available(jobs.feature_table_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/ck"))
    got = {r.pickup_location_id: r.target for r in jobs.current_feature_table(spark, f"{base}/out/current").read().collect()}
    all_rows = spark.createDataFrame([r for a in arrivals for r in a], jobs.FEATURE_LOG_SCHEMA)
    want = {r.pickup_location_id: r.target for r in feature_log.current_table(all_rows).collect()}
    assert got == want == {1: 1, 2: 5, 3: 2}


def test_latest_predictions_stream_ignores_older_runs(spark, tmp_path):
    base = str(tmp_path)
    t0, t1 = dt.datetime(2024, 5, 1, 10, tzinfo=UTC), dt.datetime(2024, 5, 1, 11, tzinfo=UTC)
    schema = "location_id bigint, predicted_rides bigint, prediction_time timestamp"
    arrivals = [[(1, 4, t1), (2, 9, t1)], [(1, 50, t0), (3, 1, t0)], [(3, 9, t1)]]
    for i, rows in enumerate(arrivals):
        _land(spark, f"{base}/landing", i, rows, schema)
        jobs.run_available(jobs.latest_predictions_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/ck"))
    got = sorted((r.location_id, r.position) for r in jobs.read_snapshot(spark, f"{base}/out/snapshot").collect())
    all_rows = spark.createDataFrame([r for a in arrivals for r in a], schema)
    want = sorted((r.location_id, r.position) for r in reports.latest_report(all_rows).collect())
    assert got == want == [(1, 3), (2, 1), (3, 2)]


def _csv(rows):
    lines = [",".join(CSV_COLUMNS)]
    lines += [",".join(rows_) for rows_ in rows]
    return ("\n".join(lines) + "\n").encode()


def test_zip_scan_reads_first_or_all_csv_members(spark, tmp_path):
    folder = tmp_path / "archives"
    folder.mkdir()
    row = ["x1", "classic_bike", "2024-01-01 00:10:00", "2024-01-01 00:20:00", '"Main St, North"', "5905.14",
           "", "", "40.1", "-73.9", "", "", "member"]
    quoted_empty = ["x2", "classic_bike", '""', "2024-01-01 00:20:00", '"multi\nline"', "", "", "", "", "", "", "", ""]
    with zipfile.ZipFile(folder / "202401-x.zip", "w") as zf:
        zf.writestr("notes.txt", "not a trip file")
        zf.writestr("a.csv", _csv([row, quoted_empty]))
        zf.writestr("B.CSV", "summary")
        zf.writestr("b.csv", _csv([row]))
    first = scan_archives(spark, str(folder)).orderBy("record").collect()
    assert [r.source_file for r in first] == ["a.csv", "a.csv"]
    assert first[0].start_station_name == "Main St, North" and first[0].end_station_name is None
    assert first[1].started_at == "" and first[1].start_station_id is None
    assert first[1].start_station_name == "multi\nline"
    everything = scan_archives(spark, str(folder), members="all")
    assert sorted(r.source_file for r in everything.collect()) == ["a.csv", "a.csv", "b.csv"]
    shipped = scan_archives(spark, str(folder), members="all", read="content")
    assert sorted(everything.collect()) == sorted(shipped.collect())


def test_csv_exports_keep_text_and_nulls(spark, tmp_path):
    from ridecast.sources.csv_exports import read_trip_exports

    row = ["x1", "classic_bike", "2024-01-01 00:10:00", "2024-01-01 00:20:00", '"Main St, North"', " 5905.14 ",
           "", "", "40.1", "-73.9", "", "", "Member "]
    blank = ["x2", "classic_bike", '""', "2024-01-01 00:20:00", "n", "", "", "", "", "", "", "", "member"]
    (tmp_path / "202401-a.csv").write_bytes(_csv([row, blank]))
    got = {r.ride_id: r for r in read_trip_exports(spark, str(tmp_path)).collect()}
    assert got["x1"].start_station_id == " 5905.14 " and got["x1"].member_casual == "Member "
    assert got["x1"].start_station_name == "Main St, North" and got["x1"].end_station_id is None
    assert got["x2"].started_at == "" and got["x2"].start_station_id is None
    assert got["x1"].source_file == "202401-a.csv"


def test_lag_windows_stay_current(spark, tmp_path):
    base = str(tmp_path)
    late = [[_trip(1, "2024-02-10 08:10:00", 10, "10"), _trip(2, "2024-02-11 13:20:00", 10, "10")],
            [_trip(3, "2024-02-10 20:00:00", 5, "10"), _trip(4, "2024-02-11 14:30:00", 5, "11")], [_trip(5, "2024-02-11 14:40:00", 5, "11")]]
    for i, rows in enumerate(late):
        _land(spark, f"{base}/landing", i, rows, TRIPS_SCHEMA)
        jobs.run_available(jobs.lag_windows_stream(spark, f"{base}/landing", f"{base}/lags", f"{base}/checkpoint"))
    counts = series.hourly_counts(validate.trip_locations(spark.createDataFrame([r for a in late for r in a], TRIPS_SCHEMA)))
    want = lags.lag_features(series.dense_series(counts)).unionByName(lags.newest_windows(counts, ahead=1))
    got = windows_table(spark, f"{base}/lags/windows").read()
    assert got.exceptAll(want).isEmpty() and got.count() == want.count() == 8


@pytest.mark.parametrize("stream", [jobs.hourly_counts_stream, jobs.lag_windows_stream])
def test_each_micro_batch_is_counted_once(spark, tmp_path, stream):
    base = str(tmp_path)
    for i, rows in enumerate(ARRIVALS):
        _land(spark, f"{base}/landing", i, rows, TRIPS_SCHEMA)
        query = jobs.run_available(stream(spark, f"{base}/landing", f"{base}/stored", f"{base}/checkpoint"))
        hours = series.hourly_counts(validate.trip_locations(spark.createDataFrame(rows, TRIPS_SCHEMA))).count()
        assert sum(operator.numRowsUpdated for progress in query.recentProgress for operator in progress.stateOperators) == hours
