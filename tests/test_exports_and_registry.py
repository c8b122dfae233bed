"""Real-world CSV exports, model registries that grow, and wide reports."""

import datetime as dt
import zipfile

import duckdb
import pytest

from ridecast.model.registry import RUNS_SCHEMA, ModelRegistry
from ridecast.operators.reports import pivot_series
from ridecast.plans.predictions import prediction_accuracy_report
from ridecast.sources.csv_exports import read_trip_exports
from ridecast.sources.zip_archives import CSV_COLUMNS, scan_archives

# a made-up trip whose station name needs quoting
TRIP = {c: "" for c in CSV_COLUMNS} | {
    "ride_id": "r1", "started_at": "2024-01-02 07:00:00", "ended_at": "2024-01-02 07:09:00", "start_station_name": '"Foo ""Bar"", Baz"', "start_station_id": "11.5", "end_station_id": '""',
}


def export(columns):
    return ",".join(columns) + "\n" + ",".join(TRIP.get(c, "x") for c in columns) + "\n"


LAYOUTS = {"plain": CSV_COLUMNS, "reversed": CSV_COLUMNS[::-1], "extra": ("more", *CSV_COLUMNS)}


@pytest.mark.parametrize("kind", ["csv", "zip"])
def test_exports_are_read_by_column_name(spark, tmp_path, kind):
    for name, columns in LAYOUTS.items():
        if kind == "csv":
            (tmp_path / f"{name}.csv").write_text(export(columns))
        else:
            with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as archive:
                archive.writestr(f"{name}.csv", export(columns))
    rows = (read_trip_exports if kind == "csv" else scan_archives)(spark, str(tmp_path)).collect()
    assert {r.source_file for r in rows} == {f"{name}.csv" for name in LAYOUTS} and len(rows) == 3
    for r in rows:
        assert (r.ride_id, r.start_station_name, r.start_station_id, r.ended_at) == ("r1", 'Foo "Bar", Baz', "11.5", TRIP["ended_at"])
        assert r.end_station_id == "" and r.end_station_name is None


def test_export_without_station_column_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ride_id,started_at,ended_at\n1,2,3\n")
    with pytest.raises(ValueError, match="start_station_id"):
        read_trip_exports(spark, str(tmp_path))


def test_registry_keeps_runs_and_skips_interrupted_saves(spark, tmp_path):
    run = lambda version: spark.createDataFrame([("m", version, None, {"mae": 1.0}, "", "", dt.datetime(2024, 1, 1))], RUNS_SCHEMA)
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    registry.seed(run(9))
    registry.append(run(registry.next_version("m")))
    registry.seed(run(9))
    assert [r.version for r in registry.versions("m").collect()] == [9, 10]
    (tmp_path / "registry/models/m/v11").mkdir(parents=True)
    assert registry.next_version("m") == 12 and registry.latest_version("m") == 10


def test_pivot_has_a_column_for_every_location(spark):
    preds = spark.range(10_001).selectExpr("id AS location_id", "id AS predicted_rides", "timestamp '2024-01-01 00:00:00' AS prediction_time")
    assert len(pivot_series(preds).columns) == 10_002


def test_prediction_accuracy(spark, sf001):
    rows = prediction_accuracy_report(spark, sf001).toPandas()
    stored = duckdb.sql(f"SELECT count(*) FROM '{sf001}/ride_predictions.parquet'").fetchall()[0][0]
    assert len(rows) == stored and rows.actual_rides.notna().any() and rows.actual_rides.isna().any()
    local = rows.prediction_time.dt.tz_localize("UTC").dt.tz_convert("America/New_York").dt.tz_localize(None).dt.floor("h")
    assert (local == rows.target_hour).all()
    assert rows.error.abs().groupby(rows.location_id).transform("mean").equals(rows.location_mae) or (
        (rows.error.abs().groupby(rows.location_id).transform("mean") - rows.location_mae).abs().max() < 1e-9
    )


def test_prediction_accuracy_in_other_session_zones(spark, odd):
    known = lambda: sorted((r.location_id, r.target_hour, r.predicted_rides, -1 if r.actual_rides is None else r.actual_rides) for r in prediction_accuracy_report(spark, odd).collect())
    want = known()
    try:
        for zone in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert known() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
