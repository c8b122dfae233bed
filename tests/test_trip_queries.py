"""Trip queries against their reference SQL, on regular and on dirty (odd) tables."""

import pytest
from compare import assert_same

from ridecast.plans import trips, trips_sql

CASES = [n[: -len("_SQL")].lower() for n in dir(trips_sql) if n.endswith("_SQL")]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(trips, name)(spark, sf001), sf001, getattr(trips_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize(
    "name", ["trips_quarantine", "hourly_counts", "station_key_normalize", "station_id_collisions", "trips_ingest"]
)
def test_matches_reference_sql_on_dirty_tables(spark, odd, name):
    assert_same(getattr(trips, name)(spark, odd), odd, getattr(trips_sql, f"{name.upper()}_SQL"))


def test_counts_do_not_depend_on_session_time_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(trips.hourly_counts(spark, sf001), sf001, trips_sql.HOURLY_COUNTS_SQL)
        assert_same(trips.hour_spine(spark, sf001), sf001, trips_sql.HOUR_SPINE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ingest_and_quarantine_account_for_every_row(spark, sf001):
    raw = trips.read_trips(spark, sf001).count()
    kept = trips.trips_ingest(spark, sf001).count()
    rejected = trips.trips_quarantine(spark, sf001).count()
    assert kept + rejected == raw


def test_dense_series_laws(spark, sf001):
    dense = trips.dense_hourly_series(spark, sf001)
    bounds = trips.trip_time_bounds(spark, sf001).first()
    locations = trips.location_ride_totals(spark, sf001).count()
    assert dense.count() == bounds["hours"] * locations
    assert dense.agg({"rides": "sum"}).first()[0] == bounds["kept"]


def test_approx_active_locations_within_error(spark, sf001):
    from pyspark.sql import functions as F

    from ridecast.operators import validate

    got = {r["month"]: r for r in trips.approx_active_locations(spark, sf001).collect()}
    kept = validate.with_file_month(
        validate.kept_trips(trips.read_trips(spark, sf001)), trips.read_trip_files(spark, sf001)
    )
    exact = kept.groupBy("month").agg(F.count(F.lit(1)).alias("kept"), F.countDistinct("pickup_location_id").alias("n"))
    for r in exact.collect():
        assert got[r["month"]]["kept"] == r["kept"]
        assert abs(got[r["month"]]["approx_locations"] - r["n"]) <= 0.05 * r["n"]


def test_ingest_rerun_replaces_months(spark, sf001, tmp_path):
    out = str(tmp_path / "trips")
    first = trips.trips_ingest(spark, sf001, output=out).count()
    assert trips.trips_ingest(spark, sf001, output=out).count() == first


def test_previous_month_trips_for_another_date(spark, sf001):
    from compare import connect

    got = trips.previous_month_trips(spark, sf001, as_of="2024-03-31")
    want = connect(sf001).execute(
        "SELECT count(*) FROM trips WHERE source_file IN (SELECT member FROM trip_files WHERE month = '202402')"
    ).fetchone()[0]
    assert got.count() == want > 0
    assert {r.month for r in got.select("month").distinct().collect()} == {"202402"}
    assert trips.previous_month_trips(spark, sf001, as_of="2024-01-15").count() == 0
