"""Releases, audit, bike needs and month ranges against reference SQL."""

import pytest
from compare import assert_same, connect
from pyspark.sql import functions as F

from ridecast.plans import feature_history, features, usage
from ridecast.plans.history_sql import DAILY_BIKE_NEEDS_SQL, FEATURE_TABLE_RELEASES_SQL, PREDICTION_INPUTS_AUDIT_SQL
from ridecast.plans.trips_sql import JUDGED_TRIPS_CTE, _location


def test_releases_stay_readable(spark, sf001, tmp_path):
    out = str(tmp_path)
    assert_same(feature_history.feature_table_releases(spark, sf001, out), sf001, FEATURE_TABLE_RELEASES_SQL)
    table = feature_history.released_features(spark, out)
    last = table.versions().agg(F.max("version")).first()[0]
    whole, want = table.read(last).drop("month", "change"), features.feature_log_upsert(spark, sf001)
    assert whole.exceptAll(want).isEmpty() and whole.count() == want.count()
    feature_history.feature_table_releases(spark, sf001, out)
    assert table.versions().count() == last and table.read(1).where("change != 'new'").isEmpty()
    with pytest.raises(ValueError):
        table.read(last + 1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_and_bike_needs(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(feature_history.prediction_inputs_audit(spark, root), root, PREDICTION_INPUTS_AUDIT_SQL)
    assert_same(usage.daily_bike_needs(spark, root), root, DAILY_BIKE_NEEDS_SQL)


def test_month_ranges_come_from_summaries(spark, sf001, tmp_path):
    out = str(tmp_path / "months")
    usage.month_range_report(spark, sf001, out, ["202401", "202402"])
    rows = usage.month_range_report(spark, sf001, out, ["202403", "202402"]).collect()
    assert len(rows) == 6
    sql = f"""WITH {JUDGED_TRIPS_CTE} SELECT month, epoch_us(e_ts - s_ts) / 1e6 AS seconds, pickup_location_id AS a, {_location('end_station_id')} AS b
              FROM kept JOIN file_month USING (source_file)"""
    trips = connect(sf001).execute(sql).df()
    for r in rows:
        part = trips[(trips.month >= r.first_month) & (trips.month <= r.last_month)]
        assert r.trips == len(part)
        assert r.approx_routes == pytest.approx(len(part.dropna()[["a", "b"]].drop_duplicates()), rel=0.05)
        for q, value in ((0.5, r.approx_median_seconds), (0.95, r.approx_p95_seconds)):
            assert (part.seconds < value).mean() <= q + 0.01 and (part.seconds <= value).mean() >= q - 0.01
