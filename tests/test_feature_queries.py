"""Feature-table queries against their reference SQL."""

import pytest
from compare import assert_same

from ridecast.plans import feature_runs, feature_runs_sql, features, features_sql, predictions, predictions_sql


def _cases(module):
    return [n[: -len("_SQL")].lower() for n in dir(module) if n.endswith("_SQL")]


@pytest.mark.parametrize("name", _cases(features_sql))
def test_feature_queries(spark, sf001, name):
    assert_same(getattr(features, name)(spark, sf001), sf001, getattr(features_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", _cases(features_sql))
def test_feature_queries_on_dirty_tables(spark, odd, name):
    assert_same(getattr(features, name)(spark, odd), odd, getattr(features_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", _cases(predictions_sql))
def test_prediction_reports(spark, sf001, name):
    assert_same(getattr(predictions, name)(spark, sf001), sf001, getattr(predictions_sql, f"{name.upper()}_SQL"))


def test_feature_job(spark, sf001):
    assert_same(feature_runs.feature_job(spark, sf001), sf001, feature_runs_sql.FEATURE_JOB_SQL)


def test_feature_job_rerun_leaves_table_unchanged(spark, sf001, tmp_path):
    out = str(tmp_path / "features")
    first = sorted(feature_runs.feature_job(spark, sf001, output=out).collect())
    again = sorted(feature_runs.feature_job(spark, sf001, output=out).collect())
    assert first == again
    assert feature_runs.feature_table(spark, out).read().count() == len(first)


def test_feature_log_upsert_rerun_is_stable(spark, sf001, tmp_path):
    out = str(tmp_path / "table")
    first = sorted(features.feature_log_upsert(spark, sf001, output=out).collect())
    assert sorted(features.feature_log_upsert(spark, sf001, output=out).collect()) == first


def test_holdout_split_share(spark, sf001):
    rows = features.holdout_split(spark, sf001).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in rows}
    total = sum(counts.values())
    assert abs(counts["test"] / total - 0.1) <= 0.03


def test_backfill_equals_one_run_per_month(spark, sf001, tmp_path):
    import datetime as dt

    from ridecast.sources import archives
    from ridecast.sources.tables import read_trip_files

    months = sorted(r[0] for r in read_trip_files(spark, sf001).select("month").distinct().collect())
    expected = []
    for m in months:
        start = archives.next_month_start(m)
        run_ts = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
        out = str(tmp_path / f"run-{m}")
        expected += feature_runs.feature_job(spark, sf001, as_of=start, run_ts=run_ts, output=out).collect()
    got = feature_runs.feature_job_backfill(spark, sf001, output=str(tmp_path / "backfill")).collect()
    assert sorted(got) == sorted(expected) and len(got) == 3 * len(months)


def test_predictions_pivot_matches_long_table(spark, sf001):
    wide = predictions.predictions_pivot(spark, sf001).collect()
    long = predictions.read_predictions(spark, sf001).collect()
    want = {(r.prediction_time, str(r.location_id)): r.predicted_rides for r in long}
    locations = {str(r.location_id) for r in long}
    got = {}
    for row in wide:
        d = row.asDict()
        assert set(d) == locations | {"prediction_time"}
        for loc in locations:
            if d[loc] is not None:
                got[(d["prediction_time"], loc)] = d[loc]
    assert got == want
    assert len(wide) == len({r.prediction_time for r in long})
