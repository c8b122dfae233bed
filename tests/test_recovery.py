"""Table writes that are cut off at different points, then taken up again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridecast.plans import predictions
from ridecast.sources.store import KeyedTable
from ridecast.streaming import jobs

# Stored rows below are made up for the tests.
UTC = dt.timezone.utc


def _rows(spark, *rows):
    data = [(loc, rides, dt.datetime(2024, 5, day, 6, tzinfo=UTC)) for loc, rides, day in rows]
    return spark.createDataFrame(data, predictions.PREDICTIONS_SCHEMA)


def _stored(table):
    return sorted((r.location_id, r.predicted_rides) for r in table.read().collect())


def test_a_write_cut_off_while_replacing_dates_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    table = predictions.predictions_table(spark, str(tmp_path / "t"))
    table.upsert(_rows(spark, (1, 10, 1), (2, 20, 1), (3, 30, 2)))
    whole_apply = KeyedTable._apply

    def lose_the_date(self, staging):
        # what a kill between Spark's delete and its move leaves behind
        nothing = spark.createDataFrame([], predictions.PREDICTIONS_SCHEMA)
        nothing.write.mode("overwrite").parquet(f"{self.path}/event_date=2024-05-01")
        raise KeyboardInterrupt

    monkeypatch.setattr(KeyedTable, "_apply", lose_the_date)
    with pytest.raises(KeyboardInterrupt):
        table.upsert(_rows(spark, (1, 11, 1)))
    assert _stored(table) == [(3, 30)]
    monkeypatch.setattr(KeyedTable, "_apply", whole_apply)
    table.upsert(_rows(spark, (4, 40, 3)))
    assert _stored(table) == [(1, 11), (2, 20), (3, 30), (4, 40)]
    table.upsert(_rows(spark, (1, 12, 1)))
    table.recover()
    assert _stored(table) == [(1, 12), (2, 20), (3, 30), (4, 40)]


def test_only_dates_of_the_batch_are_rewritten_and_emptied_dates_are_empty(spark, tmp_path):
    table = predictions.predictions_table(spark, str(tmp_path / "t"))
    table.upsert(_rows(spark, (1, 10, 1), (3, 30, 2)))
    other = sorted(p.name for p in (tmp_path / "t" / "event_date=2024-05-02").iterdir())
    gone = _rows(spark, (1, 0, 1))
    table.replace_keys(gone, gone.limit(0))
    assert _stored(table) == [(3, 30)]
    assert sorted(p.name for p in (tmp_path / "t" / "event_date=2024-05-02").iterdir()) == other


def test_a_half_written_snapshot_is_ignored_and_replaced(spark, tmp_path, monkeypatch):
    base = str(tmp_path)

    def run():
        jobs.run_available(jobs.latest_predictions_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/ck"))
        return sorted((r.location_id, r.predicted_rides) for r in jobs.read_snapshot(spark, f"{base}/out/snapshot").collect())

    _rows(spark, (1, 10, 4), (2, 20, 4)).write.parquet(f"{base}/landing/a")
    assert run() == [(1, 10), (2, 20)]
    _rows(spark, (9, 90, 3), (3, 30, 4)).write.parquet(f"{base}/landing/b")
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "write_marker", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            run()
    assert jobs.read_snapshot(spark, f"{base}/out/snapshot").where(F.col("location_id") == 3).isEmpty()
    assert run() == [(1, 10), (2, 20), (3, 30)]
