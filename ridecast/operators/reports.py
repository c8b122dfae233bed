"""Reports over stored predictions (location_id, predicted_rides, prediction_time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.time import utc_text
from ridecast.operators import rank

KEY = "location_id"
TIME = "prediction_time"
VALUE = "predicted_rides"


def latest_snapshot(preds: DataFrame, time: str = TIME) -> DataFrame:
    """Rows at the table-wide newest time; a location absent from that run is not shown."""
    newest = preds.agg(F.max(time)).scalar()
    return preds.where(F.col(time) == newest)


def latest_report(preds: DataFrame) -> DataFrame:
    """The newest run, numbered by demand (ties to the smaller id), labelled with its UTC time."""
    snap = latest_snapshot(preds)
    position = F.row_number().over(Window.partitionBy(TIME).orderBy(F.col(VALUE).desc(), F.col(KEY).asc()))
    return snap.select(KEY, VALUE, TIME, position.cast("int").alias("position"), utc_text(F.col(TIME)).alias("as_of"))


def frequencies(preds: DataFrame) -> DataFrame:
    """Per location: number of runs and its first and last prediction time."""
    return preds.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("runs"), F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time")
    )


def compare_report(preds: DataFrame, k: int = 3) -> DataFrame:
    """The k most often predicted locations side by side, one row per prediction time.

    ``location_<r>`` holds the rank-r location on every row (null when fewer
    than r locations exist) and ``rides_<r>`` its prediction at that time.
    The ranking is computed once and its k ids (at most k rows) become
    literals, so the wide aggregation reads the predictions once more and
    the output schema is the same whatever the data.  A duplicated
    (location, time) pair of a chosen location fails the job.
    """
    top = rank.top_k(rank.key_frequencies(preds, KEY, "runs"), KEY, "runs", k)
    ids = [r[KEY] for r in top.orderBy("rank").select(KEY).collect()]
    ids += [None] * (k - len(ids))
    present = [i for i in ids if i is not None]
    chosen = preds.where(F.col(KEY).isin(present) if present else F.lit(False))
    cells = []
    for r, loc in enumerate(ids, start=1):
        at_rank = F.col(KEY) == F.lit(loc) if loc is not None else F.lit(False)
        count = F.count(F.when(at_rank, F.lit(1)))
        cells.append(
            F.when(count > 1, F.raise_error(F.lit(f"duplicate prediction for the rank-{r} location")))
            .otherwise(F.max(F.when(at_rank, F.col(VALUE))))
            .alias(f"rides_{r}")
        )
    wide = chosen.groupBy(TIME).agg(*cells)
    labels = [F.lit(loc).cast("bigint").alias(f"location_{r}") for r, loc in enumerate(ids, start=1)]
    return wide.select(TIME, *labels, *[f"rides_{r}" for r in range(1, k + 1)])


def trend(preds: DataFrame, location: int, n: int = 24) -> DataFrame:
    """One location's last ``n`` rows (whatever time they span), numbered oldest first."""
    if n < 1:
        raise ValueError("n must be positive")
    last = preds.where(F.col(KEY) == F.lit(location)).orderBy(F.col(TIME).desc()).limit(n)
    position = F.row_number().over(Window.orderBy(F.col(TIME).asc()))
    return last.select(TIME, VALUE, position.cast("int").alias("position"))


def pivot_series(preds: DataFrame, keys: list | None = None) -> DataFrame:
    """Wide table: one row per prediction time, one column per location (null where absent).

    A duplicated (location, time) pair fails the job instead of being folded
    into one cell.  Without ``keys`` there is a column for every stored location,
    in ascending order; only their distinct ids pass through the driver.
    """
    counted = preds.groupBy(TIME, KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.max(VALUE).alias("_v")
    )
    checked = counted.select(
        TIME,
        KEY,
        F.when(F.col("_n") > 1, F.raise_error(F.lit("duplicate (location_id, prediction_time) pair")))
        .otherwise(F.col("_v"))
        .alias(VALUE),
    )
    if keys is None:
        keys = [row[0] for row in preds.select(KEY).where(F.col(KEY).isNotNull()).distinct().orderBy(KEY).collect()]
    if not keys:
        return checked.select(TIME).distinct()
    return checked.groupBy(TIME).pivot(KEY, keys).agg(F.first(VALUE))
