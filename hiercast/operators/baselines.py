"""Naive and seasonal naive forecasts as pure DataFrame jobs.

Seasonal naive with season ``m`` repeats the last ``m`` observations of each
series: step ``k`` takes the value ranked ``m - ((k - 1) mod m)`` from the
end.  Only the last ``m`` rows per series are needed, so the plan is a
window top-``m`` (Spark pushes the limit below the shuffle) followed by an
explode of each kept row into the steps it serves; no join is needed.
Naive is the ``m = 1`` case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiercast.functions import frequency
from hiercast.operators.packed import is_packed


def stamp_cutoff(fcst: DataFrame, fold_keys: Sequence[str], time: str = "ds") -> DataFrame:
    """Add ``cutoff``: the earliest forecast date of the whole fold.

    One row per fold key is computed with a partial aggregation and sent to
    every task, so the forecasts are not shuffled and a fold never lands in one task.
    """
    fold_keys = list(fold_keys)
    if not fold_keys:
        return _stamp_global(fcst, time)
    first = fcst.groupBy(*fold_keys).agg(F.min(time).alias("cutoff"))
    return fcst.join(F.broadcast(first), fold_keys)  # one row per fold


def _stamp_global(fcst: DataFrame, time: str) -> DataFrame:
    return fcst.withColumn("cutoff", fcst.agg(F.min(time)).scalar())


def packed_seasonal_naive(
    train: DataFrame, horizon: int, season_length: int, freq: str = "D", keys: Sequence[str] = ("lag", "unique_id"), time: str = "ds", value: str = "y"
) -> DataFrame:
    """The forecasts of :func:`seasonal_naive` for a packed panel, one row per series: ``ds`` and ``y_hat`` are arrays."""
    m = int(season_length)
    kept = train.select(
        *keys, F.element_at(time, -1).alias("_last"), F.slice(value, -F.least(F.size(value), F.lit(m)), F.lit(m)).alias("_season")
    )
    # Step k repeats the value that lies as far from the end of the season as k does.
    at = lambda k: F.size("_season") - m + (k - 1) % m
    steps = kept.withColumn("_steps", F.filter(F.sequence(F.lit(1), F.lit(int(horizon))), lambda k: at(k) >= 0))
    return steps.select(
        *keys, F.transform("_steps", lambda k: frequency.step_forward("_last", k, freq)).alias(time),
        F.transform("_steps", lambda k: F.get("_season", at(k)).cast("double")).alias("y_hat"),
    )


def seasonal_naive(
    train: DataFrame,
    horizon: int,
    season_length: int,
    freq: str = "D",
    keys: Sequence[str] = ("lag", "unique_id"),
    time: str = "ds",
    value: str = "y",
) -> DataFrame:
    """``keys..., ds, y_hat`` for ``horizon`` steps after each series' last date."""
    if horizon < 1 or season_length < 1:
        raise ValueError("horizon and season length must be positive")
    keys = list(keys)
    m, h = int(season_length), int(horizon)
    if is_packed(train, value):
        fcst = packed_seasonal_naive(train, h, m, freq, keys, time, value)
        return fcst.select(*keys, F.inline(F.arrays_zip(time, "y_hat")))
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    last = (
        train.select(*keys, time, value)
        .withColumn("_r", F.row_number().over(w))
        .withColumn("_last", F.first(time).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("_r") <= m)
    )
    # Row ranked r (1 = last) serves the steps k = m - r + 1, m - r + 1 + m, ... up to h.
    first_step = F.lit(m + 1) - F.col("_r")
    steps = F.when(first_step <= h, F.sequence(first_step, F.lit(h), F.lit(m))).otherwise(F.array().cast("array<int>"))
    return last.select(
        *keys,
        F.explode(steps).alias("_k"),
        "_last",
        F.col(value).cast("double").alias("y_hat"),
    ).select(*keys, frequency.step_forward("_last", F.col("_k"), freq).alias(time), "y_hat")


def naive(train: DataFrame, horizon: int, freq: str = "D", keys: Sequence[str] = ("lag", "unique_id"), time: str = "ds", value: str = "y") -> DataFrame:
    """Repeat each series' last value ``horizon`` times."""
    return seasonal_naive(train, horizon, 1, freq, keys, time, value)
