"""Rolling-origin backtest folds.

A fold for lag ``L`` trains on every panel row up to the grid date that has
exactly ``L`` grid dates after it.  The grid spans the panel-wide first and
last date, so every node gets the same cut.  Folds are produced in one pass:
each panel row is paired with the requested lags and kept where it falls
inside the fold; the per-lag cut dates are a table of one row per lag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.functions import frequency
from hiercast.operators.packed import is_packed


def panel_span(panel: DataFrame, time: str = "ds") -> DataFrame:
    """One row: the panel's first and last date."""
    if is_packed(panel, time):
        return panel.agg(F.min(F.get(time, F.lit(0))).alias("start"), F.max(F.element_at(time, -1)).alias("end"))
    return panel.agg(F.min(time).alias("start"), F.max(time).alias("end"))


def _check_lags(lags: Sequence[int]) -> list[int]:
    lags = [int(lag) for lag in lags]
    if any(lag < 0 for lag in lags):
        raise ValueError("lags must be zero or positive")
    return lags


def fold_cutoffs(span: DataFrame, lags: Sequence[int], freq: str = "D") -> DataFrame:
    """``(lag, train_end, n_grid)`` per lag from a one-row span.

    ``train_end`` is null when the grid has ``lag`` or fewer dates (an empty
    fold); lag 0 keeps the whole grid.
    """
    lags = _check_lags(lags)
    g = frequency.grid("start", "end", freq)
    return span.select(F.explode(F.array(*[F.lit(lag).cast("bigint") for lag in lags])).alias("lag"), g.alias("_grid")).select(
        "lag",
        frequency.train_end("_grid", F.col("lag").cast("int")).alias("train_end"),
        F.size("_grid").cast("bigint").alias("n_grid"),
    )


def with_lags(panel: DataFrame, cutoffs: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Every panel row once per lag, with that fold's ``train_end``.

    The cut table has one row per lag, so the broadcast is bounded by the
    number of requested lags.
    """
    lags = _check_lags(lags)
    paired = panel.withColumn("lag", F.explode(F.array(*[F.lit(lag).cast("bigint") for lag in lags])))
    return paired.join(F.broadcast(cutoffs.select("lag", "train_end")), "lag")


def training_folds(panel: DataFrame, lags: Sequence[int], freq: str = "D", time: str = "ds") -> DataFrame:
    """Training rows of every fold: the panel rows up to each lag's cut, keyed by ``lag``."""
    cutoffs = fold_cutoffs(panel_span(panel, time), lags, freq)
    return with_lags(panel, cutoffs, lags).where(F.col(time) <= F.col("train_end")).drop("train_end")


def holdout_rows(panel: DataFrame, lags: Sequence[int], freq: str = "D", time: str = "ds") -> DataFrame:
    """The complement of the folds: panel rows after each lag's cut (what is forecast)."""
    cutoffs = fold_cutoffs(panel_span(panel, time), lags, freq)
    return with_lags(panel, cutoffs, lags).where(
        F.col("train_end").isNull() | (F.col(time) > F.col("train_end"))
    ).drop("train_end")
