"""Daily panels with one row per series.

A packed panel holds the same observations as a long one, but ``ds`` and ``y``
are arrays in date order.  Its rows are as many as the series, so a job that
needs a series as a whole (its last season, its day-to-day changes, a fitted
model) reads one row instead of shuffling and sorting one row per day.  The
operators of a backtest take either kind.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiercast.session import ship_package


def is_packed(panel: DataFrame, value: str = "y") -> bool:
    return isinstance(panel.schema[value].dataType, T.ArrayType)


def unpack(panel: DataFrame, value: str = "y") -> DataFrame:
    """One row per series and day; a long panel stays as it is."""
    if not is_packed(panel, value):
        return panel
    others = [c for c in panel.columns if c not in ("ds", value)]
    each = panel.select(*others, F.col("ds").alias("_days"), F.posexplode(value).alias("_at", value))
    return each.select(*others, F.get("_days", F.col("_at")).alias("ds"), value)


def count_until(last: Column) -> Column:
    """How many days are not after ``last``; mostly it is one of them, which is found faster than by comparing."""
    at = F.array_position("ds", last)
    return F.when(at > 0, at.cast("int")).otherwise(F.size(F.filter("ds", lambda day: day <= last)))


def until(panel: DataFrame, last: Column) -> DataFrame:
    """The days up to ``last``; series without any are left out."""
    if not is_packed(panel):
        return panel.where(F.col("ds") <= last)
    counted = panel.withColumn("_n", count_until(last)).where(F.col("_n") > 0)
    return counted.withColumns({c: F.slice(c, F.lit(1), F.col("_n")) for c in ("ds", "y")}).drop("_n")


def since(panel: DataFrame, last: Column) -> DataFrame:
    """The days after ``last``; series without any are left out."""
    if not is_packed(panel):
        return panel.where(F.col("ds") > last)
    counted = panel.withColumn("_n", F.size("ds") - count_until(last)).where(F.col("_n") > 0)
    return counted.withColumns({c: F.slice(c, F.size(c) - F.col("_n") + 1, F.col("_n")) for c in ("ds", "y")}).drop("_n")


def after(panel: DataFrame, last: Column) -> DataFrame:
    """The days after ``last``, one row per series and day."""
    return unpack(since(panel, last))


def sum_periods(panel: DataFrame, period: Sequence[int]) -> DataFrame:
    """Packed ``panel`` with ``y`` summed by period; ``period`` has a number from 0 on for each place of ``y``."""
    ship_package(panel.sparkSession)
    order, days = np.argsort(period, kind="stable"), len(period)
    starts = np.flatnonzero(np.diff(np.asarray(period)[order], prepend=-1))

    def sums(values: pa.Array) -> pa.Array:
        y = np.add.reduceat(values.flatten().to_numpy(zero_copy_only=False).reshape(-1, days)[:, order], starts, axis=1)
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(starts), y.ravel())

    return panel.withColumn("y", F.arrow_udf(sums, "array<double>")("y"))


def _add_on_days(days: pa.Array, values: pa.Array, changed: pa.Array, deltas: pa.Array) -> pa.Array:
    """Each series' ``values`` with ``deltas`` added on the ``changed`` days; other days of ``changed`` don't count."""
    dated = lambda dates: np.repeat(np.arange(len(dates)), dates.value_lengths().to_numpy()) * (1 << 32) + dates.flatten().to_numpy()
    own, wanted, y = dated(days), dated(changed), values.flatten().to_numpy(zero_copy_only=False).copy()
    at = np.searchsorted(own, wanted)
    found = np.append(own, -1)[at] == wanted
    np.add.at(y, at[found], deltas.flatten().to_numpy()[found])
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(values.value_lengths().to_numpy())).astype(np.int32), y)


def add_changes(panel: DataFrame, changes: DataFrame, keys: Sequence[str] = ("unique_id",)) -> DataFrame:
    """Packed ``panel`` with the ``delta`` of each row ``keys..., ds, delta`` of ``changes`` added to ``y`` on its day."""
    ship_package(panel.sparkSession)
    dated = F.collect_list(F.struct(F.unix_date("ds").alias("day"), F.coalesce("delta", F.lit(0.0)).alias("delta")))
    per_series = changes.groupBy(*keys).agg(dated.alias("_changes"))  # at most one entry per day
    both = panel.join(per_series.hint("merge"), list(keys), "left")
    days, known = F.transform("ds", F.unix_date), F.col("_changes").isNotNull()
    listed = lambda field, kind: F.when(known, F.col("_changes")[field]).otherwise(F.array().cast(kind))
    added = F.arrow_udf(_add_on_days, "array<double>")(days, "y", listed("day", "array<int>"), listed("delta", "array<double>"))
    return both.withColumn("y", added).drop("_changes")
