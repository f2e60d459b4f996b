"""Forecast error metrics per series and their summaries.

``e = y - y_hat``.  The eight metrics follow the stage's definitions: the
symmetric error has no factor 2, and RMSSE divides RMSE by the mean absolute
one-step difference (not its square root of squares).  Division is IEEE, so
zero actuals give infinity or NaN instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiercast.functions.columns import ieee_div
from hiercast.operators.packed import count_until, is_packed
from hiercast.operators.quantiles import exact_median, to_long
from hiercast.session import ship_package

METRICS = ("mse", "mae", "rmse", "mape", "smape", "wape", "mase", "rmsse")


def one_step_diffs(panel: DataFrame, keys: Sequence[str] = ("unique_id",), time: str = "ds", value: str = "y") -> DataFrame:
    """``keys..., ds, y, _absdiff``: |y_t - y_(t-1)| between consecutive rows of each series."""
    if is_packed(panel, value):
        each = panel.select(*keys, F.col(time).alias("_days"), F.col(value).alias("_values"), F.posexplode(value).alias("_at", value))
        before = F.get("_values", F.col("_at") - 1)
        return each.select(*keys, F.get("_days", F.col("_at")).alias(time), value, F.abs(F.col(value) - before).alias("_absdiff"))
    w = Window.partitionBy(*keys).orderBy(time)
    return panel.withColumn("_absdiff", F.abs(F.col(value) - F.lag(value).over(w)))


def _change_sums(series: pa.Array, days: pa.Array) -> pa.Array:
    """Per series: the sum of the absolute one-step changes in its first ``days`` values, and their number without nulls."""
    sizes, flat = series.value_lengths().to_numpy(), series.flatten()
    starts, known = np.cumsum(sizes) - sizes, flat.is_valid().to_numpy(zero_copy_only=False)
    values = flat.cast(pa.float64()).fill_null(0.0).to_numpy()
    out = np.zeros((len(series), 2))
    for i, (start, n) in enumerate(zip(starts, days.to_numpy())):
        change, both = np.abs(np.diff(values[start : start + n])), known[start : start + n]
        both = both[1:] & both[:-1]
        out[i] = change[both].sum(), both.sum()
    return pa.ListArray.from_arrays(np.arange(len(series) + 1, dtype=np.int32) * 2, out.ravel())


def _packed_scale(series: DataFrame, keys: Sequence[str], value: str, days: Column) -> DataFrame:
    """``keys..., scale, n_train`` from the first ``days`` values of packed series, without a row per day."""
    ship_package(series.sparkSession)
    counted = series.select(*keys, F.col(value).alias("_values"), days.alias("_n")).where(F.col("_n") > 0)
    sums = counted.select(*keys, "_n", F.arrow_udf(_change_sums, "array<double>")("_values", "_n").alias("_sums"))
    total, number = F.sum(F.get("_sums", F.lit(0))), F.sum(F.get("_sums", F.lit(1)))
    return sums.groupBy(*keys).agg(F.when(number > 0, total / number).alias("scale"), F.sum("_n").alias("n_train"))


def naive_scale(train: DataFrame, keys: Sequence[str] = ("lag", "unique_id"), time: str = "ds", value: str = "y") -> DataFrame:
    """In-sample one-step naive MAE per series: the MASE/RMSSE scale, and the row count."""
    keys = list(keys)
    if is_packed(train, value):
        return _packed_scale(train, keys, value, F.size(value))
    return (
        one_step_diffs(train, keys, time, value)
        .groupBy(*keys)
        .agg(F.avg("_absdiff").alias("scale"), F.count(F.lit(1)).alias("n_train"))
    )


def fold_scales(panel: DataFrame, cutoffs: DataFrame, lags: Sequence[int], time: str = "ds", value: str = "y") -> DataFrame:
    """Scale of every fold from one pass of differences over the whole panel.

    A difference between consecutive rows belongs to a fold exactly when its
    later row does, so the panel is sorted once for all lags.
    """
    from hiercast.operators.backtest import with_lags

    if is_packed(panel, value):
        return _packed_scale(with_lags(panel, cutoffs, lags), ["lag", "unique_id"], value, count_until(F.col("train_end")))
    diffs = one_step_diffs(panel, ["unique_id"], time, value)
    return (
        with_lags(diffs, cutoffs, lags)
        .where(F.col(time) <= F.col("train_end"))
        .groupBy("lag", "unique_id")
        .agg(F.avg("_absdiff").alias("scale"), F.count(F.lit(1)).alias("n_train"))
    )


def _same_days(fcst: DataFrame, actuals: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Forecasts with the actual ``y`` of their days; where both are packed, only whole series are joined."""
    series = [k for k in keys if k in actuals.columns]
    # Stored forecasts are small files of many rows, which the optimizer would send to every task.
    if not is_packed(actuals):
        return fcst.hint("merge").join(actuals.select(*series, time, "y"), [*series, time], "inner")
    both = fcst.hint("merge").join(actuals.select(*series, F.col(time).alias("_days"), F.col("y").alias("_values")), series)
    if not is_packed(fcst, "y_hat"):
        dated = both.withColumn("_at", F.array_position("_days", F.col(time)).cast("int")).where(F.col("_at") > 0)
        return dated.select(*keys, "y_hat", F.get("_values", F.col("_at") - 1).alias("y"))
    found = lambda day, i: F.struct(F.array_position("_days", day).cast("int").alias("_at"), F.get("y_hat", i).alias("y_hat"))
    each = both.select(*keys, "_values", F.inline(F.transform(time, found))).where(F.col("_at") > 0)
    return each.select(*keys, "y_hat", F.get("_values", F.col("_at") - 1).alias("y"))


def error_metrics(
    fcst: DataFrame,
    actuals: DataFrame,
    scale: DataFrame | None,
    keys: Sequence[str] = ("lag", "unique_id"),
    eps: float | None = None,
    time: str = "ds",
    with_count: bool = False,
) -> DataFrame:
    """Eight metrics per ``keys`` from forecasts aligned (inner) with actuals on id and date.

    ``eps`` floors the denominators of MAPE and SMAPE; None leaves them as
    they are.  Packed forecasts need packed actuals.
    ``scale`` holds ``scale`` and all or some of ``keys``; a missing
    scale gives null MASE and RMSSE.
    """
    keys = list(keys)
    aligned = _same_days(fcst, actuals, keys, time).withColumn("_e", F.col("y") - F.col("y_hat"))
    abs_e, abs_y = F.abs("_e"), F.abs("y")
    mape_den = abs_y if eps is None else F.greatest(abs_y, F.lit(float(eps)))
    smape_den = abs_y + F.abs("y_hat")
    if eps is not None:
        smape_den = F.greatest(smape_den, F.lit(float(eps)))
    aggs = [
        F.avg(F.col("_e") * F.col("_e")).alias("mse"),
        F.avg(abs_e).alias("mae"),
        F.avg(ieee_div(abs_e, mape_den)).alias("mape"),
        F.avg(ieee_div(abs_e, smape_den)).alias("smape"),
        ieee_div(F.sum(abs_e), F.sum(abs_y)).alias("wape"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    per_series = aligned.groupBy(*keys).agg(*aggs).withColumn("rmse", F.sqrt("mse"))
    if scale is None:
        per_series = per_series.withColumn("scale", F.lit(None).cast("double"))
    else:
        shared = [k for k in keys if k in scale.columns]
        per_series = per_series.join(scale.select(*shared, "scale").hint("merge"), shared, "left")
    out = per_series.withColumn("mase", ieee_div("mae", "scale")).withColumn("rmsse", ieee_div("rmse", "scale"))
    return out.select(*keys, *(["n"] if with_count else []), *METRICS)


def smallest_score(scores: Column, tolerance: float = 1e-9) -> Column:
    """The name with the smallest score in an array of ``(score, name)``.

    NaN counts as larger than every number and equal to NaN.  Scores within the
    relative ``tolerance`` of the smallest tie with it, so that rounding decides
    nothing; ties go to the first name in byte order.
    """
    least = F.array_min(F.transform(scores, lambda x: x["score"]))
    near = lambda x: (x < float("inf")) & (x - least <= tolerance * F.greatest(F.abs(x), F.abs(least)))
    tied = F.filter(scores, lambda x: (x["score"] == least) | near(x["score"]))
    return F.array_min(F.transform(tied, lambda x: x["name"]))


def summarize(metrics: DataFrame, group_cols: Sequence[str] = (), with_count: bool = False) -> DataFrame:
    """Median and mean of each metric per group: one row per group and ``agg``.

    Medians are exact (NaN above +infinity, even counts average the middle
    two); means are IEEE means.
    """
    group_cols = list(group_cols)
    keyed = metrics if group_cols else metrics.withColumn("_all", F.lit(0))
    keys = group_cols or ["_all"]
    long = to_long(keyed, keys, METRICS)
    med = exact_median(long, [*keys, "metric"]).groupBy(*keys).pivot("metric", list(METRICS)).agg(F.first("median"))
    mean = keyed.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in METRICS])
    if with_count:
        counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_nodes"))
        med, mean = med.join(counts, keys), mean.join(counts, keys)
    extra = ["n_nodes"] if with_count else []
    out = med.select(*keys, F.lit("median").alias("agg"), *extra, *METRICS).unionByName(
        mean.select(*keys, F.lit("mean").alias("agg"), *extra, *METRICS)
    )
    return out.drop("_all") if not group_cols else out
