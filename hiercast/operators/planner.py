"""Planners' submitted forecasts: current submissions, completeness and accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiercast.functions.columns import ieee_div
from hiercast.operators.metrics import METRICS

PLAN_KEYS = ["id", "cutoff"]


def latest_submissions(plans: DataFrame) -> DataFrame:
    """Only rows of each (id, cutoff)'s latest submission; whole repeats once.

    A later submission replaces an earlier one as a whole, even on days it
    lacks.  One shuffle by (id, cutoff) serves the window and the distinct.
    """
    w = Window.partitionBy(*PLAN_KEYS)
    return (
        plans.repartition(*PLAN_KEYS)
        .withColumn("_latest", F.max("submitted_at").over(w))
        .where(F.col("submitted_at") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
        .select("id", "cutoff", "ds", "units_hat", "planner", "submitted_at")
    )


def completeness(plans: DataFrame, known_ids: DataFrame, extract_end: Column, horizon: int = 28) -> DataFrame:
    """Per (id, cutoff): submissions, and gaps of the current submission."""
    subs = plans.groupBy(*PLAN_KEYS).agg(F.count_distinct("submitted_at").alias("n_submissions"))
    cur = latest_submissions(plans)
    window_days = F.col("ds").between(F.col("cutoff"), F.date_add("cutoff", horizon - 1))
    stats = cur.groupBy(*PLAN_KEYS).agg(
        F.count_distinct("ds").alias("n_days"),
        F.count_if(F.col("units_hat").isNull()).alias("n_null"),
        F.count_distinct(F.when(window_days, F.col("ds"))).alias("_covered"),
        F.count_distinct(F.when(F.col("ds") > extract_end, F.col("ds"))).alias("n_past_end"),
    )
    known = known_ids.select(F.col("unique_id").alias("id")).withColumn("known_series", F.lit(True))
    return (
        subs.join(stats, PLAN_KEYS)
        .join(known, "id", "left")
        .select(
            "id",
            "cutoff",
            F.col("n_submissions").cast("bigint"),
            F.col("n_days").cast("bigint"),
            F.col("n_null").cast("bigint"),
            (F.lit(horizon) - F.col("_covered")).cast("bigint").alias("n_missing"),
            F.col("n_past_end").cast("bigint"),
            F.coalesce("known_series", F.lit(False)).alias("known_series"),
        )
    )


def aligned(current: DataFrame, actuals: DataFrame, extract_end: Column) -> DataFrame:
    """Current plan rows joined to actual units on id and date; nulls and days past the extract drop out."""
    return (
        current.where(F.col("units_hat").isNotNull() & (F.col("ds") <= extract_end))
        .join(
            actuals.where(F.col("unit_sales").isNotNull()).select(
                F.col("unique_id").alias("id"), F.col("date").alias("ds"), "unit_sales"
            ),
            ["id", "ds"],
        )
    )


def plan_scales(actuals: DataFrame, plan_keys: DataFrame) -> DataFrame:
    """Per (id, cutoff): mean |u_t - u_(t-1)| over consecutive days before the cutoff."""
    w = Window.partitionBy("unique_id").orderBy("date")
    diffs = actuals.withColumn("_d", F.abs(F.col("unit_sales") - F.lag("unit_sales").over(w)))
    keys = plan_keys.select(F.col("id").alias("unique_id"), "cutoff").distinct()
    return (
        diffs.join(keys, "unique_id")
        .where(F.col("date") < F.col("cutoff"))
        .groupBy(F.col("unique_id").alias("id"), "cutoff")
        .agg(F.avg("_d").alias("scale"))
    )


def plan_metrics(rows: DataFrame, scales: DataFrame) -> DataFrame:
    """The eight error metrics in units per (id, cutoff) with at least one aligned row."""
    e = F.col("unit_sales") - F.col("units_hat")
    abs_e, abs_y = F.abs(e), F.abs(F.col("unit_sales"))
    per = rows.groupBy(*PLAN_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(abs_e).alias("mae"),
        F.avg(ieee_div(abs_e, abs_y)).alias("mape"),
        F.avg(ieee_div(abs_e, abs_y + F.abs("units_hat"))).alias("smape"),
        ieee_div(F.sum(abs_e), F.sum(abs_y)).alias("wape"),
    )
    out = per.withColumn("rmse", F.sqrt("mse")).join(scales, PLAN_KEYS, "left")
    out = out.withColumn("mase", ieee_div("mae", "scale")).withColumn("rmsse", ieee_div("rmse", "scale"))
    return out.select(*PLAN_KEYS, F.col("n").cast("bigint"), *METRICS)


def bias_by_store(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per store and cutoff: total planned against actual units and the relative bias."""
    stores = attributes.select(F.col("unique_id").alias("id"), "store_id")
    return (
        rows.join(stores, "id")
        .groupBy("store_id", "cutoff")
        .agg(
            F.count_distinct("id").alias("n_series"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("units_hat").alias("forecast_units"),
            F.sum("unit_sales").cast("bigint").alias("actual_units"),
        )
        .withColumn("bias", ieee_div(F.col("forecast_units") - F.col("actual_units"), F.col("actual_units").cast("double")))
        .select("store_id", "cutoff", F.col("n_series").cast("bigint"), F.col("n_rows").cast("bigint"), "forecast_units", "actual_units", "bias")
    )


def value_added(current: DataFrame, series: DataFrame, calendar: DataFrame, numbers: list[int], season: int = 7) -> DataFrame:
    """Per (id, cutoff): the planner's and a seasonal naive forecast's mean absolute errors on the same days.

    ``series`` holds ``unique_id`` and the ``days`` array of units, whose places
    are the day ``numbers``; ``calendar`` holds ``i, date``.  The baseline for
    each day is the same weekday in the last ``season`` days before the cutoff.
    Actuals and baselines are looked up in the series' own array, so the daily
    table isn't joined.  Days with an unknown value on any side don't count.
    """
    place = F.map_from_entries(F.collect_list(F.struct("date", "at")))  # one entry per day of the extract
    places = calendar.where(F.col("i").isin(numbers)).select("date", F.array_position(F.lit(numbers), F.col("i").cast("int")).alias("at"))
    known = places.agg(place.alias("place"))
    units = lambda day: F.try_element_at("days", F.coalesce(F.try_element_at("place", day), F.lit(len(numbers) + 1)).cast("int"))
    ahead = F.date_diff("ds", "cutoff")
    rows = (
        current.where((ahead >= 0) & F.col("units_hat").isNotNull()).groupBy(*PLAN_KEYS)
        .agg(F.collect_list(F.struct("ds", "units_hat")).alias("plan"))  # one submission's days
        # Arrays look small to the optimizer, which would send all series to every task.
        .join(series.select(F.col("unique_id").alias("id"), "days").hint("merge"), "id")
        .withColumn("place", known.scalar())
        .select(*PLAN_KEYS, "days", "place", F.inline("plan"))
        .select(*PLAN_KEYS, "units_hat", units(F.col("ds")).alias("y"), units(F.date_add("cutoff", F.pmod(ahead, F.lit(season)) - season)).alias("base"))
        .where(F.col("y").isNotNull() & F.col("base").isNotNull())
    )
    out = rows.groupBy(*PLAN_KEYS).agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("y") - F.col("units_hat"))).alias("planner_mae"),
        F.avg(F.abs(F.col("y") - F.col("base")).cast("double")).alias("snaive_mae"),
    )
    return out.withColumn("relative_mae", ieee_div("planner_mae", "snaive_mae"))
