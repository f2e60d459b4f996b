"""Panels with one row per series give the same results as panels with one row per day."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from hiercast.operators import backtest, baselines, hierarchy, metrics, prepare
from hiercast.operators.packed import add_changes, after, is_packed, sum_periods, unpack, until
from hiercast.plans import  retail

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def panels(spark):
    lengths = {"a": 60, "b": 41, "short": 5}
    rows = [("x", k, 0, DAY + dt.timedelta(t + t // 30), float((t * 7 + len(k)) % 11) * (t > 2)) for k, n in lengths.items() for t in range(n)]
    long = spark.createDataFrame(rows, "kind string, unique_id string, level long, ds date, y double").drop("kind")
    both = F.array_sort(F.collect_list(F.struct("ds", "y")))
    packed = long.groupBy("unique_id", "level").agg(both["ds"].alias("ds"), both["y"].alias("y"))
    return long, packed


def rounded(df):
    return sorted(str([round(v, 8) if isinstance(v, float) else v for v in r]) for r in df.select(*sorted(df.columns)).collect())


@pytest.mark.parametrize("job", [
    lambda p, cut: unpack(p),
    lambda p, cut: backtest.panel_span(p),
    lambda p, cut: unpack(until(p, F.lit(DAY + dt.timedelta(20)))),
    lambda p, cut: unpack(until(p, F.lit(DAY + dt.timedelta(30)))),  # a day that no series has
    lambda p, cut: after(p, F.lit(DAY + dt.timedelta(30))),
    lambda p, cut: baselines.seasonal_naive(p, 17, 7, keys=["unique_id"]),
    lambda p, cut: baselines.naive(p, 3, keys=["unique_id"]),
    lambda p, cut: metrics.naive_scale(p, ["unique_id"]),
    lambda p, cut: metrics.fold_scales(p, cut, [10, 20]),
    lambda p, cut: hierarchy.coherence_check(p, 0),
])
def test_both_kinds_of_panel_give_the_same_rows(panels, job):
    long, packed = panels
    cut = backtest.fold_cutoffs(backtest.panel_span(long), [10, 20])
    assert is_packed(packed) and not is_packed(long)
    assert rounded(job(packed, cut)) == rounded(job(long, cut))


def test_levels_of_packed_series_equal_sums_of_days(spark, sf_small):
    r = retail.Retail.load(spark, sf_small)
    long = hierarchy.aggregate_levels(r.bottom())
    series = prepare.revenue_series(r.wide, r.calendar, r.prices)
    dates = prepare.extract_days(r.wide, r.calendar).agg(F.array_sort(F.collect_list("ds")).alias("ds"))
    got = unpack(hierarchy.packed_levels(series, dates, 50, series_per_task=10)).withColumnRenamed("y", "packed")
    both = long.join(got, ["unique_id", "level", "ds"], "full")
    wrong = both.where("packed is null or y is null or abs(packed - y) > 1e-6 * greatest(1, abs(y))")
    assert got.count() == long.count() > 0 and wrong.isEmpty()


def test_a_series_is_never_shuffled_day_by_day(spark, sf_small):
    r = retail.Retail.load(spark, sf_small)
    _, _, train = retail.fold_parts(r)
    plan = baselines.seasonal_naive(train, 28, 7)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan


def test_forecasts_are_not_broadcast(spark, panels):
    long, _ = panels
    fcst = baselines.naive(long, 3, keys=["unique_id"])
    plan = metrics.error_metrics(fcst, long, None, ["unique_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan


def test_errors_of_whole_series_equal_errors_of_days(spark, panels):
    long, packed = panels
    cut = backtest.fold_cutoffs(backtest.panel_span(long), [10, 20])
    scores = []
    for panel, forecast, last in ((long, baselines.seasonal_naive, retail.actuals_after), (packed, baselines.packed_seasonal_naive, retail.series_after)):
        train = until(backtest.with_lags(panel, cut, [10, 20]), F.col("train_end"))
        scores.append(metrics.error_metrics(forecast(train, 17, 7), last(panel, cut), metrics.fold_scales(panel, cut, [10, 20]), eps=1.0, with_count=True))
    assert rounded(scores[0]) == rounded(scores[1]) and scores[0].count() > 1


def test_scores_never_join_series_day_by_day(spark, sf_small):
    plan = retail.metrics_with_floor(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and not re.search(r"\(ds#\d+ = ds#\d+\)", plan)


def test_bottom_up_sums_nodes_not_days(spark, sf_small):
    fcst = retail.bottom_up_forecasts(spark, sf_small)
    plan = fcst._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Aggregate [lag") and fcst.groupBy("lag", "unique_id").count().where("count != 28").isEmpty()


def test_levels_are_summed_before_their_nodes_are_shuffled(panels):
    plan = hierarchy.coherence_check(panels[1].where("level = 0"), 11)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[level.*\n.*(Project.*\n.*)?MapInArrow", plan)


def test_periods_are_summed_in_order_of_their_numbers(spark):
    panel = spark.createDataFrame([("a", [1.0, 2.0, 4.0, 8.0]), ("b", [0.0, 0.0, 0.5, 0.0])], "unique_id string, y array<double>")
    assert sorted(map(tuple, sum_periods(panel, [0, 1, 1, 0]).collect())) == [("a", [9.0, 6.0]), ("b", [0.0, 0.5])]


@pytest.mark.parametrize("job", [retail.weekly_revenue_panel, retail.monthly_revenue_panel])
def test_weeks_and_months_are_summed_from_whole_series(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "dollar_sales" not in plan


def test_changes_are_added_on_their_days_only(spark, panels):
    long, packed = panels
    changes = spark.createDataFrame(
        [("a", DAY, 2.5), ("a", DAY + dt.timedelta(59), None), ("b", DAY + dt.timedelta(9), -1.0), ("b", DAY - dt.timedelta(1), 9.0), ("new", DAY, 9.0)],
        "unique_id string, ds date, delta double",
    )
    got = add_changes(packed, changes)
    want = long.join(changes, ["unique_id", "ds"], "left").select("unique_id", "level", "ds", (F.col("y") + F.coalesce("delta", F.lit(0.0))).alias("y"))
    assert is_packed(got) and rounded(unpack(got)) == rounded(want)
