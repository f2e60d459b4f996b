"""Backtest jobs over the retail demand tables.

The jobs share one chain: validate and unpivot the wide extract, price each
day, sum revenue to the 12-level hierarchy, cut the folds, forecast and
score.  Every function takes ``(spark, data_dir)`` and returns a lazy
DataFrame with the columns of its report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.operators import backtest, baselines, forecast, hierarchy, metrics, prepare
from hiercast.operators.packed import since, sum_periods, unpack, until
from hiercast.operators.quantiles import approx_median, to_long
from hiercast.operators.smoothing import smooth_seasons
from hiercast.sources import tables
from hiercast.sources.store import current_version, materialize, publish

# Deployed backtest settings: daily data, two folds four and five weeks back,
# four weeks ahead, weekly season.
LAGS = (28, 35)
HORIZON = 28
SEASON = 7
FREQ = "D"
SPEC = prepare.DEFAULT_SPEC
TOTAL_LEVEL = len(hierarchy.hierarchy_levels(SPEC)) - 1
BOTTOM_LEVEL = hierarchy.hierarchy_levels(SPEC).index(("item_id", "store_id"))


@dataclass
class Retail:
    """The raw tables of one data folder, read with declared schemas.

    Stage outputs with several consumers (the prepared table, the hierarchy
    panel) are materialized once per instance.
    """

    spark: SparkSession
    wide: DataFrame
    calendar: DataFrame
    prices: DataFrame
    _stages: dict | None = None
    _packed: DataFrame | None = None

    def _stage(self, name: str, build) -> DataFrame:
        if self._stages is None:
            self._stages = {}
        if name not in self._stages:
            self._stages[name] = materialize(build(), name)
        return self._stages[name]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Retail":
        return cls(
            spark,
            tables.read_sales_wide(spark, data_dir),
            tables.read_calendar(spark, data_dir),
            tables.read_prices(spark, data_dir),
        )

    def attributes(self) -> DataFrame:
        return prepare.series_attributes(self.wide)

    def prepared(self) -> DataFrame:
        return prepare.prepare_sales(self.wide, self.calendar, self.prices)

    def prepared_stage(self) -> DataFrame:
        """The prepared table written once, for jobs that read it several times."""
        return self._stage("prepared", self.prepared)

    def bottom(self) -> DataFrame:
        return prepare.bottom_panel(self.prepared())

    def panel(self) -> DataFrame:
        """Daily hierarchy panel ``unique_id, level, ds, y``, one row per node and day."""
        return unpack(self.panel_stage())

    def panel_stage(self) -> DataFrame:
        """The hierarchy panel written once, packed into one row per node; folds, scales and actuals all read it."""
        if self._packed is None:
            self._packed = self.packed_panel()
        return self._packed

    def packed_panel(self, corrections: DataFrame | None = None) -> DataFrame:
        """The packed hierarchy panel of the extract, or of the extract with ``corrections`` merged in."""
        series = prepare.revenue_series(self.wide, self.calendar, self.prices, corrections)
        dates = prepare.extract_days(self.wide, self.calendar).agg(F.array_sort(F.collect_list("ds")).alias("ds"))
        return hierarchy.packed_levels(series, dates, self.wide.count(), SPEC)

    def nodes(self) -> DataFrame:
        return hierarchy.hierarchy_nodes(self.attributes(), SPEC)


# ---------------------------------------------------------------- preparation


def series_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attribute row per valid series: id and five hierarchy labels."""
    return Retail.load(spark, data_dir).attributes()


def validate_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the wide extract, one row per id and problem; published as a table."""
    publish(prepare.validate_sales_wide(tables.read_sales_wide(spark, data_dir)), "sales-problems", data_dir)
    return current_version(spark, "sales-problems", data_dir)


def series_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids left out of preparation, with the reason (conflicting rows or a null label)."""
    return prepare.quarantined_series(tables.read_sales_wide(spark, data_dir))


def validate_sell_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly price keys that are repeated, conflicting, null, unknown or not positive."""
    return prepare.validate_sell_prices(tables.read_prices(spark, data_dir), tables.read_sales_wide(spark, data_dir))


def unpivot_unit_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct wide row as one row per day, no validation."""
    return prepare.unpivot_unit_sales(tables.read_sales_wide(spark, data_dir))


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day index table with integer day numbers."""
    return prepare.clean_calendar(tables.read_calendar(spark, data_dir))


def weekly_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved shelf price per store, item and week."""
    return prepare.weekly_price_lookup(tables.read_prices(spark, data_dir))


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long daily table of valid series with calendar fields, price and revenue."""
    return Retail.load(spark, data_dir).prepared().select(*prepare.PREPARED_COLUMNS)


def first_n_series(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` valid series in id order with all their prepared rows; their attributes are published as a table."""
    r = Retail.load(spark, data_dir)
    keep = prepare.first_series(r.attributes(), n)
    publish(r.attributes().join(keep.select("unique_id"), "unique_id", "left_semi"), "first-series", data_dir)
    rows = prepare.prepare_sales(r.wide, r.calendar, r.prices, series=keep)
    return rows.select("unique_id", "i", "date", "unit_sales", "sell_price", "dollar_sales")


def bottom_revenue_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of each bottom series (null kept where units or price are missing)."""
    return Retail.load(spark, data_dir).bottom().select("unique_id", "ds", "y")


def unpriced_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: days with unknown revenue and the units they hold."""
    return prepare.unpriced_days_report(Retail.load(spark, data_dir).prepared())


# ------------------------------------------------------------------ hierarchy


def build_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of every hierarchy node."""
    return Retail.load(spark, data_dir).panel()


def level_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of the category x state level."""
    bottom = Retail.load(spark, data_dir).bottom()
    return bottom.groupBy("cat_id", "state_id", "ds").agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("y"))


def hierarchy_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node catalogue with labels, member count and matrix row."""
    return Retail.load(spark, data_dir).nodes()


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each bottom series (matrix column)."""
    return hierarchy.series_index(Retail.load(spark, data_dir).attributes())


def summing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of the summing matrix."""
    return hierarchy.summing_matrix(Retail.load(spark, data_dir).attributes(), SPEC)


def node_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node: the sorted matrix columns of its series."""
    r = Retail.load(spark, data_dir)
    attrs = r.attributes()
    return hierarchy.node_members(hierarchy.summing_matrix(attrs, SPEC), hierarchy.hierarchy_nodes(attrs, SPEC))


def level_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the spec, their columns and node counts."""
    return hierarchy.level_catalogue(spark, Retail.load(spark, data_dir).attributes(), SPEC)


def hierarchy_coherence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level and day: the level's sum against the total node."""
    return hierarchy.coherence_check(Retail.load(spark, data_dir).panel_stage(), TOTAL_LEVEL)


def _summed_panel(r: Retail, period: str) -> DataFrame:
    """The packed panel summed by ``period``, an expression over the extract's days.

    ``period``, ``ds`` (its first day) and ``n_days`` are arrays like ``y``, in order of date.
    """
    days = prepare.extract_days(r.wide, r.calendar).select("ds", F.expr(period).alias("period")).orderBy("ds").toPandas()  # one row per day
    groups = days.groupby("period", sort=False)
    each = groups["ds"].agg(["min", "size"]).reset_index()
    return sum_periods(r.panel_stage(), groups.ngroup().tolist()).select(
        "unique_id", F.lit(each["period"].tolist()).alias("period"), F.lit(each["min"].tolist()).alias("ds"),
        F.lit(each["size"].tolist()).cast("array<bigint>").alias("n_days"), "y",
    )


def weekly_revenue_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue per node on the calendar's Saturday-to-Friday weeks."""
    weeks = _summed_panel(Retail.load(spark, data_dir), "week")
    each = weeks.select("unique_id", F.inline(F.arrays_zip("period", "ds", "y")))
    return each.select("unique_id", F.col("period").cast("bigint").alias("wm_yr_wk"), F.col("ds").alias("week_start"), "y")


def monthly_revenue_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per node indexed by month start (partial months kept)."""
    months = _summed_panel(Retail.load(spark, data_dir), "trunc(ds, 'MM')")
    return months.select("unique_id", F.inline(F.arrays_zip(F.col("period").alias("ds"), "n_days", "y")))


# ------------------------------------------------------------------- backtest


def fold_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last training date per frequency and lag over the extract's span."""
    wide = tables.read_sales_wide(spark, data_dir)
    day_numbers = [n for n, _ in tables.day_columns(wide)]
    cal = prepare.clean_calendar(tables.read_calendar(spark, data_dir))
    span = cal.where(F.col("i").isin(day_numbers)).agg(F.min("date").alias("start"), F.max("date").alias("end"))
    parts = [
        backtest.fold_cutoffs(span, [1, 6, 28, 35], freq).select(F.lit(freq).alias("freq"), "lag", "train_end", "n_grid")
        for freq in ("D", "W", "M", "MS")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the lag 28 and 35 folds."""
    _, _, train = fold_parts(Retail.load(spark, data_dir))
    return unpack(train).select("lag", "unique_id", "ds", "y")


def fold_parts(r: Retail, lags=LAGS, freq=FREQ):
    """The packed panel, the folds' cuts and their packed training rows."""
    panel = r.panel_stage()
    cutoffs = backtest.fold_cutoffs(backtest.panel_span(panel), lags, freq)
    train = until(backtest.with_lags(panel, cutoffs, lags), F.col("train_end")).drop("train_end")
    return panel, cutoffs, train


def naive_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample one-step naive error per node and fold."""
    panel, cutoffs, _ = fold_parts(Retail.load(spark, data_dir))
    return metrics.fold_scales(panel, cutoffs, LAGS).select("lag", "unique_id", "scale", "n_train")


def _seasonal_naive_folds(r: Retail, season: int):
    panel, cutoffs, train = fold_parts(r)
    fcst = baselines.seasonal_naive(train, HORIZON, season, FREQ)
    return panel, cutoffs, baselines.stamp_cutoff(fcst, ["lag"])


def forecast_naive_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive forecasts, 28 days, for every node and fold."""
    _, _, fcst = _seasonal_naive_folds(Retail.load(spark, data_dir), 1)
    return fcst.select("lag", "unique_id", "ds", "y_hat", "cutoff")


def forecast_seasonal_naive_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal naive forecasts, season 7, 28 days, for every node and fold."""
    _, _, fcst = _seasonal_naive_folds(Retail.load(spark, data_dir), SEASON)
    return fcst.select("lag", "unique_id", "ds", "y_hat", "cutoff")


def forecast_seasonal_naive_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal naive forecasts for the 28 days after the extract (nothing held out); a rerun replaces the published table."""
    panel = Retail.load(spark, data_dir).panel_stage()
    fcst = baselines.seasonal_naive(panel, HORIZON, SEASON, FREQ, keys=["unique_id"])
    publish(baselines.stamp_cutoff(fcst, []).select("unique_id", "ds", "y_hat", "cutoff"), "seasonal-naive-forecast", data_dir)
    return current_version(spark, "seasonal-naive-forecast", data_dir)


def forecast_folds(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Forecasts of ``model`` (season 7, 28 days) for every node and fold."""
    panel, cutoffs, _ = fold_parts(Retail.load(spark, data_dir))
    return forecast.forecast_folds(panel, cutoffs, model, HORIZON, SEASON, FREQ)


def forecast_auto_ets_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic exponential smoothing (lowest AICc form), per node and fold."""
    return forecast_folds(spark, data_dir, "AutoETS")


def forecast_holt_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holt linear-trend smoothing, per node and fold."""
    return forecast_folds(spark, data_dir, "Holt")


def forecast_holt_winters_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holt-Winters additive trend and weekly season, per node and fold."""
    return forecast_folds(spark, data_dir, "HoltWinters")


def forecast_seasonal_smoothing_optimized_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple smoothing per weekday position with fitted weights, per node and fold."""
    _, _, train = fold_parts(Retail.load(spark, data_dir))
    fcst = baselines.stamp_cutoff(materialize(smooth_seasons(train, HORIZON, SEASON, FREQ), "smoothed"), ["lag"])
    return fcst.select("lag", "unique_id", "ds", "y_hat", "cutoff", F.lit("SeasonalESOptimized").alias("model"))


def forecast_arima_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA with the default order, 28 days, per node and fold: its forecast is the training mean."""
    _, cutoffs, train = fold_parts(Retail.load(spark, data_dir))
    means = unpack(train).groupBy("lag", "unique_id").agg(F.avg("y").alias("y_hat"))
    steps = cutoffs.select(
        "lag", F.date_add("train_end", 1).alias("cutoff"), F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("k"), "train_end"
    )
    return means.join(F.broadcast(steps), "lag").select(  # one row per lag and day ahead
        "lag", "unique_id", F.date_add("train_end", F.col("k")).alias("ds"), "y_hat", "cutoff", F.lit("ARIMA").alias("model")
    )


def actuals_after(panel: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Panel rows after the earliest cut: the only actuals a forecast can meet."""
    return unpack(series_after(panel, cutoffs))


def series_after(panel: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The actuals of :func:`actuals_after`, still packed."""
    first_cut = F.broadcast(cutoffs.agg(F.min("train_end").alias("_cut")))  # one row
    return since(panel.crossJoin(first_cut), F.col("_cut")).drop("_cut")


def _scored_folds(r: Retail, season: int, eps=None) -> DataFrame:
    """Eight metrics of the seasonal naive forecasts per node and fold; whole series are joined, not their days."""
    panel, cutoffs, train = fold_parts(r)
    fcst = baselines.packed_seasonal_naive(train, HORIZON, season, FREQ)
    return metrics.error_metrics(fcst, series_after(panel, cutoffs), metrics.fold_scales(panel, cutoffs, LAGS), eps=eps)


def backtest_seasonal_naive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight error metrics of the seasonal naive backtest per node and fold."""
    return _scored_folds(Retail.load(spark, data_dir), SEASON)


def naive_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight error metrics of the naive backtest per node and fold."""
    return _scored_folds(Retail.load(spark, data_dir), 1)


def metrics_with_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal naive metrics with relative-error denominators floored at 1.0."""
    return _scored_folds(Retail.load(spark, data_dir), SEASON, eps=1.0)


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean of each metric over all nodes and folds."""
    m = materialize(backtest_seasonal_naive_metrics(spark, data_dir), "metrics")
    return metrics.summarize(m).select(*metrics.METRICS, "agg")


def _node_levels(r: Retail) -> DataFrame:
    return r.panel_stage().groupBy("unique_id").agg(F.max("level").alias("level"))


def metrics_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean of each metric per level and fold."""
    r = Retail.load(spark, data_dir)
    m = materialize(_scored_folds(r, SEASON).join(_node_levels(r), "unique_id"), "metrics")
    return metrics.summarize(m, ["level", "lag"], with_count=True).select(
        "level", "lag", "agg", "n_nodes", *metrics.METRICS
    )


def approx_metric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median MAE and MASE per level and fold, sketch-based."""
    r = Retail.load(spark, data_dir)
    m = materialize(_scored_folds(r, SEASON).join(_node_levels(r), "unique_id"), "metrics")
    counts = m.groupBy("level", "lag").agg(F.count(F.lit(1)).alias("n"))
    med = approx_median(to_long(m, ["level", "lag"], ["mae", "mase"]), ["level", "lag", "metric"])
    wide = med.groupBy("level", "lag").pivot("metric", ["mae", "mase"]).agg(F.first("median"))
    return counts.join(wide, ["level", "lag"], "left").select(
        "level", "lag", "n", F.col("mae").alias("mae_median"), F.col("mase").alias("mase_median")
    )


def pooled_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per node with both folds pooled, scaled on the longest training fold."""
    panel, cutoffs, train = fold_parts(Retail.load(spark, data_dir))
    fcst = baselines.packed_seasonal_naive(train, HORIZON, SEASON, FREQ)
    longest = min(LAGS)
    scale = metrics.fold_scales(panel, cutoffs, LAGS).where(F.col("lag") == longest).select("unique_id", "scale")
    return metrics.error_metrics(
        fcst.drop("lag"), series_after(panel, cutoffs), scale, keys=["unique_id"], with_count=True
    )


def best_baseline_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """The better of naive and seasonal naive per node and fold, by MASE."""
    r = Retail.load(spark, data_dir)
    s = _scored_folds(r, SEASON).select("lag", "unique_id", F.col("mase").alias("snaive_mase"))
    n = _scored_folds(r, 1).select("lag", "unique_id", F.col("mase").alias("naive_mase"))
    best = metrics.smallest_score(
        F.array(
            F.struct(F.col("naive_mase").alias("score"), F.lit("Naive").alias("name")),
            F.struct(F.col("snaive_mase").alias("score"), F.lit("SeasonalNaive").alias("name")),
        )
    )
    return (
        n.join(s, ["lag", "unique_id"])
        .join(_node_levels(r), "unique_id")
        .select("lag", "unique_id", "level", "naive_mase", "snaive_mase", best.alias("best_model"))
    )


def actual_vs_forecast(spark: SparkSession, data_dir: str, keep: int = 100) -> DataFrame:
    """Latest actuals stacked with forecasts per node and fold, ready to chart."""
    from pyspark.sql import Window

    panel, cutoffs, fcst = _seasonal_naive_folds(Retail.load(spark, data_dir), SEASON)
    recent = unpack(panel.withColumns({c: F.slice(c, -F.least(F.size("y"), F.lit(keep)), F.lit(keep)) for c in ("ds", "y")}))
    actual = backtest.with_lags(recent, cutoffs, LAGS).select(
        "lag", "unique_id", "ds", F.lit("actual").alias("type"), "y", F.lit(None).cast("date").alias("cutoff"), F.lit(1).alias("_order")
    )
    ahead = fcst.select(
        "lag", "unique_id", "ds", F.lit("forecast").alias("type"), F.col("y_hat").alias("y"), "cutoff", F.lit(0).alias("_order")
    )
    w = Window.partitionBy("lag", "unique_id").orderBy(F.col("ds").desc(), F.col("_order"))
    return (
        actual.unionByName(ahead)
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= keep)
        .select("lag", "unique_id", "ds", "type", "y", "cutoff")
    )


def bottom_up_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coherent node forecasts: bottom-series forecasts summed through the summing matrix."""
    r = Retail.load(spark, data_dir)
    _, _, train = fold_parts(r)
    fcst = baselines.packed_seasonal_naive(train, HORIZON, SEASON, FREQ)
    matrix = hierarchy.summing_matrix(r.attributes(), SPEC)
    levels = hierarchy.series_node_ids(r.attributes(), SPEC)
    bottom_ids = levels.where(F.col("level") == BOTTOM_LEVEL).select(F.col("node_id").alias("unique_id"), "series_id")
    bottom_fcst = fcst.join(bottom_ids, "unique_id").select("lag", "series_id", "ds", "y_hat")
    # All series of a fold have the same days, so a node is summed in one row with a sum per day.
    sums = F.array(*[F.sum(F.get("y_hat", F.lit(k)) * F.col("value")) for k in range(HORIZON)])
    nodes = (
        bottom_fcst.join(matrix.select("series_id", "node_id", "value"), "series_id")
        .groupBy("lag", F.col("node_id").alias("unique_id"), "ds").agg(sums.alias("y_hat"))
    )
    return nodes.select("lag", "unique_id", F.inline(F.arrays_zip("ds", F.slice("y_hat", F.lit(1), F.size("ds")).alias("y_hat"))))


def _resampled_backtest(panel: DataFrame, lag: int, season: int, horizon: int, freq: str) -> DataFrame:
    cutoffs = backtest.fold_cutoffs(backtest.panel_span(panel), [lag], freq)
    train = until(backtest.with_lags(panel, cutoffs, [lag]), F.col("train_end")).drop("train_end")
    fcst = baselines.packed_seasonal_naive(train, horizon, season, freq)
    scale = metrics.fold_scales(panel, cutoffs, [lag])
    out = metrics.error_metrics(fcst, series_after(panel, cutoffs), scale)
    return out.drop("lag")


def monthly_seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six months of yearly seasonal naive forecasts scored at every node."""
    months = _summed_panel(Retail.load(spark, data_dir), "trunc(ds, 'MM')").select("unique_id", F.col("period").alias("ds"), "y")
    return _resampled_backtest(materialize(months, "months"), lag=6, season=12, horizon=6, freq="MS")


def weekly_seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight weeks of yearly (52-week) seasonal naive forecasts scored at every node."""
    weeks = _summed_panel(Retail.load(spark, data_dir), "week").select("unique_id", "ds", "y")
    return _resampled_backtest(materialize(weeks, "weeks"), lag=8, season=52, horizon=8, freq="W-SAT")


def approx_series_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: series count, total revenue and approximate revenue percentiles."""
    bottom = Retail.load(spark, data_dir).bottom()
    per_series = bottom.groupBy("unique_id", "store_id").agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("revenue"))
    return per_series.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("revenue").alias("total"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], 10_000).alias("_q"),
    ).select("store_id", "n_series", "total", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def backtest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resumable backtest pipeline with the naive model, daily, lags 28 and 35, 28 days."""
    from hiercast.plans.pipeline import run_backtest
    from hiercast.session import run_dir

    out = run_backtest(spark, data_dir, run_dir(spark, "backtest"), FREQ, LAGS, HORIZON, SEASON, "Naive")
    return out.select("lag", "unique_id", *metrics.METRICS)


def backtest_end_to_end_auto_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed backtest: the pipeline with automatic exponential smoothing, season 7."""
    from hiercast.plans.pipeline import run_backtest
    from hiercast.session import run_dir

    out = run_backtest(spark, data_dir, run_dir(spark, "backtest"), FREQ, LAGS, HORIZON, SEASON, "AutoETS")
    return out.select("lag", "unique_id", *metrics.METRICS)
