"""Jobs over the point-of-sale line feed.

The streaming jobs run the feed to its current end (``availableNow``) into
a new folder under the shared checkpoint folder and return the table they
maintain.  The batch jobs compute the same counted lines directly from the
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.operators import baselines, hierarchy, pos, prepare
from hiercast.plans.retail import SPEC
from hiercast.session import run_dir
from hiercast.sources import tables
from hiercast.streaming import pos_stream


def _feed_path(data_dir: str) -> str:
    return tables.table_path(data_dir, "pos_lines")


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def pos_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line table: one row per line at its earliest arrival, channel tidied."""
    out = run_dir(spark, "pos-lines")
    _await([pos_stream.run_line_table(spark, _feed_path(data_dir), out)])
    return pos_stream.read_line_table(spark, out)


def pos_late_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the sales stream: lines first delivered more than 72 hours after the sale."""
    out = _stream_aggregates(spark, data_dir)
    return pos_stream.read_late(spark, out)


def _stream_aggregates(spark: SparkSession, data_dir: str) -> str:
    out = run_dir(spark, "pos-sales")
    _await(pos_stream.run_sales_aggregates(spark, _feed_path(data_dir), out))
    return out


def pos_daily_units_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily units and revenue per store and item, late lines left out."""
    out = _stream_aggregates(spark, data_dir)
    return pos_stream.read_daily(spark, out).select("store_id", "item_id", "unique_id", "ds", "n_lines", "units", "revenue")


def pos_hourly_store_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly revenue per store, zero-filled between the feed's first and last hour."""
    out = _stream_aggregates(spark, data_dir)
    return pos.zero_fill_hours(pos_stream.read_hourly(spark, out))


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.counted_lines(tables.read_pos_lines(spark, data_dir))


def pos_zero_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units of every store-item pair on every feed day, zeros for gaps."""
    daily = pos.daily_units(_counted(spark, data_dir))
    dense = pos.zero_fill_days(daily, ["store_id", "item_id"], {"units": F.lit(0).cast("bigint")})
    return pos.with_unique_id(dense).select("unique_id", "store_id", "item_id", "ds", F.col("units").alias("y"))


def pos_hierarchy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed revenue at every hierarchy node of the known series, zeros for gaps."""
    daily = pos.daily_units(_counted(spark, data_dir))
    attrs = prepare.series_attributes(tables.read_sales_wide(spark, data_dir))
    first = daily.agg(F.min("ds")).scalar()
    last = daily.agg(F.max("ds")).scalar()
    matched = daily.select("store_id", "item_id").distinct().join(attrs, ["store_id", "item_id"])
    grid = matched.select("*", F.explode(F.sequence(first, last)).alias("ds"))
    bottom = grid.join(daily.select("store_id", "item_id", "ds", F.col("revenue").alias("y")), ["store_id", "item_id", "ds"], "left")
    return hierarchy.aggregate_levels(bottom, SPEC).select("unique_id", "level", "ds", "y")


def pos_hourly_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 24 hours of revenue per store: the same hour of the last day."""
    hourly = pos.zero_fill_hours(pos.hourly_store(_counted(spark, data_dir)))
    fcst = baselines.seasonal_naive(hourly, 24, 24, "h", keys=["store_id"])
    return baselines.stamp_cutoff(fcst, []).select("store_id", "ds", "y_hat", "cutoff")


def approx_active_series_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date: approximate distinct store-item series with counted lines, exact line count."""
    counted = _counted(spark, data_dir)
    return counted.groupBy(F.to_date("sold_at").alias("ds")).agg(
        F.approx_count_distinct(F.struct("store_id", "item_id"), 0.01).alias("n_series"),
        F.count(F.lit(1)).alias("n_lines"),
    )


