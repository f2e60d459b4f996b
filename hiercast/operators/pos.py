"""Point-of-sale line feed: dedup, lateness and daily/hourly panels.

A line counts once, as first delivered, and only when that delivery arrived
within ``late_hours`` of the sale.  One aggregation by ``line_id`` yields the
first delivery of every line, whose fields are taken whole, so deliveries that
disagree never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATE_HOURS = 72
LINE_FIELDS = ["store_id", "item_id", "sold_at", "quantity", "unit_price", "channel", "promo_note"]
#: What the sums of sales and the late lines need of a line.
SALE_FIELDS = LINE_FIELDS[:5]


def on_time(late_hours: int = LATE_HOURS) -> Column:
    return F.col("received_at") <= F.col("sold_at") + F.make_dt_interval(F.lit(0), F.lit(late_hours))


def tidy_channel(c: Column) -> Column:
    return F.lower(F.trim(c))


def revenue_expr() -> Column:
    """quantity x unit_price where both are known."""
    return F.when(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(), F.col("quantity") * F.col("unit_price"))


def _earliest_fields(fields: list[str] = LINE_FIELDS) -> Column:
    """The line's fields as delivered first (copies at the same instant are identical)."""
    return F.min_by(F.struct(*fields), "received_at").alias("_first")


def line_partials(rows: DataFrame, fields: list[str] = LINE_FIELDS) -> DataFrame:
    """Per line in a set of deliveries: earliest arrival, delivery count and the first delivery's ``fields``.

    Few lines are delivered twice, so combining them before the shuffle would only sort all deliveries once more.
    """
    return rows.select("line_id", "received_at", *fields).repartition("line_id").groupBy("line_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
        _earliest_fields(fields),
    ).select("line_id", "received_at", "n_deliveries", *[F.col(f"_first.{c}").alias(c) for c in fields])


def compact_lines(partials: DataFrame) -> DataFrame:
    """Merge per-batch partials into one row per line (channel tidied)."""
    merged = line_partials_merge(partials)
    return merged.select(
        "line_id", "store_id", "item_id", "sold_at", "received_at", "quantity", "unit_price",
        tidy_channel(F.col("channel")).alias("channel"), "promo_note", F.col("n_deliveries").cast("bigint"),
    )


def line_partials_merge(partials: DataFrame) -> DataFrame:
    return partials.repartition("line_id").groupBy("line_id").agg(
        F.min("received_at").alias("received_at"),
        F.sum("n_deliveries").alias("n_deliveries"),
        _earliest_fields(),
    ).select("line_id", "received_at", "n_deliveries", *[F.col(f"_first.{c}").alias(c) for c in LINE_FIELDS])


def late_lines(lines: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Lines (one row each, earliest arrival) that arrived more than ``late_hours`` after the sale."""
    # Differences of zone-free times, so that clock changes of the session's zone don't count.
    minutes = "(extract(day from received_at - sold_at) * 24 + extract(hour from received_at - sold_at)) * 60 + extract(minute from received_at - sold_at)"
    delay = F.expr(f"cast(({minutes}) * 60000000L + extract(second from received_at - sold_at) * 1000000 as bigint)") / 3.6e9
    return lines.where(~on_time(late_hours)).select(
        "line_id", "store_id", "item_id", "sold_at", "received_at", "quantity", delay.alias("delay_hours")
    )


def daily_series_units(raw: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """``unique_id, ds, feed_units, late_units`` from each line once, as first delivered, however late.

    ``late_units`` is the part that arrived more than ``late_hours`` after the sale.
    """
    first = F.min_by(F.struct("store_id", "item_id", "sold_at", "quantity"), "received_at").alias("first")
    lines = raw.groupBy("line_id").agg(F.min("received_at").alias("received_at"), first).select("received_at", "first.*")
    units = F.coalesce("quantity", F.lit(0))
    return lines.groupBy(F.concat_ws("_", "item_id", "store_id").alias("unique_id"), F.to_date("sold_at").alias("ds")).agg(
        F.sum(units).alias("feed_units"), F.sum(F.when(on_time(late_hours), F.lit(0)).otherwise(units)).alias("late_units")
    )


def counted_lines(raw: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Each line once, as first delivered, when that delivery was on time."""
    return line_partials(raw, SALE_FIELDS).where(on_time(late_hours)).drop("n_deliveries")


def daily_units(counted: DataFrame) -> DataFrame:
    """Per store, item and sale date: lines, units and revenue."""
    return counted.groupBy("store_id", "item_id", F.to_date("sold_at").alias("ds")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(revenue_expr()), F.lit(0.0)).alias("revenue"),
    )


def hourly_store(counted: DataFrame) -> DataFrame:
    """Per store and clock hour of the sale: lines, units and revenue."""
    hour = F.expr("sold_at - make_dt_interval(0, 0, minute(sold_at), extract(second from sold_at))")  # without a time zone
    return counted.groupBy("store_id", hour.alias("ds")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(revenue_expr()), F.lit(0.0)).alias("y"),
    )


def with_unique_id(daily: DataFrame) -> DataFrame:
    return daily.withColumn("unique_id", F.concat_ws("_", "item_id", "store_id"))


def zero_fill_days(daily: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """Every key on every date from the first to the last date of ``daily``, zeros where missing.

    The date span comes from scalar subqueries, so each key row explodes its
    own date sequence and no cross join is planned.
    """
    first = daily.agg(F.min("ds")).scalar()
    last = daily.agg(F.max("ds")).scalar()
    grid = daily.select(*keys).distinct().select(*keys, F.explode(F.sequence(first, last)).alias("ds"))
    joined = grid.join(daily, [*keys, "ds"], "left")
    return joined.select(*keys, "ds", *[F.coalesce(F.col(c), v).alias(c) for c, v in values.items()])


def zero_fill_hours(hourly: DataFrame) -> DataFrame:
    """Every store on every hour from the feed's first to last counted hour, zeros where missing."""
    first = hourly.agg(F.min("ds")).scalar()
    last = hourly.agg(F.max("ds")).scalar()
    grid = hourly.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("ds")
    )
    joined = grid.join(hourly, ["store_id", "ds"], "left")
    return joined.select(
        "store_id",
        "ds",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("y", F.lit(0.0)).alias("y"),
    )
