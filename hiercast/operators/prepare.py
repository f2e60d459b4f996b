"""Preparation: validate the wide extract, reshape it to a long daily table
and attach calendar fields and the weekly shelf price.

Plan shape.  The wide extract is shuffled once by ``id`` to find repeated
and conflicting rows.  Prices are resolved per (store, item, week) with a
partial aggregation and folded into one map per series, so the join with the
series is a series-level join (one row per series on each side) instead of a
join on every series-day.  The calendar has one row per day, a size fixed by
the time span and not by the data volume, and is broadcast after the
unpivot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiercast.functions.columns import series_unique_id
from hiercast.session import ship_package
from hiercast.sources.tables import LABEL_COLUMNS, day_columns, day_number

# Labels whose null makes a series unusable; ``item_id`` is never null.
NULLABLE_LABELS = ("dept_id", "cat_id", "store_id", "state_id")

# The shipped hierarchy: a product dimension and a location dimension.
DEFAULT_SPEC = [["cat_id", "dept_id", "item_id"], ["state_id", "store_id"]]


def _any_null_label() -> F.Column:
    return F.greatest(*[F.col(c).isNull() for c in LABEL_COLUMNS])


def pack_days(wide: DataFrame) -> DataFrame:
    """``id``, the labels and one ``days`` array holding the ``d_N`` cells in day order.

    Later stages handle seven columns instead of one per day, which keeps
    generated code small however long the extract is.  The day numbers are
    metadata of the header (see :func:`day_numbers`).
    """
    days = [c for _, c in day_columns(wide)]
    return wide.select("id", *LABEL_COLUMNS, F.array(*[F.col(c) for c in days]).alias("days"))


def day_numbers(wide: DataFrame) -> list[int]:
    return [n for n, _ in day_columns(wide)]


def distinct_wide_rows(packed: DataFrame) -> DataFrame:
    """Distinct packed rows with per-id statistics.

    Adds ``n_rows`` (rows with the id, copies included), ``n_distinct``
    (distinct rows of the id) and ``null_label`` (some row of the id has a
    null label).  One shuffle by ``id``: the distinct and the per-id window
    both reuse that partitioning.
    """
    by_id = Window.partitionBy("id")
    # An explicit count keeps adaptive execution from merging these partitions:
    # the rows are few before the unpivot multiplies them by the number of days,
    # and every later stage inherits this parallelism.
    n = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        packed.repartition(n, "id")
        .groupBy(*packed.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("n_rows", F.sum("_copies").over(by_id))
        .withColumn("n_distinct", F.count(F.lit(1)).over(by_id))
        .withColumn("null_label", F.max(_any_null_label()).over(by_id))
        .drop("_copies")
    )


def valid_wide_rows(packed: DataFrame) -> DataFrame:
    """One packed row per valid series: ids whose rows are all identical and fully labelled."""
    rows = distinct_wide_rows(packed)
    return (
        rows.where((F.col("n_distinct") == 1) & ~F.col("null_label"))
        .drop("n_rows", "n_distinct", "null_label")
        .withColumn("unique_id", series_unique_id("id"))
    )


def series_attributes(wide: DataFrame) -> DataFrame:
    """``unique_id`` and the five labels of each valid series."""
    # Validity needs every column: two rows that differ only in a day are a conflict.
    return valid_wide_rows(pack_days(wide)).select("unique_id", *LABEL_COLUMNS)


def quarantined_series(wide: DataFrame) -> DataFrame:
    """Invalid ids with the reason they were left out."""
    rows = distinct_wide_rows(pack_days(wide))
    per_id = rows.groupBy("id").agg(
        F.max("n_rows").alias("n_rows"),
        F.max("n_distinct").alias("n_distinct"),
        F.max("null_label").alias("null_label"),
    )
    return per_id.where((F.col("n_distinct") > 1) | F.col("null_label")).select(
        "id",
        F.when(F.col("n_distinct") > 1, "conflict").otherwise("null_label").alias("reason"),
        "n_rows",
    )


def validate_sales_wide(wide: DataFrame) -> DataFrame:
    """Every problem of every id in the wide extract (one row per id and problem)."""
    rows = distinct_wide_rows(pack_days(wide))
    expected_id = F.concat(F.col("item_id"), F.lit("_"), F.col("store_id"), F.lit("_evaluation"))
    per_row = rows.select(
        "id",
        "n_rows",
        "n_distinct",
        F.greatest(*[F.col(c).isNull() for c in NULLABLE_LABELS]).alias("null_label_row"),
        (~_any_null_label() & (F.col("id") != expected_id)).alias("bad_id_row"),
        F.size(F.filter("days", lambda x: x.isNull())).alias("null_days"),
    )
    per_id = per_row.groupBy("id").agg(
        F.max("n_rows").alias("n_rows"),
        F.max("n_distinct").alias("n_distinct"),
        F.max("null_label_row").alias("null_label"),
        F.max("bad_id_row").alias("bad_id"),
        F.sum("null_days").alias("n_null_days"),
    )
    problems = F.array_compact(
        F.array(
            F.when((F.col("n_rows") >= 2) & (F.col("n_distinct") == 1), F.lit("repeated")),
            F.when(F.col("n_distinct") >= 2, F.lit("conflict")),
            F.when(F.col("null_label"), F.lit("null_label")),
            F.when(F.col("bad_id"), F.lit("bad_id")),
        )
    )
    return per_id.select(
        "id", F.explode(problems).alias("problem"), F.col("n_rows").cast("bigint"), F.col("n_null_days").cast("bigint")
    )


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Day index table: ``d_N`` becomes integer ``i``; ``weekday`` is dropped."""
    others = [c for c in calendar.columns if c not in ("d", "weekday", "date", "wm_yr_wk")]
    return calendar.select(
        day_number("d").alias("i"), F.col("date").cast("date"), F.col("wm_yr_wk").cast("bigint"), *others
    )


def weekly_price_lookup(prices: DataFrame) -> DataFrame:
    """One usable price per (store, item, week): the single distinct non-null price.

    A key with only null prices, or with conflicting prices, gets null.  Weeks
    without a row are not invented.
    """
    # A single distinct non-null price is exactly min == max; no distinct aggregation (and its
    # extra shuffles) is needed.
    return (
        prices.groupBy("store_id", "item_id", "wm_yr_wk")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("sell_price").alias("_lo"),
            F.max("sell_price").alias("_hi"),
        )
        .select(
            "store_id",
            "item_id",
            "wm_yr_wk",
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("sell_price"),
            "n_rows",
        )
    )


def validate_sell_prices(prices: DataFrame, wide: DataFrame) -> DataFrame:
    """Weekly price keys that are repeated, conflicting, null, unknown or not positive."""
    keys = ["store_id", "item_id", "wm_yr_wk"]
    per_value = prices.groupBy(*keys, "sell_price").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"),
        F.count("sell_price").alias("n_prices"),
        F.max(F.col("_n") >= 2).alias("_repeated"),
        F.max(F.col("sell_price").isNull()).alias("_null"),
        F.max(F.col("sell_price") <= 0).alias("_non_positive"),
    )
    series = wide.select("store_id", "item_id").where(F.col("store_id").isNotNull()).distinct()
    known = per_key.join(series.withColumn("_known", F.lit(True)), ["store_id", "item_id"], "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("_repeated"), F.lit("repeated")),
            F.when(F.col("n_prices") >= 2, F.lit("conflict")),
            F.when(F.col("_null"), F.lit("null_price")),
            F.when(F.col("_known").isNull(), F.lit("no_series")),
            F.when(F.coalesce(F.col("_non_positive"), F.lit(False)), F.lit("non_positive")),
        )
    )
    return known.select(*keys, F.explode(problems).alias("problem"), F.col("n_rows").cast("bigint"), "n_prices")


def series_price_maps(prices: DataFrame) -> DataFrame:
    """Per (store, item): a map from week key to the resolved weekly price.

    The map holds one entry per priced week of the series, so its size is
    bounded by the calendar span, not by the data volume.
    """
    lookup = weekly_price_lookup(prices)
    return lookup.groupBy("store_id", "item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("wm_yr_wk", "sell_price"))).alias("_prices")
    )


def unpivot_days(packed: DataFrame, numbers: list[int], keep: list[str]) -> DataFrame:
    """One row per packed row and day: ``keep`` columns, ``i`` and ``unit_sales``.

    Zeros and nulls are kept.  ``numbers`` are the day numbers of the array
    positions; contiguous numbers map straight from the position.
    """
    pos = F.col("_pos")
    if numbers == list(range(numbers[0], numbers[0] + len(numbers))):
        i = (pos + numbers[0]).cast("bigint")
    else:
        i = F.element_at(F.array(*[F.lit(n).cast("bigint") for n in numbers]), pos + 1)
    return packed.select(*keep, F.posexplode("days").alias("_pos", "unit_sales")).select(
        *keep, i.alias("i"), "unit_sales"
    )


def unpivot_unit_sales(wide: DataFrame) -> DataFrame:
    """Each distinct wide row reshaped to one row per day, no validation."""
    packed = pack_days(wide).distinct().withColumn("unique_id", series_unique_id("id"))
    return unpivot_days(packed, day_numbers(wide), ["unique_id", "item_id", "store_id"])


def restated_units(valid: DataFrame, corrections: DataFrame, numbers: list[int], keep: list[str]) -> DataFrame:
    """Unpivot valid packed rows, replacing corrected days by their winning units.

    ``corrections`` holds ``id`` and ``_fix``, a map from day number to
    ``struct<u>`` (see :func:`hiercast.operators.restatements.correction_maps`).
    Adds ``restated``.
    """
    fixed = valid.join(corrections, "id", "left")
    long = unpivot_days(fixed, numbers, [*keep, "_fix"])
    hit = F.coalesce(F.map_contains_key("_fix", F.col("i")), F.lit(False))
    return long.select(
        *keep,
        "i",
        F.when(hit, F.col("_fix")[F.col("i")]["u"]).otherwise(F.col("unit_sales")).alias("unit_sales"),
        hit.alias("restated"),
    )


def prepare_sales(
    wide: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    series: DataFrame | None = None,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Long daily table of the valid series with calendar fields, price and revenue.

    ``series`` optionally restricts the series (a DataFrame with
    ``unique_id``); it is applied before the unpivot, so dropped series are
    never reshaped.  ``corrections`` (per-id maps of restated days) replace
    units before revenue is computed.  The labels are carried along for the
    hierarchy.
    """
    valid = valid_wide_rows(pack_days(wide))
    if series is not None:
        valid = valid.join(series.select("unique_id"), "unique_id", "left_semi")
    # Maps of prices look small to the optimizer, which would send them all to every task.
    with_prices = valid.join(series_price_maps(prices).hint("merge"), ["store_id", "item_id"], "left")
    keep = ["unique_id", *LABEL_COLUMNS, "_prices"]
    if corrections is None:
        long = unpivot_days(with_prices, day_numbers(wide), keep)
    else:
        long = restated_units(with_prices, corrections, day_numbers(wide), keep).drop("restated")
    cal = clean_calendar(calendar)
    extra = [c for c in cal.columns if c not in ("i", "date", "wm_yr_wk")]
    joined = long.join(F.broadcast(cal), "i", "left")
    price = F.col("_prices")[F.col("wm_yr_wk")]
    return joined.select(
        "unique_id",
        *LABEL_COLUMNS,
        "i",
        "unit_sales",
        "date",
        "wm_yr_wk",
        *extra,
        price.alias("sell_price"),
        (F.col("unit_sales") * price).alias("dollar_sales"),
    )


PREPARED_COLUMNS = [
    "unique_id", "i", "unit_sales", "date", "wm_yr_wk", "wday", "month", "year",
    "event_name_1", "event_type_1", "event_name_2", "event_type_2",
    "snap_KR", "snap_VL", "snap_ZN", "sell_price", "dollar_sales",
]


def extract_days(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """``ds, at, week`` for each day of the extract: its date, its place in the packed days and its week key."""
    numbers = day_numbers(wide)
    at = F.array_position(F.lit(numbers), F.col("i").cast("int")) - 1
    return clean_calendar(calendar).where(F.col("i").isin(numbers)).select(F.col("date").alias("ds"), at.alias("at"), F.col("wm_yr_wk").alias("week"))


def _revenue_of(at: np.ndarray, week: np.ndarray):
    """A function from arrays of units, and of week keys and prices, to revenue on the days at places ``at`` in weeks ``week``."""
    weeks, place = np.unique(week, return_inverse=True)

    def revenue(units: pa.Array, keys: pa.Array, prices: pa.Array) -> pa.Array:
        n, flat, key, price = len(units), units.flatten(), keys.flatten().to_numpy(), prices.flatten()
        row = np.repeat(np.arange(n), keys.value_lengths().fill_null(0).to_numpy())
        column = np.minimum(np.searchsorted(weeks, key), len(weeks) - 1)
        known = price.is_valid().to_numpy(zero_copy_only=False) & (weeks[column] == key)
        weekly, priced = np.zeros((n, len(weeks))), np.zeros((n, len(weeks)), bool)
        weekly[row[known], column[known]] = price.fill_null(0.0).to_numpy()[known]
        priced[row[known], column[known]] = True
        sold = flat.fill_null(0).to_numpy().reshape(n, -1)[:, at]
        counted = flat.is_valid().to_numpy(zero_copy_only=False).reshape(n, -1)[:, at] & priced[:, place]
        y = np.where(counted, sold * weekly[:, place], 0.0)
        return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(at), y.ravel())

    return revenue


def revenue_series(wide: DataFrame, calendar: DataFrame, prices: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """Daily revenue of each valid series in one row: ``unique_id``, the labels and ``y``, an array in order of date.

    The same revenue as in :func:`prepare_sales`, with 0 where units or price
    are unknown, but without a row per day.  ``corrections`` are as there.
    """
    valid, numbers = valid_wide_rows(pack_days(wide)), day_numbers(wide)
    if corrections is not None:
        number = lambda place: F.get(F.lit(numbers), place).cast("bigint")
        restated = F.transform("days", lambda u, i: F.when(F.map_contains_key("_fix", number(i)), F.col("_fix")[number(i)]["u"]).otherwise(u))
        valid = valid.join(corrections.hint("merge"), "id", "left").withColumn("days", F.when(F.col("_fix").isNull(), F.col("days")).otherwise(restated))
    days = extract_days(wide, calendar).orderBy("ds").toPandas()  # one row per day
    revenue = F.arrow_udf(_revenue_of(days["at"].to_numpy(), days["week"].to_numpy()), "array<double>")
    ship_package(wide.sparkSession)
    # Maps look small to the optimizer, which would send all prices to every task.
    priced = valid.join(series_price_maps(prices).hint("merge"), ["store_id", "item_id"], "left")
    return priced.select("unique_id", *LABEL_COLUMNS, revenue("days", F.map_keys("_prices"), F.map_values("_prices")).alias("y"))


def first_series(attributes: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` valid series with the smallest ``unique_id``; all when ``n`` is 0 or None."""
    ids = attributes.select("unique_id")
    if not n:
        return ids
    return ids.orderBy("unique_id").limit(n)


def bottom_panel(prepared: DataFrame) -> DataFrame:
    """Bottom revenue panel ``(unique_id, labels, ds, y)``: dollar sales by date."""
    return prepared.select("unique_id", *LABEL_COLUMNS, F.col("date").alias("ds"), F.col("dollar_sales").alias("y"))


def unpriced_days_report(prepared: DataFrame) -> DataFrame:
    """Per series: days whose revenue is unknown, and the units they hold."""
    no_price = F.col("sell_price").isNull()
    return prepared.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("unit_sales").isNull()).alias("n_null_units"),
        F.count_if(no_price).alias("n_unpriced"),
        F.count_if((F.col("unit_sales") > 0) & no_price).alias("n_unpriced_sales"),
        F.coalesce(F.sum(F.when(no_price, F.col("unit_sales"))), F.lit(0)).cast("bigint").alias("lost_units"),
    )
