"""Declared schemas and readers for the retail demand tables.

Every reader takes the folder that holds ``<table>.parquet`` (or a CSV
extract, see :mod:`hiercast.sources.files`) and returns a DataFrame with a
declared schema, so a file with a drifting type fails loudly instead of
silently changing a join key.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five hierarchy labels of a bottom series, in the order node ids join them.
LABEL_COLUMNS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")

DAY_COLUMN = re.compile(r"^d_(\d+)$")

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("wm_yr_wk", T.LongType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("wday", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("d", T.StringType()),
        T.StructField("event_name_1", T.StringType()),
        T.StructField("event_type_1", T.StringType()),
        T.StructField("event_name_2", T.StringType()),
        T.StructField("event_type_2", T.StringType()),
        T.StructField("snap_KR", T.LongType()),
        T.StructField("snap_VL", T.LongType()),
        T.StructField("snap_ZN", T.LongType()),
    ]
)

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("wm_yr_wk", T.LongType()),
        T.StructField("sell_price", T.DoubleType()),
    ]
)

POS_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("sold_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("promo_note", T.StringType()),
    ]
)

RESTATEMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("d", T.StringType()),
        T.StructField("unit_sales", T.LongType()),
        T.StructField("restated_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

PLAN_FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("cutoff", T.DateType()),
        T.StructField("ds", T.DateType()),
        T.StructField("units_hat", T.DoubleType()),
        T.StructField("planner", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def sales_wide_schema(columns: list[str]) -> T.StructType:
    """Declared schema of a wide sales extract with the given header.

    ``id`` and the labels are strings; every ``d_N`` column is a bigint.  Any
    other column is rejected, because it would be unpivoted as a day.
    """
    fields = []
    for name in columns:
        if name == "id" or name in LABEL_COLUMNS:
            fields.append(T.StructField(name, T.StringType()))
        elif DAY_COLUMN.match(name):
            fields.append(T.StructField(name, T.LongType()))
        else:
            raise ValueError(f"unexpected column {name!r} in the wide sales extract")
    missing = [c for c in ("id", *LABEL_COLUMNS) if c not in columns]
    if missing:
        raise ValueError(f"wide sales extract lacks {missing}")
    return T.StructType(fields)


def day_columns(df: DataFrame) -> list[tuple[int, str]]:
    """The ``d_N`` columns of a wide extract as ``(N, name)``, by day number."""
    days = [(int(m.group(1)), c) for c in df.columns if (m := DAY_COLUMN.match(c))]
    return sorted(days)


def read_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide daily unit sales: one row per store x item series, one column per day."""
    path = table_path(data_dir, "unit_sales_wide")
    header = spark.read.parquet(path).columns
    return spark.read.schema(sales_wide_schema(header)).parquet(path)


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CALENDAR_SCHEMA).parquet(table_path(data_dir, "retail_calendar"))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PRICE_SCHEMA).parquet(table_path(data_dir, "sell_prices"))


def read_pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(POS_LINE_SCHEMA).parquet(table_path(data_dir, "pos_lines"))


def read_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RESTATEMENT_SCHEMA).parquet(table_path(data_dir, "sales_restatements"))


def read_plan_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PLAN_FORECAST_SCHEMA).parquet(table_path(data_dir, "plan_forecasts"))


def stream_glob(path: str) -> str:
    """A glob that matches exactly one file, so a file stream can watch it.

    File streams watch folders or globs; a plain file path is rejected.
    Bracketing the last character keeps the match exact.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def day_number(col) -> F.Column:
    """Integer day index from a ``d_N`` label; null when the label is malformed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^d_[0-9]{1,18}$"), F.substring(c, 3, 32).cast("bigint"))
