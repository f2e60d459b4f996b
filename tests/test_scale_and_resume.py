"""Positions on many rows, forecasts that ignore their neighbours, and resumed runs."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from hiercast.operators import pos
from hiercast.operators.positions import with_position


def test_positions_of_many_rows_are_complete_and_in_order(spark):
    rows = spark.range(60_000).select((F.col("id") * 7919 % 60_013).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    got = with_position(rows, [F.col("key")], "position", partitions=16)
    expected = {k: i for i, k in enumerate(sorted(i * 7919 % 60_013 for i in range(60_000)))}
    assert {r.key: r.position for r in got.select("key", "position").collect()} == expected


def test_delays_and_hours_ignore_the_session_time_zone(spark):
    # made-up sales on a day when New York skips the hour from two to three
    rows = [(1, "KR_1", "i", datetime.datetime(2024, 3, 10, 2, 30, 5, 7), datetime.datetime(2024, 3, 14, 2, 30, 5, 7), 1, 2.0)]
    lines = spark.createDataFrame(rows, "line_id long, store_id string, item_id string, sold_at timestamp_ntz, received_at timestamp_ntz, quantity long, unit_price double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert pos.late_lines(lines).first().delay_hours == 96.0
        assert pos.hourly_store(lines).first().ds == datetime.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
