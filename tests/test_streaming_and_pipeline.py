"""Stream restarts and pipeline resume."""

import datetime
import glob
import math
import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hiercast.operators import pos
from hiercast.sources.tables import POS_LINE_SCHEMA, read_pos_lines
from hiercast.streaming import pos_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_resume_without_loss_or_double_counting(spark, sf_small):
    feed = pq.read_table(os.path.join(sf_small, "pos_lines.parquet")).sort_by("received_at")
    work = tempfile.mkdtemp(prefix="hiercast-stream-")
    source = os.path.join(work, "feed")
    os.makedirs(source)
    half = feed.num_rows // 2
    pq.write_table(feed.slice(0, half), os.path.join(source, "part-0.parquet"))
    out = os.path.join(work, "out")

    def run():
        pos_stream.run_line_table(spark, source, out).awaitTermination()
        for q in pos_stream.run_sales_aggregates(spark, source, out):
            q.awaitTermination()

    run()
    pq.write_table(feed.slice(half), os.path.join(source, "part-1.parquet"))
    run()
    run()

    raw = spark.read.parquet(source)
    assert _rows(pos_stream.read_line_table(spark, out)) == _rows(pos.compact_lines(pos.line_partials(raw)))
    batch_daily = pos.with_unique_id(pos.daily_units(pos.counted_lines(raw)))
    cols = ["store_id", "item_id", "unique_id", "ds", "n_lines", "units"]
    streamed = pos_stream.read_daily(spark, out)
    assert _rows(streamed.select(*cols)) == _rows(batch_daily.select(*cols))
    joined = streamed.join(batch_daily.withColumnRenamed("revenue", "r2"), ["store_id", "item_id", "ds"])
    assert joined.where(F.abs(F.col("revenue") - F.col("r2")) > 1e-6).count() == 0
    lines = pos_stream.read_line_table(spark, out)
    assert lines.count() == lines.select("line_id").distinct().count()
    assert _rows(pos_stream.read_late(spark, out)) == _rows(pos.late_lines(lines))
    hourly = pos_stream.read_hourly(spark, out).select("store_id", "ds", "n_lines", "units")
    assert _rows(hourly) == _rows(pos.hourly_store(pos.counted_lines(raw)).select("store_id", "ds", "n_lines", "units"))


def test_each_hour_is_emitted_once_when_it_cannot_change(spark):
    start, hour = datetime.datetime(2024, 3, 1), datetime.timedelta(hours=1)
    late = datetime.timedelta(hours=pos.LATE_HOURS)

    def line(number, sold, received):  # made-up sales
        return {"line_id": number, "store_id": "s", "item_id": "i", "sold_at": sold, "received_at": received, "quantity": 1, "unit_price": 2.0}

    batches = [
        [line(1, start, start), line(2, start + hour / 2, start + hour)],
        [line(3, start + hour / 2, start + hour / 2 + late), line(4, start + hour, start + 2 * hour)],  # hour 0 is still open
        [line(5, start + 5 * hour, start + hour + late)],  # closes hour 0
        [line(6, start + 80 * hour, start + 80 * hour), line(7, start, start + 80 * hour)],  # closes hours 1 and 5; line 7 is late
        [line(8, start + 80 * hour, start + 80 * hour)],
    ]
    source, out = tempfile.mkdtemp(prefix="hiercast-feed-"), tempfile.mkdtemp(prefix="hiercast-hours-")
    closed = []
    for number, rows in enumerate(batches):
        frame = spark.createDataFrame([tuple(r.get(f.name) for f in POS_LINE_SCHEMA) for r in rows], POS_LINE_SCHEMA)
        pq.write_table(frame.toArrow(), os.path.join(source, f"part-{number}.parquet"))
        for q in pos_stream.run_sales_aggregates(spark, source, out):
            q.awaitTermination()
        closed.append(sorted((r.ds, r.n_lines, r.y) for r in pos_stream.read_closed_hours(spark, out).collect()))
    final = [(start, 3, 6.0), (start + hour, 1, 2.0), (start + 5 * hour, 1, 2.0)]
    assert closed == [[], [], final[:1], final, final]


def test_a_backlog_of_small_files_is_one_batch(spark):
    start, source, out = datetime.datetime(2024, 3, 1), tempfile.mkdtemp(prefix="hiercast-feed-"), tempfile.mkdtemp(prefix="hiercast-lines-")
    for number in range(4):  # made-up sales
        row = {"line_id": number, "store_id": "s", "item_id": "i", "sold_at": start, "received_at": start, "quantity": 1, "unit_price": 2.0}
        frame = spark.createDataFrame([tuple(row.get(f.name) for f in POS_LINE_SCHEMA)], POS_LINE_SCHEMA)
        pq.write_table(frame.toArrow(), os.path.join(source, f"part-{number}.parquet"))
    pos_stream.run_line_table(spark, source, out).awaitTermination()
    assert os.listdir(os.path.join(out, "lines")) == ["epoch=0"]
    assert pos_stream.read_line_table(spark, out).count() == 4


def test_deliveries_are_sorted_once(spark, sf_small):
    lines = pos.line_partials(read_pos_lines(spark, sf_small), pos.SALE_FIELDS)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "promo_note" not in plan
