"""Streaming ingestion of the point-of-sale feed.

Two streaming queries read the feed in arrival order, each with its own
checkpoint, so a restart resumes where the last committed micro-batch ended:

* the line table: every micro-batch is reduced to one partial row per line
  (earliest arrival, delivery count) and written under its batch id.  A
  replayed batch overwrites its own folder, so nothing is written twice;
  readers merge the partials into one row per line.
* the sales aggregates: every micro-batch keeps the first delivery of each
  line not seen in an earlier batch (an anti-join on a log of seen lines),
  and writes that batch's daily and hourly sums of on-time lines, and its
  late lines, under the batch id.  A line is counted in exactly one batch,
  so the tables are the sums of the batch deltas; no streaming state is
  kept, so nothing has to fit a watermark.  An hour is closed once every
  further line of it would be late; each batch writes the hours that it
  closes, so that readers get every hour once and for good.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.operators import pos
from hiercast.sources.tables import POS_LINE_SCHEMA, stream_glob


def read_feed(spark: SparkSession, source: str, batch_size: int = 512 << 20) -> DataFrame:
    """The feed as a stream; ``source`` is a folder, a glob or a single Parquet file.

    A micro-batch takes as many waiting files as fit ``batch_size`` bytes.  Each batch
    has fixed costs and compares its lines with all earlier ones, so a backlog of
    many small files must not become as many batches.
    """
    return (
        spark.readStream.schema(POS_LINE_SCHEMA)
        .option("maxBytesPerTrigger", batch_size)
        .parquet(stream_glob(source))
    )


def _epoch_writer(path: str, build):
    def write(batch: DataFrame, epoch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def run_line_table(spark: SparkSession, source: str, out_dir: str, available_now: bool = True):
    """Start (or resume) the line-table stream; returns the started query."""
    feed = read_feed(spark, source)
    writer = _epoch_writer(f"{out_dir}/lines", pos.line_partials)
    q = feed.writeStream.foreachBatch(writer).option("checkpointLocation", f"{out_dir}/_checkpoints/lines")
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def read_line_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per line: earliest arrival, deliveries and tidy channel."""
    return pos.compact_lines(spark.read.parquet(f"{out_dir}/lines"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def _close_hours(batch: DataFrame, epoch_id: int, out_dir: str, late_hours: int) -> None:
    """Write the hours that this batch closes, summed over all batches so far.

    The feed's clock is the latest arrival seen.  Only hours between the clock's
    last and present position are read, however long the feed has run.
    """
    spark = batch.sparkSession
    batch.agg(F.max("received_at").alias("clock")).write.mode("overwrite").parquet(f"{out_dir}/clock/epoch={epoch_id}")
    clocks = spark.read.parquet(f"{out_dir}/clock").where(F.col("epoch") <= epoch_id)
    before, now = clocks.agg(F.max(F.when(F.col("epoch") < epoch_id, F.col("clock"))), F.max("clock")).first()
    wait = datetime.timedelta(hours=late_hours + 1)  # a line sold at the hour's end may come that much after its start
    start = lambda clock: F.lit(str(clock - wait)).cast("timestamp_ntz")  # without a time zone
    closing = F.lit(False) if now is None else F.col("ds") <= start(now)
    if before is not None:
        closing = closing & (F.col("ds") > start(before))
    hours = spark.read.parquet(f"{out_dir}/hourly").where((F.col("epoch") <= epoch_id) & closing)
    _sum_deltas(hours, ["store_id", "ds"], "y").write.mode("overwrite").parquet(f"{out_dir}/closed/epoch={epoch_id}")


def _sales_batch_writer(out_dir: str, late_hours: int):
    """Per micro-batch: first deliveries of new lines, then daily, hourly and late-line deltas.

    A line belongs to the batch that holds its earliest delivery: the batch
    is reduced to each line's earliest delivery (fields taken whole) and
    lines recorded by earlier batches are dropped with an anti-join on the
    seen-lines log.  Every output is written under the batch id, and a
    replayed batch reads only earlier batches, so a replay rewrites the same
    rows.
    """
    seen_path = f"{out_dir}/seen"

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        first = pos.line_partials(batch, pos.SALE_FIELDS).drop("n_deliveries")
        if _exists(spark, seen_path):
            seen = spark.read.parquet(seen_path).where(F.col("epoch") < epoch_id).select("line_id")
            first = first.join(seen, "line_id", "left_anti")
        first = first.persist()
        try:
            first.select("line_id").write.mode("overwrite").parquet(f"{seen_path}/epoch={epoch_id}")
            counted = first.where(pos.on_time(late_hours))
            pos.daily_units(counted).write.mode("overwrite").parquet(f"{out_dir}/daily/epoch={epoch_id}")
            pos.hourly_store(counted).write.mode("overwrite").parquet(f"{out_dir}/hourly/epoch={epoch_id}")
            late = pos.late_lines(first, late_hours)
            late.write.mode("overwrite").parquet(f"{out_dir}/late/epoch={epoch_id}")
            _close_hours(batch, epoch_id, out_dir, late_hours)
        finally:
            first.unpersist()

    return write


def run_sales_aggregates(spark: SparkSession, source: str, out_dir: str, late_hours: int = pos.LATE_HOURS, available_now: bool = True):
    """Start (or resume) the sales-aggregate stream; returns it in a list."""
    feed = read_feed(spark, source)
    q = feed.writeStream.foreachBatch(_sales_batch_writer(out_dir, late_hours)).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/sales"
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return [q.start()]


def _sum_deltas(deltas: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each line is counted in exactly one batch, so the table is the sum of the batch deltas."""
    return (
        deltas.groupBy(*keys)
        .agg(
            F.sum("n_lines").cast("bigint").alias("n_lines"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum(value).alias(value),
        )
    )


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    return pos.with_unique_id(_sum_deltas(spark.read.parquet(f"{out_dir}/daily"), ["store_id", "item_id", "ds"], "revenue"))


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    return _sum_deltas(spark.read.parquet(f"{out_dir}/hourly"), ["store_id", "ds"], "y")


def read_closed_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """``store_id, ds, n_lines, units, y`` of the hours that can no longer change, each written once.

    This holds for a feed read in order of arrival; a line that is read after its
    hour was closed still counts in :func:`read_hourly`.
    """
    return spark.read.parquet(f"{out_dir}/closed").drop("epoch")


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines whose first delivery came after the lateness bound (the quarantine)."""
    return spark.read.parquet(f"{out_dir}/late").drop("epoch")
