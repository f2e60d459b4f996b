"""Distributed zero-based row positions in a global sort order.

A ``row_number()`` over an unpartitioned window moves every row into one
task.  Here rows are range-partitioned on the sort key, numbered inside each
partition, and shifted by the row counts of the partitions before them; only
one count per partition reaches the (broadcast) offset table.  The numbered
rows are stored before they are counted: range boundaries are sampled anew each
time a plan runs, so a second run would count other partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiercast.sources.store import materialize


def with_position(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's zero-based position when sorted by ``order``.

    ``order`` must be a total order (unique keys) for the positions to be
    stable across runs and partitionings.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)),
        "positions",
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
