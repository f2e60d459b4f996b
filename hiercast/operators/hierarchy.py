"""The product x location hierarchy: levels, node sums, node catalogue and
the summing matrix.

All levels are computed in one ``groupingSets`` aggregation: Spark expands
each bottom row once per level and combines map-side, so the hot top nodes
(the total, a big category) never pile up in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiercast.functions.columns import ROLLED_UP, node_id
from hiercast.operators.packed import is_packed, unpack
from hiercast.operators.positions import with_position
from hiercast.operators.prepare import DEFAULT_SPEC
from hiercast.session import ship_package
from hiercast.sources.store import materialize
from hiercast.sources.tables import LABEL_COLUMNS


def hierarchy_levels(spec: list[list[str]]) -> list[tuple[str, ...]]:
    """Levels of a spec: every cross-dimension combination, then each column alone, then the total.

    This is neither a cube nor a rollup.  With one dimension a column would
    appear twice; repeated levels are kept once, in first-seen order.
    """
    levels = chain(product(*spec), ((c,) for dim in spec for c in dim), [()])
    seen: list[tuple[str, ...]] = []
    for level in levels:
        if level not in seen:
            seen.append(level)
    return seen


def spec_columns(spec: list[list[str]]) -> list[str]:
    cols: list[str] = []
    for c in chain(*spec):
        if c not in cols:
            cols.append(c)
    return cols


def _level_column(spec: list[list[str]], label_columns, always: tuple[str, ...] = ()) -> tuple[list[str], F.Column]:
    """Grouping columns and an expression mapping ``grouping_id`` to the level number.

    ``always`` are grouping columns present in every set (such as the date);
    their bits in ``grouping_id`` are always zero.
    """
    cols = spec_columns(spec)
    unknown = [c for c in cols if c not in label_columns]
    if unknown:
        raise ValueError(f"spec columns {unknown} are not label columns")
    levels = hierarchy_levels(spec)
    n = len(cols)
    gid_to_level = []
    shift = len(always)
    for index, level in enumerate(levels):
        gid = sum(1 << (n - 1 - j + shift) for j, c in enumerate(cols) if c not in level)
        gid_to_level.extend([F.lit(gid).cast("bigint"), F.lit(index).cast("bigint")])
    mapping = F.create_map(*gid_to_level)
    return cols, mapping[F.grouping_id(*cols, *always).cast("bigint")]


def aggregate_levels(
    bottom: DataFrame,
    spec: list[list[str]] = DEFAULT_SPEC,
    value: str = "y",
    time: str = "ds",
    label_columns=LABEL_COLUMNS,
    keep_labels: bool = False,
) -> DataFrame:
    """Sum ``value`` of the bottom rows to every node and ``time``.

    ``bottom`` carries the label columns.  A node's value is the sum of its
    series, nulls counting 0 (an all-null group sums to 0).  Returns
    ``unique_id, level, time, value`` (and the labels, ``<...>`` where rolled
    up, when ``keep_labels``).
    """
    cols, level = _level_column(spec, label_columns, (time,))
    sets = [[*lvl, time] for lvl in hierarchy_levels(spec)]
    agg = bottom.groupingSets(sets, *cols, time).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).cast("double").alias(value),
        level.alias("level"),
    )
    labels = [F.coalesce(F.col(c), F.lit(ROLLED_UP)).alias(c) for c in label_columns]
    out = agg.select(*[F.lit(None).cast("string").alias(c) for c in label_columns if c not in cols], *agg.columns)
    out = out.select(node_id(label_columns).alias("unique_id"), "level", time, value, *labels)
    return out if keep_labels else out.drop(*label_columns)


def _level_sums(block: pa.Table, levels: list[tuple[str, ...]], label_columns) -> pa.Table:
    """Every level's sums over the series of one block."""
    labels = block.select(label_columns).to_pandas()
    y = block["y"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(labels), -1)
    parts = []
    for index, level in enumerate(levels):
        node = labels.groupby(list(level), sort=False).ngroup().to_numpy() if level else np.zeros(len(labels), int)
        order = np.argsort(node, kind="stable")
        starts = np.flatnonzero(np.diff(node[order], prepend=-1))
        sums = np.add.reduceat(y[order], starts, axis=0)
        named = labels.iloc[order[starts]]
        columns = [pa.array(named[c] if c in level else [None] * len(starts), pa.string()) for c in label_columns]
        values = pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * y.shape[1], sums.ravel())
        parts.append(pa.table([*columns, pa.array(np.full(len(starts), index)), values], [*label_columns, "level", "y"]))
    return pa.concat_tables(parts)


def packed_levels(series: DataFrame, dates: DataFrame, n_series: int, spec: list[list[str]] = DEFAULT_SPEC, series_per_task: int = 512) -> DataFrame:
    """Daily sums of every node, one row per node: ``unique_id, level, ds, y`` with arrays in date order.

    ``series`` has the labels and ``y``, one value for each day in
    ``dates``, a single row with the array ``ds``.  Series are dealt out by the finest label of the first dimension, by far
    the most frequent one, so that all nodes with such a label are summed where
    their series are.  The few others are summed from one row per block.
    """
    ship_package(series.sparkSession)
    levels, finest, labels = hierarchy_levels(spec), spec[0][-1], list(LABEL_COLUMNS)
    _level_column(spec, LABEL_COLUMNS)  # refuses unknown labels
    block = F.pmod(F.xxhash64(finest), F.lit(max(1, math.ceil(n_series / series_per_task)))).alias("_block")
    schema = ", ".join(f"{c} string" for c in labels) + ", level long, y array<double>"
    sums = series.select(*labels, "y", block).groupBy("_block").applyInArrow(lambda rows: _level_sums(rows, levels, labels), schema)
    sums = materialize(sums.select(node_id(labels).alias("unique_id"), "level", "y"), "level-sums")
    whole = F.col("level").isin([i for i, level in enumerate(levels) if finest in level])
    by_day = sums.where(~whole).select("unique_id", "level", F.posexplode("y").alias("at", "y")).groupBy("unique_id", "level", "at").agg(F.sum("y").alias("y"))
    few = by_day.groupBy("unique_id", "level").agg(F.array_sort(F.collect_list(F.struct("at", "y")))["y"].alias("y"))  # one entry per day
    nodes = sums.where(whole).unionByName(materialize(few, "upper-levels"))
    # All nodes have the same days, so these are stored once and not with every node.
    return nodes.crossJoin(F.broadcast(materialize(dates, "days"))).select("unique_id", "level", "ds", "y")


def hierarchy_nodes(attributes: DataFrame, spec: list[list[str]] = DEFAULT_SPEC, label_columns=LABEL_COLUMNS) -> DataFrame:
    """One row per node: id, level, labels (``<...>`` rolled up), size and matrix row.

    ``node_index`` orders nodes by size descending, then id descending.
    """
    cols, level = _level_column(spec, label_columns)
    sets = [list(lvl) for lvl in hierarchy_levels(spec)]
    agg = attributes.groupingSets(sets, *cols).agg(F.count(F.lit(1)).alias("size"), level.alias("level"))
    agg = agg.select(*[F.lit(None).cast("string").alias(c) for c in label_columns if c not in cols], *agg.columns)
    nodes = agg.select(
        node_id(label_columns).alias("unique_id"),
        "level",
        *[F.coalesce(F.col(c), F.lit(ROLLED_UP)).alias(c) for c in label_columns],
        "size",
    )
    return with_position(nodes, [F.col("size").desc(), F.col("unique_id").desc()], "node_index")


def series_index(attributes: DataFrame) -> DataFrame:
    """Zero-based position of each bottom series in id order: the matrix column."""
    return with_position(attributes.select("unique_id"), [F.col("unique_id").asc()], "col_idx")


def series_node_ids(attributes: DataFrame, spec: list[list[str]] = DEFAULT_SPEC, label_columns=LABEL_COLUMNS) -> DataFrame:
    """Each series with the id of its node at every level (one row per level)."""
    levels = hierarchy_levels(spec)
    per_level = []
    for index, lvl in enumerate(levels):
        parts = [F.col(c) if c in lvl else F.lit(ROLLED_UP) for c in label_columns]
        per_level.append(F.struct(F.lit(index).cast("bigint").alias("level"), F.concat_ws("_", *parts).alias("node_id")))
    return attributes.select(F.col("unique_id").alias("series_id"), F.inline(F.array(*per_level)))


def summing_matrix(attributes: DataFrame, spec: list[list[str]] = DEFAULT_SPEC, label_columns=LABEL_COLUMNS) -> DataFrame:
    """The 0/1 summing matrix as coordinates ``(row_idx, col_idx, node_id, series_id, value)``.

    Only the non-zero entries exist: one per series and level.
    """
    nodes = hierarchy_nodes(attributes, spec, label_columns).select(
        F.col("unique_id").alias("node_id"), F.col("node_index").alias("row_idx")
    )
    cols = series_index(attributes).withColumnRenamed("unique_id", "series_id")
    edges = series_node_ids(attributes, spec, label_columns)
    return (
        edges.join(nodes, "node_id")
        .join(cols, "series_id")
        .select("row_idx", "col_idx", "node_id", "series_id", F.lit(1.0).alias("value"))
    )


def node_members(matrix: DataFrame, nodes: DataFrame, chunk_size: int = 4096) -> DataFrame:
    """Per node: the ascending matrix columns of its series.

    Members are sorted in chunks of ``chunk_size`` consecutive columns in
    parallel; the final step per node only concatenates sorted chunks.
    """
    chunks = (
        matrix.withColumn("_chunk", F.floor(F.col("col_idx") / chunk_size))
        .groupBy("node_id", "_chunk")
        .agg(F.sort_array(F.collect_list("col_idx")).alias("_part"))
    )
    members = chunks.groupBy("node_id").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("_chunk", "_part"))).getField("_part")).alias("members")
    )
    return nodes.select(F.col("unique_id").alias("node_id"), "unique_id", "level").join(members, "node_id").select(
        "unique_id", "level", "members", F.size("members").cast("bigint").alias("size")
    )


def level_catalogue(spark: SparkSession, attributes: DataFrame, spec: list[list[str]] = DEFAULT_SPEC) -> DataFrame:
    """Levels of the spec with their columns and number of nodes."""
    levels = hierarchy_levels(spec)
    catalogue = spark.createDataFrame(
        [(i, list(lvl)) for i, lvl in enumerate(levels)],
        T.StructType([T.StructField("level", T.LongType()), T.StructField("label_columns", T.ArrayType(T.StringType()))]),
    )
    counts = hierarchy_nodes(attributes, spec).groupBy("level").agg(F.count(F.lit(1)).alias("n_nodes"))
    return catalogue.join(counts, "level", "left").select(
        "level", "label_columns", F.coalesce("n_nodes", F.lit(0)).cast("bigint").alias("n_nodes")
    )


def _sum_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of whole nodes: the sum and the number of values of each level and day."""
    for batch in batches:
        day, y = batch["day"].flatten().to_numpy(), batch["y"].flatten().fill_null(0.0).to_numpy()
        if not len(day):
            continue
        first, span = day.min(), int(day.max()) - int(day.min()) + 1
        cell = np.repeat(batch["level"].to_numpy() * span, batch["day"].value_lengths().to_numpy()) + (day - first)
        number, sums = np.bincount(cell), np.bincount(cell, weights=y)
        at = np.flatnonzero(number)
        yield pa.RecordBatch.from_pydict({"level": at // span, "day": (at % span + first).astype(np.int32), "y": sums[at], "n": number[at]})


def coherence_check(panel: DataFrame, total_level: int) -> DataFrame:
    """Per level and date: the level's sum, the total node's value and the node count."""
    if is_packed(panel):
        ship_package(panel.sparkSession)
        nodes = panel.select("level", F.transform("ds", F.unix_date).alias("day"), "y")
        sums = nodes.mapInArrow(_sum_days, "level long, day int, y double, n long").withColumn("ds", F.date_from_unix_date("day"))
    else:
        sums = panel.withColumn("n", F.lit(1))
    per_level = sums.groupBy("level", "ds").agg(F.sum("y").alias("level_y"), F.sum("n").alias("n_nodes"))
    total = unpack(panel.where(F.col("level") == total_level)).select("ds", F.col("y").alias("total_y"))
    return per_level.join(total, "ds", "left").select("level", "ds", "level_y", "total_y", "n_nodes")
