"""Operators on small rows built by the tests, odd rows included."""

import datetime as dt
import math
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from hiercast.functions.columns import ieee_div, series_unique_id
from hiercast.operators import backtest, baselines, hierarchy, metrics, prepare
from hiercast.operators.positions import with_position

D0 = dt.date(2024, 1, 1)


def brute_median(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    vals.sort(key=lambda v: (1, 0.0) if math.isnan(v) else (0, v))
    a, b = vals[(len(vals) - 1) // 2], vals[len(vals) // 2]
    return (a + b) / 2


values = st.lists(
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, float("inf"), float("-inf"), float("nan")]), st.floats(-5, 5)),
    min_size=0,
    max_size=40,
)


def test_ieee_division(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (1.0, 2.0), (None, 1.0)], "n double, d double")
    got = [r[0] for r in df.select(ieee_div("n", "d")).collect()]
    assert got[0] == float("inf") and got[1] == float("-inf") and math.isnan(got[2]) and got[3] == 0.5 and got[4] is None


def test_unique_id_removes_only_the_first_marker(spark):
    df = spark.createDataFrame([("A_1_evaluation_x_evaluation",), ("B_2",)], "id string")
    assert [r[0] for r in df.select(series_unique_id("id")).collect()] == ["A_1_x_evaluation", "B_2"]


def _wide(spark, rows):
    schema = "id string, item_id string, dept_id string, cat_id string, store_id string, state_id string, d_1 bigint, d_2 bigint"
    return spark.createDataFrame(rows, schema)


def test_validity_with_repeats_conflicts_and_null_labels(spark):
    # Made-up extract rows: a clean series, an exact repeat, a conflict and a null label.
    wide = _wide(
        spark,
        [
            ("A_1_001_S_1_evaluation", "A_1_001", "A_1", "A", "S_1", "S", 1, 2),
            ("A_1_001_S_2_evaluation", "A_1_001", "A_1", "A", "S_2", "S", 3, None),
            ("A_1_001_S_2_evaluation", "A_1_001", "A_1", "A", "S_2", "S", 3, None),
            ("A_1_002_S_1_evaluation", "A_1_002", "A_1", "A", "S_1", "S", 1, 1),
            ("A_1_002_S_1_evaluation", "A_1_002", "A_1", "A", "S_1", "S", 1, 5),
            ("A_1_003_S_1_evaluation", "A_1_003", None, "A", "S_1", "S", 0, 0),
        ],
    )
    ids = sorted(r.unique_id for r in prepare.series_attributes(wide).collect())
    assert ids == ["A_1_001_S_1", "A_1_001_S_2"]
    quarantine = sorted((r.id, r.reason) for r in prepare.quarantined_series(wide).collect())
    assert quarantine == [("A_1_002_S_1_evaluation", "conflict"), ("A_1_003_S_1_evaluation", "null_label")]
    problems = sorted((r.id, r.problem, r.n_rows, r.n_null_days) for r in prepare.validate_sales_wide(wide).collect())
    assert problems == [
        ("A_1_001_S_2_evaluation", "repeated", 2, 1),
        ("A_1_002_S_1_evaluation", "conflict", 2, 0),
        ("A_1_003_S_1_evaluation", "null_label", 1, 0),
    ]


def test_price_lookup_resolves_single_distinct_price(spark):
    prices = spark.createDataFrame(
        [("S", "I", 1, 2.0), ("S", "I", 1, 2.0), ("S", "I", 2, 2.0), ("S", "I", 2, 2.5), ("S", "I", 3, None)],
        "store_id string, item_id string, wm_yr_wk bigint, sell_price double",
    )
    got = {r.wm_yr_wk: (r.sell_price, r.n_rows) for r in prepare.weekly_price_lookup(prices).collect()}
    assert got == {1: (2.0, 2), 2: (None, 2), 3: (None, 1)}


def _panel(spark, n_days=20, ids=("a", "b")):
    rows = [Row(unique_id=u, ds=D0 + dt.timedelta(days=k), y=float(k * (i + 1))) for i, u in enumerate(ids) for k in range(n_days)]
    return spark.createDataFrame(rows)


def test_fold_edges(spark):
    panel = _panel(spark)
    folds = backtest.training_folds(panel, [0, 5, 19, 20], "D")
    counts = {r.lag: r["count"] for r in folds.groupBy("lag").count().collect()}
    assert counts[0] == 40 and counts[5] == 30 and counts[19] == 2 and 20 not in counts


def test_month_grids_are_anchored(spark):
    span = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 6, 1))], "start date, end date")
    got = {f: backtest.fold_cutoffs(span, [1], f).first().train_end for f in ("M", "MS", "W", "D")}
    assert got["M"] == dt.date(2024, 4, 30) and got["MS"] == dt.date(2024, 5, 1)
    assert got["W"] == dt.date(2024, 5, 19) and got["D"] == dt.date(2024, 5, 31)


def test_seasonal_naive_steps_and_no_leakage(spark):
    panel = _panel(spark).withColumn("lag", F.lit(3).cast("bigint"))
    train = panel.where(F.col("ds") <= D0 + dt.timedelta(days=16))
    fc = baselines.seasonal_naive(train, 10, 7).collect()
    assert len(fc) == 20
    a = sorted((r.ds, r.y_hat) for r in fc if r.unique_id == "a")
    # Last training day is day 16; step k repeats day 16 - 6 + (k - 1) % 7.
    assert [v for _, v in a] == [float(10 + (k - 1) % 7) for k in range(1, 11)]
    leaked = panel.withColumn("y", F.when(F.col("ds") > D0 + dt.timedelta(days=16), 1e9).otherwise(F.col("y")))
    again = baselines.seasonal_naive(leaked.where(F.col("ds") <= D0 + dt.timedelta(days=16)), 10, 7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fc))


def _attrs(spark):
    rows = [
        ("A_1_001_S_1", "A_1_001", "A_1", "A", "S_1", "S"),
        ("A_1_001_S_2", "A_1_001", "A_1", "A", "S_2", "S"),
        ("A_2_001_T_1", "A_2_001", "A_2", "A", "T_1", "T"),
        ("B_1_001_S_1", "B_1_001", "B_1", "B", "S_1", "S"),
    ]
    return spark.createDataFrame(rows, "unique_id string, item_id string, dept_id string, cat_id string, store_id string, state_id string")


def test_hierarchy_levels_sum_to_the_total_and_match_the_matrix(spark):
    attrs = _attrs(spark)
    bottom = attrs.crossJoin(spark.range(3).select((F.lit(D0) + F.col("id").cast("int")).alias("ds"))).withColumn(
        "y", F.when(F.col("unique_id") == "A_1_001_S_2", None).otherwise(F.length("unique_id").cast("double"))
    )
    panel = hierarchy.aggregate_levels(bottom)
    nodes = hierarchy.hierarchy_nodes(attrs).collect()
    # cat x state 3, cat x store 4, dept x state 3, dept x store 4, item x state 3, item x store 4,
    # cat 2, dept 3, item 3, state 2, store 3, total 1.
    assert len(nodes) == 35
    per_level = {(r.level, r.ds): r.s for r in panel.groupBy("level", "ds").agg(F.sum("y").alias("s")).collect()}
    for (level, ds), s in per_level.items():
        assert abs(s - per_level[(11, ds)]) < 1e-9
    matrix = hierarchy.summing_matrix(attrs)
    assert matrix.count() == 4 * 12
    via_s = (
        matrix.join(bottom.withColumnRenamed("unique_id", "series_id"), "series_id")
        .groupBy("node_id", "ds")
        .agg(F.sum(F.coalesce("y", F.lit(0.0))).alias("y"))
    )
    joined = panel.join(via_s.withColumnRenamed("node_id", "unique_id").withColumnRenamed("y", "y2"), ["unique_id", "ds"])
    assert joined.where(F.abs(F.col("y") - F.col("y2")) > 1e-9).count() == 0
    assert joined.count() == panel.count()
    ids = {r.unique_id for r in nodes}
    assert "A_1_001_<...>_<...>_S_1_<...>" in ids and "<...>_<...>_<...>_<...>_<...>" in ids


def test_levels_of_one_and_three_dimension_specs():
    assert hierarchy.hierarchy_levels([["a", "b"]]) == [("a",), ("b",), ()]
    three = hierarchy.hierarchy_levels([["a"], ["b"], ["c"]])
    assert three == [("a", "b", "c"), ("a",), ("b",), ("c",), ()]


def test_positions_are_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).cast("string").alias("k"))
    for parts in (1, 3, 8):
        got = sorted((r.k, r.p) for r in with_position(df.repartition(parts), [F.col("k")], "p", partitions=parts).collect())
        want = [(k, i) for i, k in enumerate(sorted(r.k for r in df.collect()))]
        assert got == want


def test_metrics_golden_values(spark):
    # Two-step forecasts of a growing series and an all-zero window.
    fcst = spark.createDataFrame(
        [(1, "s", D0, 5.0), (1, "s", D0 + dt.timedelta(days=1), 6.0), (1, "z", D0, 1.0), (1, "z", D0 + dt.timedelta(days=1), 0.0)],
        "lag bigint, unique_id string, ds date, y_hat double",
    )
    actual = spark.createDataFrame(
        [("s", D0, 7.0), ("s", D0 + dt.timedelta(days=1), 8.0), ("z", D0, 0.0), ("z", D0 + dt.timedelta(days=1), 0.0)],
        "unique_id string, ds date, y double",
    )
    scale = spark.createDataFrame([(1, "s", 2.0), (1, "z", 0.0)], "lag bigint, unique_id string, scale double")
    got = {r.unique_id: r for r in metrics.error_metrics(fcst, actual, scale).collect()}
    s = got["s"]
    assert s.mse == 4.0 and s.mae == 2.0 and s.rmse == 2.0 and s.mase == 1.0 and s.rmsse == 1.0
    assert abs(s.mape - (2 / 7 + 2 / 8) / 2) < 1e-12 and abs(s.wape - 4 / 15) < 1e-12
    z = got["z"]
    # Step 1: 1/0 is infinite; step 2: 0/0 is NaN, which carries through the means.
    assert math.isnan(z.mape) and math.isnan(z.smape) and z.wape == float("inf") and z.mase == float("inf")
