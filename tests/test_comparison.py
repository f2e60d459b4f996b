"""Model comparison, production forecasts and planner accuracy against pandas versions on dirty tables."""


import numpy as np
import pandas as pd
import pytest

from hiercast.operators import metrics
from hiercast.plans import  retail
from tests.test_brute_force import dirty_dir

pytestmark = pytest.mark.filterwarnings("ignore")
SEASONAL, NAIVE = "SeasonalNaive", "Naive"


@pytest.fixture(scope="module")
def panel(spark, dirty_dir):
    return retail.build_hierarchy(spark, dirty_dir).toPandas().sort_values(["unique_id", "ds"])


def by_node(panel):
    return {node: g.y.to_numpy() for node, g in panel.groupby("unique_id")}


def first_of_smallest(scores):
    """Name of the smallest score; NaN is largest and equal to NaN, near-equal scores tie."""
    least = min(scores.values(), key=lambda s: (np.isnan(s), s))
    same = lambda s: (np.isnan(s) and np.isnan(least)) or s == least or abs(s - least) <= 1e-9 * max(abs(s), abs(least))
    return min(name for name, s in scores.items() if same(s))


def test_smallest_score_ties(spark):
    nan, inf = float("nan"), float("inf")
    cases = [([1.0, 1.0 + 1e-12], "a"), ([1.0, 0.9], "b"), ([nan, inf], "b"), ([nan, nan], "a"), ([inf, inf], "a"), ([inf, 3.0], "b"), ([0.0, 1e-12], "a")]
    rows = [([(s, n) for s, n in zip(scores, "ab")], want) for scores, want in cases]
    frame = spark.createDataFrame(rows, "scores array<struct<score: double, name: string>>, want string")
    assert all(r.got == r.want for r in frame.select(metrics.smallest_score(frame.scores).alias("got"), "want").collect())


def test_a_rerun_replaces_the_published_table(spark):
    from hiercast.sources.store import current_version, publish

    for n in (3, 2):
        publish(spark.range(n), "rerun-test", "made-up source")
        assert current_version(spark, "rerun-test", "made-up source").count() == n
