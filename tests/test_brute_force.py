"""Jobs without reference SQL, checked against brute-force pandas versions."""

import os

import pandas as pd
import pytest

from hiercast.plans import retail
from tests.conftest import data_root


@pytest.fixture(scope="module")
def dirty_dir():
    root = data_root()
    odd = os.path.join(root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(root, "sf0.001")


def test_node_members_agree_with_node_sizes(spark, dirty_dir):
    members = {r.unique_id: (r.size, list(r.members)) for r in retail.node_members(spark, dirty_dir).collect()}
    sizes = {r.unique_id: r.size for r in retail.hierarchy_nodes(spark, dirty_dir).collect()}
    assert set(members) == set(sizes)
    for node, (size, cols) in members.items():
        assert size == sizes[node] == len(cols) and cols == sorted(cols)
    n_series = retail.series_attributes(spark, dirty_dir).count()
    assert members["<...>_<...>_<...>_<...>_<...>"][1] == list(range(n_series))


def test_validate_sell_prices_matches_brute_force(spark, dirty_dir):
    prices = pd.read_parquet(os.path.join(dirty_dir, "sell_prices.parquet"))
    wide = pd.read_parquet(os.path.join(dirty_dir, "unit_sales_wide.parquet"), columns=["store_id", "item_id"])
    known = set(map(tuple, wide.dropna().values.tolist()))
    expected = set()
    for key, g in prices.groupby(["store_id", "item_id", "wm_yr_wk"], dropna=False):
        vals = g["sell_price"]
        present = vals.dropna()
        if vals.fillna(-1e300).duplicated().any():
            expected.add((*key, "repeated"))
        if present.nunique() >= 2:
            expected.add((*key, "conflict"))
        if vals.isna().any():
            expected.add((*key, "null_price"))
        if (key[0], key[1]) not in known:
            expected.add((*key, "no_series"))
        if (present <= 0).any():
            expected.add((*key, "non_positive"))
    got = {(r.store_id, r.item_id, r.wm_yr_wk, r.problem) for r in retail.validate_sell_prices(spark, dirty_dir).collect()}
    assert got == expected
