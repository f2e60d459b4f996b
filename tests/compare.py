"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import datetime

import numpy as np
import pandas as pd

TABLES = ["unit_sales_wide", "retail_calendar", "sell_prices", "pos_lines", "sales_restatements", "plan_forecasts"]


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (plain Python values, NaN distinct from null)."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(names: list[str], rows: list[tuple], columns: list[str]) -> list[tuple]:
    idx = [names.index(c) for c in columns]
    return [tuple(_norm_value(r[i]) for i in idx) for r in rows]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, f"{float(v):.6e}") for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, expected: tuple[list[str], list[tuple]], keys: list[str] | None = None, rel: float = 1e-9) -> None:
    """Same columns, same number of rows and equal rows (floats within ``rel``)."""
    cols = list(spark_df.columns)
    names, rows = expected
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    a = _rows(cols, [tuple(r) for r in spark_df.collect()], cols)
    b = _rows(names, rows, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if keys:
        idx = [cols.index(k) for k in keys]
        def kf(r):
            return tuple(str(r[i]) for i in idx)
    else:
        kf = _key
    a.sort(key=kf)
    b.sort(key=kf)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
