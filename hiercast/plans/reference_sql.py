"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a standalone query over views named after the tables
(``unit_sales_wide``, ``retail_calendar``, ``sell_prices`` ...).  The tests
run them with DuckDB on the same files and compare them with the Spark jobs.
They are written independently of the Spark plans: a union of plain GROUP
BYs instead of grouping sets, ``UNPIVOT`` instead of arrays.
"""

from __future__ import annotations


def _div(num: str, den: str) -> str:
    """IEEE division: x/0 is +-infinity, 0/0 is NaN."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN (CASE WHEN ({num}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({num}) < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END) ELSE ({num}) / ({den}) END)"
    )


# Valid series: whole repeats once; an id with differing rows or a null label is left out.
_VALID = """
wide_distinct AS (SELECT DISTINCT * FROM unit_sales_wide),
id_counts AS (SELECT id, count(*) AS n FROM wide_distinct GROUP BY id),
valid AS (
  SELECT w.*, regexp_replace(w.id, '_evaluation', '') AS unique_id
  FROM wide_distinct w JOIN id_counts c USING (id)
  WHERE c.n = 1 AND w.item_id IS NOT NULL AND w.dept_id IS NOT NULL AND w.cat_id IS NOT NULL
    AND w.store_id IS NOT NULL AND w.state_id IS NOT NULL
),
attrs AS (SELECT unique_id, item_id, dept_id, cat_id, store_id, state_id FROM valid)
"""

_PRICES = """
prices AS (
  SELECT store_id, item_id, wm_yr_wk,
         CASE WHEN count(DISTINCT sell_price) = 1 THEN min(sell_price) END AS sell_price,
         count(*) AS n_rows
  FROM sell_prices GROUP BY store_id, item_id, wm_yr_wk
)
"""

_CALENDAR = """
cal AS (
  SELECT CAST(substr(d, 3) AS BIGINT) AS i, date, wm_yr_wk, wday, month, year,
         event_name_1, event_type_1, event_name_2, event_type_2, snap_KR, snap_VL, snap_ZN
  FROM retail_calendar
)
"""

_LONG = """
valid_days AS (SELECT * EXCLUDE (id) FROM valid),
long_units AS (
  SELECT unique_id, item_id, dept_id, cat_id, store_id, state_id,
         CAST(substr(d, 3) AS BIGINT) AS i, unit_sales
  FROM valid_days UNPIVOT INCLUDE NULLS (unit_sales FOR d IN (COLUMNS('^d_[0-9]+$')))
),
prepared AS (
  SELECT l.*, c.date, c.wm_yr_wk, c.wday, c.month, c.year, c.event_name_1, c.event_type_1,
         c.event_name_2, c.event_type_2, c.snap_KR, c.snap_VL, c.snap_ZN,
         p.sell_price, l.unit_sales * p.sell_price AS dollar_sales
  FROM long_units l
  LEFT JOIN cal c USING (i)
  LEFT JOIN prices p ON p.store_id = l.store_id AND p.item_id = l.item_id AND p.wm_yr_wk = c.wm_yr_wk
),
bottom AS (
  SELECT unique_id, item_id, dept_id, cat_id, store_id, state_id, date AS ds, dollar_sales AS y FROM prepared
)
"""

# The twelve levels as (level, columns kept) in order.
LEVELS = [
    (0, ("cat_id", "state_id")),
    (1, ("cat_id", "store_id")),
    (2, ("dept_id", "state_id")),
    (3, ("dept_id", "store_id")),
    (4, ("item_id", "state_id")),
    (5, ("item_id", "store_id")),
    (6, ("cat_id",)),
    (7, ("dept_id",)),
    (8, ("item_id",)),
    (9, ("state_id",)),
    (10, ("store_id",)),
    (11, ()),
]
_ID_ORDER = ("item_id", "dept_id", "cat_id", "store_id", "state_id")


def _node_id(cols) -> str:
    return " || '_' || ".join(c if c in cols else "'<...>'" for c in _ID_ORDER)


def _levels_union(source: str, value: str, time: str, out_value: str = "y") -> str:
    parts = []
    for level, cols in LEVELS:
        group = ", ".join([*cols, time])
        parts.append(
            f"SELECT {_node_id(cols)} AS unique_id, {level}::BIGINT AS level, {time} AS ds, "
            f"coalesce(sum({value}), 0)::DOUBLE AS {out_value} FROM {source} GROUP BY {group}"
        )
    return "\nUNION ALL\n".join(parts)


def _nodes_union() -> str:
    parts = []
    for level, cols in LEVELS:
        labels = ", ".join(f"{c}" if c in cols else f"'<...>' AS {c}" for c in _ID_ORDER)
        group = f" GROUP BY {', '.join(cols)}" if cols else ""
        parts.append(f"SELECT {_node_id(cols)} AS unique_id, {level}::BIGINT AS level, {labels}, count(*) AS size FROM attrs{group}")
    return "\nUNION ALL\n".join(parts)


_HIER = f"""
hier AS (
{_levels_union('bottom', 'y', 'ds')}
)
"""

SERIES_ATTRIBUTES_SQL = f"WITH {_VALID} SELECT * FROM attrs"

WEEKLY_PRICE_LOOKUP_SQL = f"WITH {_PRICES} SELECT * FROM prices"

CLEAN_CALENDAR_SQL = f"WITH {_CALENDAR} SELECT * FROM cal"

PREPARE_SALES_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}
SELECT unique_id, i, unit_sales, date, wm_yr_wk, wday, month, year, event_name_1, event_type_1,
       event_name_2, event_type_2, snap_KR, snap_VL, snap_ZN, sell_price, dollar_sales
FROM prepared"""

BOTTOM_REVENUE_PANEL_SQL = f"WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG} SELECT unique_id, ds, y FROM bottom"

FIRST_N_SERIES_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG},
kept AS (SELECT unique_id FROM attrs ORDER BY unique_id LIMIT 100)
SELECT unique_id, i, date, unit_sales, sell_price, dollar_sales FROM prepared WHERE unique_id IN (SELECT unique_id FROM kept)"""

UNPRICED_DAYS_REPORT_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}
SELECT unique_id, count(*) AS n_days,
       count(*) FILTER (WHERE unit_sales IS NULL) AS n_null_units,
       count(*) FILTER (WHERE sell_price IS NULL) AS n_unpriced,
       count(*) FILTER (WHERE unit_sales > 0 AND sell_price IS NULL) AS n_unpriced_sales,
       coalesce(sum(unit_sales) FILTER (WHERE sell_price IS NULL), 0)::BIGINT AS lost_units
FROM prepared GROUP BY unique_id"""

UNPIVOT_UNIT_SALES_SQL = """WITH wide_distinct AS (SELECT DISTINCT * FROM unit_sales_wide)
SELECT regexp_replace(id, '_evaluation', '') AS unique_id, item_id, store_id,
       CAST(substr(d, 3) AS BIGINT) AS i, unit_sales
FROM wide_distinct UNPIVOT INCLUDE NULLS (unit_sales FOR d IN (COLUMNS('^d_[0-9]+$')))"""

BUILD_HIERARCHY_SQL = f"WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER} SELECT * FROM hier"

LEVEL_DAILY_REVENUE_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}
SELECT cat_id, state_id, ds, coalesce(sum(y), 0)::DOUBLE AS y FROM bottom GROUP BY cat_id, state_id, ds"""

HIERARCHY_COHERENCE_CHECK_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}
SELECT h.level, h.ds, sum(h.y) AS level_y, any_value(t.y) AS total_y, count(*) AS n_nodes
FROM hier h JOIN hier t ON t.level = 11 AND t.ds = h.ds GROUP BY h.level, h.ds"""

_NODES = f"""
nodes_raw AS (
{_nodes_union()}
),
nodes AS (
  SELECT *, (row_number() OVER (ORDER BY size DESC, unique_id COLLATE "C" DESC) - 1)::BIGINT AS node_index FROM nodes_raw
)
"""

HIERARCHY_NODES_SQL = f"WITH {_VALID}, {_NODES} SELECT * FROM nodes"

SERIES_INDEX_SQL = f"""WITH {_VALID}
SELECT unique_id, (row_number() OVER (ORDER BY unique_id COLLATE "C") - 1)::BIGINT AS col_idx FROM attrs"""

_EDGES = "\nUNION ALL\n".join(
    f"SELECT unique_id AS series_id, {_node_id(cols)} AS node_id FROM attrs" for _, cols in LEVELS
)

SUMMING_MATRIX_SQL = f"""WITH {_VALID}, {_NODES},
cols AS (SELECT unique_id, (row_number() OVER (ORDER BY unique_id COLLATE "C") - 1)::BIGINT AS col_idx FROM attrs),
edges AS ({_EDGES})
SELECT n.node_index AS row_idx, c.col_idx, e.node_id, e.series_id, 1.0::DOUBLE AS value
FROM edges e JOIN nodes n ON n.unique_id = e.node_id JOIN cols c ON c.unique_id = e.series_id"""

LEVEL_CATALOGUE_SQL = f"""WITH {_VALID}, {_NODES},
levels AS (SELECT * FROM (VALUES {', '.join(f"({lvl}, {list(cols)!r})" for lvl, cols in LEVELS)}) t(level, label_columns))
SELECT l.level::BIGINT AS level, l.label_columns::VARCHAR[] AS label_columns, count(n.unique_id)::BIGINT AS n_nodes
FROM levels l LEFT JOIN nodes n ON n.level = l.level GROUP BY l.level, l.label_columns"""

# Folds: train_end = panel-wide latest date minus the lag (daily grid).
_FOLDS = """
bounds AS (SELECT max(ds) AS last_ds FROM hier),
lags AS (SELECT * FROM (VALUES (28), (35)) t(lag)),
cuts AS (SELECT lag::BIGINT AS lag, (last_ds - lag * INTERVAL 1 DAY)::DATE AS train_end FROM lags, bounds),
train AS (SELECT c.lag, h.unique_id, h.ds, h.y FROM hier h JOIN cuts c ON h.ds <= c.train_end)
"""

BACKTEST_FOLDS_SQL = f"WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}, {_FOLDS} SELECT * FROM train"

_SCALE = """
scales AS (
  SELECT lag, unique_id, avg(abs(y - prev)) AS scale, count(*) AS n_train
  FROM (SELECT *, lag(y) OVER (PARTITION BY lag, unique_id ORDER BY ds) AS prev FROM train)
  GROUP BY lag, unique_id
)
"""

NAIVE_SCALE_SQL = f"WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}, {_FOLDS}, {_SCALE} SELECT * FROM scales"


def _snaive(m: int, name: str = "fcst") -> str:
    return f"""
{name}_last AS (
  SELECT lag, unique_id, ds, y, max(ds) OVER (PARTITION BY lag, unique_id) AS last_ds FROM train
),
{name}_raw AS (
  SELECT l.lag, l.unique_id, (l.last_ds + k * INTERVAL 1 DAY)::DATE AS ds, l.y AS y_hat
  FROM {name}_last l, range(1, 29) r(k)
  WHERE l.ds = (l.last_ds - ({m} - 1) * INTERVAL 1 DAY + ((k - 1) % {m}) * INTERVAL 1 DAY)::DATE
),
{name} AS (
  SELECT f.*, min(ds) OVER (PARTITION BY lag) AS cutoff FROM {name}_raw f
)
"""


FORECAST_SEASONAL_NAIVE_FOLDS_SQL = (
    f"WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}, {_FOLDS}, {_snaive(7)} SELECT * FROM fcst"
)
FORECAST_NAIVE_FOLDS_SQL = f"WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}, {_FOLDS}, {_snaive(1)} SELECT * FROM fcst"


def _metrics(fcst: str, eps: float | None = None, keys: str = "f.lag, f.unique_id") -> str:
    mape_den = "abs(h.y)" if eps is None else f"greatest(abs(h.y), {eps})"
    smape_den = "abs(h.y) + abs(f.y_hat)" if eps is None else f"greatest(abs(h.y) + abs(f.y_hat), {eps})"
    return f"""
aligned AS (SELECT {keys}, h.y, f.y_hat, h.y - f.y_hat AS e FROM {fcst} f JOIN hier h ON h.unique_id = f.unique_id AND h.ds = f.ds),
per AS (
  SELECT {keys.replace('f.', '')}, count(*) AS n, avg(e * e) AS mse, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
         avg({_div('abs(e)', mape_den.replace('h.', '').replace('f.', ''))}) AS mape,
         avg({_div('abs(e)', smape_den.replace('h.', '').replace('f.', ''))}) AS smape,
         {_div('sum(abs(e))', 'sum(abs(y))')} AS wape
  FROM aligned GROUP BY ALL
)
"""


_METRIC_COLS = "mse, mae, rmse, mape, smape, wape"


def _with_scale(keys: str = "lag, unique_id") -> str:
    return f"""
scored AS (
  SELECT p.*, {_div('p.mae', 's.scale')} AS mase, {_div('p.rmse', 's.scale')} AS rmsse
  FROM per p LEFT JOIN scales s USING ({keys})
)
"""


BACKTEST_SEASONAL_NAIVE_METRICS_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}, {_FOLDS}, {_SCALE}, {_snaive(7)},
{_metrics('fcst')}, {_with_scale()}
SELECT lag, unique_id, {_METRIC_COLS}, mase, rmsse FROM scored"""

METRICS_WITH_FLOOR_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}, {_FOLDS}, {_SCALE}, {_snaive(7)},
{_metrics('fcst', eps=1.0)}, {_with_scale()}
SELECT lag, unique_id, {_METRIC_COLS}, mase, rmsse FROM scored"""

_ALL_METRICS = ["mse", "mae", "rmse", "mape", "smape", "wape", "mase", "rmsse"]


def _median(col: str) -> str:
    sorted_list = f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
    return (
        f"(({sorted_list})[(len({sorted_list}) + 1) // 2] + ({sorted_list})[len({sorted_list}) // 2 + 1]) / 2"
    )


OVERALL_METRICS_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}, {_FOLDS}, {_SCALE}, {_snaive(7)},
{_metrics('fcst')}, {_with_scale()}
SELECT {', '.join(f'{_median(m)} AS {m}' for m in _ALL_METRICS)}, 'median' AS agg FROM scored
UNION ALL
SELECT {', '.join(f'avg({m}) AS {m}' for m in _ALL_METRICS)}, 'mean' AS agg FROM scored"""

POOLED_FOLD_METRICS_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}, {_FOLDS}, {_SCALE}, {_snaive(7)},
{_metrics('fcst', keys='f.unique_id')},
scored AS (
  SELECT p.*, {_div('p.mae', 's.scale')} AS mase, {_div('p.rmse', 's.scale')} AS rmsse
  FROM per p LEFT JOIN (SELECT unique_id, scale FROM scales WHERE lag = 28) s USING (unique_id)
)
SELECT unique_id, n, {_METRIC_COLS}, mase, rmsse FROM scored"""

FORECAST_SEASONAL_NAIVE_PRODUCTION_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER},
last AS (SELECT unique_id, ds, y, max(ds) OVER (PARTITION BY unique_id) AS last_ds FROM hier),
raw AS (
  SELECT l.unique_id, (l.last_ds + k * INTERVAL 1 DAY)::DATE AS ds, l.y AS y_hat
  FROM last l, range(1, 29) r(k)
  WHERE l.ds = (l.last_ds - 6 * INTERVAL 1 DAY + ((k - 1) % 7) * INTERVAL 1 DAY)::DATE
)
SELECT *, min(ds) OVER () AS cutoff FROM raw"""

MONTHLY_REVENUE_PANEL_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}
SELECT unique_id, date_trunc('month', ds)::DATE AS ds, count(DISTINCT ds) AS n_days, sum(y) AS y
FROM hier GROUP BY unique_id, date_trunc('month', ds)"""

WEEKLY_REVENUE_PANEL_SQL = f"""WITH {_VALID}, {_PRICES}, {_CALENDAR}, {_LONG}, {_HIER}
SELECT h.unique_id, c.wm_yr_wk, min(h.ds) AS week_start, sum(h.y) AS y
FROM hier h JOIN retail_calendar c ON c.date = h.ds GROUP BY h.unique_id, c.wm_yr_wk"""

LATEST_RESTATEMENTS_SQL = f"""WITH {_VALID},
versions AS (SELECT DISTINCT id, d, unit_sales, restated_at, batch_id FROM sales_restatements),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, d ORDER BY restated_at DESC, batch_id COLLATE "C" DESC, unit_sales DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY id, d) AS n_versions
  FROM versions
),
days AS (SELECT CAST(substr(name, 3) AS BIGINT) AS i FROM (DESCRIBE unit_sales_wide) t(name) WHERE name LIKE 'd\\_%' ESCAPE '\\')
SELECT id, d, unit_sales, restated_at, batch_id, n_versions::BIGINT AS n_versions,
       CASE WHEN id NOT IN (SELECT id FROM valid) THEN 'unknown_series'
            WHEN NOT regexp_full_match(d, 'd_[0-9]+') OR CAST(substr(d, 3) AS BIGINT) NOT IN (SELECT i FROM days) THEN 'bad_day'
            ELSE 'applied' END AS status
FROM ranked WHERE r = 1"""

PLAN_FORECAST_LATEST_SQL = """
SELECT DISTINCT p.id, p.cutoff, p.ds, p.units_hat, p.planner, p.submitted_at
FROM plan_forecasts p
JOIN (SELECT id, cutoff, max(submitted_at) AS latest FROM plan_forecasts GROUP BY id, cutoff) l
  ON l.id = p.id AND l.cutoff = p.cutoff AND p.submitted_at = l.latest"""

_POS_COUNTED = """
first_seen AS (SELECT DISTINCT ON (line_id) * FROM pos_lines ORDER BY line_id, received_at),
counted AS (SELECT * FROM first_seen WHERE received_at <= sold_at + INTERVAL 72 HOUR)
"""

POS_DAILY_UNITS_STREAM_SQL = f"""WITH {_POS_COUNTED}
SELECT store_id, item_id, item_id || '_' || store_id AS unique_id, CAST(sold_at AS DATE) AS ds,
       count(*) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL THEN quantity * unit_price END), 0)::DOUBLE AS revenue
FROM counted GROUP BY store_id, item_id, CAST(sold_at AS DATE)"""

_POS_FIRST = """
first_delivery AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS r,
           count(*) OVER (PARTITION BY line_id) AS n_deliveries
    FROM pos_lines
  ) WHERE r = 1
)
"""

POS_LINE_DEDUP_SQL = f"""WITH {_POS_FIRST}
SELECT line_id, store_id, item_id, sold_at, received_at, quantity, unit_price,
       lower(trim(channel)) AS channel, promo_note, n_deliveries
FROM first_delivery"""

POS_LATE_LINES_QUARANTINE_SQL = f"""WITH {_POS_FIRST}
SELECT line_id, store_id, item_id, sold_at, received_at, quantity,
       (epoch_us(received_at) - epoch_us(sold_at)) / 3.6e9 AS delay_hours
FROM first_delivery WHERE received_at > sold_at + INTERVAL 72 HOUR"""

POS_HOURLY_STORE_REVENUE_STREAM_SQL = f"""WITH {_POS_COUNTED},
hourly AS (
  SELECT store_id, date_trunc('hour', sold_at) AS ds, count(*) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS units,
         coalesce(sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL THEN quantity * unit_price END), 0)::DOUBLE AS y
  FROM counted GROUP BY ALL
),
grid AS (
  SELECT s.store_id, g.ds FROM (SELECT DISTINCT store_id FROM hourly) s,
  (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds FROM hourly) g
)
SELECT g.store_id, g.ds, coalesce(h.n_lines, 0)::BIGINT AS n_lines, coalesce(h.units, 0)::BIGINT AS units, coalesce(h.y, 0)::DOUBLE AS y
FROM grid g LEFT JOIN hourly h USING (store_id, ds)"""

POS_ZERO_FILLED_PANEL_SQL = f"""WITH {_POS_COUNTED},
daily AS (SELECT store_id, item_id, CAST(sold_at AS DATE) AS ds, coalesce(sum(quantity), 0)::BIGINT AS units FROM counted GROUP BY ALL),
grid AS (
  SELECT p.store_id, p.item_id, g.ds FROM (SELECT DISTINCT store_id, item_id FROM daily) p,
  (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM daily) g
)
SELECT g.item_id || '_' || g.store_id AS unique_id, g.store_id, g.item_id, g.ds, coalesce(d.units, 0)::BIGINT AS y
FROM grid g LEFT JOIN daily d USING (store_id, item_id, ds)"""

APPROX_ACTIVE_SERIES_PER_DAY_SQL = f"""WITH {_POS_COUNTED}
SELECT CAST(sold_at AS DATE) AS ds, count(DISTINCT (store_id, item_id)) AS n_series, count(*) AS n_lines
FROM counted GROUP BY 1"""

# Query name -> reference SQL.
BY_QUERY = {
    "series_attributes": SERIES_ATTRIBUTES_SQL,
    "weekly_price_lookup": WEEKLY_PRICE_LOOKUP_SQL,
    "clean_calendar": CLEAN_CALENDAR_SQL,
    "prepare_sales": PREPARE_SALES_SQL,
    "bottom_revenue_panel": BOTTOM_REVENUE_PANEL_SQL,
    "first_n_series": FIRST_N_SERIES_SQL,
    "unpriced_days_report": UNPRICED_DAYS_REPORT_SQL,
    "unpivot_unit_sales": UNPIVOT_UNIT_SALES_SQL,
    "build_hierarchy": BUILD_HIERARCHY_SQL,
    "level_daily_revenue": LEVEL_DAILY_REVENUE_SQL,
    "hierarchy_coherence_check": HIERARCHY_COHERENCE_CHECK_SQL,
    "hierarchy_nodes": HIERARCHY_NODES_SQL,
    "series_index": SERIES_INDEX_SQL,
    "summing_matrix": SUMMING_MATRIX_SQL,
    "level_catalogue": LEVEL_CATALOGUE_SQL,
    "backtest_folds": BACKTEST_FOLDS_SQL,
    "naive_scale": NAIVE_SCALE_SQL,
    "forecast_naive_folds": FORECAST_NAIVE_FOLDS_SQL,
    "forecast_seasonal_naive_folds": FORECAST_SEASONAL_NAIVE_FOLDS_SQL,
    "forecast_seasonal_naive_production": FORECAST_SEASONAL_NAIVE_PRODUCTION_SQL,
    "backtest_seasonal_naive_metrics": BACKTEST_SEASONAL_NAIVE_METRICS_SQL,
    "metrics_with_floor": METRICS_WITH_FLOOR_SQL,
    "overall_metrics": OVERALL_METRICS_SQL,
    "pooled_fold_metrics": POOLED_FOLD_METRICS_SQL,
    "monthly_revenue_panel": MONTHLY_REVENUE_PANEL_SQL,
    "weekly_revenue_panel": WEEKLY_REVENUE_PANEL_SQL,
    "pos_daily_units_stream": POS_DAILY_UNITS_STREAM_SQL,
    "pos_line_dedup": POS_LINE_DEDUP_SQL,
    "pos_late_lines_quarantine": POS_LATE_LINES_QUARANTINE_SQL,
    "pos_hourly_store_revenue_stream": POS_HOURLY_STORE_REVENUE_STREAM_SQL,
    "pos_zero_filled_panel": POS_ZERO_FILLED_PANEL_SQL,
}
