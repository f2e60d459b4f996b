"""Readers and writers for the retail tables and the stage outputs."""

from hiercast.sources.tables import (
    CALENDAR_SCHEMA,
    PLAN_FORECAST_SCHEMA,
    POS_LINE_SCHEMA,
    PRICE_SCHEMA,
    RESTATEMENT_SCHEMA,
    LABEL_COLUMNS,
    read_calendar,
    read_plan_forecasts,
    read_pos_lines,
    read_prices,
    read_restatements,
    read_sales_wide,
    table_path,
)
