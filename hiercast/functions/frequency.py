"""Calendar frequencies as date expressions.

Supported frequencies follow the pandas offset aliases used by forecasting
tools: ``D`` (day), ``W`` (weeks anchored on Sunday), ``M``/``ME`` (month
end), ``MS`` (month start) and ``h`` (hour, on timestamps).  Grids are
anchored: a ``W`` grid holds only Sundays, an ``M`` grid only month ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiercast.functions.columns import col

SUPPORTED = ("D", "W", "M", "ME", "MS", "h")

# Week anchors: ``W-SAT`` is a grid of Saturdays (``W`` is ``W-SUN``).
WEEK_ANCHORS = {"W-SUN": "Sun", "W-MON": "Mon", "W-TUE": "Tue", "W-WED": "Wed", "W-THU": "Thu", "W-FRI": "Fri", "W-SAT": "Sat"}


def check_freq(freq: str) -> str:
    if freq == "H":
        freq = "h"
    if freq == "W":
        freq = "W-SUN"
    if freq not in SUPPORTED and freq not in WEEK_ANCHORS:
        raise ValueError(f"unsupported frequency {freq!r}; use one of {SUPPORTED} or {tuple(WEEK_ANCHORS)}")
    return "M" if freq == "ME" else freq


def _empty_dates() -> Column:
    return F.array().cast("array<date>")


def grid(start, end, freq: str) -> Column:
    """Array of the anchored grid dates within ``[start, end]``, both included."""
    freq = check_freq(freq)
    start, end = col(start), col(end)
    if freq == "h":
        first = F.date_trunc("hour", start)
        first = F.when(first < start, first + F.expr("INTERVAL 1 HOUR")).otherwise(first)
        return F.when(
            first <= end, F.sequence(first, end, F.expr("INTERVAL 1 HOUR"))
        ).otherwise(F.array().cast("array<timestamp_ntz>"))
    if freq == "D":
        first, step = start, F.expr("INTERVAL 1 DAY")
    elif freq in WEEK_ANCHORS:
        first, step = F.next_day(F.date_sub(start, 1), WEEK_ANCHORS[freq]), F.expr("INTERVAL 7 DAY")
    elif freq == "MS":
        first = F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "MM"), 1))
        step = F.expr("INTERVAL 1 MONTH")
    else:  # month end
        first = F.last_day(start)
        n = F.months_between(F.trunc(end, "MM"), F.trunc(start, "MM")).cast("int")
        ends = F.transform(F.sequence(F.lit(0), n), lambda k: F.last_day(F.add_months(F.trunc(start, "MM"), k)))
        return F.when(start <= end, F.filter(ends, lambda d: d <= end)).otherwise(_empty_dates())
    return F.when(first <= end, F.sequence(first, end, step)).otherwise(_empty_dates())


def train_end(grid_dates, lag) -> Column:
    """Last training date: the grid date with exactly ``lag`` grid dates after it.

    Lag 0 keeps the whole grid; a grid of ``lag`` or fewer dates has no cut.
    """
    g, lag = col(grid_dates), col(lag) if not isinstance(lag, int) else F.lit(lag)
    return F.when(F.size(g) > lag, F.try_element_at(g, -(lag + 1)))


def step_forward(ds, k, freq: str) -> Column:
    """The date ``k`` steps of ``freq`` after ``ds``."""
    freq = check_freq(freq)
    ds, k = col(ds), col(k) if not isinstance(k, int) else F.lit(k)
    if freq == "D":
        return F.date_add(ds, k)
    if freq in WEEK_ANCHORS:
        return F.date_add(ds, k * 7)
    if freq == "MS":
        return F.add_months(ds, k)
    if freq == "M":
        return F.last_day(F.add_months(ds, k))
    return ds + F.make_dt_interval(F.lit(0), k.cast("int"), F.lit(0), F.lit(0))


def period_start(ds, freq: str) -> Column:
    """The grid date a day belongs to when a daily panel is resampled."""
    freq = check_freq(freq)
    ds = col(ds)
    if freq == "D":
        return ds
    if freq in WEEK_ANCHORS:
        return F.next_day(F.date_sub(ds, 1), WEEK_ANCHORS[freq])
    if freq == "MS":
        return F.trunc(ds, "MM")
    if freq == "M":
        return F.last_day(ds)
    return F.date_trunc("hour", ds)
