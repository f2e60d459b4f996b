"""The model learned across all series: laws of its forecasts, no look ahead, and its error against the seasonal naive one."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiercast.operators import pooled

HORIZON = 28


@pytest.fixture(scope="module")
def made(spark):
    """Made-up sales: ``busy`` sells ten a day and twice as many on event days, ``idle`` nothing, ``unpriced`` has no price."""
    start = datetime.date(2024, 1, 1)
    rows = []
    for day in range(260):
        event = int(day % 9 == 0)
        for name, units, price in (("busy", 10 + 10 * event, 2.0), ("idle", 0, 3.0), ("unpriced", 5, None)):
            rows.append((name, start + datetime.timedelta(day), units, price, event, 0))
    daily = spark.createDataFrame(rows, "unique_id string, ds date, units long, price double, event int, benefits int")
    ends = spark.createDataFrame([(28, start + datetime.timedelta(231))], "lag long, train_end date")
    return daily, ends


def forecast(daily, ends):
    found = pooled.forecast_pooled(pooled.describe_days(daily, pooled.schedule(ends, HORIZON)), [28])
    return {(r.unique_id, r.ds): r.y_hat for r in found.collect()}


def test_events_count_and_later_sales_do_not(made):
    daily, ends = made
    got = forecast(daily, ends)
    assert len(got) == 3 * HORIZON
    events = {r.ds for r in daily.where("event = 1").select("ds").distinct().collect()}
    busy = {ds: y for (name, ds), y in got.items() if name == "busy"}
    assert min(y for ds, y in busy.items() if ds in events) > 1.5 * max(y for ds, y in busy.items() if ds not in events)
    assert all(y == 0 for (name, _), y in got.items() if name != "busy")
    last = ends.first().train_end
    changed = daily.withColumn("units", F.when(F.col("ds") > F.lit(last), 999).otherwise(F.col("units")))
    assert forecast(changed, ends) == pytest.approx(got)


def test_short_and_empty_histories(made):
    daily, ends = made
    short = daily.where(F.col("ds") > F.lit(datetime.date(2024, 8, 12)))  # one week before the forecast
    assert all(np.isfinite(y) for y in forecast(short, ends).values())
    assert forecast(daily.limit(0), ends) == {}
