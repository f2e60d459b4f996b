"""One forecasting model learned from all series together.

A series alone says little about prices, events or benefit days; all series
together do.  The model is linear in a series' own recent sales: averages of the
last weeks, the same weekday's average, and the overall one scaled by what is known
about a forecast day in advance.  It learns from earlier origins inside the training
span, each forecast over the same horizon as the real one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Days before an origin that describe a series, and earlier origins to learn from.
HISTORY = 56
ORIGINS = 4
INPUTS = ("recent", "level", "weekday", "price_change", "event", "benefits")


def schedule(cutoffs: DataFrame, horizon: int, history: int = HISTORY, origins: int = ORIGINS) -> DataFrame:
    """``lag, back, ds, step``: the days around each origin, a few hundred rows per fold.

    ``back`` 0 is the fold's own forecast, higher ones start whole horizons
    earlier.  ``step`` counts days from the origin, the last known day being 0.
    """
    starts = cutoffs.where(F.col("train_end").isNotNull()).select(
        "lag", "train_end", F.explode(F.sequence(F.lit(0), F.lit(origins))).alias("back")
    )
    steps = F.explode(F.sequence(F.lit(1 - history), F.lit(horizon))).alias("step")
    return starts.select("lag", "back", "train_end", steps).select(
        "lag", "back", F.date_add("train_end", F.col("step") - F.col("back") * horizon).alias("ds"), "step"
    )


def describe_days(daily: DataFrame, days: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``lag, back, unique_id, ds, units, price`` and the model's inputs for every day to forecast.

    ``daily``: unique_id, ds, units, price, event and benefits (0 or 1).  Units
    count up to the origin only.  All inputs are in units a day; those of a series
    without sales or prices are 0.
    """
    around = daily.join(F.broadcast(days), "ds")  # a row per day and origin
    series = W.partitionBy("lag", "back", "unique_id")
    same_weekday = W.partitionBy("lag", "back", "unique_id", "weekday")
    known = lambda value, since=-HISTORY: F.when((F.col("step") <= 0) & (F.col("step") > since), F.col(value))
    zero = lambda value: F.coalesce(value, F.lit(0.0))
    described = (
        around.withColumn("weekday", F.weekday("ds"))
        .withColumn("level", zero(F.avg(known("units")).over(series)))
        .withColumn("recent", zero(F.avg(known("units", -HISTORY // 2)).over(series)))
        .withColumn("usual_price", F.avg(known("price")).over(series))
        .withColumn("weekday", zero(F.avg(known("units")).over(same_weekday)))
        .where(F.col("step") > 0)
    )
    change = F.when((F.col("price") > 0) & (F.col("usual_price") > 0), F.log(F.col("price") / F.col("usual_price")))
    return described.select(
        "lag", "back", "unique_id", *keep, "ds", "units", "price", "recent", "level", "weekday",
        (F.col("level") * zero(change)).alias("price_change"),
        (F.col("level") * F.col("event")).alias("event"), (F.col("level") * F.col("benefits")).alias("benefits"),
    )


def forecast_pooled(described: DataFrame, lags: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """``lag, unique_id, ds, y_hat``: revenue of each fold's forecast days, from one least-squares fit per fold.

    A day without a price has no revenue, so its forecast is 0, and so is a
    negative one.  A fold with nothing to learn from repeats the weekday's average.
    ``described`` is read several times: write it first.
    """
    rows = VectorAssembler(inputCols=list(INPUTS), outputCol="inputs").transform(described)
    fit = LinearRegression(featuresCol="inputs", labelCol="units", predictionCol="expected", fitIntercept=False, regParam=1e-6)
    parts = []
    for lag in lags:
        fold = rows.where(F.col("lag") == lag)
        past, ahead = fold.where("back > 0 and units is not null and level > 0"), fold.where("back = 0")
        if past.isEmpty():
            parts.append(ahead.withColumn("expected", F.col("weekday")))
        else:
            parts.append(fit.fit(past.select("inputs", F.col("units").cast("double"))).transform(ahead))
    revenue = F.greatest("expected", F.lit(0.0)) * F.coalesce("price", F.lit(0.0))
    return reduce(DataFrame.unionByName, parts).select("lag", "unique_id", *keep, "ds", revenue.alias("y_hat"))
