"""Days without data: outages and missing prices, filled from earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiercast.sources.tables import LABEL_COLUMNS


def unknown_days(prepared: DataFrame) -> DataFrame:
    """``unique_id, labels, ds, y`` for each series day of unknown revenue, ``y`` being its estimate.

    Revenue is unknown where units are null, or a price is missing although
    something was sold.  The estimate is the latest earlier known revenue of the
    same weekday, or 0 if there is none.
    """
    known = F.when(F.col("unit_sales") == 0, F.lit(0.0)).otherwise(F.col("dollar_sales"))
    days = prepared.select("unique_id", *LABEL_COLUMNS, F.col("date").alias("ds"), known.alias("known"))
    weekday = Window.partitionBy("unique_id", F.dayofweek("ds")).orderBy("ds")
    estimate = F.coalesce(F.last("known", ignorenulls=True).over(weekday), F.lit(0.0))
    return days.withColumn("y", estimate).where("known is null").drop("known")
