"""The weekday-mean forecast: each day gets its series' mean for its weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.dates import weekday
from demandcast.functions.numeric import whole_count


def weekday_means(history: DataFrame, keys=("segment",), value: str = "case_count") -> DataFrame:
    """Mean of ``value`` per series and weekday (Monday 0 to Sunday 6)."""
    return (history.groupBy(*keys, weekday("application_date").alias("_weekday"))
            .agg(F.avg(value).alias("_weekday_mean")))


def predict_weekday_mean(rows: DataFrame, history: DataFrame, keys=("segment",)) -> DataFrame:
    """Add ``prediction``: the history's mean for the row's series and weekday,
    NULL when the history has no such day. The mean table has at most seven
    rows per series and is broadcast."""
    means = F.broadcast(weekday_means(history, keys))
    dated = rows.withColumn("_weekday", weekday("application_date"))
    return (dated.join(means, [*keys, "_weekday"], "left")
            .withColumnRenamed("_weekday_mean", "prediction").drop("_weekday"))


def weekday_mean_forecast(horizon: DataFrame, daily: DataFrame) -> DataFrame:
    """Whole-count forecast per horizon row; 0 where no mean exists."""
    predicted = predict_weekday_mean(horizon, daily)
    return predicted.select("id", "application_date", "segment",
                            F.coalesce(whole_count("prediction"), F.lit(0).cast("long")).alias("case_count"))
