"""Forecast accuracy: MAPE, R squared, MAE and the competition's combined score.

Metrics are aggregate expressions over (actual, predicted) columns, grouped by
any keys, so they score one forecast or millions of submissions alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _scorable(actual: str, predicted: str):
    return F.col(actual).isNotNull() & F.col(predicted).isNotNull()


def mape(df: DataFrame, actual: str = "actual", predicted: str = "prediction",
         keys=("segment",)) -> DataFrame:
    """100 x mean |a - p| / a over rows with both values and a non-zero actual;
    ``scored_rows`` counts them and ``zero_actual_rows`` the rows left out for a
    zero actual. Dividing by zero never happens, so ANSI mode never raises."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    ok = _scorable(actual, predicted) & (F.col(actual) != 0)
    return df.groupBy(*keys).agg(
        (F.lit(100.0) * F.avg(F.when(ok, F.abs(a - p) / a))).alias("mape"),
        F.count_if(ok).alias("scored_rows"),
        F.count_if(F.col(actual) == 0).alias("zero_actual_rows"))


def r2(df: DataFrame, actual: str = "actual", predicted: str = "prediction",
       keys=("segment",)) -> DataFrame:
    """1 - SSE / SST over rows with both values, with ``abs_r2`` alongside;
    NULL when the actuals have no spread."""
    used = df.where(_scorable(actual, predicted))
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    out = used.groupBy(*keys).agg(
        F.sum((a - p) * (a - p)).alias("_sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"))
    score = F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(F.col("_sst") != 0, F.col("_sst")))
    return out.select(*keys, score.alias("r2"), F.abs(score).alias("abs_r2"))


def mae(df: DataFrame, actual: str = "actual", predicted: str = "prediction",
        keys=("segment",)) -> DataFrame:
    """Mean |a - p| and the number of rows with both values."""
    used = df.where(_scorable(actual, predicted))
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    return used.groupBy(*keys).agg(F.avg(F.abs(a - p)).alias("mae"),
                                   F.count(F.lit(1)).alias("rows"))


def match_actuals(forecast: DataFrame, actuals: DataFrame,
                  on=("application_date", "segment"), forecast_value: str = "case_count",
                  actual_value: str = "case_count") -> DataFrame:
    """Full outer join of a forecast with actuals on date and segment, giving
    ``prediction``, ``actual`` and flags for keys found on one side only."""
    on = list(on)
    f = forecast.select(*on, F.col(forecast_value).alias("prediction"), F.lit(True).alias("_in_f"))
    a = actuals.select(*on, F.col(actual_value).alias("actual"), F.lit(True).alias("_in_a"))
    joined = f.join(a, on, "full_outer")
    return joined.select(*on, "prediction", "actual",
                         F.coalesce(F.col("_in_f"), F.lit(False)).alias("has_forecast"),
                         F.coalesce(F.col("_in_a"), F.lit(False)).alias("has_actual"))


def combined_mape(per_segment: DataFrame, keys=(), count_cols=("scored_rows",)) -> DataFrame:
    """Equal-weight mean of the segment MAPEs (NULL if any is NULL) per
    ``keys``, with the count columns summed; ``segment`` is NULL on the row."""
    keys = list(keys)
    aggs = [F.when(F.count_if(F.col("mape").isNull()) == 0, F.avg("mape")).alias("mape")]
    aggs += [F.sum(c).alias(c) for c in count_cols]
    return per_segment.groupBy(*keys).agg(*aggs).withColumn("segment", F.lit(None).cast("int"))
