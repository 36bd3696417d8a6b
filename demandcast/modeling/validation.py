"""What held-out days tell about the forecast: its intervals, its accuracy by lead time,
and the features that it needs.

The rows are those of the modelling table, one per day and series. Fits run as one task
each; errors, percentiles and scores are Spark aggregates.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import weekday
from demandcast.modeling.boosting import BoostParams, fill_missing, fit, predict

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DATE, SEGMENT, COUNT = "application_date", "segment", "case_count"
#: The share of errors below the lower and below the upper end of an interval.
LOW, HIGH = 0.1, 0.9


def with_intervals(forecast: DataFrame, predicted: DataFrame) -> DataFrame:
    """``forecast`` with the spread of ``predicted`` rows' errors on the same weekday.

    ``low_error`` and ``high_error`` are interpolated percentiles; ``lower`` and ``upper``
    add them to the forecast, never below 0. Without errors all four are NULL.
    """
    error = F.col(COUNT).cast("double") - F.col("prediction")
    spread = (predicted.groupBy(SEGMENT, weekday(DATE).alias("_weekday"))
              .agg(F.count(error).alias("error_rows"), F.percentile(error, F.lit(LOW)).alias("low_error"),
                   F.percentile(error, F.lit(HIGH)).alias("high_error")))

    def end(name: str):
        return F.when(F.col(name).isNotNull(), F.greatest(F.lit(0.0), F.col(COUNT) + F.col(name)))
    return (forecast.withColumn("_weekday", weekday(DATE)).join(F.broadcast(spread), [SEGMENT, "_weekday"], "left")
            .select("id", DATE, SEGMENT, COUNT, F.coalesce("error_rows", F.lit(0)).alias("error_rows"),
                    "low_error", "high_error", end("low_error").alias("lower"), end("high_error").alias("upper")))


def replay_origins(rows: DataFrame, months: int = 3, history_months: int = 12) -> DataFrame:
    """``rows`` once for each ``origin`` that they help to replay: those before it, and those
    up to ``months`` months after it, which are ``ahead``.

    An origin is the first day of a month that has a row on or after it and one at least
    ``history_months`` months before it.
    """
    spans = rows.groupBy(SEGMENT).agg(F.min(DATE).alias("_first"), F.max(DATE).alias("_last"))
    origins = (spans.select(SEGMENT, "_first", F.explode(F.sequence(
                   F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH"))).alias("origin"))
               .where(F.add_months("origin", -history_months) >= F.col("_first")).drop("_first"))
    return (rows.join(F.broadcast(origins), SEGMENT).where(F.col(DATE) < F.add_months("origin", months))
            .withColumn("ahead", F.col(DATE) >= F.col("origin")))


def score_replays(replayed: DataFrame, predicted: DataFrame) -> DataFrame:
    """MAPE of ``predicted`` and of the weekday means before each origin, by lead month.
    Days without cases are left out, for the baseline also days whose weekday is new."""
    before, ahead = replayed.where(~F.col("ahead")), replayed.where("ahead")
    known = before.groupBy(SEGMENT, "origin").agg(F.count(F.lit(1)).alias("train_rows"))
    means = before.groupBy(SEGMENT, "origin", weekday(DATE).alias("_weekday")).agg(F.avg(COUNT).alias("_mean"))
    days = (ahead.select(SEGMENT, "origin", DATE, COUNT, weekday(DATE).alias("_weekday"))
            .join(predicted.select(SEGMENT, "origin", DATE, "prediction"), [SEGMENT, "origin", DATE], "left")
            .join(means, [SEGMENT, "origin", "_weekday"], "left").join(known, [SEGMENT, "origin"]))
    scored = F.col(COUNT) != 0

    def mape(value: str):
        return (F.lit(100.0) * F.avg(F.when(scored, F.abs(F.col(COUNT) - F.col(value)) / F.col(COUNT)))).alias
    lead = (F.months_between(F.trunc(DATE, "month"), "origin") + 1).cast("int")
    return days.groupBy(SEGMENT, "origin", lead.alias("lead_month")).agg(
        F.first("train_rows").alias("train_rows"), F.count_if(scored).alias("scored_rows"),
        mape("prediction")("model_mape"), mape("_mean")("baseline_mape"))


def fold_reliance(folded: DataFrame, params: BoostParams = BoostParams()) -> DataFrame:
    """For each series, fold and feature in the column ``features``: the fold's error
    (``mae``) under a model of the other folds, and how much it grows when that feature's
    values are dealt to other days (``reliance``)."""
    names = [c for c in folded.columns if c not in (DATE, SEGMENT, COUNT, "fold", "features", "position", "split")]
    work = folded.withColumn("holdout_fold", F.explode(F.sequence(F.lit(0), F.lit(4))))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(DATE, kind="mergesort")
        chosen, held = list(frame["features"].iloc[0]), frame["fold"] == frame["holdout_fold"]
        out = {"segment": frame[SEGMENT].iloc[0], "holdout_fold": frame["holdout_fold"].iloc[0], "feature": chosen}
        if held.all() or not held.any():
            return pd.DataFrame({**out, "mae": None, "reliance": None})
        seen, new = fill_missing(*[frame.loc[rows, chosen].astype("float64").to_numpy(na_value=np.nan) for rows in (~held, held)])
        y = frame[COUNT].astype("float64").to_numpy()
        base, trees, _ = fit(seen, y[~held], params)

        def error(x: np.ndarray) -> float:
            return float(np.abs(y[held] - predict(base, trees, x)).mean())
        mae, order, grown = error(new), np.random.default_rng(params.seed).permutation(len(new)), []
        for column in range(len(chosen)):
            dealt = new.copy()
            dealt[:, column] = new[order, column]
            grown.append(error(dealt) - mae)
        return pd.DataFrame({**out, "mae": mae, "reliance": grown})
    return (work.select(SEGMENT, "holdout_fold", "fold", DATE, COUNT, "features", *names).groupBy(SEGMENT, "holdout_fold")
            .applyInPandas(run, "segment int, holdout_fold int, feature string, mae double, reliance double"))


def eliminate_features(folded: DataFrame, features: list[str], path: str) -> DataFrame:
    """One row per series and number of features, from all down to one.

    Each step measures the features that the last has left and removes the one with the
    least mean reliance, ties to the first by name. Steps are stored under ``path``, and
    each reads the one before it, so nothing but their number passes through the driver.
    """
    spark = folded.sparkSession
    left = folded.select(SEGMENT).distinct().withColumn("features", F.array(*[F.lit(f) for f in sorted(features)]))
    for n in range(len(features), 0, -1):
        measured = fold_reliance(folded.join(F.broadcast(left), SEGMENT))
        per_feature = measured.groupBy(SEGMENT, "feature").agg(F.avg("reliance").alias("reliance"), F.avg("mae").alias("mae"))
        step = (per_feature.groupBy(SEGMENT).agg(
            F.sort_array(F.collect_list("feature")).alias("features"), F.first("mae").alias("mean_mae"),
            F.min(F.struct(F.coalesce("reliance", F.lit(0.0)), "feature"))["feature"].alias("removed"))
            .withColumn("n_features", F.lit(n)))
        step.write.mode("overwrite").parquet(f"{path}/n={n}")
        left = spark.read.parquet(f"{path}/n={n}").select(SEGMENT, F.array_remove("features", F.col("removed")).alias("features"))
    steps = spark.read.parquet(*[f"{path}/n={n}" for n in range(1, len(features) + 1)])
    best = Window.partitionBy(SEGMENT).orderBy(F.asc_nulls_last("mean_mae"), "n_features")
    return steps.select(SEGMENT, "n_features", "features", "mean_mae",
                        F.when(F.col("n_features") > 1, F.col("removed")).alias("removed"),
                        (F.row_number().over(best) == 1).alias("selected"))
