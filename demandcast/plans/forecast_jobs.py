"""Horizon handling, the weekday-mean baseline, forecast files and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.modeling.baseline import predict_weekday_mean, weekday_mean_forecast
from demandcast.operators import metrics
from demandcast.operators import series as ser
from demandcast.plans.calendar_jobs import features
from demandcast.plans.history_jobs import daily_series
from demandcast.session import table_path
from demandcast.sources import horizon as hz
from demandcast.sources.tables import read_table


def read_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    """The checked horizon: fails on nulls, repeated keys or bad segments."""
    return hz.read_horizon(spark, source_dir)


def build_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast keys generated from each segment's first and last day."""
    return hz.build_horizon(read_table(spark, source_dir, "horizon_bounds"))


def label_score_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each horizon day labelled 'public' or 'private'."""
    return hz.label_score_period(read_table(spark, source_dir, "horizon"))


def weekday_mean_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday-mean forecast of every horizon row."""
    return weekday_mean_forecast(hz.read_horizon(spark, source_dir), daily_series(spark, source_dir))


def write_forecast_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the weekday-mean forecast as the submission CSV and read it back."""
    path = table_path(spark, "forecast_file_weekday_mean", source_dir)
    hz.write_forecast_file(weekday_mean_baseline(spark, source_dir), path)
    return hz.read_forecast_file(spark, path)


def matched_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.match_actuals(weekday_mean_baseline(spark, source_dir),
                                 read_table(spark, source_dir, "actuals"))


def mape_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAPE of the weekday-mean forecast per segment, zero actuals left out."""
    matched = matched_baseline(spark, source_dir).where("has_forecast AND has_actual")
    return metrics.mape(matched).select("segment", "mape", "scored_rows", "zero_actual_rows")


def r2_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """R squared (and its absolute value) of the weekday-mean forecast."""
    return metrics.r2(matched_baseline(spark, source_dir).where("has_forecast AND has_actual"))


def mae_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean absolute error of the weekday-mean forecast per segment."""
    return metrics.mae(matched_baseline(spark, source_dir).where("has_forecast AND has_actual"))


def score_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-segment MAPE and the equal-weight combined score, with the count of
    keys found on one side only."""
    matched = matched_baseline(spark, source_dir)
    both = matched.where("has_forecast AND has_actual")
    per_segment = metrics.mape(both)
    unmatched = (matched.where(~(F.col("has_forecast") & F.col("has_actual")))
                 .groupBy("segment").agg(F.count(F.lit(1)).alias("unmatched_rows")))
    segments = matched.select("segment").distinct()
    per_segment = (segments.join(per_segment, "segment", "left").join(unmatched, "segment", "left")
                   .select("segment", "mape",
                           F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"),
                           F.coalesce("zero_actual_rows", F.lit(0)).alias("zero_actual_rows"),
                           F.coalesce("unmatched_rows", F.lit(0)).alias("unmatched_rows")))
    combined = metrics.combined_mape(per_segment, (), ("scored_rows", "zero_actual_rows",
                                                       "unmatched_rows"))
    cols = ["segment", "mape", "scored_rows", "zero_actual_rows", "unmatched_rows"]
    return per_segment.select(*cols).unionByName(combined.select(*cols))


def score_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAPE per score period and segment, and combined per period. A period in which a
    segment has no scored rows has no combined score either."""
    periods = hz.label_score_period(read_table(spark, source_dir, "horizon"))
    matched = (matched_baseline(spark, source_dir).where("has_forecast AND has_actual")
               .join(periods.select("application_date", "segment", "period"),
                     ["application_date", "segment"]))
    every = periods.select("segment").distinct().select(
        F.explode(F.array(F.lit("public"), F.lit("private"))).alias("period"), "segment")
    per = (every.join(metrics.mape(matched, keys=("period", "segment")), ["period", "segment"], "left")
           .select("period", "segment", "mape", F.coalesce("scored_rows", F.lit(0)).alias("scored_rows")))
    combined = metrics.combined_mape(per, ("period",), ("scored_rows",))
    cols = ["period", "segment", "mape", "scored_rows"]
    return per.select(*cols).unionByName(combined.select(*cols))


def split_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table with ``position`` and ``split`` per segment."""
    return ser.chronological_split(features(spark, source_dir))


def chronological_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 70% of each segment's feature rows train, the rest test."""
    return split_features(spark, source_dir).select("application_date", "segment", "case_count",
                                                   "position", "split")


def assign_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five contiguous folds over each segment's training rows."""
    train = split_features(spark, source_dir).where(F.col("split") == "train")
    return ser.assign_folds(train).select("application_date", "segment", "fold")


def backtest_weekday_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday means of the training rows scored on the test rows."""
    split = chronological_split(spark, source_dir)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    predicted = predict_weekday_mean(test, train).withColumnRenamed("case_count", "actual")
    m = metrics.mape(predicted).select("segment", "mape")
    a = metrics.mae(predicted).select("segment", "mae")
    n = test.groupBy("segment").agg(F.count(F.lit(1)).alias("test_rows"))
    return n.join(m, "segment", "left").join(a, "segment", "left").select(
        "segment", "mape", "mae", "test_rows")


#: The jobs this module offers, by name.
JOBS = [
    "read_horizon",
    "build_horizon",
    "label_score_period",
    "weekday_mean_baseline",
    "write_forecast_file",
    "mape_by_segment",
    "r2_score",
    "mae_score",
    "score_forecast",
    "score_by_period",
    "chronological_split",
    "assign_folds",
    "backtest_weekday_baseline",
]
