"""Forecasts that repeat another team's earlier one, wholly or nearly.

A forecast is one value for each horizon id. Two forecasts that differ in at most ``d``
places agree throughout at least one of ``d + 1`` blocks of ids. Forecasts therefore meet
on the hash of a block, and only those that meet are compared value by value. Equal
forecasts count once in this search, however many submissions share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Percentage of the horizon ids that two forecasts must share.
LEAST_EQUAL = 90

_UPLOAD = ["submitted_at", "submission_id"]


def forecast_values(forecast_rows: DataFrame) -> DataFrame:
    """``submission_id, values``: each submission's counts in order of their horizon ids.
    The sum turns a negative zero into zero."""
    cells = F.array_sort(F.collect_list(F.struct("id", (F.col("case_count") + F.lit(0.0)).alias("value"))))
    return forecast_rows.groupBy("submission_id").agg(F.transform(cells, lambda c: c["value"]).alias("values"))


def similar_forecasts(distinct: DataFrame, horizon_size: int, least_equal: int = LEAST_EQUAL) -> DataFrame:
    """``forecast, other, equal_ids`` for every two different forecasts of ``distinct``
    (``forecast, values``) that share enough values, in both directions."""
    blocks = horizon_size * (100 - least_equal) // 100 + 1
    cuts = [horizon_size * n // blocks for n in range(blocks + 1)]
    keys = F.array(*[F.xxhash64(F.lit(n), F.slice("values", low + 1, high - low))
                     for n, (low, high) in enumerate(zip(cuts, cuts[1:]))])
    keyed = distinct.select("forecast", F.explode(keys).alias("block"))
    other = keyed.select(F.col("forecast").alias("other"), "block")
    met = keyed.join(other, "block").where("forecast < other").select("forecast", "other").distinct()
    equal = F.size(F.filter(F.zip_with("values", "other_values", lambda a, b: a == b), lambda same: same))
    pairs = (met.join(distinct, "forecast")
             .join(distinct.select(F.col("forecast").alias("other"), F.col("values").alias("other_values")), "other")
             .select("forecast", "other", equal.cast("long").alias("equal_ids"))
             .where(F.col("equal_ids") * 100 >= least_equal * horizon_size))
    return pairs.unionByName(pairs.select(F.col("other").alias("forecast"), F.col("forecast").alias("other"), "equal_ids"))


def copied_forecasts(valid: DataFrame, forecast_rows: DataFrame, horizon_size: int,
                     least_equal: int = LEAST_EQUAL) -> DataFrame:
    """Each submission that repeats an earlier one of another team, with the one it shares
    most values with, the earliest of several.

    ``valid`` (``submission_id, team_id, submitted_at``) has the submissions to compare and
    ``forecast_rows`` one row for each of them and horizon id. Of those with equal forecasts
    only two can be the source for anybody: the earliest, and the earliest of another team.
    """
    rows = forecast_rows.join(valid.select("submission_id"), "submission_id", "left_semi")
    values = forecast_values(rows).checkpoint()
    distinct = values.groupBy("values").agg(F.min("submission_id").alias("forecast")).select("forecast", "values").checkpoint()
    uploads = valid.join(values.join(distinct, "values").select("submission_id", "forecast"), "submission_id")
    uploads = uploads.select("forecast", "team_id", *_UPLOAD).checkpoint()

    by_team = (uploads.groupBy("forecast", "team_id").agg(F.min(F.struct(*_UPLOAD)).alias("first"))
               .select("forecast", "team_id", "first.*"))
    order = Window.partitionBy("forecast").orderBy(*_UPLOAD)
    sources = (by_team.withColumn("_nth", F.row_number().over(order)).where("_nth <= 2")
               .select(F.col("forecast").alias("other"), F.col("team_id").alias("source_team_id"),
                       F.col("submitted_at").alias("source_at"), F.col("submission_id").alias("source_submission_id")))
    same = distinct.select("forecast", F.col("forecast").alias("other"), F.lit(horizon_size).cast("long").alias("equal_ids"))
    links = same.unionByName(similar_forecasts(distinct, horizon_size, least_equal)).join(sources, "other")
    earlier = F.struct("source_at", "source_submission_id") < F.struct(*_UPLOAD)
    best = F.min(F.struct((-F.col("equal_ids")).alias("_missing"), "source_at", "source_submission_id",
                          "source_team_id", "equal_ids")).alias("_best")
    return (uploads.join(links, "forecast").where((F.col("team_id") != F.col("source_team_id")) & earlier)
            .groupBy("submission_id", "team_id", "submitted_at").agg(best)
            .select("submission_id", "team_id", "submitted_at", "_best.source_submission_id", "_best.source_team_id",
                    "_best.equal_ids", (F.col("_best.equal_ids") / F.lit(horizon_size)).alias("equal_share")))
