"""Cheap estimates with stated error: HyperLogLog++ distinct counts and
Greenwald-Khanna quantiles, both mergeable sketches that aggregate map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.profile import has_branch

#: Relative standard deviation asked of distinct-count sketches. At 1% the
#: chance of a 5% miss is negligible; small counts are exact (sparse mode).
DISTINCT_RSD = 0.01

#: Quantile sketch accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def branch_count_per_state(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and estimated distinct branch ids per state (segment 1, real ids)."""
    rows = df.where((F.col("segment") == 1) & has_branch())
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("branch_id", rsd).cast("double").alias("estimated_branches"))


def daily_active_branches(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct branches (state, branch_id) reporting per day."""
    rows = df.where((F.col("segment") == 1) & has_branch())
    branch = F.xxhash64("state", "branch_id")
    return rows.groupBy("application_date").agg(
        F.approx_count_distinct(branch, rsd).cast("double").alias("estimated_branches"))


def case_count_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rows and approximate 50th, 90th and 99th percentiles of per-row counts
    per segment and state; each is a value present in its group."""
    q = F.percentile_approx("case_count", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("segment", "state").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("segment", "state", "rows",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def score_deciles(eligible_scores: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate deciles of public scores, one row per decile; NULL without scores."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    stats = eligible_scores.agg(
        F.percentile_approx("public_score", qs, accuracy).alias("_q"),
        F.count(F.lit(1)).alias("submissions"))
    return (stats.select("_q", "submissions", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "quantile"))
            .select("quantile", F.get("_q", F.col("_i")).alias("score"), "submissions"))
