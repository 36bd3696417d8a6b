"""Profiles, summaries and activity reports over the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import approx, profile
from demandcast.operators.history import CLEAN_COLUMNS
from demandcast.operators.series import (
    daily_totals, first_rows, series_gaps as gaps, slice_by, slice_month as month_rows,
)
from demandcast.plans.history_jobs import clean_history, daily_series, repaired_history
from demandcast.session import table_path
from demandcast.sources.history import read_applications
from demandcast.sources.tables import write_table


def profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-column profile of the raw feed, written as the profile table."""
    return write_table(profile.profile_table(read_applications(spark, source_dir)),
                       table_path(spark, "history_profile", source_dir))


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per distinct state and zone of the repaired history."""
    return profile.distinct_values(repaired_history(spark, source_dir), ("state", "zone"))


def branches_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch ids seen per state before repair, missing included."""
    return profile.branches_per_state(clean_history(spark, source_dir))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, exact median, min and max of per-row counts per segment."""
    return profile.segment_summary(clean_history(spark, source_dir))


def state_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment and state statistics of per-row counts."""
    return profile.state_summary(clean_history(spark, source_dir))


def state_summary_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """States of each segment ranked ascending by mean per-row count."""
    ranked = profile.order_summary(profile.state_summary(clean_history(spark, source_dir)), "mean")
    return ranked.select("segment", "position", "state", "mean", "max_count")


def daily_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest single row per day and segment."""
    return profile.daily_peaks(clean_history(spark, source_dir))


def monthly_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days present per month, per segment and overall."""
    return profile.monthly_coverage(daily_series(spark, source_dir))


def first_days(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` days of each segment's daily series."""
    return (first_rows(daily_series(spark, source_dir), n)
            .select("segment", "position", "application_date", "case_count"))


def branch_series(spark: SparkSession, source_dir: str, state: str = "MAHARASHTRA",
                  smallest: int = 3) -> DataFrame:
    """Dated counts of one state's segment-1 rows for branch 0 (missing ids)
    and its ``smallest`` lowest positive branch ids. The state's rows are stored once,
    to be read both for choosing the branches and for their series."""
    rows = (slice_by(clean_history(spark, source_dir), segment=1, state=state)
            .select("application_date", F.coalesce("branch_id", F.lit(0).cast("long")).alias("branch_id"), "case_count")
            .checkpoint())
    chosen = (rows.where(F.col("branch_id") > 0).select("branch_id").distinct()
              .orderBy("branch_id").limit(smallest)
              .unionByName(rows.sparkSession.range(1).select(F.lit(0).cast("long").alias("branch_id"))))
    return (rows.join(F.broadcast(chosen), "branch_id", "left_semi")
            .select("application_date", "branch_id", "case_count"))


def slice_month(spark: SparkSession, source_dir: str, year: int = 2018, month: int = 10) -> DataFrame:
    """Daily-series rows of one calendar month, both segments."""
    return daily_totals(month_rows(clean_history(spark, source_dir), year, month))


def slice_by_state(spark: SparkSession, source_dir: str, state: str = "KARNATAKA",
                   segment: int = 1) -> DataFrame:
    """Clean history rows of one state in one segment."""
    return slice_by(clean_history(spark, source_dir), state=state, segment=segment).select(*CLEAN_COLUMNS)


def zone_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals per segment and repaired zone."""
    return profile.zone_daily_totals(repaired_history(spark, source_dir))


def state_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals, reporting days and branches per state and segment."""
    return profile.state_monthly_totals(clean_history(spark, source_dir))


def state_share_of_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's share of its segment's cases."""
    return profile.state_share_of_segment(clean_history(spark, source_dir))


def top_branches_by_cases(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` segment-1 branches with the most cases."""
    return profile.top_branches(clean_history(spark, source_dir), n)


def branch_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting span, active and missing days and cases per branch."""
    return profile.branch_activity(clean_history(spark, source_dir))


def series_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days missing inside each segment's daily series."""
    return gaps(daily_series(spark, source_dir)).select("segment", "application_date")


def zero_count_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of zero-count rows per segment and state."""
    return profile.zero_count_share(clean_history(spark, source_dir))


def zone_rule_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows whose recorded zone disagrees with the zone rules."""
    return (profile.zone_rule_mismatches(clean_history(spark, source_dir))
            .select("state", "segment", "given_zone", "rule_zone", "rows"))


def branch_state_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired branch ids that occur in more than one state."""
    return profile.branch_state_conflicts(repaired_history(spark, source_dir))


def approx_branch_count_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct branches per state (within 5%)."""
    return approx.branch_count_per_state(clean_history(spark, source_dir))


def approx_daily_active_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reporting branches per day (within 5%)."""
    return approx.daily_active_branches(clean_history(spark, source_dir))


def approx_case_count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per segment and state."""
    return approx.case_count_quantiles(clean_history(spark, source_dir))


#: The jobs this module offers, by name.
JOBS = [
    "profile_history",
    "distinct_values",
    "branches_per_state",
    "segment_summary",
    "state_summary",
    "state_summary_ordered",
    "daily_peaks",
    "monthly_coverage",
    "first_days",
    "branch_series",
    "slice_month",
    "slice_by_state",
    "zone_daily_totals",
    "state_monthly_totals",
    "state_share_of_segment",
    "top_branches_by_cases",
    "branch_activity",
    "series_gaps",
    "zero_count_share",
    "zone_rule_mismatches",
    "branch_state_conflicts",
    "approx_branch_count_per_state",
    "approx_daily_active_branches",
    "approx_case_count_quantiles",
]
