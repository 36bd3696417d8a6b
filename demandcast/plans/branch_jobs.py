"""Jobs on single branches: their forecasts, levels, unusual counts and peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import branches
from demandcast.operators.history import identifies_unit
from demandcast.plans.history_jobs import clean_history
from demandcast.plans.model_jobs import forecast_horizon
from demandcast.sources.tables import read_table


def branch_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean rows that name their unit, each branch's in one partition."""
    return clean_history(spark, source_dir, branches.BRANCH).where(identifies_unit())


def branch_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily forecast of every open branch, adding up to the national forecast."""
    return branches.branch_forecast(forecast_horizon(spark, source_dir), read_table(spark, source_dir, "branches"),
                                    clean_history(spark, source_dir, branches.BRANCH))


def level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weeks from which each branch's demand runs on a new lasting level."""
    return branches.level_shifts(branch_history(spark, source_dir))


def unusual_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts far out of proportion to the same unit's nearby days."""
    return branches.unusual_counts(branch_history(spark, source_dir))


def similar_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five branches with the most similar weekly pattern to each."""
    return branches.similar_branches(branches.weekly_profiles(branch_history(spark, source_dir)))


#: The jobs this module offers, by name.
JOBS = [
    "branch_forecast",
    "level_shifts",
    "unusual_counts",
    "similar_branches",
]
