"""The competition's jobs: validation, scoring, leaderboards and the field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import approx, competition as comp, copies
from demandcast.session import table_path
from demandcast.sources.horizon import label_score_period
from demandcast.sources.tables import read_table, write_table


def checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-submission validation flags and score sums (see ``submission_checks``)."""
    horizon = read_table(spark, source_dir, "horizon")
    dim = comp.horizon_dimension(horizon, label_score_period(horizon),
                                 read_table(spark, source_dir, "actuals"))
    return comp.submission_checks(read_table(spark, source_dir, "forecast_rows"), dim)


def statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return comp.validate(read_table(spark, source_dir, "submissions"), checks(spark, source_dir))


def scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return comp.score(read_table(spark, source_dir, "submissions"), checks(spark, source_dir))


def public_board(spark: SparkSession, source_dir: str) -> DataFrame:
    return comp.public_leaderboard(scores(spark, source_dir), read_table(spark, source_dir, "teams"))


def validate_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of every uploaded file, written as the status table."""
    return write_table(statuses(spark, source_dir),
                       table_path(spark, "submission_status", source_dir))


def score_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public, private and overall scores of valid files, written."""
    return write_table(scores(spark, source_dir), table_path(spark, "submission_scores", source_dir))


def leaderboard_public(spark: SparkSession, source_dir: str) -> DataFrame:
    """The public leaderboard, written."""
    board = public_board(spark, source_dir).drop("submitted_at")
    return write_table(board, table_path(spark, "leaderboard_public", source_dir))


def leaderboard_private(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final leaderboard by private score, written. Both boards read one stored
    set of scores."""
    scored = scores(spark, source_dir).checkpoint()
    public = comp.public_leaderboard(scored, read_table(spark, source_dir, "teams"))
    board = comp.private_leaderboard(public, scored)
    return write_table(board, table_path(spark, "leaderboard_private", source_dir))


def eligible_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return comp.eligible(scores(spark, source_dir), read_table(spark, source_dir, "teams"))


def team_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's eligible uploads with its best score so far."""
    return comp.team_progress(eligible_scores(spark, source_dir))


def consensus_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median prediction per horizon day over the teams' chosen files."""
    return comp.consensus(public_board(spark, source_dir),
                          read_table(spark, source_dir, "forecast_rows"),
                          read_table(spark, source_dir, "horizon"))


def copied_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid submissions that repeat at least 90% of another team's earlier forecast."""
    valid = (statuses(spark, source_dir).where("status = 'valid'").select("submission_id")
             .join(read_table(spark, source_dir, "submissions"), "submission_id")
             .select("submission_id", "team_id", "submitted_at").checkpoint())
    return copies.copied_forecasts(valid, read_table(spark, source_dir, "forecast_rows"),
                                   read_table(spark, source_dir, "horizon").select("id").distinct().count())


def duplicate_team_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team names equal up to case and white space."""
    return comp.duplicate_team_names(read_table(spark, source_dir, "teams"))


def submission_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploads, teams, valid and late uploads per day."""
    return comp.activity_by_day(read_table(spark, source_dir, "submissions"),
                                statuses(spark, source_dir))


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles of eligible public scores."""
    return approx.score_deciles(eligible_scores(spark, source_dir))


#: The jobs this module offers, by name.
JOBS = [
    "validate_submissions",
    "score_submissions",
    "leaderboard_public",
    "leaderboard_private",
    "team_progress",
    "consensus_forecast",
    "copied_forecasts",
    "duplicate_team_names",
    "submission_activity_daily",
    "approx_score_quantiles",
]
