"""The forecasting competition: validating uploaded forecast files, scoring
them, leaderboards and views of the field.

Forecast rows are the large input. They are shuffled once, by submission id;
both validation and scoring come out of the same two aggregations, with the
horizon, its score periods and the actual totals broadcast as one small
dimension table (one row per horizon id).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import utc_date
from demandcast.operators.ranking import global_row_number, group_median

#: Last instant at which an upload counts for the leaderboard (UTC).
COMPETITION_CLOSE = dt.datetime(2020, 1, 19, 23, 59, 59)


def instant(moment: dt.datetime):
    """A naive UTC datetime as a TIMESTAMP literal, whatever the session zone."""
    return F.timestamp_seconds(F.lit(calendar.timegm(moment.timetuple())))

STATUS_ORDER = ["empty", "unknown_id", "duplicate_id", "missing_id", "bad_value", "valid"]
PERIODS = ("public", "private")
SEGMENTS = (1, 2)


def horizon_dimension(horizon: DataFrame, periods: DataFrame, actuals: DataFrame) -> DataFrame:
    """One row per horizon id: segment, score period and the actual total
    (NULL when no actual is known). Actuals are deduplicated on their key."""
    acts = actuals.dropDuplicates(["application_date", "segment"]).select(
        "application_date", "segment", F.col("case_count").alias("actual"))
    return (periods.select("id", "application_date", "segment", "period")
            .join(acts, ["application_date", "segment"], "left")
            .select("id", "segment", "period", "actual"))


def _score_cell(period: str | None, segment: int):
    """Sum of absolute percentage errors and scored-row count for one period
    (None for the whole horizon) and segment."""
    cond = (F.col("segment") == segment) & F.col("actual").isNotNull() & (F.col("actual") != 0) \
        & F.col("_value").isNotNull()
    if period is not None:
        cond = cond & (F.col("period") == period)
    ape = F.abs(F.col("actual").cast("double") - F.col("_value")) / F.col("actual").cast("double")
    tag = f"{period or 'overall'}_{segment}"
    return [F.sum(F.when(cond, ape)).alias(f"_ape_{tag}"),
            F.count_if(cond).alias(f"_n_{tag}")]


def submission_checks(forecast_rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per submission id: row count, the validation status and the partial
    sums its scores need.

    Rows are first reduced to one per (submission, id); a valid submission has
    exactly one row per horizon id, so its value there is its prediction. The
    shuffle is by submission id only, which also serves the second aggregation.
    """
    horizon_size = dimension.agg(F.count(F.lit(1)).alias("_horizon_size"))
    dim = dimension.withColumn("_known", F.lit(True))
    finite = ~(F.isnan("case_count") | (F.abs("case_count") == float("inf")))
    per_id = (forecast_rows.repartition("submission_id")
              .groupBy("submission_id", "id")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.count_if(F.col("case_count").isNull() | ~finite).alias("_bad"),
                   F.first("case_count", ignorenulls=False).alias("_value")))
    joined = per_id.join(dim, "id", "left")
    cells = []
    for period in (*PERIODS, None):
        for segment in SEGMENTS:
            cells += _score_cell(period, segment)
    agg = joined.groupBy("submission_id").agg(
        F.sum("_n").alias("rows"),
        F.max(F.col("_known").isNull()).alias("_unknown"),
        F.max(F.col("_known").isNotNull() & (F.col("_n") > 1)).alias("_dup"),
        F.count_if(F.col("_known").isNotNull()).alias("_ids"),
        F.sum("_bad").alias("_bad"),
        *cells)
    agg = agg.crossJoin(F.broadcast(horizon_size))
    status = (F.when(F.col("_unknown"), F.lit("unknown_id"))
              .when(F.col("_dup"), F.lit("duplicate_id"))
              .when(F.col("_ids") < F.col("_horizon_size"), F.lit("missing_id"))
              .when(F.col("_bad") > 0, F.lit("bad_value"))
              .otherwise(F.lit("valid")))
    return agg.withColumn("status", status)


def validate(submissions: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per submission: id, team, forecast rows and status ('empty'
    when it has no forecast rows at all)."""
    joined = submissions.select("submission_id", "team_id").join(
        checks.select("submission_id", "rows", "status"), "submission_id", "left")
    return joined.select("submission_id", "team_id",
                         F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                         F.coalesce(F.col("status"), F.lit("empty")).alias("status"))


def _segment_mape(period: str) -> list:
    return [F.lit(100.0) * F.try_divide(F.col(f"_ape_{period}_{s}"),
                                        F.col(f"_n_{period}_{s}").cast("double"))
            for s in SEGMENTS]


def _period_score(period: str):
    m1, m2 = _segment_mape(period)
    return (m1 + m2) / F.lit(2.0)


def score(submissions: DataFrame, checks: DataFrame) -> DataFrame:
    """Public, private and overall combined MAPE of every valid submission: per
    period, the mean of the two segment MAPEs; NULL when a segment has no
    scorable row."""
    valid = checks.where(F.col("status") == "valid")
    joined = submissions.select("submission_id", "team_id", "submitted_at").join(
        valid, "submission_id")
    return joined.select("submission_id", "team_id", "submitted_at",
                         _period_score("public").alias("public_score"),
                         _period_score("private").alias("private_score"),
                         _period_score("overall").alias("overall_score"))


def eligible(scores: DataFrame, teams: DataFrame, close=COMPETITION_CLOSE) -> DataFrame:
    """Scored submissions that count for the leaderboard: on time, from a
    known team, with a public score."""
    known = teams.select("team_id").distinct()
    return (scores.where((F.col("submitted_at") <= instant(close)) & F.col("public_score").isNotNull())
            .join(known, "team_id", "left_semi"))


def best_per_team(eligible_scores: DataFrame) -> DataFrame:
    """Each team's best submission (lowest public score, then earlier upload,
    then smaller id) and its number of eligible submissions. The minimum of a
    struct is an aggregate, so a very active team is reduced map-side."""
    best = F.min(F.struct("public_score", "submitted_at", "submission_id"))
    return (eligible_scores.groupBy("team_id")
            .agg(best.alias("_best"), F.count(F.lit(1)).alias("submissions"))
            .select("team_id", F.col("_best.submission_id").alias("submission_id"),
                    F.col("_best.public_score").alias("public_score"),
                    F.col("_best.submitted_at").alias("submitted_at"), "submissions"))


def public_leaderboard(scores: DataFrame, teams: DataFrame, close=COMPETITION_CLOSE) -> DataFrame:
    """Teams ranked 1, 2, 3 ... by best public score, ties to the earlier best
    upload, then the smaller team id. Carries the best upload's time."""
    best = best_per_team(eligible(scores, teams, close))
    names = teams.dropDuplicates(["team_id"]).select("team_id", "team_name")
    named = best.join(names, "team_id")
    ranked = global_row_number(named, [F.col("public_score"), F.col("submitted_at"),
                                       F.col("team_id")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "team_id", "team_name", "submission_id", "public_score",
                         "submissions", "submitted_at")


def private_leaderboard(public_board: DataFrame, scores: DataFrame) -> DataFrame:
    """Each team's best public submission ranked by its private score, ties to
    the earlier upload then the smaller team id, with the public rank."""
    final = (public_board.select("team_id", "team_name", "submission_id", "submitted_at",
                                 F.col("rank").alias("public_rank"))
             .join(scores.select("submission_id", "private_score"), "submission_id")
             .where(F.col("private_score").isNotNull()))
    ranked = global_row_number(final, [F.col("private_score"), F.col("submitted_at"),
                                       F.col("team_id")], "rank")
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("rank", "team_id", "team_name", "submission_id", "private_score",
                         "public_rank", (F.col("public_rank") - F.col("rank")).alias("rank_change"))


def team_progress(eligible_scores: DataFrame) -> DataFrame:
    """Each eligible upload with the team's attempt number, best public score so
    far and whether it improved on every earlier one.

    Running values are computed in two levels so that a very active team is
    not one task: within (team, upload day) windows first, then across a
    team's days on a table of one row per team and day, joined back.
    """
    order = [F.col("submitted_at"), F.col("submission_id")]
    rows = eligible_scores.withColumn("_day", F.to_date("submitted_at"))
    in_day = Window.partitionBy("team_id", "_day").orderBy(*order)
    local = (rows.withColumn("_local_attempt", F.row_number().over(in_day))
             .withColumn("_local_best", F.min("public_score").over(
                 in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_local_prior", F.min("public_score").over(
                 in_day.rowsBetween(Window.unboundedPreceding, -1))))
    days = rows.groupBy("team_id", "_day").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("public_score").alias("_day_best"))
    before = Window.partitionBy("team_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("team_id", "_day",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                       F.min("_day_best").over(before).alias("_prior_days_best"))
    joined = local.join(days, ["team_id", "_day"])
    prior = F.least(F.col("_prior_days_best"), F.col("_local_prior"))
    attempt = (F.col("_offset") + F.col("_local_attempt")).cast("int")
    return joined.select(
        "team_id", "submission_id", "submitted_at", attempt.alias("attempt"), "public_score",
        F.least(F.col("_prior_days_best"), F.col("_local_best")).alias("best_so_far"),
        (prior.isNull() | (F.col("public_score") < prior)).alias("improved"))


def consensus(chosen: DataFrame, forecast_rows: DataFrame, horizon: DataFrame) -> DataFrame:
    """Per horizon id: how many chosen submissions predict it, their exact
    median prediction and that median as a whole, non-negative count. Without any
    submission ``teams`` is 0 and the prediction is null.

    Chosen submissions are valid, so each predicts every id once with a finite
    value. The median is rank-based (``ranking.group_median``), so one id's
    predictions, one per team, are never gathered into one task."""
    rows = forecast_rows.join(chosen.select("submission_id"), "submission_id", "left_semi")
    med = group_median(rows, ["id"], "case_count", "submission_id",
                       name="median_prediction", count_name="teams")
    out = horizon.select("id", "application_date", "segment").join(med, "id", "left")
    count = F.greatest(F.rint("median_prediction"), F.lit(0.0)).cast("long")
    return out.select("id", "application_date", "segment", F.coalesce("teams", F.lit(0).cast("long")).alias("teams"),
                      "median_prediction", F.when(F.col("median_prediction").isNotNull(), count).alias("case_count"))


def name_key(c) -> F.Column:
    """Team-name key: trimmed, inner white-space runs collapsed to one space,
    lower-cased. Unicode white space counts."""
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def duplicate_team_names(teams: DataFrame) -> DataFrame:
    """Name keys shared by two or more teams, with their sorted ids."""
    keyed = teams.select(name_key(F.col("team_name")).alias("name_key"), "team_id")
    out = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("teams"),
                                        F.sort_array(F.collect_list("team_id")).alias("team_ids"))
    return out.where(F.col("teams") >= 2)


def activity_by_day(submissions: DataFrame, statuses: DataFrame,
                    close=COMPETITION_CLOSE) -> DataFrame:
    """Uploads, distinct teams, valid uploads and late uploads per UTC day."""
    joined = submissions.join(statuses.select("submission_id", "status"), "submission_id", "left")
    return (joined.groupBy(utc_date("submitted_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.count_distinct("team_id").alias("teams"),
                 F.count_if(F.col("status") == "valid").alias("valid"),
                 F.count_if(F.col("submitted_at") > instant(close)).alias("after_close")))
