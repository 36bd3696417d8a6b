"""The approximate jobs stay within their stated error of the exact answer,
computed here by brute force over the same rows."""

import math
import os
from collections import defaultdict

import pytest

from demandcast.plans import competition_jobs, history_jobs, profile_jobs

SCALES = ["sf0.001", "odd"]


def _within_rank(sorted_values, value, q, tolerance=0.01):
    """True when ``value`` occurs in ``sorted_values`` at some 1-based rank
    within ``tolerance * n`` of ``q * n``. For small n no whole rank may lie
    that close (n = 15, q = 0.1 gives 1.5 +- 0.15), so the two nearest ranks,
    half a rank away, are also accepted."""
    n = len(sorted_values)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    allowed = max(tolerance * n, 0.5) + 1e-9
    return any(abs(r - q * n) <= allowed for r in ranks)


def _clean_branch_rows(spark, source):
    clean = history_jobs.ingest_history(spark, source)
    return [r for r in clean.where("segment = 1 AND branch_id IS NOT NULL AND branch_id <> 0")
            .select("state", "branch_id", "application_date").collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_branch_count_per_state_within_five_percent(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    exact_rows, branches = defaultdict(int), defaultdict(set)
    for r in _clean_branch_rows(spark, source):
        exact_rows[r.state] += 1
        branches[r.state].add(r.branch_id)
    got = {r.state: r for r in profile_jobs.approx_branch_count_per_state(spark, source).collect()}
    assert set(got) == set(exact_rows)
    for state, row in got.items():
        assert row.exact_rows == exact_rows[state]
        assert abs(row.estimated_branches - len(branches[state])) <= 0.05 * len(branches[state])


@pytest.mark.parametrize("scale", SCALES)
def test_daily_active_branches_within_five_percent(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    active = defaultdict(set)
    for r in _clean_branch_rows(spark, source):
        active[r.application_date].add((r.state, r.branch_id))
    got = {r.application_date: r.estimated_branches
           for r in profile_jobs.approx_daily_active_branches(spark, source).collect()}
    assert set(got) == set(active)
    for day, estimate in got.items():
        assert abs(estimate - len(active[day])) <= 0.05 * len(active[day])


@pytest.mark.parametrize("scale", SCALES)
def test_case_count_quantiles_within_rank_error(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    groups = defaultdict(list)
    for r in history_jobs.ingest_history(spark, source).select(
            "segment", "state", "case_count").collect():
        groups[(r.segment, r.state)].append(r.case_count)
    got = profile_jobs.approx_case_count_quantiles(spark, source).collect()
    assert {(r.segment, r.state) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.segment, r.state)])
        assert r.rows == len(values)
        for q, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _within_rank(values, value, q), (r.segment, r.state, q, value)


@pytest.mark.parametrize("scale", SCALES)
def test_score_deciles_within_rank_error(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    scores = sorted(r[0] for r in competition_jobs.eligible_scores(spark, source)
                    .select("public_score").collect())
    got = competition_jobs.approx_score_quantiles(spark, source).collect()
    if not scores:
        assert all(r.submissions == 0 for r in got)
        return
    assert sorted(r.quantile for r in got) == pytest.approx([q / 10 for q in range(1, 10)])
    for r in got:
        assert r.submissions == len(scores)
        assert not math.isnan(r.score)
        assert _within_rank(scores, r.score, r.quantile), (r.quantile, r.score)


def test_deciles_without_scores(spark):
    from demandcast.operators.approx import score_deciles
    got = sorted(score_deciles(spark.createDataFrame([], "public_score double")).collect())
    assert [(r.quantile, r.score, r.submissions) for r in got] == [(round(0.1 * i, 1), None, 0) for i in range(1, 10)]


def test_a_period_that_lacks_a_segment_has_no_combined_score(spark, small_dir, tmp_path):
    import os

    from demandcast.plans.forecast_jobs import score_by_period
    for name in ("applications", "horizon", "actuals"):
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "actuals":  # segment 2 has results for its first month only
            table = table.where("segment = 1 or application_date < '2019-08-01'")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r.period, r.segment): (r.mape, r.scored_rows) for r in score_by_period(spark, str(tmp_path)).collect()}
    assert len(got) == 6 and got["private", 2] == (None, 0) and got["private", None][0] is None
    assert got["private", None][1] == got["private", 1][1] > 0 and got["public", None][0] is not None
