"""Branch jobs against plain versions on small made-up histories."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.operators import branches
from demandcast.plans import branch_jobs

HISTORY = "application_date date, segment int, branch_id long, state string, zone string, case_count long, received_at timestamp"


def history(spark, counts):
    """``counts``: (state, branch, date) to cases."""
    return spark.createDataFrame([(day, 1, b, s, None, n, None) for (s, b, day), n in counts.items()], HISTORY)


def level_cost(counts, cuts):
    return sum(sum(abs(x - sorted(part)[(len(part) - 1) // 2]) for x in part) for part in
               (counts[a:b] for a, b in itertools.pairwise([*cuts, len(counts)])))


def test_levels_against_every_cut():
    rng = random.Random(5)
    for trial in range(60):
        n, short = rng.randint(1, 14), 3
        counts = [rng.choice([0, 1, 2, 9, 10]) + 10 * (k > n // 2) * (trial % 2) for k in range(n)]
        steps = sorted(abs(a - b) for a, b in itertools.pairwise(counts))
        penalty = max(1, 10 * steps[(len(steps) - 1) // 2]) if steps else 1
        cuts = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)
                if all(b - a >= short for a, b in itertools.pairwise([0, *c, n]))] if n >= 2 * short else [[0]]
        best = min(cuts, key=lambda c: (level_cost(counts, c) + penalty * (len(c) - 1), len(c), c))
        assert branches.cut_levels(np.array(counts), short) == best


def test_planted_shift_is_found(spark):
    monday = dt.date(2018, 1, 1)
    counts = {("GOA", 7, monday + dt.timedelta(weeks=w, days=d)): 5 + w % 2 + 50 * (w >= 20) for w in range(40) for d in (0, 6)}
    counts |= {("GOA", 0, monday): 9, ("ASSAM", 7, monday): 3}
    got = sorted(tuple(r) for r in branches.level_shifts(history(spark, counts)).collect())
    week = lambda w: monday + dt.timedelta(weeks=w)
    assert got == [("ASSAM", 7, 1, monday, monday, 1, 3.0), ("GOA", 7, 1, monday, week(19), 20, 11.0),
                   ("GOA", 7, 2, week(20), week(39), 20, 111.0)]


def test_branch_forecasts_add_up(spark):
    monday = dt.date(2019, 1, 7)
    day = lambda n: monday + dt.timedelta(days=n)
    clean = history(spark, {**{("GOA", 1, day(n)): n % 7 for n in range(28)}, ("GOA", 2, day(0)): 4, ("ASSAM", 3, day(0)): 0})
    register = spark.createDataFrame([(1, " goa", None, None), (2, "GOA", None, day(40)), (3, "ASSAM", None, None), (4, "GOA", day(41), None),
                                      (5, "KERALA", day(99), None)], "branch_id long, state string, opened_on date, closed_on date")
    national = {day(40): 100, day(41): 7, day(42): 0}
    forecast = spark.createDataFrame([(i, d, 1, n) for i, (d, n) in enumerate(national.items())] + [(9, day(40), 2, 5)],
                                     "id int, application_date date, segment int, case_count long")
    got = branches.branch_forecast(forecast, register, clean).collect()
    assert {(r.application_date, r.branch_id) for r in got} == {(day(40), b) for b in (1, 2, 3)} | {(day(n), b) for n in (41, 42) for b in (1, 3, 4)}
    for d, n in national.items():
        assert math.isclose(sum(r.case_count for r in got if r.application_date == d), n, abs_tol=1e-9)
    assert {r.base_count for r in got if r.branch_id == 1} == {5.0, 6.0, 0.0} and {r.base_count for r in got if r.branch_id == 2} == {4.0}
    idle = branches.branch_forecast(forecast, register.where("branch_id = 3"), clean).collect()
    assert {(r.base_count, r.case_count) for r in idle} == {(0.0, 100.0), (0.0, 7.0), (0.0, 0.0)}


@pytest.mark.parametrize("cell_size", [500, 10])
def test_peers_against_all_pairs(spark, cell_size):
    rng = np.random.default_rng(3)
    shares = rng.dirichlet(np.ones(7), 400)
    shares[:40] = [1, 0, 0, 0, 0, 0, 0]  # branches that only ever report on Mondays
    rows = [("GOA" if i % 2 else "ASSAM", i // 2, s.tolist()) for i, s in enumerate(shares)]
    got = branches.similar_branches(spark.createDataFrame(rows, "state string, branch_id long, profile array<double>"), cell_size=cell_size).collect()
    place = {(s, b): i for i, (s, b, _) in enumerate(rows)}
    apart = np.sqrt(((shares[:, None] - shares) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    fifth, good = np.sort(apart, axis=1)[:, 4], 0
    assert len(got) == len({(r.state, r.branch_id, r.rank) for r in got}) == len({tuple(r)[:2] + tuple(r)[3:5] for r in got}) == 2000
    for r in got:
        i, j = place[r.state, r.branch_id], place[r.peer_state, r.peer_branch_id]
        assert i != j and math.isclose(r.distance, apart[i, j], abs_tol=1e-12)
        good += r.distance <= fifth[i] + 1e-9
    assert good >= (0.9 if cell_size == 10 else 1) * len(got)


def test_few_branches_are_all_peers(spark):
    rows = [("GOA", b, [1.0] + [0.0] * 6) for b in range(3)]
    profiles = spark.createDataFrame(rows, "state string, branch_id long, profile array<double>")
    assert branches.similar_branches(profiles).groupBy("branch_id").count().where("count = 2").count() == 3
    assert branches.similar_branches(profiles.limit(0)).count() == 0


def test_branch_jobs_over_tables(spark, small_dir):
    forecast = branch_jobs.branch_forecast(spark, small_dir)
    off = forecast.groupBy("application_date").agg(F.sum("case_count").alias("s"), F.first("national_count").alias("n")).where("abs(s - n) > 1e-6")
    assert forecast.count() > 0 and off.count() == 0
    assert branch_jobs.level_shifts(spark, small_dir).where("weeks < 8 and level > 1").count() == 0


def test_series_are_cut_alike_alone_and_together():
    rng = np.random.default_rng(3)
    series = [rng.integers(0, 9, n) + 40 * (np.arange(n) > n // 2) for n in (1, 7, 15, 16, 40, 90)]
    series.append(np.repeat([2 ** 55, 2 ** 56], 10))
    together = branches.cut_all_levels(series)
    assert together == [branches.cut_levels(one) for one in series]
    assert together[-2:] == [[0, 46], [0, 10]]


@pytest.mark.parametrize("job", [branch_jobs.level_shifts, branch_jobs.unusual_counts])
def test_history_is_shuffled_once(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_rates_read_the_history_once(spark, capsys):
    counts = {("GOA", 1, dt.date(2018, 1, 1) + dt.timedelta(days=d)): d for d in range(200)}
    rates = branches.weekday_rates(history(spark, counts))
    rates.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Window" not in plan  # it starts from stored sums
    found = {r.weekday: r.rate for r in rates.collect()}
    assert found[None] == np.mean(range(109, 200)) and found[0] == np.mean(range(112, 200, 7))
