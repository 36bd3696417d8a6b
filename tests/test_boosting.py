"""Boosted trees: the learner against brute force and held-out accuracy on
made-up rows, the Spark tasks against leakage, and the model jobs' shape."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.modeling import tuning
from demandcast.modeling.boosting import BoostParams, fill_missing, fit, predict
from demandcast.operators import series as ser
from demandcast.plans import calendar_jobs, model_jobs


def test_one_stump_finds_the_brute_force_best_split():
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 10, size=(60, 2))
    y = np.where(x[:, 1] > 6.3, 40.0, 5.0) + rng.normal(0, 0.5, 60)
    base, trees, _ = fit(x, y, BoostParams(max_depth=1, learning_rate=1.0, n_trees=1,
                                           reg_lambda=0.0))
    best_sse, best = math.inf, None
    for j in range(2):
        for t in np.unique(x[:, j])[:-1]:
            left, right = y[x[:, j] <= t], y[x[:, j] > t]
            sse = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
            if sse < best_sse:
                best_sse, best = sse, (j, t)
    got = predict(base, trees, x)
    assert trees[0].feature[0] == best[0]
    assert ((y - got) ** 2).sum() == pytest.approx(best_sse, rel=1e-9)


def test_first_trees_of_a_longer_fit_are_the_shorter_fit():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(80, 3))
    y = x[:, 0] * 3 + np.sin(x[:, 1]) + rng.normal(0, 0.1, 80)
    p = BoostParams(max_depth=3, learning_rate=0.1, n_trees=30)
    _, _, recorded = fit(x, y, p, score_x=x, record_at=[10, 30])
    for k in (10, 30):
        base, trees, _ = fit(x, y, BoostParams(max_depth=3, learning_rate=0.1, n_trees=k))
        np.testing.assert_allclose(recorded[k], predict(base, trees, x))


def test_held_out_error_beats_the_mean():
    rng = np.random.default_rng(11)
    x = rng.uniform(-3, 3, size=(400, 2))
    y = 10 * np.tanh(x[:, 0]) + 2 * x[:, 1] + rng.normal(0, 0.3, 400)
    base, trees, _ = fit(x[:300], y[:300], BoostParams(max_depth=3, learning_rate=0.1,
                                                       n_trees=200))
    model_mae = np.abs(predict(base, trees, x[300:]) - y[300:]).mean()
    mean_mae = np.abs(y[:300].mean() - y[300:]).mean()
    assert model_mae < 0.25 * mean_mae


def test_missing_values_take_fit_means_only():
    fit_x = np.array([[1.0, np.nan], [3.0, 4.0]])
    other = np.array([[np.nan, np.nan]])
    filled_fit, filled_other = fill_missing(fit_x, other)
    np.testing.assert_allclose(filled_fit, [[1.0, 4.0], [3.0, 4.0]])
    np.testing.assert_allclose(filled_other, [[2.0, 4.0]])


def test_scored_labels_do_not_reach_predictions(spark):
    # Made-up series: two groups of 40 days with a weekly pattern.
    data = [(g, d, float(d % 7), float(d) + (100.0 if d % 7 == 0 else 0.0), d < 30, d >= 30)
            for g in (1, 2) for d in range(40)]
    base = spark.createDataFrame(data, "segment INT, application_date INT, f1 DOUBLE, "
                                       "case_count DOUBLE, _fit BOOLEAN, _score BOOLEAN")
    tasks = tuning.task_table(base, [{"candidate": 1, "max_depth": 2, "learning_rate": 0.3}],
                              tree_counts=[5, 20])
    work = base.join(F.broadcast(tasks), "segment")

    def predictions(df):
        out = tuning.predict_in_tasks(df, ["segment"], ["f1"], carry=("case_count",))
        return sorted((r.segment, r.application_date, r.n_trees, r.prediction)
                      for r in out.collect())

    changed = work.withColumn("case_count", F.when(F.col("_score"), F.lit(-1e6))
                              .otherwise(F.col("case_count")))
    first, second = predictions(work), predictions(changed)
    assert len(first) == 2 * 10 * 2
    assert first == second


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_predict_holdout_covers_the_test_rows(spark, source):
    split = ser.chronological_split(calendar_jobs.features(spark, source))
    expected = sorted((r.application_date, r.segment, r.case_count)
                      for r in split.where("split = 'test'").collect())
    got = model_jobs.predict_holdout(spark, source).collect()
    assert sorted((r.application_date, r.segment, r.case_count) for r in got) == expected
    assert all(math.isfinite(r.prediction) for r in got)


def test_grid_search_and_best_candidate(spark, source):
    grid = model_jobs.holdout_grid_search(spark, source)
    rows = grid.collect()
    segments = {r.segment for r in rows}
    assert len(rows) == 75 * len(segments)
    for r in rows:
        assert r.candidate == 1 + ((tuning.GRID_DEPTHS.index(r.max_depth) * 3
                                    + tuning.GRID_RATES.index(r.learning_rate)) * 5
                                   + tuning.GRID_TREES.index(r.n_trees))
        if r.r2 is not None:
            assert r.abs_r2 == pytest.approx(abs(r.r2))
    best = {r.segment: r for r in model_jobs.pick_best(grid).collect()}
    for seg in segments:
        ranked = sorted((r for r in rows if r.segment == seg),
                        key=lambda r: (r.mape is None, r.mape if r.mape is not None else 0,
                                       r.candidate))
        assert best[seg].candidate == ranked[0].candidate
        assert best[seg].mape == ranked[0].mape


def test_random_search_ranks_distinct_draws(spark, source):
    rows = model_jobs.random_search_cv(spark, source).collect()
    for seg in {r.segment for r in rows}:
        mine = [r for r in rows if r.segment == seg]
        assert sorted(r.candidate for r in mine) == list(range(1, 11))
        params = {tuple(getattr(r, k) for k in tuning.SEARCH_SPACE) for r in mine}
        assert len(params) == 10
        for r in mine:
            for k, allowed in tuning.SEARCH_SPACE.items():
                assert getattr(r, k) in allowed, (k, getattr(r, k))
        ordered = sorted(mine, key=lambda r: (r.mean_mae is None, r.mean_mae or 0, r.candidate))
        assert [r.rank for r in ordered] == list(range(1, 11))


def test_forecast_covers_every_horizon_id_once(spark, source, data_dir):
    horizon = spark.read.parquet(os.path.join(source, "horizon.parquet"))
    forecast = model_jobs.forecast_horizon(spark, source)
    got = forecast.collect()
    assert sorted(r.id for r in got) == sorted(r.id for r in horizon.select("id").collect())
    assert all(r.case_count is not None and r.case_count >= 0 for r in got)
    assert forecast.columns == ["id", "application_date", "segment", "case_count"]
