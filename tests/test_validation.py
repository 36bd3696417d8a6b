"""Intervals, replayed forecasts and feature elimination on small made-up series."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.modeling import validation
from demandcast.plans import model_jobs

MONDAY = dt.date(2018, 1, 1)


def day(n):
    return MONDAY + dt.timedelta(days=n)


def test_intervals_against_numpy(spark):
    rng = np.random.default_rng(1)
    rows = [(1, day(n), int(c), float(p)) for n, (c, p) in enumerate(rng.integers(0, 100, (100, 2))) if n % 7 != 3]
    predicted = spark.createDataFrame(rows, "segment int, application_date date, case_count long, prediction double")
    forecast = spark.createDataFrame([(i, day(200 + i), 1 + i // 14, 20) for i in range(21)], "id int, application_date date, segment int, case_count long")
    for r in validation.with_intervals(forecast, predicted).collect():
        errors = [c - p for s, d, c, p in rows if s == r.segment and d.weekday() == r.application_date.weekday()]
        assert r.error_rows == len(errors)
        if not errors:
            assert r.low_error is r.high_error is r.lower is r.upper is None
            continue
        assert np.allclose([r.low_error, r.high_error], np.percentile(errors, [10, 90]))
        assert np.isclose(r.lower, max(0, 20 + r.low_error)) and np.isclose(r.upper, max(0, 20 + r.high_error)) and r.lower <= r.upper


def test_origins_and_scores(spark):
    days = [n for n in range(460) if n != 400]
    rows = spark.createDataFrame([(day(n), 1, 10 * (n % 7) if n != 430 else 5) for n in days] + [(day(3), 2, 1)],
                                 "application_date date, segment int, case_count long")
    replayed = validation.replay_origins(rows).checkpoint()
    assert {r.origin for r in replayed.select("origin").distinct().collect()} == {dt.date(2019, m, 1) for m in (1, 2, 3, 4)}
    predicted = replayed.where("ahead").withColumn("prediction", F.col("case_count") * 1.1)
    got = {(r.origin.month, r.lead_month): r for r in validation.score_replays(replayed, predicted).collect()}
    assert set(got) == {(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2), (4, 1)}
    ahead = [n for n in days if day(n).month == 3 and day(n).year == 2019]
    scored = [n for n in ahead if n % 7 or n == 430]
    r = got[2, 2]
    assert (r.train_rows, r.scored_rows) == (396, len(scored)) and np.isclose(r.model_mape, 10)
    off = [abs(5 - 10 * (430 % 7)) / 5 if n == 430 else 0 for n in scored]
    assert np.isclose(r.baseline_mape, 100 * np.mean(off))


def test_later_counts_do_not_change_replays(spark, small_dir, tmp_path):
    rows = model_jobs.features(spark, small_dir).where("segment = 2").checkpoint()
    cut = dt.date(2019, 3, 1)

    def replay(table):
        work = validation.replay_origins(table).where(F.col("origin") == cut).withColumns({"_fit": ~F.col("ahead"), "_score": F.col("ahead")})
        tasks = model_jobs.tuning.task_table(table, [{"candidate": 1, "max_depth": 3, "learning_rate": 0.1, "n_trees": 20}])
        out = model_jobs.tuning.predict_in_tasks(work.join(tasks, "segment"), ["segment", "origin"], model_jobs.FEATURE_COLUMNS)
        return {r.application_date: r.prediction for r in out.collect()}
    changed = rows.withColumn("case_count", F.when(F.col("application_date") >= cut, 10**6).otherwise(F.col("case_count")))
    assert replay(rows) == replay(changed) and len(replay(rows)) == 92


def test_the_needed_feature_stays(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(day(n), 1, int(50 * w), float(w), float(a), float(b), n // 20) for n, (w, a, b) in enumerate(rng.integers(0, 5, (100, 3)))]
    folded = spark.createDataFrame(rows, "application_date date, segment int, case_count long, needed double, idle double, other double, fold int")
    got = sorted(validation.eliminate_features(folded, ["needed", "idle", "other"], str(tmp_path)).collect(), key=lambda r: -r.n_features)
    assert [r.n_features for r in got] == [3, 2, 1] and got[2].features == ["needed"] and got[2].removed is None
    for before, after in zip(got, got[1:]):
        assert after.features == [f for f in before.features if f != before.removed]
    assert [r.selected for r in got].count(True) == 1 and next(r for r in got if r.selected).mean_mae == min(r.mean_mae for r in got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_intervals_cover_the_horizon(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    got = model_jobs.forecast_intervals(spark, source)
    assert got.count() == spark.read.parquet(f"{source}/horizon.parquet").count()
    assert got.where("lower > upper or error_rows = 0 and lower is not null").count() == 0
    assert got.groupBy("segment", F.weekday("application_date")).agg(F.count_distinct("low_error").alias("n")).where("n > 1").count() == 0
