"""Model comparison: least squares against NumPy, and its laws on the small tables."""

import os

import numpy as np
import pytest

from demandcast.modeling import comparison
from demandcast.plans import forecast_jobs, model_jobs


def test_least_squares_against_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 3))
    y = np.round(40 + x @ [5, -3, 0.5] + rng.normal(size=60), 2)
    rows = [(n, None if n == 7 else float(a), float(b), float(c), float(v)) for n, ((a, b, c), v) in enumerate(zip(x, y))]
    table = spark.createDataFrame(rows, "segment int, a double, b double, c double, case_count double")
    table = table.withColumnRenamed("segment", "n").selectExpr("n", "1 as segment", "a", "b", "c", "case_count",
                                                               "date_add(date'2020-01-01', n) as application_date")
    x[7, 0] = np.delete(x[:40, 0], 7).mean()
    with_one = np.c_[np.ones(60), x]
    expected = with_one[40:] @ np.linalg.lstsq(with_one[:40], y[:40], rcond=None)[0]
    got = comparison.predict_by_method(table.where("n < 40"), table.where("n >= 40"), ["a", "b", "c"], "case_count", ["n"]).collect()
    assert len(got) == 80
    assert np.allclose([r.prediction for r in sorted(got) if r.method == "linear"], expected, atol=1e-6)
    lasso = np.array([r.prediction for r in sorted(got) if r.method == "lasso"])
    assert np.abs(lasso - y[40:]).mean() < 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_comparison_of_all_methods(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    got = model_jobs.model_comparison(spark, source).collect()
    baseline = {r.segment: r for r in forecast_jobs.backtest_weekday_baseline(spark, source).collect()}
    for segment in {r.segment for r in got}:
        own = sorted((r for r in got if r.segment == segment), key=lambda r: r.place)
        assert [r.place for r in own] == [1, 2, 3, 4, 5, 6] and len({r.method for r in own}) == 6
        assert own == sorted(own, key=lambda r: (r.mape is None, r.mape, r.method))
        mean = next(r for r in own if r.method == "weekday_mean")
        assert np.isclose(mean.mape, baseline[segment].mape) and np.isclose(mean.mae, baseline[segment].mae)
        assert all(r.test_rows == baseline[segment].test_rows for r in own if r != mean)
