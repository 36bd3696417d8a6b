"""The current counts of unit-days, chosen without the rest of their rows."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from demandcast.operators import history as hist
from demandcast.plans import history_jobs
from demandcast.sources.history import normalised_valid_rows, read_applications

EARLY, LATE = "2018-03-08 00:30:00", "2018-03-08 00:30:00.000001"


@pytest.mark.parametrize("versions, current", [
    ([(EARLY, 9), (LATE, 3)], [3]),
    ([(LATE, 3), (LATE, 7), (EARLY, 9)], [7]),
    ([(LATE, 2047), (LATE, 2048)], [2048]),
    ([(LATE, 5), (EARLY, 9007199254740993)], [5]),
    ([(EARLY, 5), (LATE, 9223372036854775807)], [9223372036854775807]),
    ([("1700-01-01 00:00:00", 8), ("1960-01-01 00:00:00", 4)], [4]),
    ([("1700-01-01 00:00:00", 8), (None, 9000)], [8]),
    ([(None, 2), (None, 6)], [6]),
])
def test_latest_count_wins(spark, versions, current):
    # Made-up versions of one unit's day, and the same rows without a branch id, which all count.
    rows = spark.createDataFrame(
        [("2018-03-07", 1, b, "GOA", zone, c, at) for at, c in versions for b, zone in ((5, "WEST"), (None, "WEST"), (0, None), (0, None))],
        "application_date string, segment int, branch_id long, state string, zone string, case_count long, received_at string",
    ).withColumns({"application_date": F.to_date("application_date"), "received_at": F.to_timestamp("received_at")})
    counts = hist.current_counts(rows)
    assert [r.case_count for r in counts.where("branch_id = 5").collect()] == current
    assert spark_rows(counts) == spark_rows(hist.keep_current_rows(rows).select(*counts.columns))


def test_the_daily_series_sorts_no_history(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(history_jobs, "daily_totals", lambda counts: counts.explain() or counts.limit(0))
    history_jobs.daily_series(spark, small_dir)
    plan = capsys.readouterr().out
    assert plan.count("Sort") == 0 and plan.count("Exchange ") == 1


def test_unit_days_are_spread_over_all_tasks(spark, small_dir):
    counts = hist.current_counts(normalised_valid_rows(read_applications(spark, small_dir)))
    assert counts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
