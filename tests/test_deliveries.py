"""Reading deliveries, merging them again after a stop, and types and dates of reports."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from demandcast.modeling.boosting import BoostParams, fit
from demandcast.operators import history as hist
from demandcast.plans import competition_jobs, history_jobs
from demandcast.session import checkpoint_dir
from demandcast.sources.history import normalised_valid_rows, read_applications, read_applications_csv
from demandcast.sources.horizon import read_horizon_csv


def folder(spark, name):
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def test_merge_repairs_a_month_lost_in_a_stop(spark, small_dir):
    rows = normalised_valid_rows(read_applications(spark, small_dir)).where("application_date < '2017-07-01'")
    first, second = rows.where("branch_id % 2 = 0"), rows.where("branch_id % 2 = 1 or branch_id is null")
    clean, versions = folder(spark, "clean"), folder(spark, "versions")
    hist.merge_delivery(spark, clean, versions, first, 0)
    hist.merge_delivery(spark, clean, versions, second, 1)
    expected = spark_rows(hist.keep_current_rows(rows))
    assert spark_rows(spark.read.schema(hist.STORED_SCHEMA).parquet(clean).select(*hist.CLEAN_COLUMNS)) == expected
    # As a stop between removing the touched partitions and writing them anew would leave the table.
    touched = hist.laid_out(second).select(*hist.LAYOUT).distinct()
    left = spark.read.schema(hist.STORED_SCHEMA).parquet(clean).join(touched, hist.LAYOUT, "left_anti").checkpoint()
    left.write.mode("overwrite").partitionBy(*hist.LAYOUT).parquet(clean)
    assert spark.read.schema(hist.STORED_SCHEMA).parquet(clean).count() < len(expected)
    hist.merge_delivery(spark, clean, versions, second, 1)
    assert spark_rows(spark.read.schema(hist.STORED_SCHEMA).parquet(clean).select(*hist.CLEAN_COLUMNS)) == expected


def test_a_late_row_rewrites_one_partition(spark, small_dir):
    rows = normalised_valid_rows(read_applications(spark, small_dir)).where("application_date < '2017-07-01'").checkpoint()
    clean, versions = folder(spark, "clean"), folder(spark, "versions")
    hist.merge_delivery(spark, clean, versions, rows, 0)
    files = lambda: set(spark.read.schema(hist.STORED_SCHEMA).parquet(clean).inputFiles())
    before = files()
    assert len(before) == hist.laid_out(rows).select(*hist.LAYOUT).distinct().count()  # one file for each partition
    late = (rows.where("segment = 1 and branch_id > 0").orderBy("application_date", "branch_id").limit(1)
            .withColumns({"case_count": F.lit(12345).cast("long"), "received_at": F.expr("received_at + INTERVAL 900 DAYS")})).checkpoint()
    assert hist.merge_delivery(spark, clean, versions, late, 1) == ["2017-04"]
    assert len(before - files()) == len(files() - before) == 1
    expected = spark_rows(hist.keep_current_rows(rows.unionByName(late)))
    assert spark_rows(spark.read.schema(hist.STORED_SCHEMA).parquet(clean).select(*hist.CLEAN_COLUMNS)) == expected


def test_stored_partitions_are_spread_over_all_tasks(spark, small_dir):
    rows = normalised_valid_rows(read_applications(spark, small_dir))
    assert hist.laid_out(rows).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_dates_are_checked_before_they_are_cast(spark):
    # Made-up texts, all of which a cast alone takes for dates; only the first two are valid.
    texts = ["2018-03-07", " 2018-3-7 ", "2018", "2018-03", "+2018-03-07", "2018-3-7T9", "2018-03-07 x", "2018-03-07\t"]
    raw = spark.createDataFrame([(t, 1, 5, "GOA", "WEST", 1, None) for t in texts],
                                "application_date string, segment int, branch_id long, state string, zone string, case_count long, received_at timestamp")
    assert [str(r.application_date) for r in normalised_valid_rows(raw).collect()] == ["2018-03-07"] * 2


def write_lines(spark, lines):
    path = folder(spark, "csv")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    return path


def test_history_csv(spark):
    # Made-up rows: another column order, quoted text, an empty text, and two lines that are no rows.
    path = write_lines(spark, [
        "state,zone,case_count,segment,branch_id,application_date,received_at",
        '" A, ""B""\\",,9007199254740993,1,,2018-3-7,2018-03-08T00:30:00.000001Z',
        'C,"",1,2,5,,2018-03-08T00:30:00Z', "C,x,1", "C,,many,1,2,2018-03-07,2018-03-08T00:30:00Z"])
    rows, malformed = read_applications_csv(spark, path)
    got = sorted(rows.select("state", "zone", "case_count", "branch_id", F.unix_micros("received_at")).collect())
    assert [tuple(r) for r in got] == [(' A, "B"\\', None, 9007199254740993, None, 1520469000000001),
                                       ("C", "", 1, 5, 1520469000000000)]
    assert malformed.count() == 2


@pytest.mark.parametrize("bad", ["3,2019-07-01", "3,2019-07-01,1,x", "3,,1", "x,2019-07-01,1", "3,2019-02-30,1",
                                 "1,2019-07-03,1", "3,2019-06-28,1", "3,2019-07-01,4"])
def test_damaged_horizon_fails(spark, bad):
    head = ["id,application_date,segment", "1,2019-06-28,1", "2,2019-06-29,1"]
    assert read_horizon_csv(spark, write_lines(spark, head)).count() == 2
    with pytest.raises(Exception):
        read_horizon_csv(spark, write_lines(spark, [*head, bad])).collect()


def test_ranks_are_integers(spark, small_dir):
    public = dict(competition_jobs.leaderboard_public(spark, small_dir).dtypes)
    private = dict(competition_jobs.leaderboard_private(spark, small_dir).dtypes)
    assert public["rank"] == private["rank"] == private["public_rank"] == private["rank_change"] == "int"


def test_days_are_utc_days(spark, small_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for name in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            results.append([spark_rows(job(spark, small_dir)) for job in (
                history_jobs.late_arrivals_report, competition_jobs.submission_activity_daily)])
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_every_value_can_be_split_at():
    import numpy as np
    rng = np.random.default_rng(3)
    x = rng.permutation(500).astype(float)[:, None]
    y = (x[:, 0] > 411).astype(float)
    _, trees, _ = fit(x, y, BoostParams(max_depth=1, n_trees=1))
    assert trees[0].threshold[0] == 411.5


def test_current_rows_are_sorted_once(spark, small_dir, capsys):
    hist.keep_current_rows(normalised_valid_rows(read_applications(spark, small_dir))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and plan.count("Exchange ") == 1


def test_csv_files_are_parsed_once(spark, tmp_path):
    with open(f"{tmp_path}/a.csv", "w") as file:  # made up, with a broken second line
        file.write("state,zone,segment,branch_id,case_count,application_date,received_at\nGOA,,1,2,3,2018-01-01,2018-01-02T00:00:00Z\nGOA,,x\n")
    rows, malformed = read_applications_csv(spark, f"{tmp_path}/a.csv", f"{tmp_path}/rows")
    assert all(name.endswith(".parquet") for part in (rows, malformed) for name in part.inputFiles())
    assert (rows.count(), malformed.count()) == (1, 1)
