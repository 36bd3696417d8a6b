"""A stream takes all files that have landed in one micro-batch, unless told otherwise."""

import datetime as dt
import os

import pytest

from demandcast.schemas import APPLICATIONS, FORECAST_ROWS, SUBMISSIONS
from demandcast.streaming import silence_stream, submission_stream

FILES = 5


def landed(spark, folder):
    rows = [(f"2018-01-{d:02d}", 1, 7, "GOA", None, d, dt.datetime(2018, 1, d + 1)) for d in range(1, 11)]
    spark.createDataFrame(rows, APPLICATIONS).repartition(FILES).write.parquet(f"{folder}/landing")
    return f"{folder}/landing"


def batches(folder):
    return sum(name.isdigit() for name in os.listdir(f"{folder}/checkpoint/commits"))


def test_silence_watch_in_one_batch(spark, tmp_path):
    silence_stream.start_silence_watch(spark, landed(spark, tmp_path), f"{tmp_path}/tables", f"{tmp_path}/checkpoint").awaitTermination()
    assert batches(tmp_path) == 1


def test_submissions_in_one_batch(spark, tmp_path):
    day = dt.datetime(2019, 12, 1)
    spark.createDataFrame([(n, 1, day, "a.csv") for n in range(20)], SUBMISSIONS).repartition(FILES).write.parquet(f"{tmp_path}/submissions")
    spark.createDataFrame([(n, 1, "2019-07-01", 1, 2.0) for n in range(20)], FORECAST_ROWS).repartition(FILES).write.parquet(f"{tmp_path}/rows")
    sizes = []
    submission_stream.start_leaderboard(spark, f"{tmp_path}/submissions", f"{tmp_path}/rows", lambda batch, _: sizes.append(batch.count()),
                                        f"{tmp_path}/checkpoint").awaitTermination()
    assert sizes == [40]
