"""Alarms for silent branches, on a made-up feed."""

import datetime as dt

from demandcast.schemas import APPLICATIONS, BRANCHES
from demandcast.streaming import silence_stream as watch

START = dt.datetime(2018, 1, 2, 3)


def feed(spark, rows):
    """``rows``: (branch, hours after the start) and the delay in days."""
    return spark.createDataFrame([
        ((START + dt.timedelta(hours=h, days=-late)).date().isoformat(), 1, b, " goa", None, 1, START + dt.timedelta(hours=h))
        for b, h, late in rows], APPLICATIONS)


def alarms(spark, root):
    register = spark.createDataFrame([(2, "GOA ", None, dt.date(2018, 1, 5)), (1, "ASSAM", None, dt.date(2018, 1, 5))], BRANCHES)
    hours = lambda t: None if t is None else (t - START).total_seconds() / 3600
    return sorted((r.branch_id, hours(r.last_received_at), hours(r.alarm_at), hours(r.resumed_at), r.closed_on is not None)
                  for r in watch.read_alarms(spark, root, register).collect())


def test_alarms_do_not_depend_on_batches_or_replays(spark, tmp_path):
    rows = [(1, 0, 1), (2, 0, 1), (3, 0, 1), (0, 0, 1), (None, 0, 1), (2, 100, 8), (2, 100, -1), (1, 168, 1), (3, 168.5, 1), (3, 168.5, 1),
            (1, 200, 0), (1, 368, 7), (3, 400, 1)]
    expected = [(2, 0, 168, None, True), (3, 0, 168, 168.5, False), (3, 168.5, 336.5, 400, False)]
    for n, cuts in enumerate(([13], [4, 8, 10, 12, 13], list(range(1, 14)))):
        root, done = f"{tmp_path}/{n}", 0
        for batch, cut in enumerate(cuts):
            for _ in range(2):  # a batch may run again after a stop
                watch.watch_batch(feed(spark, rows[done:cut]), batch, root)
            done = cut
        assert alarms(spark, root) == expected


def test_alarm_comes_before_the_branch_resumes(spark, tmp_path):
    root = str(tmp_path)
    watch.watch_batch(feed(spark, [(1, 0, 1), (2, 0, 1), (2, 168, 1)]), 0, root)
    assert alarms(spark, root) == []
    watch.watch_batch(feed(spark, [(2, 169, 1)]), 1, root)
    assert alarms(spark, root) == [(1, 0, 168, None, False)]
    watch.watch_batch(feed(spark, [(1, 170, 1)]), 2, root)
    assert alarms(spark, root) == [(1, 0, 168, 170, False)]
