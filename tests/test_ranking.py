"""Rank-based operators against brute force on made-up groups: one hot group
holding most rows, odd and even counts, repeated values and nulls."""

import random
import statistics

from demandcast.operators.ranking import global_row_number, group_median


def _made_up_rows():
    rng = random.Random(5)
    rows, uid = [], 0
    sizes = {1: 1, 2: 2, 3: 7, 4: 1200, 5: 10}
    for group, size in sizes.items():
        for _ in range(size):
            uid += 1
            value = None if uid % 97 == 0 else float(rng.choice([0, 1, 1, 2, 3.5, -4, 10 ** 6]))
            rows.append((group, value, uid))
    return rows


def test_group_median_matches_brute_force(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, "g INT, v DOUBLE, uid LONG").repartition(5)
    got = {r.g: (r.median, r.n) for r in group_median(df, ["g"], "v", "uid").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        values = [r[1] for r in rows if r[0] == g and r[1] is not None]
        if values:
            expected[g] = (statistics.median(values), len(values))
    assert got == expected


def test_global_row_number_is_a_dense_total_order(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, "g INT, v DOUBLE, uid LONG").repartition(7)
    numbered = global_row_number(df, [df.g, df.uid], "rn", partitions=6)
    got = [(r.g, r.uid, r.rn) for r in numbered.collect()]
    ordered = sorted((g, uid) for g, _, uid in rows)
    assert sorted(rn for _, _, rn in got) == list(range(1, len(rows) + 1))
    assert [(g, uid) for g, uid, _ in sorted(got, key=lambda t: t[2])] == ordered
