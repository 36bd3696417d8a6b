"""Copied forecasts against a comparison of every two, on made-up submissions."""

import datetime as dt
import random

from demandcast.operators import copies


def test_copies_against_all_pairs(spark):
    rng = random.Random(3)
    size, forecasts = 25, []
    for _ in range(120):
        if forecasts and rng.random() < 0.7:
            values = list(rng.choice(forecasts))
            for place in rng.sample(range(size), rng.choice([0, 0, 1, 2, 3])):
                values[place] = float(rng.randint(0, 3))
        else:
            values = [rng.choice([0.0, 1.5, 2.0])] * size if rng.random() < 0.3 else [float(rng.randint(0, 50)) for _ in range(size)]
        forecasts.append(values)
    start = dt.datetime(2020, 1, 1)
    # Few teams and times, so that uploads tie.
    uploads = [(n, rng.choice([1, 1, 1, 2, 3]), start + dt.timedelta(hours=rng.randint(0, 30))) for n in range(len(forecasts))]
    rows = [(n, i, -0.0 if v == 0 and n % 2 else v) for n, values in enumerate(forecasts) for i, v in enumerate(values)]
    rng.shuffle(rows)
    expected = set()
    for n, team, at in uploads:
        found = []
        for m, other, t in uploads:
            equal = sum(a == b for a, b in zip(forecasts[n], forecasts[m]))
            if other != team and (t, m) < (at, n) and equal * 10 >= 9 * size:
                found.append((-equal, t, m, other))
        if found:
            equal, _, source, other = min(found)
            expected.add((n, team, source, other, -equal))
    valid = spark.createDataFrame(uploads, "submission_id long, team_id long, submitted_at timestamp")
    table = spark.createDataFrame(rows, "submission_id long, id int, case_count double")
    got = copies.copied_forecasts(valid, table, size).collect()
    assert {(r.submission_id, r.team_id, r.source_submission_id, r.source_team_id, r.equal_ids) for r in got} == expected
    assert len(got) == len(expected) and {e[4] for e in expected} >= {23, 24, 25}
    assert copies.copied_forecasts(valid.limit(0), table, size).count() == 0
