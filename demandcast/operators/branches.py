"""Single branches and reporting units: forecasts that add up, lasting changes of level,
counts out of proportion, and branches with similar weeks.

A branch is a state and a branch id, since ids repeat across states.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from statistics import median

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import weekday
from demandcast.operators.profile import has_branch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BRANCH = ["state", "branch_id"]


def branch_rows(clean: DataFrame) -> DataFrame:
    """The clean rows that name their branch."""
    return clean.where((F.col("segment") == 1) & has_branch())


def weekday_rates(clean: DataFrame, recent_days: int = 91) -> DataFrame:
    """Mean count of each branch and ``weekday``, and of the branch as a whole (weekday
    NULL), over the last ``recent_days`` of its own history where it reported then.

    The history is read once: its sums by branch and weekday are stored, and the rest follows
    from them."""
    last = F.max("application_date").over(Window.partitionBy(*BRANCH))
    recent = F.when(F.col("application_date") > F.date_sub(last, recent_days), F.col("case_count"))
    sums = (clean.where(F.col("segment") == 1).select(*BRANCH, weekday("application_date").alias("weekday"), "case_count", recent.alias("_recent"))
            .groupBy(*BRANCH, "weekday").agg(*[f(c).alias(f"{name}{c}") for c in ("case_count", "_recent") for name, f in (("n_", F.count), ("s_", F.sum))])
            .checkpoint())
    mean = F.coalesce(*[F.try_divide(F.sum(f"s_{c}"), F.sum(f"n_{c}")) for c in ("_recent", "case_count")]).alias("rate")
    return sums.groupBy(*BRANCH, "weekday").agg(mean).unionByName(
        sums.groupBy(*BRANCH).agg(mean).withColumn("weekday", F.lit(None).cast("int")))


def branch_forecast(forecast: DataFrame, branches: DataFrame, clean: DataFrame) -> DataFrame:
    """Daily counts of every open branch that add up to the national ``forecast``.

    ``base_count`` is the branch's recent mean on that weekday, or over all weekdays where
    it has none; a branch without history gets the mean of its state's branches, or of all.
    The national count is dealt out in proportion, equally if all base counts are 0.
    """
    days = forecast.where(F.col("segment") == 1).select(
        "application_date", F.col("case_count").alias("national_count"), weekday("application_date").alias("weekday"))
    rates = weekday_rates(clean)
    overall = rates.where("weekday IS NULL").select(*BRANCH, F.col("rate").alias("_overall")).checkpoint()
    by_state = overall.groupBy("state").agg(F.avg("_overall").alias("_state_rate"))
    by_all = overall.agg(F.avg("_overall").alias("_any_rate"))
    register = (branches.select(F.upper(F.trim("state")).alias("state"), "branch_id", "opened_on", "closed_on")
                .join(overall, BRANCH, "left").join(by_state, "state", "left").crossJoin(F.broadcast(by_all)))  # one row
    is_open = (F.coalesce(F.col("opened_on") <= F.col("application_date"), F.lit(True))
               & F.coalesce(F.col("closed_on") >= F.col("application_date"), F.lit(True)))
    base = F.coalesce("rate", "_overall", "_state_rate", "_any_rate", F.lit(0.0))
    open_days = (register.join(F.broadcast(days), is_open)  # as many days as the horizon has
                 .join(rates.where("weekday IS NOT NULL"), [*BRANCH, "weekday"], "left")
                 .select("application_date", *BRANCH, base.alias("base_count"), "national_count").checkpoint())
    sums = open_days.groupBy("application_date").agg(F.sum("base_count").alias("_sum"), F.count(F.lit(1)).alias("_open"))
    share = F.when(F.col("_sum") > 0, F.try_divide("base_count", "_sum")).otherwise(1 / F.col("_open"))
    return (open_days.join(F.broadcast(sums), "application_date")
            .select("application_date", *BRANCH, "base_count", "national_count",
                    (F.col("national_count") * share).alias("case_count")))


def cut_all_levels(series: list[np.ndarray], shortest: int = 8) -> list[list[int]]:
    """Where each level of every series starts, at the lowest cost: the distances from each
    level's median, and a penalty for every level after the first. Ties go to fewer levels,
    then to earlier starts.

    The median is the value with the least distances, so the lowest cost from any week on is
    kept for each value that the level could have. That takes a step for each week, for all
    series at once.
    """
    width = max(map(len, series))
    counts = np.zeros((len(series), width), dtype=np.int64)
    penalty = np.ones(len(series), dtype=np.int64)
    for k, one in enumerate(series):  # aligned at their ends
        counts[k, width - len(one):] = one
        if len(one) > 1:
            penalty[k] = max(1, 10 * int(np.sort(np.abs(np.diff(one)))[(len(one) - 2) // 2]))
    # Costs count in units of more than the number of levels, which is added to settle ties.
    unit, never = width + 1, 2 ** 62
    if 12 * width * unit * int(np.abs(counts).max()) >= never:  # Python's integers don't overflow
        counts, penalty, never = counts.astype(object), penalty.astype(object), never ** 4
    apart = np.zeros((len(series), width + 1, width), dtype=counts.dtype)  # up to each week, from each value
    np.cumsum(np.abs(counts[:, :, None] - counts[:, None, :]) * unit, axis=1, out=apart[:, 1:])
    best = np.full((len(series), width + 1), never, dtype=counts.dtype)  # of a level that starts there and all after it
    after = best.copy()  # of what follows a level that ends there
    after[:, width] = 0
    lowest = np.full((len(series), width), never, dtype=counts.dtype)
    for start in range(width - shortest, -1, -1):
        end = start + shortest
        lowest = np.minimum(lowest, apart[:, end] + after[:, [end]])
        best[:, start] = (lowest - apart[:, start]).min(axis=1) + 1
        after[:, start] = best[:, start] + penalty * unit
    starts = [[0] for _ in series]
    at = np.array([width - len(one) for one in series])
    left = np.array([k for k, one in enumerate(series) if len(one) >= 2 * shortest], dtype=int)
    while len(left):
        here = at[left]
        whole = (apart[left] - apart[left, here][:, None]).min(axis=2) + after[left] + 1
        ends = (whole == best[left, here][:, None]) & (np.arange(width + 1) >= here[:, None] + shortest)
        at[left] = ends.argmax(axis=1)
        left = left[at[left] < width]
        for k in left:
            starts[k].append(int(at[k]) - width + len(series[k]))
    return starts


def cut_levels(counts: np.ndarray, shortest: int = 8) -> list[int]:
    """Where each level of one series starts (see ``cut_all_levels``)."""
    return cut_all_levels([counts], shortest)[0]


def level_shifts(clean: DataFrame) -> DataFrame:
    """The lasting levels of each branch's weekly cases, with the weeks that they cover.

    A branch's weeks, some hundreds at most, are one row, and many branches are cut at once.
    """
    week = F.unix_date(F.date_sub(F.col("application_date"), weekday("application_date"))).alias("week")
    weeks = branch_rows(clean).groupBy(*BRANCH, week).agg(F.sum("case_count").alias("cases"))
    series = (weeks.groupBy(*BRANCH).agg(F.array_sort(F.collect_list(F.struct("week", "cases"))).alias("_weeks"))
              .select(*BRANCH, F.col("_weeks.week").alias("weeks"), F.col("_weeks.cases").alias("cases")))

    def levels(some: pd.DataFrame) -> pd.DataFrame:
        out = []
        for state, branch, weeks, cases, starts in zip(
                some["state"], some["branch_id"], some["weeks"], some["cases"], cut_all_levels(list(some["cases"]))):
            for level, (start, end) in enumerate(zip(starts, [*starts[1:], len(cases)]), 1):
                out.append((state, branch, level, weeks[start], weeks[end - 1], end - start, float(median(cases[start:end].tolist()))))
        return pd.DataFrame(out, columns=["state", "branch_id", "level", "first_week", "last_week", "weeks", "median_cases"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.iloc[batch["cases"].str.len().argsort()]  # series of like length together
            start = 0
            while start < len(batch):
                # The table of distances has the square of the longest series' weeks for each.
                longest = batch["cases"].iloc[min(start + 255, len(batch) - 1)]
                end = start + min(256, max(1, 4_000_000 // len(longest) ** 2))
                yield levels(batch.iloc[start:end])
                start = end
    found = series.mapInPandas(run, "state string, branch_id long, level int, first_week int, last_week int, weeks long, median_cases double")
    return found.withColumns({c: F.date_from_unix_date(c) for c in ("first_week", "last_week")})


def _middle(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The median of the ``n`` least values of each row; the mean of the middle two if ``n`` is even."""
    values, row = np.sort(values, axis=1), np.arange(len(values))
    return (values[row, (n - 1) // 2] + values[row, n // 2]) / 2


def unusual_counts(clean: DataFrame, days: int = 56, least: int = 5, times: int = 8) -> DataFrame:
    """Rows whose count is more than ``times`` the usual spread away from the median of the
    same unit's and weekday's other counts within ``days`` days, of which there must be
    ``least``. Rows that don't name their unit are left out.

    A unit's days are one row, and many units are compared at once.
    """
    unit = ["segment", *BRANCH]
    series = (clean.where((F.col("segment") != 1) | has_branch())
              .groupBy(*unit).agg(F.collect_list(F.struct(F.unix_date("application_date").alias("day"), "case_count")).alias("_days"))
              .select(*unit, F.col("_days.day").alias("days"), F.col("_days.case_count").alias("counts")))

    def unusual(some: pd.DataFrame) -> pd.DataFrame:
        of = np.repeat(np.arange(len(some)), some["days"].str.len())
        day, count = np.concatenate(list(some["days"])).astype(np.int64), np.concatenate(list(some["counts"]))
        order = np.lexsort((day, day % 7, of))
        of, day, count = of[order], day[order], count[order]
        near = []
        for step in range(1, len(day)):
            apart = day[step:] - day[:-step]
            met = (of[step:] == of[:-step]) & (apart % 7 == 0) & (apart >= 0) & (apart <= days)
            if not met.any():
                break
            met &= apart > 0
            for mine, other in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                column = np.full(len(day), np.inf)
                column[mine] = np.where(met, count[other], np.inf)
                near.append(column)
        near = np.stack(near, axis=1) if near else np.full((len(day), 1), np.inf)
        n = np.isfinite(near).sum(axis=1)
        kept = np.flatnonzero(n >= least)
        usual = _middle(near[kept], n[kept])
        spread = np.maximum(1, np.sqrt(usual))
        far = np.abs(count[kept] - usual) > times * spread  # the neighbours' own spread can only add to it
        kept, usual, spread = kept[far], usual[far], spread[far]
        spread = np.maximum(spread, _middle(np.abs(near[kept] - usual[:, None]), n[kept]))
        far = np.abs(count[kept] - usual) > times * spread
        kept = kept[far]
        return some[unit].iloc[of[kept]].assign(day=day[kept], case_count=count[kept], neighbours=n[kept], usual_count=usual[far], spread=spread[far])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                yield unusual(batch.iloc[start:start + 100])
    found = series.mapInPandas(run, "segment int, state string, branch_id long, day int, case_count long, neighbours long, usual_count double, spread double")
    return found.select(F.date_from_unix_date("day").alias("application_date"), *unit, "case_count", "neighbours", "usual_count", "spread")


def weekly_profiles(clean: DataFrame) -> DataFrame:
    """Each branch's share of cases by weekday, as an array of seven from Monday on."""
    day = weekday("application_date")
    sums = branch_rows(clean).groupBy(*BRANCH).agg(
        F.sum("case_count").alias("_all"), *[F.sum(F.when(day == d, F.col("case_count")).otherwise(0)).alias(f"_{d}") for d in range(7)])
    return sums.where("_all > 0").select(*BRANCH, F.array(*[F.col(f"_{d}") / F.col("_all") for d in range(7)]).alias("profile"))


def similar_branches(profiles: DataFrame, peers: int = 5, cell_size: int = 500, most_cells: int = 1024, probes: int = 8) -> DataFrame:
    """The ``peers`` nearest other branches of each, by the distance of their ``profile``s.

    Branches are laid out in cells around up to ``most_cells`` of them, drawn by hash, and
    each is compared with its ``probes`` nearest cells, or more until these hold enough.
    A branch's true neighbours may lie elsewhere, if seldom. With few branches there is one
    cell and the result is exact. Large cells are compared in parts.
    """
    spark = profiles.sparkSession
    profiles = profiles.withColumn("key", F.xxhash64(*BRANCH)).checkpoint()
    n = profiles.count()
    drawn = profiles.orderBy("key").limit(min(most_cells, max(1, n // cell_size))).select("profile").collect()
    centres = np.array([r["profile"] for r in drawn]).reshape(-1, 7)

    def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
        return np.sqrt(sum((points[:, [d]] - to[:, d]) ** 2 for d in range(7)))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=distances(np.array(batch["profile"].tolist()), centres).argmin(axis=1) if len(batch) else [])
    item = "state string, branch_id long, profile array<double>, key long, cell int"
    items = profiles.mapInPandas(settle, item).checkpoint()
    held = np.zeros(len(centres), dtype=np.int64)
    for row in items.groupBy("cell").count().collect():  # one row for each cell
        held[row["cell"]] = row["count"]

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nearest = distances(np.array(batch["profile"].tolist()), centres).argsort(axis=1) if len(batch) else np.zeros((0, 1), int)
            met = held[nearest].cumsum(axis=1) - held[nearest]  # before each cell
            yield batch.assign(cells=[list(row[(np.arange(len(row)) < probes) | (before <= peers)]) for row, before in zip(nearest, met)])
    part_size = 8 * cell_size
    queries = (profiles.mapInPandas(visit, "state string, branch_id long, profile array<double>, key long, cells array<int>")
               .select("key", "profile", F.explode("cells").alias("cell")))
    # Items of a large cell are dealt to parts, which all of its visitors see.
    parts = F.broadcast(items.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts")))
    dealt = items.join(parts, "cell").select("cell", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int").alias("part"), "key", "profile")
    asked = queries.join(parts, "cell").select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "key", "profile")

    def search(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(there):
            points, keys = np.array(there["profile"].tolist()), there["key"].to_numpy()
            for start in range(0, len(asking), 1000):
                some = asking.iloc[start:start + 1000]
                apart = distances(np.array(some["profile"].tolist()), points)
                apart[some["key"].to_numpy()[:, None] == keys] = np.inf
                near = apart.argpartition(min(peers, len(keys)) - 1, axis=1)[:, :peers]
                out.append(pd.DataFrame({"key": np.repeat(some["key"].to_numpy(), near.shape[1]), "peer": keys[near].ravel(),
                                         "distance": np.take_along_axis(apart, near, axis=1).ravel()}))
        found = pd.concat(out) if out else pd.DataFrame({"key": [], "peer": [], "distance": []})
        return found[np.isfinite(found["distance"])]
    found = asked.groupBy("cell", "part").cogroup(dealt.groupBy("cell", "part")).applyInPandas(search, "key long, peer long, distance double")
    rank = F.row_number().over(Window.partitionBy("key").orderBy("distance", "peer")).cast("int")
    best = found.withColumn("rank", rank).where(F.col("rank") <= peers)
    names = profiles.select("key", *BRANCH)
    others = profiles.select(F.col("key").alias("peer"), F.col("state").alias("peer_state"), F.col("branch_id").alias("peer_branch_id"))
    return best.join(names, "key").join(others, "peer").select(*BRANCH, "rank", "peer_state", "peer_branch_id", "distance")
