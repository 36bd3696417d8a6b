"""Distributed fitting, scoring and tuning of boosted trees.

The modelling table has one row per day and series, so one series' rows fit in
one task however large the history behind them. The search is spread out as a
table of *tasks*: each (series, candidate[, held-out fold]) pairs the series'
rows with one parameter set, and ``applyInPandas`` fits one task per group.
Which rows a task learns from and which it predicts are columns of the table
(``_fit``, ``_score``), so no label of a scored row can reach its model.
Metrics, ranking and the choice of the best candidate are Spark aggregates
and windows over the returned predictions.
"""

from __future__ import annotations

import random
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.modeling import boosting
from demandcast.modeling.boosting import BoostParams, Tree, fill_missing, fit, predict

# The per-group functions travel with each task by value, so executors need
# NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(boosting)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Parameter columns of a task row, with their Spark types.
PARAM_TYPES = {
    "max_depth": T.IntegerType(),
    "learning_rate": T.DoubleType(),
    "min_child_weight": T.IntegerType(),
    "gamma": T.DoubleType(),
    "subsample": T.DoubleType(),
    "colsample": T.DoubleType(),
}

#: The 75-point holdout grid: depth, learning rate and tree count.
GRID_DEPTHS = [3, 5, 7, 9, 11]
GRID_RATES = [0.1, 0.01, 0.001]
GRID_TREES = [300, 500, 700, 900, 1100]

#: The seven-parameter random-search space (8,100 combinations).
SEARCH_SPACE = {
    "min_child_weight": [1, 5, 10],
    "gamma": [0.5, 1.0, 1.5, 2.5],
    "subsample": [0.6, 0.8, 1.0],
    "colsample": [0.6, 0.8, 1.0],
    "max_depth": [3, 5, 7, 9, 11],
    "learning_rate": [0.1, 0.01, 0.001],
    "n_trees": [300, 500, 700, 900, 1100],
}

#: The seed of every fit.
SEED = 50

TREE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("value", T.ArrayType(T.DoubleType())),
])


def grid_candidates() -> list[dict]:
    """Candidates 1..75, depth outermost and tree count innermost."""
    out = []
    for depth in GRID_DEPTHS:
        for rate in GRID_RATES:
            for trees in GRID_TREES:
                out.append({"candidate": len(out) + 1, "max_depth": depth,
                            "learning_rate": rate, "n_trees": trees})
    return out


def sample_space(n: int = 10, seed: int = 0, space: dict | None = None) -> list[dict]:
    """``n`` distinct combinations of ``space`` drawn with ``seed``, numbered
    candidate 1..n in draw order. Combinations are indexed in mixed radix, so
    drawing never materialises the whole space."""
    space = space or SEARCH_SPACE
    names = list(space)
    sizes = [len(space[k]) for k in names]
    total = int(np.prod(sizes))
    picks = random.Random(seed).sample(range(total), min(n, total))
    out = []
    for number, index in enumerate(picks, start=1):
        combo = {"candidate": number}
        for name, size in zip(reversed(names), reversed(sizes)):
            index, digit = divmod(index, size)
            combo[name] = space[name][digit]
        out.append({k: combo[k] for k in ["candidate", *names]})
    return out


def task_table(series: DataFrame, candidates: list[dict], keys=("segment",),
               tree_counts=None, folds: int | None = None) -> DataFrame:
    """One row per series, candidate (and held-out fold): the parameters of
    one fit. ``tree_counts`` is the list of tree counts the fit reports; by
    default the candidate's own ``n_trees``."""
    structs = []
    for c in candidates:
        fields = [F.lit(c["candidate"]).cast("int").alias("candidate")]
        for name, dtype in PARAM_TYPES.items():
            default = {"min_child_weight": 1, "gamma": 0.0, "subsample": 1.0, "colsample": 1.0}
            fields.append(F.lit(c.get(name, default.get(name))).cast(dtype).alias(name))
        counts = tree_counts if tree_counts is not None else [c["n_trees"]]
        fields.append(F.array(*[F.lit(int(t)) for t in counts]).alias("tree_counts"))
        structs.append(F.struct(*fields))
    tasks = series.select(*keys).distinct().withColumn("_task", F.explode(F.array(*structs)))
    tasks = tasks.select(*keys, "_task.*")
    if folds:
        tasks = tasks.withColumn("holdout_fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    return tasks


def _params(first: pd.Series, n_trees: int) -> BoostParams:
    return BoostParams(max_depth=int(first["max_depth"]),
                       learning_rate=float(first["learning_rate"]), n_trees=int(n_trees),
                       min_child_weight=float(first["min_child_weight"]),
                       gamma=float(first["gamma"]), subsample=float(first["subsample"]),
                       colsample=float(first["colsample"]), seed=SEED)


def _matrix(frame: pd.DataFrame, features: list[str]) -> np.ndarray:
    return frame[features].astype("float64").to_numpy(na_value=np.nan)


#: Column numbering the tasks of a search, one partition each.
TASK = "_task"


def one_task_per_partition(work: DataFrame, group_cols: list[str]) -> DataFrame:
    """``work`` laid out with each group in its own partition, heaviest first,
    with the group's task number in column ``TASK``. Group by ``TASK`` and the
    group columns, which the range layout already satisfies, so no further
    shuffle is planned.

    Hash partitioning of a few dozen groups into as many partitions puts
    several groups in some partitions and none in others, and the fullest
    partition then bounds the whole search. Each group gets a dense task
    number instead, ordered by its cost (depth times the largest tree count,
    so the longest fits are scheduled first), and a range repartition on that
    number gives one group per partition. The numbering runs over the distinct
    groups only, at most one row per task.
    """
    cost = F.col("max_depth") * F.array_max("tree_counts")
    groups = (work.select(*group_cols, cost.alias("_cost")).distinct()
              .groupBy(*group_cols).agg(F.max("_cost").alias("_cost")))
    numbered = groups.withColumn(TASK, F.row_number().over(
        Window.orderBy(F.desc("_cost"), *group_cols))).drop("_cost")
    n_groups = max(1, numbered.count())
    return (work.join(F.broadcast(numbered), group_cols)
            .repartitionByRange(n_groups, TASK))


def predict_in_tasks(work: DataFrame, group_cols: list[str], features: list[str],
                     label: str = "case_count", date: str = "application_date",
                     carry=()) -> DataFrame:
    """Fit one model per group of ``work`` on its ``_fit`` rows and predict its
    ``_score`` rows, for every tree count in the group's ``tree_counts``.

    ``work`` carries the group columns, the parameter columns of
    ``PARAM_TYPES``, ``tree_counts``, ``date``, ``label``, ``features`` and the
    two flags. Returns group columns, ``date``, the ``carry`` columns of the
    scored rows, ``n_trees`` and ``prediction``. Rows are ordered by date
    inside each task, so a fit never depends on partitioning. Each group is its
    own partition (``one_task_per_partition``), so fits run in parallel.
    """
    carry = [c for c in carry if c not in group_cols and c != date]
    cols = list(dict.fromkeys([*group_cols, *PARAM_TYPES, "tree_counts", date, label, *carry,
                               *features, "_fit", "_score"]))
    work = work.select(*cols)
    out_schema = T.StructType([*[work.schema[c] for c in [*group_cols, date, *carry]],
                               T.StructField("n_trees", T.IntegerType()),
                               T.StructField("prediction", T.DoubleType())])

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(date, kind="mergesort")
        fit_rows = frame[frame["_fit"].astype(bool)]
        score_rows = frame[frame["_score"].astype(bool)]
        first = frame.iloc[0]
        counts = sorted(int(t) for t in first["tree_counts"])
        x_fit, x_score = fill_missing(_matrix(fit_rows, features), _matrix(score_rows, features))
        y = fit_rows[label].astype("float64").to_numpy()
        _, _, recorded = fit(x_fit, y, _params(first, counts[-1]), x_score, record_at=counts)
        parts = []
        for count in counts:
            part = score_rows[[*group_cols, date, *carry]].copy()
            part["n_trees"] = count
            part["prediction"] = recorded.get(count, np.full(len(score_rows), float(y.mean())))
            parts.append(part)
        return pd.concat(parts, ignore_index=True)

    return (one_task_per_partition(work, group_cols).groupBy(TASK, *group_cols)
            .applyInPandas(run, out_schema))


def predict_folds(folded: DataFrame, tasks: DataFrame, features: list[str], keys=("segment",),
                  label: str = "case_count", date: str = "application_date", folds: int = 5) -> DataFrame:
    """Every row of ``folded`` with the ``prediction`` of a model that its own ``fold`` had
    no part in. A series with a single fold has no such model and no rows here."""
    held_out = tasks.withColumn("holdout_fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    several = folded.groupBy(*keys).agg(F.max("fold").alias("_last")).filter("_last > 0").drop("_last")
    work = (folded.join(F.broadcast(several), list(keys)).join(F.broadcast(held_out), list(keys))
            .withColumns({"_fit": F.col("fold") != F.col("holdout_fold"), "_score": F.col("fold") == F.col("holdout_fold")}))
    return predict_in_tasks(work, [*keys, "holdout_fold"], features, label, date, carry=(label,))


def fit_models(rows: DataFrame, tasks: DataFrame, features: list[str], keys=("segment",),
               label: str = "case_count", date: str = "application_date") -> DataFrame:
    """Fit one model per task on all of its series' ``rows``; the model table
    has one row per series, candidate and tree (``TREE_SCHEMA``)."""
    keys = list(keys)
    group_cols = [*keys, "candidate"]
    work = rows.join(tasks, keys)
    work = work.select(*group_cols, *PARAM_TYPES, "tree_counts", date, label, *features)
    key_fields = [work.schema[c] for c in group_cols]
    out_schema = T.StructType([*key_fields, *TREE_SCHEMA.fields])

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(date, kind="mergesort")
        first = frame.iloc[0]
        (x,) = fill_missing(_matrix(frame, features))
        y = frame[label].astype("float64").to_numpy()
        base, trees, _ = fit(x, y, _params(first, max(int(t) for t in first["tree_counts"])))
        out = pd.DataFrame({
            "tree": np.arange(1, len(trees) + 1, dtype=np.int32),
            "base_score": base,
            "feature": [t.feature.astype(np.int32) for t in trees],
            "threshold": [t.threshold for t in trees],
            "left": [t.left.astype(np.int32) for t in trees],
            "right": [t.right.astype(np.int32) for t in trees],
            "value": [t.value for t in trees],
        })
        for c in group_cols:
            out[c] = first[c]
        return out[[f.name for f in out_schema.fields]]

    return (one_task_per_partition(work, group_cols).groupBy(TASK, *group_cols)
            .applyInPandas(run, out_schema))


def predict_with_models(models: DataFrame, rows: DataFrame, features: list[str],
                        fit_rows: DataFrame, keys=("segment",), date: str = "application_date",
                        carry=()) -> DataFrame:
    """Predict ``rows`` with the stored model of their series.

    Missing feature values are filled with the means of ``fit_rows`` (the rows
    the model learned from), computed in Spark and joined per series. Models
    and rows meet in a cogroup on the series keys: each task reads one series'
    trees and rows, never another's.
    """
    keys = list(keys)
    means = fit_rows.groupBy(*keys).agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}")
                                          for c in features])
    filled = rows.join(F.broadcast(means), keys, "left").select(
        *keys, date, *carry,
        *[F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}"), F.lit(0.0)).alias(c)
          for c in features])
    out_schema = T.StructType([*[filled.schema[c] for c in [*keys, date, *carry]],
                               T.StructField("prediction", T.DoubleType())])

    def run(trees: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
        if frame.empty:
            return pd.DataFrame({f.name: [] for f in out_schema.fields})
        out = frame[[*keys, date, *carry]].copy()
        if trees.empty:
            out["prediction"] = np.nan
            return out
        trees = trees.sort_values("tree")
        model = [Tree(np.asarray(r.feature), np.asarray(r.threshold), np.asarray(r.left),
                      np.asarray(r.right), np.asarray(r.value)) for r in trees.itertuples()]
        out["prediction"] = predict(float(trees["base_score"].iloc[0]), model,
                                    frame[features].to_numpy(dtype="float64"))
        return out

    return (models.groupBy(*keys).cogroup(filled.groupBy(*keys)).applyInPandas(run, out_schema))


def rank_by(df: DataFrame, metric: str, keys=("segment",), tie: str = "candidate",
            name: str = "rank") -> DataFrame:
    """Rank 1 for the lowest ``metric`` per series, NULL metrics last, ties
    to the smaller ``tie`` value."""
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(metric), F.asc(tie))
    return df.withColumn(name, F.row_number().over(w).cast("int"))
