"""Model fitting, tuning and forecasting jobs.

All of them start from the modelling table (the feature table with its
time-ordered split), written once per run so that every fit reads stored rows
instead of recomputing the roll-up of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.numeric import whole_count
from demandcast.modeling import comparison, tuning, validation
from demandcast.modeling.baseline import predict_weekday_mean
from demandcast.operators import metrics
from demandcast.operators import series as ser
from demandcast.operators import weather
from demandcast.plans.calendar_jobs import FEATURE_COLUMNS, feature_rows, features
from demandcast.session import table_path
from demandcast.sources import horizon as hz
from demandcast.sources.tables import read_table, write_table

KEYS = ["segment"]
DATE = "application_date"
LABEL = "case_count"


def model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table with ``position`` and ``split``, written and read back."""
    split = ser.chronological_split(features(spark, source_dir))
    return write_table(split, table_path(spark, "model_rows", source_dir))


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def fit_trees(spark: SparkSession, source_dir: str, rows: DataFrame, max_depth: int = 3,
              learning_rate: float = 0.1, n_trees: int = 300) -> DataFrame:
    """The written model table of boosted trees fitted on ``rows``' training rows."""
    train = _train(rows)
    tasks = tuning.task_table(train, [{"candidate": 1, "max_depth": max_depth,
                                       "learning_rate": learning_rate, "n_trees": n_trees}])
    models = tuning.fit_models(train, tasks, FEATURE_COLUMNS, KEYS, LABEL, DATE)
    return write_table(models, table_path(spark, "boosted_trees", source_dir))


def fit_boosted_trees(spark: SparkSession, source_dir: str, max_depth: int = 3,
                      learning_rate: float = 0.1, n_trees: int = 300) -> DataFrame:
    """Fit boosted trees (seed 50) per segment on the training rows and write
    the model table: one row per segment and tree, nodes as arrays."""
    return fit_trees(spark, source_dir, model_rows(spark, source_dir), max_depth, learning_rate,
                     n_trees)


def holdout_predictions(spark: SparkSession, source_dir: str, rows: DataFrame) -> DataFrame:
    """Boosted trees' predictions for ``rows``' test rows."""
    models = fit_trees(spark, source_dir, rows)
    test = rows.where(F.col("split") == "test")
    predicted = tuning.predict_with_models(models, test, FEATURE_COLUMNS, _train(rows), KEYS, DATE,
                                           carry=(LABEL,))
    return predicted.select(DATE, "segment", F.col(LABEL).cast("long"), "prediction")


def predict_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each segment's test rows with the model fitted on its training
    rows; missing features take the training rows' means."""
    return holdout_predictions(spark, source_dir, model_rows(spark, source_dir))


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six ways to predict the same held-out days, ranked by their error in each segment:
    the weekday mean, four models of Spark's library and boosted trees.

    Every segment with training rows has all six, also where nothing could be predicted.
    """
    rows = model_rows(spark, source_dir)
    train, test = _train(rows), rows.where(F.col("split") == "test")
    keep = ["segment", LABEL]
    predicted = (holdout_predictions(spark, source_dir, rows).select(*keep, F.lit("boosted_trees").alias("method"), "prediction")
                 .unionByName(predict_weekday_mean(test, train).select(*keep, F.lit("weekday_mean").alias("method"), "prediction")))
    segments = [r["segment"] for r in train.select("segment").distinct().collect()]  # one or two
    for segment in segments:
        own = F.col("segment") == segment
        predicted = predicted.unionByName(
            comparison.predict_by_method(train.where(own), test.where(own), FEATURE_COLUMNS, LABEL, keep))
    predicted = write_table(predicted, table_path(spark, "compared_predictions", source_dir))
    methods = ["boosted_trees", "elastic_net", "lasso", "linear", "random_forest", "weekday_mean"]
    every = train.select("segment").distinct().withColumn("method", F.explode(F.array(*map(F.lit, methods))))
    error = F.abs(F.col(LABEL) - F.col("prediction"))
    scores = predicted.groupBy("segment", "method").agg(
        F.count("prediction").alias("test_rows"), (100 * F.avg(F.try_divide(error, F.col(LABEL)))).alias("mape"),
        F.avg(error).alias("mae"))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.asc_nulls_last("mape"), "method"))
    return (every.join(scores, ["segment", "method"], "left")
            .select(F.col("segment").cast("int"), "method", F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
                    "mape", "mae", place.alias("place")))


def grid_search(spark: SparkSession, source_dir: str, rows: DataFrame) -> DataFrame:
    """The written grid-search table over ``rows`` (see ``holdout_grid_search``)."""
    fit_groups, seen = [], set()
    for c in tuning.grid_candidates():
        key = (c["max_depth"], c["learning_rate"])
        if key not in seen:
            seen.add(key)
            fit_groups.append({"candidate": len(fit_groups) + 1, "max_depth": key[0],
                               "learning_rate": key[1]})
    tasks = tuning.task_table(rows, fit_groups, KEYS, tree_counts=tuning.GRID_TREES)
    work = rows.join(F.broadcast(tasks), KEYS).withColumns({
        "_fit": F.col("split") == "train", "_score": F.col("split") == "test"})
    predicted = tuning.predict_in_tasks(work, [*KEYS, "max_depth", "learning_rate"],
                                        FEATURE_COLUMNS, LABEL, DATE, carry=(LABEL,))
    predicted = write_table(predicted, table_path(spark, "grid_predictions", source_dir))
    grid = spark.createDataFrame(tuning.grid_candidates(),
                                 "candidate INT, max_depth INT, learning_rate DOUBLE, n_trees INT")
    scored = predicted.join(F.broadcast(grid), ["max_depth", "learning_rate", "n_trees"])
    by = [*KEYS, "candidate"]
    mape = metrics.mape(scored, actual=LABEL, keys=by).select(*by, "mape")
    r2 = metrics.r2(scored, actual=LABEL, keys=by)
    results = (mape.join(r2, by, "full_outer").join(F.broadcast(grid), "candidate")
               .select(F.col("segment").cast("int"), "candidate", "max_depth", "learning_rate",
                       "n_trees", "mape", "r2", "abs_r2"))
    return write_table(results, table_path(spark, "grid_search", source_dir))


def holdout_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the 75-point grid per segment on the time-ordered holdout.

    Each (segment, depth, learning rate) is one task that fits the largest tree
    count once and scores every smaller count from its first trees, which is
    the same model a separate fit would give. Predictions are written before
    the metrics read them, so no fit runs twice; the results table is written.
    """
    return grid_search(spark, source_dir, model_rows(spark, source_dir))


def pick_best(results: DataFrame) -> DataFrame:
    """Each segment's candidate with the lowest MAPE; NULL last, ties to the
    smaller candidate."""
    return (tuning.rank_by(results, "mape").where(F.col("rank") == 1)
            .select("segment", "candidate", "max_depth", "learning_rate", "n_trees", "mape"))


def best_grid_candidate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best grid candidate of each segment by holdout MAPE."""
    return pick_best(holdout_grid_search(spark, source_dir))


def random_search_cv(spark: SparkSession, source_dir: str, n_candidates: int = 10,
                     folds: int = 5, seed: int = 0) -> DataFrame:
    """Rank seeded draws from the seven-parameter space by contiguous k-fold
    mean absolute error, then refit the best per segment on all training rows
    and write that model table.

    Every (segment, candidate, held-out fold) is one task that learns from the
    other folds and predicts the held-out one.
    """
    rows = model_rows(spark, source_dir)
    train = ser.assign_folds(_train(rows), folds)
    drawn = tuning.sample_space(n_candidates, seed)
    tasks = tuning.task_table(train, drawn, KEYS, folds=folds)
    work = train.join(F.broadcast(tasks), KEYS).withColumns({
        "_fit": F.col("fold") != F.col("holdout_fold"),
        "_score": F.col("fold") == F.col("holdout_fold")})
    group = [*KEYS, "candidate", "holdout_fold"]
    predicted = tuning.predict_in_tasks(work, group, FEATURE_COLUMNS, LABEL, DATE, carry=(LABEL,))
    predicted = write_table(predicted, table_path(spark, "search_predictions", source_dir))
    per_fold = metrics.mae(predicted, actual=LABEL, keys=group)
    mean_mae = per_fold.groupBy(*KEYS, "candidate").agg(F.avg("mae").alias("mean_mae"))
    params = tasks.where(F.col("holdout_fold") == 0).select(
        *KEYS, "candidate", *tuning.PARAM_TYPES, F.col("tree_counts")[0].alias("n_trees"))
    ranked = tuning.rank_by(params.join(mean_mae, [*KEYS, "candidate"], "left"), "mean_mae")
    ranked = write_table(ranked.select(
        F.col("segment").cast("int"), "candidate", "min_child_weight", "gamma", "subsample",
        "colsample", "max_depth", "learning_rate", "n_trees", "mean_mae", "rank"),
        table_path(spark, "random_search", source_dir))
    best = ranked.where(F.col("rank") == 1).withColumn("tree_counts", F.array("n_trees"))
    refit = tuning.fit_models(_train(rows), best, FEATURE_COLUMNS, KEYS,
                              LABEL, DATE)
    write_table(refit, table_path(spark, "random_search_best_model", source_dir))
    return ranked


def horizon_features(spark: SparkSession, source_dir: str, history: DataFrame) -> DataFrame:
    """Features of the checked horizon, computed as for history rows; weather
    is scaled with the per-segment minimum and maximum of the history's days
    (``history`` needs only their date and segment)."""
    horizon = hz.read_horizon(spark, source_dir)
    holidays = read_table(spark, source_dir, "holidays")
    ranges = read_table(spark, source_dir, "weather_ranges")
    raw = feature_rows(horizon, holidays, ranges)
    history_raw = feature_rows(history, holidays, ranges)
    return weather.minmax_scale(raw, list(weather.WEATHER_NAMES), by=KEYS, fit_on=history_raw)


def tuned_forecast(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The model rows, each segment's best parameters as tasks, and the written forecast."""
    rows = model_rows(spark, source_dir)
    best = pick_best(grid_search(spark, source_dir, rows))
    tasks = best.select(*KEYS, "candidate", "max_depth", "learning_rate",
                        F.lit(1).alias("min_child_weight"), F.lit(0.0).alias("gamma"),
                        F.lit(1.0).alias("subsample"), F.lit(1.0).alias("colsample"),
                        F.array("n_trees").alias("tree_counts"))
    models = write_table(tuning.fit_models(rows, tasks, FEATURE_COLUMNS, KEYS, LABEL, DATE),
                         table_path(spark, "forecast_model", source_dir))
    horizon = horizon_features(spark, source_dir, rows.select(DATE, "segment"))
    predicted = tuning.predict_with_models(models, horizon, FEATURE_COLUMNS, rows, KEYS, DATE,
                                           carry=("id",))
    forecast = predicted.select(
        F.col("id").cast("int"), DATE, F.col("segment").cast("int"),
        F.coalesce(whole_count(F.nanvl("prediction", F.lit(None)), floor_at_zero=True),
                   F.lit(0).cast("long")).alias(LABEL))
    path = table_path(spark, "forecast_file", source_dir)
    hz.write_forecast_file(forecast, path)
    return rows, tasks, hz.read_forecast_file(spark, path)


def forecast_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast every horizon row with each segment's best grid candidate,
    refitted on all of the segment's rows, and write the forecast CSV.

    Counts are predictions rounded half to even with negatives set to 0; a
    segment without history gets 0.
    """
    return tuned_forecast(spark, source_dir)[2]


def forecast_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast with an 80% prediction interval for each day.

    The interval comes from the errors that models with the forecast's parameters make on
    training folds which they haven't seen, on the same weekday in the same segment.
    """
    rows, tasks, forecast = tuned_forecast(spark, source_dir)
    folded = ser.assign_folds(_train(rows))
    predicted = tuning.predict_folds(folded, tasks, FEATURE_COLUMNS, KEYS, LABEL, DATE)
    return validation.with_intervals(forecast, predicted)


def rolling_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month forecasts replayed from every past month start, scored by lead month
    beside the weekday mean known at that time."""
    rows = write_table(features(spark, source_dir), table_path(spark, "backtest_rows", source_dir))
    replayed = validation.replay_origins(rows)
    tasks = tuning.task_table(rows, [{"candidate": 1, "max_depth": 3, "learning_rate": 0.1, "n_trees": 300}])
    work = replayed.join(F.broadcast(tasks), KEYS).withColumns({"_fit": ~F.col("ahead"), "_score": F.col("ahead")})
    predicted = write_table(tuning.predict_in_tasks(work, [*KEYS, "origin"], FEATURE_COLUMNS, LABEL, DATE, carry=(LABEL,)),
                            table_path(spark, "backtest_predictions", source_dir))
    return validation.score_replays(replayed, predicted)


def feature_elimination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove one feature at a time, the one that the models rely on least, and score each
    set by cross-validation. The result is written."""
    folded = write_table(ser.assign_folds(_train(model_rows(spark, source_dir))), table_path(spark, "elimination_rows", source_dir))
    steps = validation.eliminate_features(folded, FEATURE_COLUMNS, table_path(spark, "elimination_steps", source_dir))
    return write_table(steps, table_path(spark, "feature_elimination", source_dir))


#: The jobs this module offers, by name.
JOBS = [
    "fit_boosted_trees",
    "predict_holdout",
    "model_comparison",
    "holdout_grid_search",
    "best_grid_candidate",
    "random_search_cv",
    "forecast_horizon",
    "forecast_intervals",
    "rolling_backtest",
    "feature_elimination",
]
