"""Several kinds of regression model, fitted on one series' past days to predict later ones.

The models are those of Spark's own library. Penalties are chosen by cross-validation over
contiguous stretches of the training rows, so the rows to predict have no say in them.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.series import assign_folds

#: Penalties to choose from, as shares of the training labels' standard deviation.
PENALTIES = (0.001, 0.01, 0.1)
FOLDS = 5


def assemble(train: DataFrame, rows: DataFrame, features: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables with the column ``features``; missing values take the training rows'
    means, or 0 where there is none."""
    means = train.agg(*[F.coalesce(F.avg(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in features]).first().asDict()
    vector = VectorAssembler(inputCols=[f"_{c}" for c in features], outputCol="features")

    def filled(table: DataFrame) -> DataFrame:
        return vector.transform(table.withColumns(
            {f"_{c}": F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(means[c])) for c in features}))
    return filled(train), filled(rows)


def _penalised(train: DataFrame, label: str, l1_share: float):
    """A linear model whose penalty is the best of ``PENALTIES`` on held-out folds. With
    fewer rows than folds, or equal labels, it is the smallest one."""
    found = train.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.stddev_pop(label), F.lit(0.0)).alias("spread")).first()
    model = LinearRegression(labelCol=label, elasticNetParam=l1_share)
    penalties = [share * found["spread"] for share in PENALTIES]
    if found["rows"] < 2 * FOLDS or not found["spread"]:
        return model.setRegParam(penalties[0]).fit(train)
    search = CrossValidator(estimator=model, estimatorParamMaps=ParamGridBuilder().addGrid(model.regParam, penalties).build(),
                            evaluator=RegressionEvaluator(labelCol=label, metricName="mae"), numFolds=FOLDS,
                            foldCol="fold", parallelism=len(PENALTIES))
    return search.fit(train).bestModel


def predict_by_method(train: DataFrame, rows: DataFrame, features: list[str], label: str, keep: list[str]) -> DataFrame:
    """``keep, method, prediction`` for each of ``rows`` and each of four kinds of model:
    least squares, two penalised ones, and a forest. Both tables belong to one series."""
    train, rows = assemble(train, rows, features)
    # One row a day: a single partition saves each of the many small fits a round of tasks.
    train = assign_folds(train, FOLDS).withColumn(label, F.col(label).cast("double")).coalesce(1).cache()
    models = {
        # A tiny tolerance matters only where columns depend on each other.
        "linear": LinearRegression(labelCol=label, tol=1e-12, maxIter=1000).fit(train),
        "lasso": _penalised(train, label, 1.0),
        "elastic_net": _penalised(train, label, 0.5),
        "random_forest": RandomForestRegressor(labelCol=label, numTrees=100, maxDepth=8, seed=50).fit(train),
    }
    train.unpersist()
    out = None
    for method, model in models.items():
        part = model.transform(rows).select(*keep, F.lit(method).alias("method"), "prediction")
        out = part if out is None else out.unionByName(part)
    return out
