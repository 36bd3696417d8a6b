"""Feeding whole texts to Python tasks in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that a Python task gets at once; one longer row comes alone.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Cap the bytes in one Arrow batch, so that a task's memory follows neither
    the number nor the length of its texts. A lower setting of the session stays."""
    now = spark.conf.get(_MAX_BYTES, None)
    size = int(now[:-1]) if now and now.endswith(("b", "B")) else int(now) if now and now.isdigit() else 0
    if not 0 < size <= most:
        spark.conf.set(_MAX_BYTES, str(most))


def keyed_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, under fixed names; null texts are empty.

    Other columns are dropped here, so their names can't clash with those that
    an operator adds.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_keyed(rows: DataFrame, key: str, run: Callable, others: str) -> DataFrame:
    """``mapInPandas`` with the columns ``key`` and ``others``. The key passes through as
    text: pandas would turn whole numbers into floats wherever one of them is null."""
    kind = rows.schema[key].dataType
    out = rows.withColumn(key, F.col(key).cast("string")).mapInPandas(run, f"{key} string, {others}")
    return out.withColumn(key, F.col(key).cast(kind))
