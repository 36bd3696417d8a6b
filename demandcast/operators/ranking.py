"""Global ranking without gathering the ranked rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` keeps the row's place in its partition in so many bits.
_PLACE_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order`` (which must be total, i.e. end
    in a unique key) without a single-partition window.

    Rows are range-partitioned on the order keys and sorted within partitions, so
    every row of partition ``p`` precedes every row of partition ``p + 1``, and
    Spark's increasing ids hold both a row's partition and its place there. The row
    counts (one small row per partition) give each partition its starting offset
    through a running sum, broadcast back. Needs ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ids are only stable once stored: checkpointing to the shared checkpoint folder
    # makes both uses below see the same ones.
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    numbered = ranged.select("*", F.shiftright("_id", _PLACE_BITS).alias("_part"),
                             F.col("_id").bitwiseAND((1 << _PLACE_BITS) - 1).alias("_place"))
    sizes = numbered.groupBy("_part").agg((F.max("_place") + 1).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_place") + 1)
            .drop("_id", "_part", "_place", "_offset"))


def group_median(df: DataFrame, keys: list[str], value: str, tie: str,
                 name: str = "median", count_name: str = "n") -> DataFrame:
    """Exact median of ``value`` per ``keys`` group (the mean of the two middle
    values when the count is even), and the group's count of non-null values.

    A median aggregate holds a whole group in one task, which breaks once one
    group carries millions of values. Here the rows are numbered in
    ``(keys, value, tie)`` order by ``global_row_number``, whose range layout
    splits a large group over many partitions; each group's first number and
    count then locate its one or two middle rows, and only those are averaged.
    ``tie`` must make the order total (a unique id within the group).
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, value, tie)
    order = [*[F.col(k) for k in keys], F.col(value), F.col(tie)]
    numbered = global_row_number(rows, order, "_rn")
    bounds = numbered.groupBy(*keys).agg(F.min("_rn").alias("_start"),
                                         F.count(F.lit(1)).alias(count_name))
    low = F.col("_start") + F.floor((F.col(count_name) - 1) / 2)
    high = F.col("_start") + F.floor(F.col(count_name) / 2)
    middle = (numbered.join(bounds, keys)
              .where((F.col("_rn") == low) | (F.col("_rn") == high)))
    return middle.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(name),
                                     F.first(count_name).alias(count_name))
