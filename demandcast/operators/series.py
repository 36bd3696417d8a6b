"""The national daily series: roll-up, slices, gaps and time-ordered splits.

The daily series has one row per day and segment, so its size is set by the
calendar, not by the volume of history. Windows partitioned by segment are
therefore bounded; the roll-up that produces it is the step that scales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.operators.history import identifies_unit

DATE, SEGMENT, COUNT = "application_date", "segment", "case_count"


def daily_totals(history: DataFrame, date: str = DATE, keys=(SEGMENT,),
                 value: str = COUNT) -> DataFrame:
    """Sum of ``value`` per date and key: the forecast target.

    Rows with a null date or key are dropped (they belong to no day); a group
    whose values are all null sums to 0. Partial aggregation runs map-side, so
    only one row per (date, key) and task crosses the shuffle.
    """
    cols = [date, *keys]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return (history.where(cond).groupBy(*cols)
            .agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(value)))


def slice_by(df: DataFrame, **equals) -> DataFrame:
    """Rows whose columns equal the given values, e.g. ``state='KARNATAKA'``."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def slice_month(df: DataFrame, year: int, month: int, date: str = DATE) -> DataFrame:
    """Rows dated within one calendar month, as a half-open date range that the
    scan can use for pruning."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return df.where((F.col(date) >= F.lit(start)) & (F.col(date) < F.lit(end)))


def series_gaps(daily: DataFrame, date: str = DATE, keys=(SEGMENT,)) -> DataFrame:
    """Calendar dates missing between each series' first and last date."""
    spans = daily.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    every_day = spans.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(date))
    return every_day.join(daily.select(*keys, date), [*keys, date], "left_anti")


def first_rows(daily: DataFrame, n: int = 10, date: str = DATE, keys=(SEGMENT,)) -> DataFrame:
    """The ``n`` earliest rows of each series, numbered ``position`` 1..n.

    A rank filter over a window lets Spark cut each group to ``n`` rows before
    the shuffle (window group limit).
    """
    w = Window.partitionBy(*keys).orderBy(date)
    return (daily.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n))


def chronological_split(features: DataFrame, fraction: float = 0.7, date: str = DATE,
                        keys=(SEGMENT,)) -> DataFrame:
    """Number each series' rows by date and label the first
    ``int(n * fraction)`` rows 'train', the rest 'test'.

    The cut is computed in binary floating point (90 rows at 0.7 give 62), and
    counts rows, not days: missing days are not filled.
    """
    by_date = Window.partitionBy(*keys).orderBy(date)
    whole = Window.partitionBy(*keys)
    n_train = F.floor(F.count(F.lit(1)).over(whole).cast("double") * F.lit(float(fraction)))
    return (features.withColumn("position", F.row_number().over(by_date))
            .withColumn("split", F.when(F.col("position") <= n_train, F.lit("train"))
                        .otherwise(F.lit("test"))))


def assign_folds(train: DataFrame, k: int = 5, date: str = DATE, keys=(SEGMENT,)) -> DataFrame:
    """Contiguous, unshuffled folds 0..k-1 in date order; sizes differ by at
    most one and earlier folds take the extra rows."""
    w = Window.partitionBy(*keys).orderBy(date)
    return train.withColumn("fold", (F.ntile(k).over(w) - 1).cast("int"))


def known_totals(valid_rows: DataFrame) -> DataFrame:
    """Each day's total as it stood over time: one row per unbroken period in which it
    stayed the same, from ``known_from`` up to ``known_to`` (NULL for the last).

    A row that names its unit replaces the unit's earlier count from its arrival on (the
    larger one among those that arrive together); any other row adds to the day's total,
    exact repeats once. So every arrival changes the total by a fixed amount, and the
    amounts are summed before and after the shuffle.
    """
    keyed = identifies_unit()
    unit = [DATE, SEGMENT, "state", "branch_id"]
    versions = valid_rows.where(keyed).groupBy(*unit, "received_at").agg(F.max(COUNT).alias(COUNT))
    before = F.lag(COUNT, 1, 0).over(Window.partitionBy(*unit).orderBy("received_at"))
    changes = versions.select(DATE, SEGMENT, "received_at", (F.col(COUNT) - before).alias("_change")).unionByName(
        valid_rows.where(~keyed).distinct().select(DATE, SEGMENT, "received_at", F.col(COUNT).alias("_change")))
    day = Window.partitionBy(DATE, SEGMENT).orderBy("received_at")
    totals = (changes.groupBy(DATE, SEGMENT, "received_at").agg(F.sum("_change").alias("_change"))
              .withColumn(COUNT, F.sum("_change").over(day)).withColumn("_first", F.row_number().over(day) == 1)
              .where((F.col("_change") != 0) | F.col("_first")))
    return totals.select(SEGMENT, DATE, F.col("received_at").alias("known_from"),
                         F.lead("received_at").over(day).alias("known_to"), F.col(COUNT).cast("long").alias(COUNT))
