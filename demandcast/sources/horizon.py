"""The forecast horizon: checked reads, generation from bounds, score periods,
and the submission file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.schemas import FORECAST, HORIZON
from demandcast.sources.tables import read_table


class HorizonError(ValueError):
    """The horizon violates one of its checks."""


def check_horizon(horizon: DataFrame) -> DataFrame:
    """Fail unless every column is filled, ids are unique, (date, segment)
    pairs are unique and segments are 1 or 2; return the horizon unchanged.

    The checks run as one aggregation; only five counts reach the driver.
    """
    stats = horizon.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull() | F.col("application_date").isNull()
                   | F.col("segment").isNull()).alias("nulls"),
        F.count_distinct("id").alias("ids"),
        F.count_distinct("application_date", "segment").alias("keys"),
        F.count_if(~F.col("segment").isin(1, 2)).alias("bad_segments")).first()
    if stats["nulls"]:
        raise HorizonError(f"horizon has {stats['nulls']} rows with a null column")
    if stats["ids"] != stats["rows"]:
        raise HorizonError("horizon repeats an id")
    if stats["keys"] != stats["rows"]:
        raise HorizonError("horizon repeats an (application_date, segment) pair")
    if stats["bad_segments"]:
        raise HorizonError("horizon has a segment other than 1 or 2")
    return horizon


def read_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the horizon table with its declared schema and check it."""
    return check_horizon(read_table(spark, base_dir, "horizon"))


def read_horizon_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a horizon CSV (``id,application_date,segment``) with a declared
    schema, failing on any malformed row, then check it."""
    df = (spark.read.schema(HORIZON).option("header", True).option("mode", "FAILFAST")
          .option("dateFormat", "yyyy-M-d").csv(path))
    return check_horizon(df)


def build_horizon(bounds: DataFrame) -> DataFrame:
    """One row per segment and day from ``start_date`` to ``end_date``, ids
    numbered 1, 2, ... in segment then date order.

    Each segment's first id comes from a running sum over the bounds (one row
    per series), and days are numbered by their position in the generated
    sequence, so no window ever spans the generated rows.
    """
    sized = bounds.withColumn("_days", F.datediff("end_date", "start_date") + 1)
    w = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized.withColumn("_offset", F.coalesce(F.sum("_days").over(w), F.lit(0)))
    days = offsets.select("segment", "_offset",
                          F.posexplode(F.sequence("start_date", "end_date")).alias("_pos", "application_date"))
    return days.select((F.col("_offset") + F.col("_pos") + 1).cast("int").alias("id"),
                       "application_date", "segment")


def label_score_period(horizon: DataFrame) -> DataFrame:
    """'public' for days before each segment's start plus one calendar month
    (clipped to month end), 'private' after."""
    starts = horizon.groupBy("segment").agg(F.min("application_date").alias("_start"))
    labelled = horizon.join(F.broadcast(starts), "segment")
    public = F.col("application_date") < F.add_months("_start", 1)
    return labelled.select("id", "application_date", "segment",
                           F.when(public, F.lit("public")).otherwise(F.lit("private")).alias("period"))


def write_forecast_file(forecast: DataFrame, path: str) -> str:
    """Write ``id,application_date,segment,case_count`` as one CSV file with a
    header, dates as yyyy-MM-dd, whole counts, rows ascending by id.

    A forecast has one row per horizon key, so gathering it into one ordered
    file is bounded by the horizon, not by the history. Returns ``path``, a
    folder holding the single part file.
    """
    ordered = forecast.select(F.col("id").cast("int"), F.col("application_date").cast("date"),
                              F.col("segment").cast("int"), F.col("case_count").cast("long"))
    (ordered.repartition(1).sortWithinPartitions("id").write.mode("overwrite")
     .option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path))
    return path


def read_forecast_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a forecast CSV back with its declared types."""
    return (spark.read.schema(FORECAST).option("header", True).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").csv(path))
