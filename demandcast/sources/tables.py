"""Parquet scans with declared schemas, and writing tables to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with the table's declared schema.

    Declaring the schema keeps a changed upstream file from silently changing
    types; filters and projections applied later still reach the scan.
    """
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files that land under ``landing``, in folders or not, as a stream with the
    declared schema, oldest files first. A micro-batch takes all that have landed, or at
    most ``files_per_trigger``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: whatever consumes the result starts from the
    stored files, not from a recomputation of the whole plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.parquet(path).select(*df.columns)
