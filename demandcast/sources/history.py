"""The raw application-history feed: declared-schema scan, row validation and
normalisation.

Validation gives each row the first reason it fails, in a fixed order; rows
without a reason are valid. Every row is therefore either quarantined or
valid, never both.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.functions.dates import parse_date_text
from demandcast.schemas import APPLICATIONS
from demandcast.sources.tables import read_table, write_table

RAW_COLUMNS = [f.name for f in APPLICATIONS.fields]

# Reasons, in the order they are checked.
BAD_DATE, BAD_SEGMENT, BAD_COUNT, BAD_STATE = "bad_date", "bad_segment", "bad_count", "bad_state"
BAD_LINE = "malformed_line"
VALID_SEGMENTS = (1, 2)


def read_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan the raw history with its declared schema (dates stay text)."""
    return read_table(spark, base_dir, "applications")


def read_applications_csv(spark: SparkSession, path: str, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The raw history from CSV files with a header, and the lines that are no rows.

    Columns are found by name, wherever they stand. Fields are read as text and cast to
    the declared types, nothing is inferred. A line with too few or too many fields, or
    with text where a number or an instant belongs, comes back in the second result as
    ``line, reason``. Fields may hold commas, doubled quotes and line breaks; an empty field
    is null and ``""`` is empty text.

    Every use of the results parses the files again, unless ``store`` names a folder where
    the typed rows are kept.
    """
    # Spark takes empty text for null unless it is read as something else; no field holds this.
    empty = uuid.uuid4().hex
    options = {"header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8", "emptyValue": empty}
    names = spark.read.options(**options).csv(path).columns
    missing = set(RAW_COLUMNS) - set(names)
    if missing:
        raise ValueError(f"the history lacks the columns {sorted(missing)}")
    text = T.StructType([T.StructField(n, T.StringType()) for n in [*names, BAD_LINE]])
    rows = spark.read.options(columnNameOfCorruptRecord=BAD_LINE, **options).schema(text).csv(path)
    rows = rows.withColumns({n: F.when(F.col(n) == empty, "").otherwise(F.col(n)) for n in names})
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in APPLICATIONS.fields}
    broken = F.col(BAD_LINE).isNotNull()
    for name, value in typed.items():
        broken |= F.col(name).isNotNull() & value.isNull()
    line = F.coalesce(BAD_LINE, F.to_csv(F.struct(*names)))
    parsed = rows.select(*[v.alias(n) for n, v in typed.items()], F.when(broken, line).alias("line"))
    if store:
        parsed = write_table(parsed, store)
    return (parsed.where("line IS NULL").select(*RAW_COLUMNS),
            parsed.where("line IS NOT NULL").select("line", F.lit(BAD_LINE).alias("reason")))


def _failures() -> dict[str, Column]:
    """What makes a raw history row fail, never NULL, by reason and in the order checked."""
    return {
        BAD_DATE: parse_date_text("application_date").isNull(),
        BAD_SEGMENT: F.col("segment").isNull() | ~F.col("segment").isin(*VALID_SEGMENTS),
        BAD_COUNT: F.col("case_count").isNull() | (F.col("case_count") < 0),
        BAD_STATE: F.col("state").isNull() | (F.trim("state") == ""),
    }


def rejection_reason() -> Column:
    """The first failed check of a raw history row, or NULL for a valid row."""
    return F.coalesce(*[F.when(failed, F.lit(reason)) for reason, failed in _failures().items()])


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Every failing raw row, unchanged, with its ``reason``."""
    return (raw.select(*RAW_COLUMNS, rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def normalised_valid_rows(raw: DataFrame) -> DataFrame:
    """Valid raw rows with the date parsed and state and zone trimmed and
    upper-cased. Repeats are kept; see ``operators.history`` for dedup.

    The checks are conditions of their own, so that one repeated by a later filter, such as
    a known date, is made once. They match the date's text with its pattern, which takes far
    longer than the cast that is left to do."""
    return (raw.where(~reduce(or_, _failures().values()))
            .select(F.trim("application_date").try_cast("date").alias("application_date"),
                    "segment", "branch_id",
                    F.upper(F.trim("state")).alias("state"),
                    F.upper(F.trim("zone")).alias("zone"),
                    "case_count", "received_at"))
