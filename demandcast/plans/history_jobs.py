"""Jobs over the raw application history: ingest, quarantine, merge of later
deliveries, repair, the daily roll-up and delivery-quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import history as hist
from demandcast.operators import profile
from demandcast.operators.competition import instant
from demandcast.operators.series import daily_totals, known_totals
from demandcast.session import table_path
from demandcast.sources.history import (
    normalised_valid_rows, quarantined_rows, read_applications, read_applications_csv,
)
from demandcast.sources.tables import write_table

#: Rows received before this instant (UTC) form the stored table in the
#: delivery-merge job; the rest are the later delivery.
DELIVERY_CUTOFF = dt.datetime(2019, 1, 1)


def clean_history(spark: SparkSession, source_dir: str, together=hist.UNIT_DAY) -> DataFrame:
    """The clean history of ``source_dir``'s raw feed, not written. Rows that are equal in the
    columns ``together`` lie in one partition."""
    return hist.keep_current_rows(normalised_valid_rows(read_applications(spark, source_dir)), together=together)


def repaired_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean history with zone rules and branch surrogates applied."""
    return hist.repair_history(clean_history(spark, source_dir))


def daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """National daily total per segment over the clean history.

    The series has one row per day and segment however large the history, and
    feature building reads it several times (holiday flags, weather draws,
    scaling bounds). It is checkpointed to the shared checkpoint folder, so the
    history is scanned and de-duplicated once and every later use reads the
    small stored series."""
    valid = normalised_valid_rows(read_applications(spark, source_dir))
    return daily_totals(hist.current_counts(valid)).checkpoint(eager=True)


def write_clean_table(valid_rows: DataFrame, path: str) -> DataFrame:
    """Write the current rows of ``valid_rows`` in the layout of the stored history and
    return them read back. One shuffle serves both the choice of rows and the layout."""
    current = hist.keep_current_rows(hist.laid_out(valid_rows), hist.LAYOUT)
    return write_table(current, path, hist.LAYOUT).select(*hist.CLEAN_COLUMNS)


def ingest_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the raw feed, quarantine failing rows with their reason, keep
    one current row per unit-day and write the clean history table."""
    raw = read_applications(spark, source_dir)
    write_table(quarantined_rows(raw), table_path(spark, "history_quarantine", source_dir))
    return write_clean_table(normalised_valid_rows(raw), table_path(spark, "clean_history", source_dir))


def ingest_history_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """``ingest_history`` over a delivery of CSV files, which are parsed once. Lines that are
    no rows are kept apart in a table of their own."""
    raw, malformed = read_applications_csv(spark, csv_path, table_path(spark, "history_csv_rows", csv_path))
    write_table(malformed, table_path(spark, "history_malformed_lines", csv_path))
    write_table(quarantined_rows(raw), table_path(spark, "history_quarantine", csv_path))
    return write_clean_table(normalised_valid_rows(raw), table_path(spark, "clean_history", csv_path))


def quarantine_history_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row failing validation with its first reason, written."""
    raw = read_applications(spark, source_dir)
    return write_table(quarantined_rows(raw), table_path(spark, "history_quarantine", source_dir))


def upsert_history_delivery(spark: SparkSession, source_dir: str,
                            cutoff: dt.datetime = DELIVERY_CUTOFF) -> DataFrame:
    """Store the clean history of rows received before ``cutoff``, then merge
    the later delivery into it in place (see ``operators.history.merge_delivery``).

    The result equals ingesting everything at once; merging the same delivery
    again changes nothing.
    """
    raw = read_applications(spark, source_dir)
    before = F.col("received_at") < instant(cutoff)
    path = table_path(spark, "clean_history_merged", source_dir)
    versions = table_path(spark, "history_versions", source_dir)
    for table in (path, versions):  # start from empty tables, whatever an earlier run left
        schema = hist.STORED_SCHEMA if table == path else hist.VERSIONS_SCHEMA
        parts = hist.LAYOUT if table == path else [*hist.LAYOUT, "delivery"]
        spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(*parts).parquet(table)
    hist.merge_delivery(spark, path, versions, normalised_valid_rows(raw.where(before)), 0)
    delivery = raw.where(~before)
    write_table(quarantined_rows(delivery),
                table_path(spark, "delivery_quarantine", source_dir))
    hist.merge_delivery(spark, path, versions, normalised_valid_rows(delivery), 1)
    return spark.read.schema(hist.STORED_SCHEMA).parquet(path).select(*hist.CLEAN_COLUMNS)


def repair_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply zone rules and branch surrogates; write the repaired table."""
    return write_table(repaired_history(spark, source_dir),
                       table_path(spark, "repaired_history", source_dir))


def build_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll the clean history up to the daily series and write it."""
    return write_table(daily_series(spark, source_dir),
                       table_path(spark, "daily_series", source_dir))


def series_as_known_on(spark: SparkSession, source_dir: str) -> DataFrame:
    """The national daily series as it stood at any past moment."""
    return known_totals(normalised_valid_rows(read_applications(spark, source_dir)))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lateness of valid rows (repeats included) per segment and month."""
    valid = normalised_valid_rows(read_applications(spark, source_dir))
    return profile.late_arrivals(valid)


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows delivered more than once, exactly alike."""
    return profile.repeated_rows(read_applications(spark, source_dir))


def restatement_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit-days restated with a different count, first and final versions."""
    valid = normalised_valid_rows(read_applications(spark, source_dir))
    return profile.restatements(valid)


#: The jobs this module offers, by name.
JOBS = [
    "ingest_history",
    "quarantine_history_rows",
    "upsert_history_delivery",
    "repair_history",
    "build_daily_series",
    "series_as_known_on",
    "late_arrivals_report",
    "duplicate_rows_report",
    "restatement_conflicts",
]
