"""State-level economic indicators: loading the spreadsheet exports and
attaching them to state-level history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import indicators as ind
from demandcast.plans.history_jobs import clean_history
from demandcast.session import table_path
from demandcast.sources.tables import read_table, write_table


def state_product_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return ind.load_state_product(read_table(spark, source_dir, "state_product"))


def literacy_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return ind.load_literacy(read_table(spark, source_dir, "literacy"))


def load_state_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """State product per state and fiscal year, written as a long table."""
    return write_table(state_product_long(spark, source_dir),
                       table_path(spark, "state_product_long", source_dir))


def load_literacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy per state and census year, written as a long table."""
    return write_table(literacy_long(spark, source_dir),
                       table_path(spark, "literacy_long", source_dir))


def state_name_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator state names mapped onto the history's spellings."""
    sources = {"state_product": state_product_long(spark, source_dir),
               "literacy": literacy_long(spark, source_dir)}
    return ind.reconcile_names(sources, clean_history(spark, source_dir).select("state"))


def attach_state_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment-2 (state-level) history rows with the state product and
    literacy rate current at their date."""
    rows = (clean_history(spark, source_dir).where(F.col("segment") == 2)
            .select("application_date", "state", "case_count"))
    rows = ind.attach_asof(rows, state_product_long(spark, source_dir), "state_product")
    return ind.attach_asof(rows, literacy_long(spark, source_dir), "literacy")


def indicator_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present and missing values and the latest value per series."""
    return ind.indicator_coverage({"state_product": state_product_long(spark, source_dir),
                                   "literacy": literacy_long(spark, source_dir)})


def demand_vs_economy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far states' cases follow their product and their literacy, by fiscal year."""
    return ind.demand_by_indicator(clean_history(spark, source_dir), {
        "state_product": state_product_long(spark, source_dir), "literacy": literacy_long(spark, source_dir)})


#: The jobs this module offers, by name.
JOBS = [
    "load_state_product",
    "load_literacy",
    "state_name_reconcile",
    "attach_state_indicators",
    "indicator_coverage",
    "demand_vs_economy",
]
