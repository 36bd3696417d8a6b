"""State-level indicators: wide spreadsheet exports to long series, name
reconciliation with the history, and an as-of join onto dated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Indicator spellings that differ from the history's state names.
STATE_ALIASES = {
    "ODISHA": "ORISSA",
    "ANDAMAN": "ANDAMAN AND NICOBAR ISLANDS",
}

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_number(c: Column, strip: str = r"[,\s\x{00A0}]") -> Column:
    """Spreadsheet text to DOUBLE: ``strip`` characters removed; NULL when what
    is left is empty, a dash or anything else that is not a plain number."""
    cleaned = F.regexp_replace(c, strip, "")
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))


def wide_to_long(df: DataFrame, name_col: str, column_prefix: str, month: int,
                 strip: str = r"[,\s\x{00A0}]") -> DataFrame:
    """Unpivot ``<prefix>YYYY...`` columns to ``(state, period_start, value)``.

    ``period_start`` is day 1 of ``month`` in the four-digit year of the column
    name; columns without the prefix (legends, spares) are dropped. State names
    are trimmed and upper-cased; rows with a null value are kept.
    """
    value_cols = [c for c in df.columns if c.startswith(column_prefix)]
    long = df.unpivot([name_col], value_cols, "_column", "_raw")
    year = F.regexp_extract("_column", r"([0-9]{4})", 1).cast("int")
    return long.select(
        F.upper(F.trim(F.col(name_col))).alias("state"),
        F.make_date(year, F.lit(month), F.lit(1)).alias("period_start"),
        parse_number(F.col("_raw"), strip).alias("value"))


def load_state_product(raw: DataFrame) -> DataFrame:
    """State product by fiscal year; a fiscal year starts on 1 April. Commas
    (Indian digit grouping) and blanks are removed before parsing."""
    return wide_to_long(raw, "state_name", "fy_", 4, r"[,\s\x{00A0}]")


def load_literacy(raw: DataFrame) -> DataFrame:
    """Literacy rate by census year, dated 1 January; blanks are removed."""
    return wide_to_long(raw, "state_name", "rate_", 1, r"[\s\x{00A0}]")


def canonical_state(c: Column, aliases=STATE_ALIASES) -> Column:
    """Trimmed upper-case name with known spelling differences resolved."""
    name = F.upper(F.trim(c))
    pairs = []
    for k, v in aliases.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), name), name)


def reconcile_names(sources: dict[str, DataFrame], history_states: DataFrame,
                    aliases=STATE_ALIASES) -> DataFrame:
    """One row per source and distinct name: its canonical spelling and whether
    that spelling is a state of the history."""
    names = None
    for source, df in sources.items():
        part = df.select(F.lit(source).alias("source"),
                         F.upper(F.trim("state")).alias("name")).distinct()
        names = part if names is None else names.unionByName(part)
    known = (history_states.select(F.upper(F.trim("state")).alias("canonical"))
             .distinct().withColumn("in_history", F.lit(True)))
    out = names.withColumn("canonical", canonical_state(F.col("name"), aliases))
    return (out.join(known, "canonical", "left")
            .select("source", "name", "canonical",
                    F.coalesce(F.col("in_history"), F.lit(False)).alias("in_history")))


def validity_intervals(indicator: DataFrame, aliases=STATE_ALIASES) -> DataFrame:
    """Non-null values with the period each stays current:
    ``[period_start, next period_start)``, open-ended for the latest."""
    present = (indicator.where(F.col("value").isNotNull())
               .withColumn("state", canonical_state(F.col("state"), aliases)))
    w = Window.partitionBy("state").orderBy("period_start")
    return present.withColumn("_until", F.lead("period_start").over(w))


def attach_asof(rows: DataFrame, indicator: DataFrame, name: str,
                date: str = "application_date", aliases=STATE_ALIASES) -> DataFrame:
    """Add ``name``: the indicator's latest non-null value for the row's state
    dated on or before the row's date; NULL when there is none.

    The as-of match is an equi-join on state with a range condition. The interval
    table is tiny (states x periods), so Spark broadcasts it by its size and the
    rows don't shuffle. Intervals do not overlap, so the row count is unchanged.
    """
    intervals = validity_intervals(indicator, aliases).select(
        F.col("state").alias("_state"), F.col("period_start").alias("_from"),
        "_until", F.col("value").alias(name))
    keyed = rows.withColumn("_key", canonical_state(F.col("state"), aliases))
    cond = ((keyed["_key"] == intervals["_state"]) & (keyed[date] >= intervals["_from"])
            & (intervals["_until"].isNull() | (keyed[date] < intervals["_until"])))
    joined = keyed.join(intervals, cond, "left")
    return joined.select(*rows.columns, name)


def indicator_coverage(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and state: values present and missing, and the latest
    period with a value and that value."""
    out = None
    for source, df in sources.items():
        latest = F.max(F.when(F.col("value").isNotNull(),
                              F.struct("period_start", "value")))
        part = (df.groupBy("state")
                .agg(F.count("value").alias("present"),
                     F.count_if(F.col("value").isNull()).alias("missing"),
                     latest.alias("_latest"))
                .select(F.lit(source).alias("source"), "state", "present", "missing",
                        F.col("_latest.period_start").alias("latest_period"),
                        F.col("_latest.value").alias("latest_value")))
        out = part if out is None else out.unionByName(part)
    return out


def demand_by_indicator(clean: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Rank correlation between states' cases in a fiscal year (from 1 April) and their
    latest indicator value at its start, per segment, year and indicator.

    Equal values share their mean rank. NULL for fewer than three states, or where either
    side has only equal values.
    """
    year = F.trunc(F.add_months("application_date", -3), "year")
    cases = (clean.groupBy("segment", F.add_months(year, 3).alias("fiscal_year"), canonical_state(F.col("state")).alias("state"))
             .agg(F.sum("case_count").alias("cases")))
    years = cases.select("segment", "fiscal_year").distinct()
    values = None
    for name, df in sources.items():
        one = df.where("value IS NOT NULL").select(F.lit(name).alias("indicator"), canonical_state(F.col("state")).alias("state"),
                                                   "period_start", "value")
        values = one if values is None else values.unionByName(one)
    known = (cases.join(values, "state").where(F.col("period_start") <= F.col("fiscal_year"))
             .groupBy("segment", "fiscal_year", "indicator", "state", "cases")
             .agg(F.max(F.struct("period_start", "value"))["value"].alias("value")))
    group = ["segment", "fiscal_year", "indicator"]

    def mean_rank(c: str) -> Column:
        return (F.rank().over(Window.partitionBy(*group).orderBy(c))
                + (F.count(F.lit(1)).over(Window.partitionBy(*group, c)) - 1) / F.lit(2.0))
    ranked = known.withColumns({"_a": mean_rank("cases"), "_b": mean_rank("value")})
    usable = (F.count(F.lit(1)) >= 3) & (F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))
    found = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("states"), F.when(usable, F.corr("_a", "_b")).alias("rank_correlation"))
    every = years.withColumn("indicator", F.explode(F.array(*[F.lit(n) for n in sources])))
    return every.join(found, group, "left").select("segment", "fiscal_year", "indicator", F.coalesce("states", F.lit(0)).alias("states"),
                                                   "rank_correlation")
