"""Profiles and summaries of the history: shapes, missing values, distinct
values, per-group statistics, activity and data-quality reports.

Every summary is one or two hash aggregations with map-side partial
aggregation; grouping keys include the day or branch wherever the result
allows, so a state holding a large share of the rows does not become one hot
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from demandcast.functions.dates import month_start, utc_date
from demandcast.functions.numeric import safe_ratio
from demandcast.operators.history import identifies_unit, rule_zone, ZONE_RULES


def has_branch() -> F.Column:
    """True when branch_id is neither null nor 0."""
    return F.coalesce(F.col("branch_id"), F.lit(0)) != 0


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type, row and column counts, nulls (NaN counts as
    null in floating columns), non-null share and exact distinct count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, dtype in zip(df.columns, [f.dataType for f in df.schema.fields]):
        missing = F.col(name).isNull()
        if isinstance(dtype, (DoubleType, FloatType)):
            missing = missing | F.isnan(name)
        aggs += [F.count_if(missing).alias(f"_n_{name}"),
                 F.count_distinct(F.when(~missing, F.col(name))).alias(f"_d_{name}")]
    one_row = df.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"),
                        F.col(f"_n_{name}").alias("nulls"),
                        F.col(f"_d_{name}").alias("distinct_values"))
               for name, dtype in df.dtypes]
    exploded = one_row.select("_rows", F.explode(F.array(*entries)).alias("_c"))
    return exploded.select(
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.data_type").alias("data_type"),
        F.col("_rows").alias("rows"),
        F.lit(len(df.columns)).alias("columns"),
        F.col("_c.nulls").alias("nulls"),
        (F.col("_rows") - F.col("_c.nulls")).alias("non_null"),
        safe_ratio(F.col("_rows") - F.col("_c.nulls"), "_rows").alias("non_null_share"),
        F.col("_c.distinct_values").alias("distinct_values"))


def distinct_values(df: DataFrame, columns=("state", "zone")) -> DataFrame:
    """Rows per distinct value of each listed column, null a value of its own,
    in one pass: each row is fanned out once per column and counted."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in columns])
    return (df.select(F.explode(pairs).alias("_p"))
            .groupBy(F.col("_p.column_name").alias("column_name"),
                     F.col("_p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def branches_per_state(df: DataFrame) -> DataFrame:
    """Sorted distinct branch ids per state, null first when present; the
    number of real ids (not null, not 0); whether any id is missing.

    Distinct (state, branch_id) pairs are formed first, so the array is built
    from at most one entry per branch, never from the raw rows.
    """
    pairs = df.groupBy("state", "branch_id").agg(F.lit(1).alias("_one"))
    return pairs.groupBy("state").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("branch_id"))),
                    lambda s: s["branch_id"]).alias("branch_ids"),
        F.count_if(has_branch()).alias("n_branches"),
        F.max(~has_branch()).alias("has_missing"))


def segment_summary(df: DataFrame) -> DataFrame:
    """Per segment: rows, mean, exact median (interpolated), min and max.

    Rows are first counted per distinct value, map-side, so a segment holding most of
    the history still reaches its task as one row per value. The running count over
    the values then finds the one or two middle ranks.
    """
    value = F.col("case_count")
    counts = (df.groupBy("segment", "case_count").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_n", F.when(value.isNotNull(), F.col("_rows")).otherwise(0)))
    ordered = Window.partitionBy("segment").orderBy("case_count")
    whole = Window.partitionBy("segment")
    ranked = counts.select("*", F.sum("_n").over(ordered).alias("_upto"), F.sum("_n").over(whole).alias("_all"))
    low = F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), value))
    high = F.min(F.when(F.col("_upto") * 2 > F.col("_all"), value))
    return ranked.groupBy("segment").agg(
        F.sum("_rows").alias("rows"),
        F.try_divide(F.sum(value.cast("double") * F.col("_n")), F.sum("_n")).alias("mean"),
        ((low + high) / 2).cast("double").alias("median"),
        F.min("case_count").alias("min_count"),
        F.max("case_count").alias("max_count"))


def state_summary(df: DataFrame) -> DataFrame:
    """Per segment and state: rows, mean, min, max, sample deviation."""
    return df.groupBy("segment", "state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("case_count").alias("mean"),
        F.min("case_count").alias("min_count"),
        F.max("case_count").alias("max_count"),
        F.stddev_samp("case_count").alias("stddev"))


def order_summary(summary: DataFrame, by: str = "mean") -> DataFrame:
    """Number each segment's states 1, 2, ... ascending by ``by``, ties by
    state name. One row per state: bounded by the number of states."""
    w = Window.partitionBy("segment").orderBy(F.col(by).asc_nulls_last(), F.col("state"))
    return summary.withColumn("position", F.row_number().over(w))


def daily_peaks(df: DataFrame) -> DataFrame:
    """Largest single row and row count per segment and day."""
    return df.groupBy("segment", "application_date").agg(
        F.max("case_count").alias("peak_count"), F.count(F.lit(1)).alias("rows"))


def monthly_coverage(daily: DataFrame) -> DataFrame:
    """Days present per year, month and segment, plus per year and month over
    both segments (segment null), in one grouping-sets aggregation."""
    dated = daily.select(F.year("application_date").alias("year"),
                         F.month("application_date").alias("month"), "segment")
    return (dated.groupingSets([["year", "month", "segment"], ["year", "month"]],
                               "year", "month", "segment")
            .agg(F.count(F.lit(1)).alias("days")))


def branch_activity(df: DataFrame) -> DataFrame:
    """Per branch (state, branch_id) of segment 1: first and last day, active,
    span, missing and all-zero days, total cases.

    ``df`` is the clean history, which holds one row per branch and day.
    """
    out = df.where((F.col("segment") == 1) & has_branch()).groupBy("state", "branch_id").agg(
        F.min("application_date").alias("first_date"),
        F.max("application_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.sum("case_count").alias("total_cases"),
        F.count_if(F.col("case_count") == 0).cast("int").alias("zero_days"))
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return out.select("state", "branch_id", "first_date", "last_date", "active_days",
                      span.alias("span_days"), (span - F.col("active_days")).alias("missing_days"),
                      "total_cases", "zero_days")


def zero_count_share(df: DataFrame) -> DataFrame:
    """Rows, zero-count rows and their share per segment and state."""
    out = df.groupBy("segment", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("case_count") == 0).alias("zero_rows"))
    return out.withColumn("zero_share", safe_ratio("zero_rows", "rows"))


def zone_daily_totals(df: DataFrame) -> DataFrame:
    """Cases and rows per day, segment and zone (null zone a group)."""
    return df.groupBy("application_date", "segment", "zone").agg(
        F.sum("case_count").alias("case_count"), F.count(F.lit(1)).alias("rows"))


def state_monthly_totals(df: DataFrame) -> DataFrame:
    """Cases, reporting days and distinct real branches per state, segment and
    month. One row per branch and month is formed first; it keeps its days as the
    bits of one number, so counting days needs no distinct rows."""
    branches = (df.withColumn("month", month_start("application_date"))
                .groupBy("state", "segment", "month", "branch_id")
                .agg(F.sum("case_count").alias("_cases"),
                     F.bit_or(F.expr("shiftleft(1L, day(application_date))")).alias("_days")))
    return branches.groupBy("state", "segment", "month").agg(
        F.sum("_cases").alias("case_count"),
        F.bit_count(F.bit_or("_days")).cast("long").alias("days"),
        F.count_if(has_branch()).alias("branches"))


def state_share_of_segment(df: DataFrame) -> DataFrame:
    """Each state's cases and share of its segment's total (null when 0)."""
    per_state = df.groupBy("segment", "state").agg(F.sum("case_count").alias("case_count"))
    totals = per_state.groupBy("segment").agg(F.sum("case_count").alias("_total"))
    return (per_state.join(F.broadcast(totals), "segment")
            .select("segment", "state", "case_count",
                    safe_ratio("case_count", "_total").alias("share")))


def branch_totals(df: DataFrame) -> DataFrame:
    """Total cases per segment-1 branch (state, branch_id) with a real id."""
    return (df.where((F.col("segment") == 1) & has_branch())
            .groupBy("state", "branch_id").agg(F.sum("case_count").alias("total_cases")))


def top_branches(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` branches with the most cases, ties by state then id.

    ``orderBy(...).limit(n)`` is a distributed top-k: each task keeps its own
    best ``n`` before anything moves, so only ``n`` rows per task are merged.
    """
    top = (branch_totals(df)
           .orderBy(F.col("total_cases").desc(), "state", "branch_id").limit(n))
    w = Window.orderBy(F.col("total_cases").desc(), "state", "branch_id")
    return top.select(F.row_number().over(w).alias("position"), "state", "branch_id",
                      "total_cases")


def late_arrivals(valid_rows: DataFrame, late_days: int = 2) -> DataFrame:
    """Per segment and application month: rows, rows arriving ``late_days`` or
    more days after their date (UTC calendar dates), their share, and the
    largest lateness."""
    lateness = F.datediff(utc_date("received_at"), "application_date")
    out = (valid_rows.withColumns({"month": month_start("application_date"), "_late": lateness})
           .groupBy("segment", "month")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_late") >= late_days).alias("late_rows"),
                F.max("_late").cast("int").alias("max_lateness_days")))
    return out.select("segment", "month", "rows", "late_rows",
                      safe_ratio("late_rows", "rows").alias("late_share"), "max_lateness_days")


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Groups of exactly equal rows (nulls equal) occurring more than once."""
    return (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def restatements(valid_rows: DataFrame) -> DataFrame:
    """Unit-days whose rows carry at least two different counts, with the first
    (earliest, ties to the smaller count) and final (latest, ties to the larger
    count) versions. Exact repeats count once."""
    unit = ["application_date", "segment", "state", "branch_id"]
    distinct_rows = valid_rows.where(identifies_unit()).distinct()
    out = distinct_rows.groupBy(*unit).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("case_count").alias("_lo"), F.max("case_count").alias("_hi"),
        F.min(F.struct("received_at", "case_count")).alias("_first"),
        F.max(F.struct("received_at", "case_count")).alias("_final"))
    return (out.where(F.col("_lo") != F.col("_hi"))
            .select(*unit, "versions",
                    F.col("_first.case_count").alias("first_count"),
                    F.col("_first.received_at").alias("first_received_at"),
                    F.col("_final.case_count").alias("final_count"),
                    F.col("_final.received_at").alias("final_received_at")))


def zone_rule_mismatches(df: DataFrame, rules=ZONE_RULES) -> DataFrame:
    """Rows whose state has a zone rule for their segment and whose recorded
    zone is null or different, counted per state, segment and recorded zone."""
    ruled = df.withColumn("rule_zone", rule_zone(rules))
    bad = ruled.where(F.col("rule_zone").isNotNull()
                      & (F.col("zone").isNull() | (F.col("zone") != F.col("rule_zone"))))
    return (bad.groupBy("state", "segment", F.col("zone").alias("given_zone"), "rule_zone")
            .agg(F.count(F.lit(1)).alias("rows")))


def branch_state_conflicts(repaired: DataFrame) -> DataFrame:
    """Segment-1 branch ids (other than 0) seen in two or more states, with the
    sorted states and the rows over them."""
    pairs = (repaired.where((F.col("segment") == 1) & (F.col("branch_id") != 0))
             .groupBy("branch_id", "state").agg(F.count(F.lit(1)).alias("_rows")))
    out = pairs.groupBy("branch_id").agg(
        F.sort_array(F.collect_list("state")).alias("states"),
        F.sum("_rows").alias("rows"))
    return out.where(F.size("states") >= 2)
