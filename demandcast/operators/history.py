"""Clean history: one current row per reporting unit and day, and its repair.

A *unit-day* is (date, segment, state, branch_id) for rows that identify their
reporting unit: any segment-2 row, or a segment-1 row whose branch_id is
neither null nor 0. Among a unit-day's rows the latest ``received_at`` wins,
ties to the larger count. Segment-1 rows without a usable branch id cannot be
told apart from distinct rows, so only exact repeats of them collapse.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.schemas import CLEAN_HISTORY

CLEAN_COLUMNS = [f.name for f in CLEAN_HISTORY.fields]
UNIT_DAY = ["application_date", "segment", "state", "branch_id"]


def dealt_out(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` shuffled by ``columns`` into as many partitions as the session sets for shuffles.

    Without a number Spark would merge them to fewer and larger ones, in which sorts and hash
    groups of a long history take more time and memory."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def identifies_unit() -> Column:
    """True when a row names its reporting unit (mergeable by unit-day)."""
    return (F.col("segment") == 2) | (F.coalesce(F.col("branch_id"), F.lit(0)) != 0)


def keep_current_rows(rows: DataFrame, keep=(), together=UNIT_DAY) -> DataFrame:
    """Collapse normalised valid rows to the clean history. Columns named in ``keep``,
    which must follow from the unit-day, stay beside it; ``rows`` are then shuffled by them.

    One aggregation does both jobs: rows that identify their unit group by
    unit-day; other rows group by all their columns, so only exact repeats
    merge. ``max`` of a (received_at, case_count, zone) struct picks the latest
    version, ties to the larger count.

    Few rows have several versions, so they are shuffled first, by the columns ``together``
    of the unit-day, and sorted once. What groups by these columns next needs no shuffle.
    Spark sorts by the first key's value before it compares whole rows; a hash of the
    unit-day there tells nearly all of them apart.
    """
    if not keep:
        rows = rows.repartition(*together)
    keyed = identifies_unit()

    def own(c: str) -> Column:
        return F.when(keyed, F.lit(None)).otherwise(F.col(c))

    grouped = (rows
               .groupBy(F.xxhash64(*UNIT_DAY).alias("_unit_day"), *UNIT_DAY, own("case_count").alias("_count"),
                        own("received_at").alias("_received"), own("zone").alias("_zone"), *keep)
               .agg(F.max(F.struct("received_at", "case_count", "zone")).alias("_v")))
    return grouped.select("application_date", "segment", "branch_id", "state",
                          F.col("_v.zone").alias("zone"),
                          F.col("_v.case_count").alias("case_count"),
                          F.col("_v.received_at").alias("received_at"), *keep)


# A (received_at, case_count) pair as one whole number that sorts alike. Counts of so many
# bits, received between 1827 and 2112, fit a long; all others take a decimal.
COUNT_BITS = 11
_LAST_COUNT = 2 ** COUNT_BITS - 1
_LAST_MICROS = 2 ** (63 - COUNT_BITS) - 1
_ABOVE_COUNTS = Decimal(10 ** 19)


def current_counts(rows: DataFrame) -> DataFrame:
    """The current count of each unit-day among normalised valid ``rows``: the unit-day and
    case count of every row that ``keep_current_rows`` keeps.

    Without the rest of the row, what decides is one number, so the groups need no sort.
    """
    count = F.col("case_count")
    # A missing arrival comes before all others.
    arrived = F.coalesce(F.unix_micros("received_at"), F.lit(-2 ** 62))
    short = count.between(0, _LAST_COUNT) & arrived.between(-_LAST_MICROS, _LAST_MICROS)

    def long_version(micros: Column, cases: Column) -> Column:
        return micros.cast("decimal(19,0)") * F.lit(_ABOVE_COUNTS) + cases.cast("decimal(19,0)")

    versions = rows.select(
        *UNIT_DAY, F.when(~identifies_unit(), F.struct("case_count", "received_at", "zone")).alias("_row"),
        F.when(short, F.shiftleft(arrived, COUNT_BITS) + count).alias("_short"),
        F.when(~short, long_version(arrived, count)).alias("_long"))
    latest = (dealt_out(versions, *UNIT_DAY).groupBy(*UNIT_DAY, "_row")
              .agg(F.max("_short").alias("_short"), F.max("_long").alias("_long")))
    short_count = F.col("_short").bitwiseAND(F.lit(_LAST_COUNT))
    widened = long_version(F.shiftright("_short", COUNT_BITS), short_count)
    return latest.select(*UNIT_DAY, F.when(F.col("_long").isNull(), short_count).otherwise(
        F.pmod(F.greatest("_long", widened), F.lit(_ABOVE_COUNTS))).cast("long").alias("case_count"))


# The zone that each state belongs to. ORISSA's rule applies
# to segment 2 only.
ZONE_RULES = [
    ("DELHI", None, "NORTH"), ("HARYANA", None, "NORTH"), ("PUNJAB", None, "NORTH"),
    ("UTTAR PRADESH", None, "NORTH"), ("UTTARAKHAND", None, "NORTH"),
    ("ASSAM", None, "EAST"), ("BIHAR", None, "EAST"), ("JHARKHAND", None, "EAST"),
    ("TRIPURA", None, "EAST"), ("WEST BENGAL", None, "EAST"),
    ("ANDHRA PRADESH", None, "SOUTH"), ("KARNATAKA", None, "SOUTH"), ("KERALA", None, "SOUTH"),
    ("TAMIL NADU", None, "SOUTH"), ("TELANGANA", None, "SOUTH"), ("ORISSA", 2, "SOUTH"),
    ("GUJARAT", None, "WEST"), ("MAHARASHTRA", None, "WEST"),
    ("CHHATTISGARH", None, "CENTRAL"), ("MADHYA PRADESH", None, "CENTRAL"),
]

# Surrogate branch id per state for rows whose branch id is missing (null or 0).
# MAHARASHTRA and TRIPURA share 252.
BRANCH_SURROGATES = [
    ("ASSAM", 256), ("BIHAR", 218), ("CHHATTISGARH", 86), ("GUJARAT", 275),
    ("HARYANA", 276), ("JHARKHAND", 106), ("KARNATAKA", 122), ("KERALA", 83),
    ("MADHYA PRADESH", 148), ("MAHARASHTRA", 252), ("ORISSA", 166), ("PUNJAB", 274),
    ("TAMIL NADU", 272), ("TRIPURA", 252), ("UTTAR PRADESH", 273), ("WEST BENGAL", 44),
]


def _literal_map(pairs) -> Column:
    flat = []
    for k, v in pairs:
        flat += [F.lit(k), F.lit(v)]
    return F.create_map(*flat)


def rule_zone(rules=ZONE_RULES) -> Column:
    """The zone the rules give a row's (state, segment), or NULL without a rule.

    Rules become literal map lookups evaluated inside generated code: no join,
    no shuffle, no broadcast, whatever the size of the history. A rule with a
    segment beats a rule for any segment. Overlapping rules are rejected.
    """
    seen = set()
    for state, segment, _ in rules:
        if (state, segment) in seen:
            raise ValueError(f"overlapping zone rules for {state!r}, segment {segment!r}")
        seen.add((state, segment))
    specific = _literal_map([(f"{s}|{g}", z) for s, g, z in rules if g is not None])
    general = _literal_map([(s, z) for s, g, z in rules if g is None])
    key = F.concat_ws("|", F.col("state"), F.col("segment").cast("string"))
    lookup_specific = F.try_element_at(specific, key) if any(g is not None for _, g, _ in rules) \
        else F.lit(None).cast("string")
    lookup_general = F.try_element_at(general, F.col("state")) if any(g is None for _, g, _ in rules) \
        else F.lit(None).cast("string")
    return F.coalesce(lookup_specific, lookup_general)


def apply_zone_rules(df: DataFrame, rules=ZONE_RULES) -> DataFrame:
    """Overwrite ``zone`` where a rule matches (even a present zone); other
    rows keep theirs, null included. One output row per input row."""
    return df.withColumn("zone", F.coalesce(rule_zone(rules), F.col("zone")))


def apply_branch_surrogates(df: DataFrame, surrogates=BRANCH_SURROGATES) -> DataFrame:
    """A null or 0 ``branch_id`` becomes its state's surrogate, or 0 without one."""
    lookup = F.try_element_at(_literal_map(surrogates), F.col("state")).cast("long")
    missing = F.coalesce(F.col("branch_id"), F.lit(0)) == 0
    return df.withColumn("branch_id",
                         F.when(missing, F.coalesce(lookup, F.lit(0).cast("long")))
                         .otherwise(F.col("branch_id")))


def repair_history(clean: DataFrame, zone_rules=ZONE_RULES,
                   surrogates=BRANCH_SURROGATES) -> DataFrame:
    """Zone rules then branch surrogates; columns and row count unchanged."""
    return (clean.transform(lambda d: apply_zone_rules(d, zone_rules))
            .transform(lambda d: apply_branch_surrogates(d, surrogates))
            .select(*CLEAN_COLUMNS))


PARTITION_COLUMN = "application_month"
#: The stored history is partitioned by month and, within it, by a hash of the unit.
LAYOUT = [PARTITION_COLUMN, "unit_bucket"]
BUCKETS = 8

#: The stored clean history: clean columns plus the partition columns.
STORED_SCHEMA = T.StructType([*CLEAN_HISTORY.fields, T.StructField(LAYOUT[0], T.StringType()),
                              T.StructField(LAYOUT[1], T.IntegerType())])


def with_partition(df: DataFrame) -> DataFrame:
    """Add the application month, the storage partition of dated tables."""
    return df.withColumn(PARTITION_COLUMN, F.date_format(F.trunc("application_date", "month"),
                                                         "yyyy-MM"))


def laid_out(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``LAYOUT``, shuffled so that each stored partition comes
    from one task and so is one file, however many tasks there are."""
    bucket = F.pmod(F.xxhash64("state", "branch_id"), F.lit(BUCKETS)).cast("int")
    return dealt_out(with_partition(rows).withColumn(LAYOUT[1], bucket), *LAYOUT)


#: The valid rows of every delivery, as stored: clean columns, layout and delivery number.
VERSIONS_SCHEMA = T.StructType([*STORED_SCHEMA.fields, T.StructField("delivery", T.LongType())])


def merge_delivery(spark, table_path: str, versions_path: str, rows: DataFrame, delivery: int) -> list[str]:
    """Merge the normalised valid ``rows`` of one delivery into the clean history at
    ``table_path`` (Parquet, partitioned by ``LAYOUT``); returns the months touched.

    All valid rows are kept at ``versions_path`` by partition and delivery number. The
    partitions that a delivery touches, one bucket for a single late row, are rebuilt from
    there and replaced; others are neither read nor written. The clean table is never its own
    source, so a stop at any point loses nothing: merging the same delivery again replaces its
    stored rows by equal ones and rebuilds the same partitions in full.
    """
    kept = laid_out(rows.select(*CLEAN_COLUMNS)).withColumn("delivery", F.lit(delivery).cast("long"))
    (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*LAYOUT, "delivery").parquet(versions_path))
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(versions_path)
    place = F.concat_ws("/", *LAYOUT)  # of partition columns only, so Spark reads just these
    touched = [r[0] for r in versions.where(F.col("delivery") == delivery).select(place).distinct().collect()]
    if touched:
        rebuilt = keep_current_rows(dealt_out(versions.where(place.isin(touched)), *LAYOUT), LAYOUT)
        (rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*LAYOUT).parquet(table_path))
    return sorted({t.split("/")[0] for t in touched})
