"""Alarms for branches that stop reporting, raised while the history feed streams in.

A branch is silent once ``SILENCE`` hours have passed since its last prompt row, by the
clock of the feed: the latest prompt row of all branches. Every micro-batch writes, each
under its batch id,

- ``seen``: each branch's last prompt row, and whether its silence has raised an alarm,
- ``alarms``: the alarms that it raises, at once and whether or not the branch resumes,
- ``resumed``: the first prompt rows after a silence.

A batch reads only what the batch before it has stored. Replayed after a stop, it writes
the same again, so no alarm is lost or repeated. Older parts of ``seen`` are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.functions.dates import utc_date
from demandcast.operators.branches import BRANCH, branch_rows
from demandcast.sources.history import normalised_valid_rows
from demandcast.streaming.history_stream import read_history_stream

SILENCE, PROMPT_DAYS = 168, 7
SEEN = "state string, branch_id long, received_at timestamp, raised boolean"
ALARMS = "state string, branch_id long, last_received_at timestamp, alarm_at timestamp"
RESUMED = "state string, branch_id long, last_received_at timestamp, resumed_at timestamp"


def prompt_rows(raw: DataFrame) -> DataFrame:
    """``state, branch_id, received_at`` (repeats included) of valid rows of known branches that arrived within
    ``PROMPT_DAYS`` days of their date, never before it."""
    days = F.datediff(utc_date("received_at"), "application_date")
    return branch_rows(normalised_valid_rows(raw)).where(days.between(0, PROMPT_DAYS)).select(*BRANCH, "received_at")


def _stored(spark: SparkSession, root: str, table: str, batch_id: int, schema: str) -> DataFrame:
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{table}/batch={batch_id}")


def watch_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Raise the alarms that one micro-batch brings to light."""
    spark = batch.sparkSession
    seen = _stored(spark, root, "seen", batch_id - 1, SEEN)
    every = seen.unionByName(prompt_rows(batch).withColumn("raised", F.lit(False)))
    rows = every.groupBy(*BRANCH, "received_at").agg(F.max("raised").alias("raised"))
    clock = every.agg(F.max("received_at").alias("clock"))
    following = F.lead("received_at").over(Window.partitionBy(*BRANCH).orderBy("received_at"))
    alarm_at = F.col("received_at") + F.expr(f"INTERVAL {SILENCE} HOURS")
    silent = F.col("alarm_at") < F.coalesce("resumed_at", "clock")
    timeline = (rows.withColumns({"resumed_at": following, "alarm_at": alarm_at}).crossJoin(F.broadcast(clock))  # one row
                .withColumn("silent", silent).where("silent OR resumed_at IS NULL").persist())
    try:
        tables = {
            "alarms": timeline.where("silent AND NOT raised").select(*BRANCH, F.col("received_at").alias("last_received_at"), "alarm_at"),
            "resumed": timeline.where("silent AND resumed_at IS NOT NULL").select(
                *BRANCH, F.col("received_at").alias("last_received_at"), "resumed_at"),
            "seen": timeline.where("resumed_at IS NULL").select(*BRANCH, "received_at", F.col("silent").alias("raised")),
        }
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
    finally:
        timeline.unpersist()


def start_silence_watch(spark: SparkSession, landing: str, root: str, checkpoint: str, available_now: bool = True,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the watch over the landing folder, whose files come in order of ``received_at``.
    Its tables lie under ``root``."""
    writer = (read_history_stream(spark, landing, files_per_trigger).writeStream
              .foreachBatch(lambda df, bid: watch_batch(df, bid, root)).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_alarms(spark: SparkSession, root: str, branches: DataFrame) -> DataFrame:
    """Every alarm so far, when its branch resumed and whether it has closed."""
    alarms = spark.read.schema(ALARMS).parquet(f"{root}/alarms")
    resumed = spark.read.schema(RESUMED).parquet(f"{root}/resumed")
    register = (branches.select(F.upper(F.trim("state")).alias("state"), "branch_id", "closed_on")
                .groupBy(*BRANCH).agg(F.max("closed_on").alias("closed_on")))
    return (alarms.join(resumed, [*BRANCH, "last_received_at"], "left").join(register, BRANCH, "left")
            .select(*BRANCH, "last_received_at", "alarm_at", "resumed_at", "closed_on"))
