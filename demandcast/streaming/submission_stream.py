"""The live leaderboard: validate, score and rank uploads as they stream in.

Two landing folders feed it, one of submissions rows and one of forecast
rows, in any order relative to each other: a file's rows may land before or
after its submissions row, and over several micro-batches. Both streams are
unioned into one event stream and stored per (bucket, batch id), where the
bucket is a hash of the submission id; a replayed batch overwrites its own
partitions. After storing a batch, the submissions it touched, and no others, are
validated and scored from all their stored rows. Results are stored by batch id, and a
submission's latest one counts; the leaderboard is then ranked again from them. Results are therefore a function of the stored input only,
so a restart from the checkpoint neither loses nor double-counts an upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from demandcast.operators import competition as comp
from demandcast.schemas import FORECAST_ROWS, SUBMISSIONS
from demandcast.sources.tables import stream_table

BUCKET = "bucket"

RESULT_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("public_score", T.DoubleType()),
    T.StructField("private_score", T.DoubleType()),
    T.StructField("overall_score", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])

LEADERBOARD_COLUMNS = ["rank", "team_id", "team_name", "submission_id", "public_score",
                       "submissions"]


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("submission_id"), F.lit(buckets)).cast("int"))


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType()),
                         T.StructField("batch_id", T.LongType())])


def read_events(spark: SparkSession, submissions_landing: str, rows_landing: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """Both landing folders as one stream, with ``kind`` naming the source. A micro-batch
    takes all files that have landed, or ``files_per_trigger`` of each folder."""
    subs = stream_table(spark, submissions_landing, SUBMISSIONS, files_per_trigger).withColumn("kind", F.lit("submission"))
    rows = stream_table(spark, rows_landing, FORECAST_ROWS, files_per_trigger).withColumn("kind", F.lit("row"))
    return subs.unionByName(rows, allowMissingColumns=True)


class LeaderboardSink:
    """The ``foreachBatch`` function and the tables it maintains under ``root``."""

    def __init__(self, root: str, dimension: DataFrame, teams: DataFrame, buckets: int = 64):
        self.root = root.rstrip("/")
        self.dimension = dimension
        self.teams = teams
        self.buckets = buckets

    @property
    def submissions_path(self) -> str:
        return f"{self.root}/submissions"

    @property
    def rows_path(self) -> str:
        return f"{self.root}/forecast_rows"

    @property
    def results_path(self) -> str:
        return f"{self.root}/results"

    @property
    def leaderboard_path(self) -> str:
        return f"{self.root}/leaderboard"

    def _store(self, events: DataFrame, kind: str, schema: T.StructType, path: str,
               batch_id: int) -> None:
        part = events.where(F.col("kind") == kind).select(*schema.names, BUCKET)
        (part.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET, "batch_id")
         .parquet(path))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = _with_bucket(batch, self.buckets).persist()
        try:
            touched = [r[0] for r in events.select(BUCKET).distinct().collect()]
            changed = events.select("submission_id").distinct().checkpoint()
            if not touched:
                return
            self._store(events, "submission", SUBMISSIONS, self.submissions_path, batch_id)
            self._store(events, "row", FORECAST_ROWS, self.rows_path, batch_id)
        finally:
            events.unpersist()
        in_touched = F.col(BUCKET).isin(touched)
        subs = (spark.read.schema(_stored_schema(SUBMISSIONS)).parquet(self.submissions_path)
                .where(in_touched).join(changed, "submission_id", "left_semi"))
        rows = (spark.read.schema(_stored_schema(FORECAST_ROWS)).parquet(self.rows_path)
                .where(in_touched).join(changed, "submission_id", "left_semi"))
        checks = comp.submission_checks(rows, self.dimension)
        status = comp.validate(subs, checks)
        scores = comp.score(subs, checks).drop("team_id", "submitted_at")
        results = (subs.select("submission_id", "submitted_at")
                   .join(status, "submission_id")
                   .join(scores, "submission_id", "left")
                   .select(*RESULT_SCHEMA.names[:-1], F.lit(batch_id).cast("long").alias("batch_id")))
        (results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.results_path))
        self.refresh_leaderboard(spark)

    def results(self, spark: SparkSession) -> DataFrame:
        """The latest result of every submission."""
        stored = spark.read.schema(RESULT_SCHEMA).parquet(self.results_path)
        latest = F.max_by(F.struct(*stored.columns), "batch_id").alias("latest")
        return stored.groupBy("submission_id").agg(latest).select("latest.*")

    def refresh_leaderboard(self, spark: SparkSession) -> None:
        valid = self.results(spark).where(F.col("status") == "valid")
        board = comp.public_leaderboard(valid, self.teams).select(*LEADERBOARD_COLUMNS)
        board.write.mode("overwrite").parquet(self.leaderboard_path)

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.leaderboard_path).select(*LEADERBOARD_COLUMNS)


def start_leaderboard(spark: SparkSession, submissions_landing: str, rows_landing: str,
                      sink: LeaderboardSink, checkpoint: str, available_now: bool = True,
                      files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the live leaderboard stream."""
    writer = (read_events(spark, submissions_landing, rows_landing, files_per_trigger)
              .writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()
