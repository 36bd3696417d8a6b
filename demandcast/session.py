"""Session settings and the shared storage location for written tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Session setting naming the folder under which jobs write their tables.
OUTPUT_DIR_KEY = "demandcast.output.dir"


def build_session(app_name: str = "demandcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting protects the joins from hot keys such as one
    very large state. On a cluster, leave ``master`` unset so spark-submit
    decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages there, so that a lost executor costs a recompute of
    one stage rather than of the whole plan. The folder must be visible to every
    executor (HDFS, object storage or a shared mount).
    """
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_value)
        return conf_value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``demandcast.output.dir`` if set, else a
    ``demandcast`` folder inside the shared checkpoint folder."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark) + "/demandcast"


def table_path(spark: SparkSession, name: str, source_dir: str) -> str:
    """Where job ``name`` writes its table when run over inputs in ``source_dir``.

    The folder name carries the source folder's base name and a short digest of
    its full path, so runs over different inputs never overwrite each other.
    """
    base = os.path.basename(os.path.normpath(source_dir)) or "root"
    digest = hashlib.md5(source_dir.encode("utf-8")).hexdigest()[:8]
    return f"{output_root(spark)}/tables/{name}/{base}-{digest}"
