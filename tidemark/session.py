"""Session settings shared by every job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution with skew handling,
# and a broadcast threshold so that AQE turns joins against small, measured tables
# (tick tables, partition lists) into broadcast joins at runtime.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """Create a local session for development and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor and the driver can reach, for data between steps.

    The cluster names it in ``spark.checkpoint.dir``. A session without that setting uses a
    folder in its warehouse, which executors share as well.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder, for job outputs and streaming checkpoints."""
    return os.path.join(shared_folder(spark), "tidemark", f"{name}-{uuid.uuid4().hex[:12]}")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, on any file system that Spark reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def materialize(df, name: str = "table"):
    """Write ``df`` as Parquet under the checkpoint folder and continue from the written copy.

    Used for derived tables that later steps read more than once (per-tick summaries,
    narrowed inputs of multi-branch operators), so the source log is scanned and decoded once.
    The written copy cuts the lineage, survives executor loss, and carries its real size,
    so the planner broadcasts it only when it is actually small.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    _MATERIALIZED.append(path)
    return spark.read.schema(df.schema).parquet(path)


_MATERIALIZED: list[str] = []


def release_materialized(spark: SparkSession) -> int:
    """Delete the folders :func:`materialize` wrote in this process; call once results are consumed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _MATERIALIZED:
        path = jvm.org.apache.hadoop.fs.Path(_MATERIALIZED.pop())
        removed += bool(path.getFileSystem(conf).delete(path, True))
    return removed
