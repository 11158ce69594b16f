"""Spark session defaults and shared-folder lookup."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every courtline job relies on: adaptive execution (runtime join
# choice, partition coalescing and skew splitting), UTC as the session zone,
# Arrow for the few pandas hand-offs, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "courtline", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with courtline's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Folder for checkpoints and lineage-cutting tables.

    It must be visible to every executor, so it comes from the caller or from the
    cluster's ``spark.checkpoint.dir``; a machine-local default would break on a
    cluster.
    """
    if explicit:
        return explicit.rstrip("/")
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; pass a shared folder explicitly")
    return value.rstrip("/")


def warehouse_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Root folder for published tables: the caller's, else the session warehouse."""
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path, for one table of one run, in the shared checkpoint folder.

    Only a local session, whose tasks all run on this machine, may leave
    ``spark.checkpoint.dir`` unset; it then gets a fresh temporary folder.
    """
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.master.startswith("local["):
        return f"{tempfile.mkdtemp(prefix='run-')}/{name}"
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def task_count(spark: SparkSession, rows: int, rows_per_task: int = 500_000) -> int:
    """How many tasks share ``rows`` so that the memory of one doesn't grow with the table; every core gets one at least."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


def write_through(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    Later steps then read it instead of computing it again, also after executors
    are lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
