"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs that publish tables or keep streaming state need a folder every executor
can reach. That is the cluster's checkpoint folder (``spark.checkpoint.dir``);
the library reads it from the session and never invents a machine-local path.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession


def local_session(app_name: str = "cuenca", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that write state need a shared folder")


def published_dir(spark: SparkSession, job: str, root: str) -> str:
    """Where a job publishes what it makes of the tables under ``root``: the same place on every run."""
    return f"{shared_dir(spark)}/cuenca-published/{job}-{zlib.crc32(root.rstrip('/').encode()):08x}"


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/cuenca-work/{job}-{uuid.uuid4().hex[:12]}"
