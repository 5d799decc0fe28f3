"""Spark session and shared-folder helpers.

Every job here is a plain DataFrame transformation; this module only builds a
session with the settings the jobs assume (UTC clock, adaptive execution) and
finds the shared folder where jobs that must persist results write them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps are read and bucketed in UTC, and
# adaptive execution re-plans joins, coalesces small shuffles and splits skew.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_KEY = "etalage.output.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "etalage") -> SparkSession:
    """Return a session with the shop-analytics settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be set by the deployment; only a local session may
    fall back to a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="etalage-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables.

    Uses the session setting etalage.output.dir when present, else a folder
    beside the checkpoints in the shared checkpoint location.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    # getCheckpointDir appends a per-application folder; results go beside it.
    return f"{root}/etalage-output"


def new_output_path(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of a job's outputs."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so local folders can be listed in tests."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "checkpoint_dir", "output_root", "new_output_path",
           "local_path", "SESSION_SETTINGS", "OUTPUT_DIR_KEY"]
