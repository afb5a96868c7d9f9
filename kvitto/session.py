"""Session settings and the shared working folder used for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution for
# skewed keys, and whole-table rewrites.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A rewrite replaces every partition, so no month keeps stale rows.
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Stored lines and item lists repeat their keys; this takes much less room than the default.
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume; returns the same session."""
    for key, value in JOB_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a static or locked setting keeps its cluster value
            pass
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own; a cluster must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="kvitto-")
        spark.conf.set("spark.checkpoint.dir", folder)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        pass
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder (not yet created)."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
