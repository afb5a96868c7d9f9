"""Partition-count guards."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small_input(df: DataFrame, factor: int = 2) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task
    slots (one large row group, a few files) before CPU-heavy per-row work.

    Large inputs already split into many more partitions than slots and pass
    through untouched, so no shuffle is added at scale.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan as it is
        return df
    if parts * factor <= slots:
        return df.repartition(slots)
    return df
