"""Stored tables: write a DataFrame as Parquet and read it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return a fresh read of what was written.

    Reading back cuts the lineage, so later plans start from stored files
    that survive executor loss.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The declared schema also reads back an empty result, which has no files.
    return df.sparkSession.read.schema(df.schema).parquet(path)
