"""Top-k and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The k rows with the greatest metric (NULL ranks first), ties broken by
    ``tie_break`` ascending with NULL last. Planned as a bounded top-k
    (TakeOrderedAndProject), never a global sort."""
    order = [F.col(metric).desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(int(k))


def rank_in_partition(df: DataFrame, partition: Sequence[str], metric: str,
                      name: str = "rank") -> DataFrame:
    """Rank rows within each partition by metric descending; ties share a
    rank and leave gaps (1, 1, 3). Apply after aggregating, so each window
    partition holds one row per group, not raw rows."""
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc())
    return df.withColumn(name, F.rank().over(w).cast("bigint"))


def top_n_with_ties(df: DataFrame, partition: Sequence[str], metric: str, n: int = 5,
                    name: str = "rank") -> DataFrame:
    """Rows ranked at most n within their partition; can exceed n on ties.
    The literal rank bound lets Spark cut each partition early."""
    return rank_in_partition(df, partition, metric, name).where(F.col(name) <= n)
