"""Joins that broadcast a side only after checking its size, and split hot
keys off before a shuffle join.

A broadcast copies a table to every executor, so it is used only when the
row count, measured here, is under a limit. Beyond it, keys that carry at
least ``1 / HOT_KEYS`` of the left rows are split off: there can be at most
``HOT_KEYS`` of them, so their slice of the lookup is small by construction
and is broadcast, while the remaining keys take an ordinary shuffle join in
which no key holds more than that share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow lookup table that are safe to copy to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
# A key is hot when it holds at least 1/HOT_KEYS of the left side's rows.
HOT_KEYS = 1_000


def join_lookup(left: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``left`` to a lookup table (unique or few rows per key).

    The lookup side should be narrow (project only the needed columns first)
    and cheap to count, e.g. a stored table or a filtered aggregate.
    """
    if how in ("right", "full", "full_outer", "outer"):
        return left.join(lookup, on, how)
    rows = lookup.count()
    if rows <= max_rows:
        return left.join(F.broadcast(lookup), on, how)
    if isinstance(on, str):
        return skew_split_join(left, lookup, on, how)
    return left.join(lookup, on, how)


def join_stored_keys(rows: DataFrame, keys: DataFrame, on: str | list[str], how: str = "left_semi") -> DataFrame:
    """Join ``rows`` to a narrow stored table with one row per key.

    ``rows`` may be wide: with few keys they stay where they are, otherwise they
    are shuffled once. They are never sorted, as sorting wide rows spills to disk.
    """
    few = keys.count() <= BROADCAST_ROW_LIMIT
    return rows.join(F.broadcast(keys) if few else keys.hint("shuffle_hash"), on, how)


def hot_keys(df: DataFrame, key: str, share_inverse: int = HOT_KEYS) -> DataFrame:
    """Keys holding at least ``1 / share_inverse`` of the rows: at most
    ``share_inverse`` rows, found with one partial aggregation."""
    total = df.count()
    threshold = max(1, -(-total // share_inverse))
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= threshold).select(key))


def skew_split_join(left: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Equi-join on one key with hot keys served from a broadcast slice of
    the lookup and all other keys through a shuffle join."""
    hot = F.broadcast(hot_keys(left, key).checkpoint())
    hot_left = left.join(hot, key, "left_semi")
    cold_left = left.join(hot, key, "left_anti")
    hot_lookup = F.broadcast(lookup.join(hot, key, "left_semi"))
    return hot_left.join(hot_lookup, key, how).unionByName(cold_left.join(lookup, key, how))
