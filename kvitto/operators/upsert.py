"""Keep one row per key: the survivor of landed batches applied in order.

Applying files one after another, each replacing the stored row of every id
it carries, leaves per id the row of the last applied line. That is a
per-key maximum over the apply order, so the whole load is one aggregation
(with map-side partial aggregation, which also tames a hot key) instead of a
driver loop over files. Replaying a file changes nothing, because the
maximum is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (DISTINCT ON).

    ``order`` should make rows unique within a key so the result is
    deterministic.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order))
    return (df.groupBy(*keys).agg(best.alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in payload]))
