"""Strict casts and money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_cast(text: Column, spark_type: str, what: str) -> Column:
    """Cast text, failing the job on a value that does not convert.

    NULL stays NULL. Unlike a plain cast this behaves the same whether or not
    ANSI mode is on.
    """
    value = text.try_cast(spark_type)
    return F.when(text.isNull(), F.lit(None).cast(spark_type)).when(
        value.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert {what}: "), text)).cast(spark_type),
    ).otherwise(value)


def round_money(x: Column, scale: int = 2) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(x, scale)
