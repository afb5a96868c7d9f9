"""Flatten nested structs into dotted top-level columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(schema: StructType, parent: Column | None, prefix: str, sep: str) -> list[Column]:
    out = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`") if parent is None else parent.getField(field.name)
        name = f"{prefix}{sep}{field.name}" if prefix else field.name
        if isinstance(field.dataType, StructType):
            out.extend(_leaves(field.dataType, col, name, sep))
        else:
            out.append(col.alias(name))
    return out


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """One column per leaf of every nested struct, named by its path
    (``_id.$oid``); arrays and maps stay whole. One projection, no shuffle."""
    return df.select(*_leaves(df.schema, None, "", sep))
