"""Unnest receipt item lists held as JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvitto import schemas
from kvitto.functions.numeric import strict_cast


def item_ddl(keys) -> str:
    """Parse schema of one item, reading each listed key as raw text."""
    return "struct<" + ", ".join(f"`{k}`: string" for k in keys) + ">"


def parse_item_list(list_text: Column, keys) -> Column:
    """The item list as an array of structs of raw text values.

    An element that is not an object, such as a bare number, keeps its place
    and has no values. Lists holding one are parsed element by element.
    """
    parsed = F.from_json(list_text, f"array<{item_ddl(keys)}>")
    mixed = parsed.isNull() & (F.json_array_length(list_text) > 0)
    single = F.transform(F.from_json(list_text, "array<string>"), lambda e: F.from_json(e, item_ddl(keys)))
    return F.when(mixed, single).otherwise(parsed)


def typed_item_fields(item: Column, fields=schemas.ITEM_FIELDS) -> list[Column]:
    """Item columns with strict conversions, the ten silver ones by default."""
    out = []
    for key, name, spark_type in fields:
        raw = item[key]
        value = raw if spark_type == "string" else strict_cast(raw, spark_type, f"item {key}")
        out.append(value.alias(name))
    return out


def explode_items(df: DataFrame, list_col: str, keep: list[Column | str], keys) -> DataFrame:
    """One row per list element (inner unnest: empty lists give no rows),
    with ``item_position`` 0-based and ``item`` the element struct."""
    return df.select(*keep, F.posexplode(parse_item_list(F.col(list_col), keys)).alias("item_position", "item"))
