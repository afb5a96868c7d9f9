r"""Pipe-delimited transfer text: headerless, unquoted, backslash-escaped.

In text, backslash becomes ``\\``, pipe ``\|``, line feed ``\n`` and carriage
return ``\r``; NULL is an empty field. Spark's CSV reader and writer cannot
express this escaping (they quote), so lines are built and split with
column expressions and read or written as plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kvitto.functions.numeric import strict_cast

# Tokens of an escaped field: an escape pair or a run of plain characters.
_TOKEN = r"\\.|[^\\]+"
# A field (escaped characters allowed) followed by its delimiter.
_FIELD = r"((?:[^|\\]++|\\.)*+)\|"


def escape_text(c: Column) -> Column:
    """Escape backslash, pipe, line feed and carriage return."""
    out = F.regexp_replace(c, r"\\", r"\\\\")
    out = F.regexp_replace(out, r"\|", r"\\|")
    out = F.regexp_replace(out, "\n", r"\\n")
    return F.regexp_replace(out, "\r", r"\\r")


def field_text(c: Column, data_type) -> Column:
    """The transfer text of one typed value; NULL becomes empty."""
    # Decimals print plainly with their full scale (26.4000); longs as digits.
    return F.coalesce(escape_text(c.cast("string")), F.lit(""))


def to_lines(df: DataFrame) -> Column:
    """One transfer line per row, fields in column order."""
    return F.concat_ws("|", *[field_text(F.col(f.name), f.dataType) for f in df.schema.fields])


def write_delimited(df: DataFrame, path: str) -> None:
    """Write rows as transfer text files under ``path``."""
    df.select(to_lines(df).alias("value")).write.mode("overwrite").text(path)


def unescape(field: Column) -> Column:
    """Undo the escaping in one pass, token by token."""
    tokens = F.regexp_extract_all(field, F.lit(_TOKEN), 0)
    plain = F.transform(tokens, lambda t: F.when(t == r"\n", F.lit("\n"))
                        .when(t == r"\r", F.lit("\r"))
                        .when(t.startswith("\\"), F.substring(t, 2, 1))
                        .otherwise(t))
    return F.array_join(plain, "")


def split_fields(line: Column) -> Column:
    """Raw (still escaped) fields of a line, split on unescaped pipes."""
    return F.regexp_extract_all(F.concat(line, F.lit("|")), F.lit(_FIELD), 1)


def _typed(text: Column, data_type, name: str) -> Column:
    t = data_type.simpleString()
    if t == "string":
        return text
    if t == "bigint":
        as_dec = strict_cast(text, "decimal(38,6)", name)
        whole = F.when(as_dec == F.floor(as_dec), as_dec.cast("bigint"))
        return F.when(text.isNull(), F.lit(None).cast("bigint")).when(
            whole.isNull(), F.raise_error(F.concat(F.lit(f"cannot convert {name}: "), text)).cast("bigint")
        ).otherwise(whole)
    return strict_cast(text, t, name)


def parse_lines(lines: DataFrame, schema: StructType, column: str = "value") -> DataFrame:
    """Typed rows from transfer lines by position; a wrong field count or an
    unconvertible field fails the load; an empty field is NULL."""
    n = len(schema.fields)
    fields = split_fields(F.col(column))
    checked = F.when(F.size(fields) != n, F.raise_error(
        F.concat(F.lit(f"expected {n} fields: "), F.col(column))).cast("array<string>")).otherwise(fields)
    staged = lines.select(checked.alias("_f"))
    out = []
    for i, f in enumerate(schema.fields):
        text = F.nullif(unescape(F.col("_f")[i]), F.lit(""))
        out.append(_typed(text, f.dataType, f.name).alias(f.name))
    return staged.select(*out)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read transfer text written by ``write_delimited`` back into typed rows."""
    return parse_lines(spark.read.text(path), schema)
