"""Bronze tables to and from the pipe-delimited transfer format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kvitto import schemas
from kvitto.sources.delimited import parse_lines, to_lines, write_delimited


def bronze_schema(collection: str) -> StructType:
    return StructType.fromDDL(schemas.bronze_ddl(collection))


def export_bronze(spark: SparkSession, bronze: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each bronze table as transfer text under ``folder/<collection>``
    and return (collection, id, line) read back from the written text."""
    parts = []
    for collection, df in bronze.items():
        path = f"{folder}/{collection}"
        write_delimited(df.select(*schemas.bronze_columns(collection)), path)
        lines = spark.read.text(path)
        first = F.regexp_extract("value", r"^((?:[^|\\]|\\.)*)", 1)
        parts.append(lines.select(F.lit(collection).alias("collection"),
                                  first.alias("_id_text"), F.col("value").alias("line")))
    out = reduce(DataFrame.unionByName, parts)
    # The id is the first field; ids carry no escapes in practice, but unescape anyway.
    from kvitto.sources.delimited import unescape
    return out.select("collection", unescape(F.col("_id_text")).alias("id"), "line")


def bronze_lines(bronze: DataFrame, collection: str) -> DataFrame:
    """Transfer lines of one bronze table without writing them."""
    df = bronze.select(*schemas.bronze_columns(collection))
    return df.select(to_lines(df).alias("value"))


def load_transfer(spark: SparkSession, path: str, collection: str = "receipts") -> DataFrame:
    """Typed bronze rows from transfer text, by position."""
    return parse_lines(spark.read.text(path), bronze_schema(collection))
