"""Bronze ingest: landed files become typed tables, one row per id.

Each landed file is an all-or-nothing batch: a single failing line rejects
the whole file. Surviving files apply in landing order (``landed_at``, then
``src_file``); within a file the line with the greatest ``modifyDate`` wins
(receipts). The sequential semantics reduce to a per-id maximum over that
apply order, computed in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvitto import schemas
from kvitto.operators.documents import apply_order, with_lineage
from kvitto.operators.joins import join_lookup
from kvitto.operators.upsert import latest_per_key


def rejected_files(conformed: DataFrame) -> DataFrame:
    """Distinct files holding at least one failing line."""
    return conformed.where(F.col("problem").isNotNull()).select("src_file").distinct()


def accepted_lines(conformed: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Non-blank lines of files that are not rejected."""
    rejected = rejected_files(conformed) if rejected is None else rejected
    good = conformed.where(~F.col("blank") & F.col("problem").isNull())
    return join_lookup(good, rejected, "src_file", "left_anti")


def survivors(conformed: DataFrame, collection: str, rejected: DataFrame | None = None) -> DataFrame:
    """Bronze rows with lineage: per id, the last applied accepted line."""
    cols = schemas.bronze_columns(collection)
    rows = with_lineage(accepted_lines(conformed, rejected)).select(*cols, *schemas.LINEAGE)
    return latest_per_key(rows, ["id"], apply_order(collection))


def bronze_view(stored: DataFrame, collection: str) -> DataFrame:
    """The published columns of a stored bronze table, lineage dropped."""
    return stored.select(*schemas.bronze_columns(collection))


def file_status(conformed: DataFrame, collection: str) -> DataFrame:
    """One row per landed file: loaded or rejected, with line and id counts."""
    nonblank = ~F.col("blank")
    per_file = conformed.groupBy("src_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.when(nonblank, True)).alias("lines"),
        F.count("problem").alias("bad_lines"),
        F.min(F.when(F.col("problem").isNotNull(),
                     F.format_string("line %d: %s", F.col("line_no"), F.col("problem_detail"))))
        .alias("first_problem"),
        F.count_distinct(F.when(nonblank & F.col("problem").isNull(), F.col("id"))).alias("ids"),
    )
    rejected = F.col("bad_lines") > 0
    return per_file.select(
        F.lit(collection).alias("collection"),
        "src_file",
        "landed_at",
        F.when(rejected, "rejected").otherwise("loaded").alias("status"),
        F.col("lines").cast("bigint").alias("lines"),
        F.when(rejected, F.lit(0)).otherwise(F.col("ids")).cast("bigint").alias("documents"),
        F.when(rejected, F.concat(F.col("bad_lines").cast("string"), F.lit(" failing line(s); first "),
                                  F.col("first_problem"))).alias("reason"),
    )


def landed_until(conformed: DataFrame, cutoff: Column) -> DataFrame:
    """Lines of files landed on or before a cutoff instant."""
    return conformed.where(F.col("landed_at") <= cutoff)
