"""Version history of landed documents: repeats, late versions, status
transitions and the change history of users (who carry no modify date)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvitto import schemas
from kvitto.functions.json import is_json_object, json_text, wrapped_date, wrapped_oid
from kvitto.operators.documents import _long_from_text
from kvitto.operators.upsert import latest_per_key
from kvitto.plans.bronze import accepted_lines


def version_lines(receipt_lines: DataFrame) -> DataFrame:
    """Receipt lines that are JSON objects with a text id, whatever their
    file's outcome: id, modifyDate (NULL when absent or unreadable), status."""
    raw = F.from_json("body", "`_id` string, `modifyDate` string, `rewardsReceiptStatus` string")
    parsed = receipt_lines.where(is_json_object(F.col("body"))).select(
        "src_file", "line_no", "landed_at", raw.alias("r"))
    return parsed.select(
        "src_file", "line_no", "landed_at",
        wrapped_oid(F.col("r._id")).alias("id"),
        _long_from_text(wrapped_date(F.col("r.modifyDate"))).alias("modifyDate"),
        F.col("r.rewardsReceiptStatus").alias("status"),
    ).where(F.col("id").isNotNull())


def late_versions_report(versions: DataFrame) -> DataFrame:
    """Lines whose modifyDate is below the newest one seen for the same id in
    strictly earlier files (landing order), so an upsert would regress."""
    dated = versions.where(F.col("modifyDate").isNotNull())
    per_file = dated.groupBy("id", "landed_at", "src_file").agg(F.max("modifyDate").alias("file_max"))
    earlier = (Window.partitionBy("id").orderBy("landed_at", "src_file")
               .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_file.select("id", "landed_at", "src_file",
                            F.max("file_max").over(earlier).alias("newest_seen"))
    joined = dated.join(prior.where(F.col("newest_seen").isNotNull()), ["id", "landed_at", "src_file"])
    return joined.where(F.col("modifyDate") < F.col("newest_seen")).select(
        F.col("id").alias("receipt_id"), "src_file", "line_no", "modifyDate", "newest_seen")


def receipt_version_history(versions: DataFrame) -> DataFrame:
    """Per receipt id: lines, distinct versions and statuses, modify range,
    and whether a version landed after a newer one."""
    late = late_versions_report(versions).select(F.col("receipt_id").alias("id")).distinct() \
        .withColumn("late", F.lit(True))
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("modifyDate").cast("bigint").alias("versions"),
        F.min("modifyDate").alias("min_modify"),
        F.max("modifyDate").alias("max_modify"),
        F.count_distinct("status").cast("bigint").alias("statuses"))
    return per_id.join(late, "id", "left").select(
        F.col("id").alias("receipt_id"), "lines", "versions", "min_modify", "max_modify", "statuses",
        F.coalesce("late", F.lit(False)).alias("out_of_order"))


def status_transitions(versions: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive distinct versions.

    Versions are first reduced to distinct (id, modifyDate, status), so a
    receipt re-sent many times adds no window rows.
    """
    pairs = versions.where(F.col("modifyDate").isNotNull()).select("id", "modifyDate", "status").distinct()
    w = Window.partitionBy("id").orderBy("modifyDate", F.col("status").asc_nulls_first())
    stepped = pairs.select("id", F.lag("status").over(w).alias("from_status"),
                           F.col("status").alias("to_status"), F.row_number().over(w).alias("n"))
    moves = stepped.where((F.col("n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moves.groupBy("from_status", "to_status").agg(
        F.count_distinct("id").cast("bigint").alias("receipts"),
        F.count(F.lit(1)).cast("bigint").alias("transitions"))


def user_history(staged_users: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Every distinct stored state of each user with the landing times it was
    current. A version starts when applying a file changes the stored row."""
    cols = schemas.bronze_columns("users")
    lines = accepted_lines(staged_users, rejected)
    per_file = latest_per_key(lines.select(*cols, "landed_at", "src_file", "line_no"),
                              ["id", "landed_at", "src_file"], [F.col("line_no")])
    w = Window.partitionBy("id").orderBy("landed_at", "src_file")
    changed = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in cols if c != "id"])
    first = F.row_number().over(w) == 1
    marked = per_file.select(*cols, "landed_at", "src_file", (first | changed).alias("starts"))
    versions = marked.where("starts")
    wv = Window.partitionBy("id").orderBy("landed_at", "src_file")
    return versions.select(*cols, F.col("landed_at").alias("valid_from"),
                           F.lead("landed_at").over(wv).alias("valid_to"))


def duplicate_documents_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Landed lines whose exact text occurs more than once per collection.

    Grouping is on the text itself, with partial aggregation so a line
    repeated very often collapses before the shuffle; the id is parsed only
    once per repeated text.
    """
    parts = [lines.where(~F.col("body").rlike(r"^\s*$")).select(
        F.lit(c).alias("collection"), "body", "src_file", "landed_at") for c, lines in feeds.items()]
    lines = reduce(DataFrame.unionByName, parts)
    groups = lines.groupBy("collection", "body").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_distinct("src_file").cast("bigint").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed")).where(F.col("copies") > 1)
    doc_id = F.when(is_json_object(F.col("body")), wrapped_oid(json_text(F.col("body"), "_id")))
    return groups.select("collection", "body", doc_id.alias("doc_id"), "copies", "files",
                         "first_landed", "last_landed")
