"""Silver line items and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvitto import schemas
from kvitto.functions.dates import epoch_ms_to_date, month_start, months_before
from kvitto.operators.items import explode_items, typed_item_fields
from kvitto.operators.joins import join_lookup

# Binary logarithm of the most buyers that a stored sketch holds one by one.
SKETCH_SIZE = 14
ITEM_KEYS = [key for key, _, _ in schemas.ITEM_FIELDS]


def receipt_item_id(receipt_id, position):
    """Stable item id: the receipt id and 0-based position."""
    return F.concat_ws("#", receipt_id, position.cast("string"))


def build_receipt_items(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Flatten bronze receipts into one row per list element.

    Receipts with an empty list are dropped before the user join, the user
    side is narrowed to three columns and broadcast only when its size allows
    (the receipt side can hold one very active account).
    """
    r = receipts.where(F.json_array_length("rewardsReceiptItemList") > 0).select(
        "id", "rewardsReceiptStatus", "purchaseDate", "finishedDate", "createDate",
        "userId", "rewardsReceiptItemList")
    u = users.select(F.col("id").alias("userId"), F.col("active").alias("user_active"),
                     F.col("createdDate").alias("user_created_ms"))
    joined = join_lookup(r, u, "userId", "left")
    exploded = explode_items(joined, "rewardsReceiptItemList", [
        "id", "rewardsReceiptStatus", "purchaseDate", "finishedDate", "createDate", "userId",
        "user_active", "user_created_ms"], ITEM_KEYS)
    return exploded.select(
        receipt_item_id(F.col("id"), F.col("item_position")).alias("receipt_item_id"),
        F.col("id").alias("receipt_id"),
        F.col("item_position").cast("int").alias("item_position"),
        "rewardsReceiptStatus",
        epoch_ms_to_date("purchaseDate").alias("purchase_date"),
        epoch_ms_to_date("finishedDate").alias("finish_date"),
        epoch_ms_to_date("createDate").alias("create_date"),
        F.col("userId").alias("user_id"),
        "user_active",
        epoch_ms_to_date("user_created_ms").alias("user_create_date"),
        *typed_item_fields(F.col("item")),
    )


def with_purchase_month(items: DataFrame) -> DataFrame:
    return items.withColumn("purchase_month", month_start("purchase_date"))


def items_by_month(items: DataFrame) -> DataFrame:
    """The columns stored in the month-partitioned layout."""
    return with_purchase_month(items).select(
        "receipt_id", "item_position", "purchase_date", "purchase_month", "final_price")


def retain_recent_months(items: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Items purchased on or after ``as_of`` minus ``months``; no upper bound.

    When the items are stored by purchase month the month predicate prunes
    whole folders before the exact day filter runs.
    """
    cutoff = months_before(as_of, months)
    kept = items
    if "purchase_month" in items.columns:
        kept = kept.where(F.col("purchase_month") >= month_start(cutoff))
    return kept.where(F.col("purchase_date") >= cutoff)


def gold_brand_month(items: DataFrame) -> DataFrame:
    """Receipts, lines, spend and units per purchase month and brand code."""
    return with_purchase_month(items).groupBy("purchase_month", "brand_code").agg(
        F.count_distinct("receipt_id").alias("receipts"),
        F.count(F.lit(1)).alias("item_lines"),
        F.sum("final_price").cast(schemas.SUM_DEC).alias("total_spend"),
        F.sum("qty_purchased").cast("bigint").alias("total_quantity"),
    )


def brand_month_figures(items: DataFrame) -> DataFrame:
    """``gold_brand_month`` with ``buyers``, a sketch of the distinct users.

    Sketches of several months unite to one of all their buyers. They are exact up to
    ``2 ** SKETCH_SIZE`` buyers and beyond that within about 1%."""
    sketches = with_purchase_month(items).groupBy("purchase_month", "brand_code").agg(
        F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("_buyers")).withColumnsRenamed({"purchase_month": "_month", "brand_code": "_code"})
    same = F.col("purchase_month").eqNullSafe(F.col("_month")) & F.col("brand_code").eqNullSafe(F.col("_code"))
    return gold_brand_month(items).join(sketches, same).drop("_month", "_code").withColumnRenamed("_buyers", "buyers")


def unique_cpg_brands(brands: DataFrame) -> DataFrame:
    """Brands whose cpg id is carried by exactly one brand."""
    return (brands.where(F.col("cpgId").isNotNull()).groupBy("cpgId")
            .agg(F.count(F.lit(1)).alias("n"), F.first("name", ignorenulls=False).alias("brand_name"),
                 F.first("category", ignorenulls=False).alias("category_name"))
            .where(F.col("n") == 1).drop("n"))


def enrich_items_with_brand(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Items with brand name and category where the cpg id names one brand."""
    lookup = unique_cpg_brands(brands).withColumnRenamed("cpgId", "brand_cpg_id")
    return join_lookup(items, lookup, "brand_cpg_id", "left").select(
        "receipt_id", "item_position", "brand_cpg_id", "brand_name", "category_name",
        *[c for c in items.columns if c not in ("receipt_id", "item_position", "brand_cpg_id")])


def brand_link_repair(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Items whose cpg id several brands share, with the brand that their brand
    code names, where exactly one brand of the catalog carries that code."""
    shared = (brands.where(F.col("cpgId").isNotNull()).groupBy(F.col("cpgId").alias("brand_cpg_id"))
              .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("brand_cpg_id"))
    named = (brands.where(F.col("brandCode").isNotNull()).groupBy(F.col("brandCode").alias("brand_code"))
             .agg(F.count(F.lit(1)).alias("n"), F.first("id").alias("brand_id"), F.first("name").alias("brand_name"))
             .where("n = 1").drop("n"))
    coded = items.where("brand_cpg_id IS NOT NULL AND brand_code IS NOT NULL").select(
        "receipt_id", "item_position", "brand_cpg_id", "brand_code")
    return join_lookup(join_lookup(coded, shared, "brand_cpg_id"), named, "brand_code").select(
        "receipt_id", "item_position", "brand_cpg_id", "brand_code", "brand_id", "brand_name")
