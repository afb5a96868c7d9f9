"""Data-quality checks. Each returns the offending rows: empty means pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvitto import schemas
from kvitto.functions.json import list_is_empty
from kvitto.functions.numeric import strict_cast
from kvitto.operators.items import explode_items, parse_item_list, typed_item_fields
from kvitto.operators.joins import join_lookup


def _non_empty(receipts: DataFrame) -> DataFrame:
    return receipts.where(F.json_array_length("rewardsReceiptItemList") > 0)


def item_review_queue(receipts: DataFrame) -> DataFrame:
    """Items marked for review or corrected by the user, with the recorded
    values beside the user's."""
    items = explode_items(_non_empty(receipts), "rewardsReceiptItemList", ["id", "rewardsReceiptStatus"],
                          [key for key, _, _ in schemas.REVIEW_FIELDS])
    typed = items.select(F.col("id").alias("receipt_id"), F.col("item_position").cast("int").alias("item_position"),
                         "rewardsReceiptStatus", *typed_item_fields(F.col("item"), schemas.REVIEW_FIELDS))
    return typed.where("needs_review OR flagged_new_item OR flagged_barcode IS NOT NULL "
                       "OR flagged_price IS NOT NULL OR flagged_quantity IS NOT NULL")


def check_users_without_create_date(users: DataFrame, items: DataFrame) -> DataFrame:
    """Users whose ids appear on items carrying no user creation date.

    Kept as the orphan check is specified: since items take the date
    from the same users, this finds users stored without ``createdDate``.
    """
    undated = (items.where(F.col("user_create_date").isNull() & F.col("user_id").isNotNull())
               .select(F.col("user_id").alias("id")).distinct())
    return users.join(undated, "id", "left_semi").select(*schemas.bronze_columns("users"))


def check_orphan_users(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Receipt user ids with no row in the users table, with receipt counts."""
    per_user = (receipts.where(F.col("userId").isNotNull())
                .groupBy(F.col("userId").alias("user_id"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("receipts")))
    known = users.select(F.col("id").alias("user_id"))
    return per_user.join(known, "user_id", "left_anti")


def check_empty_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts whose list is NULL, or empty while a purchase date is set
    (AND binds tighter than OR, so the date test applies only to empty lists)."""
    lst = F.col("rewardsReceiptItemList")
    hit = lst.isNull() | (list_is_empty(lst) & F.col("purchaseDate").isNotNull())
    return receipts.where(hit).select("id", "rewardsReceiptStatus", "purchaseDate")


def check_finished_empty_receipts(receipts: DataFrame) -> DataFrame:
    """Finished, dated receipts carrying no items."""
    lst = F.col("rewardsReceiptItemList")
    hit = ((lst.isNull() | list_is_empty(lst)) & F.col("purchaseDate").isNotNull()
           & (F.col("rewardsReceiptStatus") == "FINISHED"))
    return receipts.where(hit).select("id", "purchaseDate")


def item_rollup(items: DataFrame) -> DataFrame:
    """Per receipt: summed spend, line count and summed units of its items."""
    return items.groupBy("receipt_id").agg(
        F.sum("final_price").cast(schemas.SUM_DEC).alias("item_spend"),
        F.count(F.lit(1)).cast("bigint").alias("item_lines"),
        F.sum("qty_purchased").cast("bigint").alias("item_units"))


def _headers(receipts: DataFrame) -> DataFrame:
    return receipts.select(F.col("id").alias("receipt_id"), "totalSpent", "purchasedItemCount",
                           "rewardsReceiptItemList")


def check_spend_reconciles(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Receipts whose header total differs from their summed item prices."""
    joined = item_rollup(items).join(_headers(receipts), "receipt_id", "inner")
    return joined.where(F.col("totalSpent") != F.col("item_spend")).select(
        "receipt_id", "totalSpent", F.col("item_spend").alias("item_total_spent"))


def receipt_points_reconciliation(receipts: DataFrame) -> DataFrame:
    """Receipts whose header points differ from the sum of their items' points.

    Each list is summed within its row, so nothing is shuffled."""
    points = F.filter(F.transform(parse_item_list(F.col("rewardsReceiptItemList"), ["pointsEarned"]),
                                  lambda item: strict_cast(item["pointsEarned"], schemas.DEC, "item pointsEarned")),
                      lambda p: p.isNotNull())
    total = F.aggregate(points, F.lit(0).cast(schemas.SUM_DEC), lambda a, p: (a + p).cast(schemas.SUM_DEC))
    return (receipts.where(F.col("pointsEarned").isNotNull())
            .select(F.col("id").alias("receipt_id"), "pointsEarned", F.when(F.size(points) > 0, total).alias("item_points"))
            .where(F.col("pointsEarned") != F.col("item_points")))


def check_item_count_reconciles(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Receipts whose declared item count differs from their line count."""
    joined = item_rollup(items).join(_headers(_non_empty(receipts)), "receipt_id", "inner")
    return joined.where(F.col("purchasedItemCount") != F.col("item_lines")).select(
        "receipt_id", F.col("item_lines").alias("silver_count"),
        F.col("purchasedItemCount").alias("bronze_count"))


def receipt_reconciliation(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Header total and count beside item sums, one row per receipt with items."""
    joined = item_rollup(items).join(_headers(receipts), "receipt_id", "inner")

    def differs(a, b):
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.col(a) != F.col(b))

    return joined.select(
        "receipt_id", "totalSpent", "item_spend", "purchasedItemCount", "item_lines", "item_units",
        differs("totalSpent", "item_spend").alias("spend_mismatch"),
        differs("purchasedItemCount", "item_lines").alias("count_mismatch"))


def check_missing_receipts(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Non-empty bronze receipts with no silver item row."""
    built = items.select(F.col("receipt_id").alias("id"))
    return _non_empty(receipts).select("id").join(built, "id", "left_anti")


def check_receipt_counts(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """One ``audit`` row when silver and bronze distinct receipt counts differ.

    Both counts come from one aggregation over the tagged union of ids, so no
    cross join of single-row results is needed.
    """
    ids = items.select(F.col("receipt_id").alias("id"), F.lit(True).alias("silver")).unionByName(
        _non_empty(receipts).select("id", F.lit(False).alias("silver")))
    counts = ids.agg(
        F.count_distinct(F.when(F.col("silver"), F.col("id"))).cast("bigint").alias("silver_count"),
        F.count_distinct(F.when(~F.col("silver"), F.col("id"))).cast("bigint").alias("bronze_count"))
    return counts.where(F.col("silver_count") != F.col("bronze_count")).select(
        F.lit("audit").alias("task"), "silver_count", "bronze_count")


def _shared(brands: DataFrame, column: str) -> DataFrame:
    return (brands.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count_distinct("id").cast("bigint").alias("brand_count"))
            .where(F.col("brand_count") > 1))


def check_shared_cpg(brands: DataFrame) -> DataFrame:
    """cpg ids carried by more than one brand."""
    return _shared(brands, "cpgId")


def check_duplicate_brand_codes(brands: DataFrame) -> DataFrame:
    """Brand codes carried by more than one brand."""
    return _shared(brands, "brandCode")


def check_brand_code_coverage(items: DataFrame) -> DataFrame:
    """Item rows with and without a brand code."""
    return items.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_items"),
        F.count("brand_code").cast("bigint").alias("with_brand_code"),
        F.count(F.when(F.col("brand_code").isNull(), True)).cast("bigint").alias("without_brand_code"))


def check_item_key(items: DataFrame) -> DataFrame:
    """(receipt_id, barcode) pairs that are NULL or repeated."""
    counts = items.groupBy("receipt_id", "barcode").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    return counts.where(F.col("barcode").isNull() | (F.col("occurrences") > 1))


def check_unknown_item_brands(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Item brand codes matching no catalog brand code, with usage counts."""
    usage = (items.where(F.col("brand_code").isNotNull()).groupBy("brand_code")
             .agg(F.count(F.lit(1)).cast("bigint").alias("item_lines"),
                  F.count_distinct("receipt_id").cast("bigint").alias("receipts")))
    catalog = (brands.where(F.col("brandCode").isNotNull())
               .select(F.col("brandCode").alias("brand_code")).distinct())
    return join_lookup(usage, catalog, "brand_code", "left_anti")


# Date-order rules: (name, left date, comparison, right date).
DATE_RULES = [
    ("purchase_after_scan", "purchaseDate", ">", "dateScanned"),
    ("finished_before_create", "finishedDate", "<", "createDate"),
    ("modified_before_create", "modifyDate", "<", "createDate"),
]


def check_receipt_date_order(receipts: DataFrame) -> DataFrame:
    """One row per receipt and date rule it breaks; NULL sides never fire."""
    def breaks(left, op, right):
        return F.col(left) > F.col(right) if op == ">" else F.col(left) < F.col(right)

    fired = F.array_compact(F.array(*[F.when(breaks(a, op, b), F.lit(name)) for name, a, op, b in DATE_RULES]))
    return receipts.select("id", F.explode(fired).alias("problem"))


def validate_document_lines(staged: dict[str, DataFrame]) -> DataFrame:
    """Every non-blank landed line that would reject its file, labelled."""
    parts = [df.where(F.col("problem").isNotNull()).select(
        F.lit(collection).alias("collection"), "src_file", "line_no", "problem", "body")
        for collection, df in staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scorecard(results: dict[str, DataFrame]) -> DataFrame:
    """Offending row count of every check, one row each."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("offending_rows"))
             .select(F.lit(name).alias("check_name"), "offending_rows") for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("offending_rows") == 0)


def brand_code_variants(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Item brand codes that match no catalog code exactly but do after
    trimming blanks and ignoring case, paired with each catalog code they
    would repair to, with the lines and receipts affected."""
    def norm(c):
        return F.upper(F.trim(c))

    catalog = brands.where(F.col("brandCode").isNotNull()).select(F.col("brandCode").alias("catalog_code"))
    exact = catalog.select(F.col("catalog_code").alias("brand_code")).distinct()
    keys = catalog.distinct().withColumn("_key", norm(F.col("catalog_code")))
    usage = (items.where(F.col("brand_code").isNotNull()).groupBy("brand_code")
             .agg(F.count(F.lit(1)).cast("bigint").alias("item_lines"),
                  F.count_distinct("receipt_id").cast("bigint").alias("receipts")))
    unknown = join_lookup(usage, exact, "brand_code", "left_anti").withColumn("_key", norm(F.col("brand_code")))
    return join_lookup(unknown, keys, "_key", "inner").select(
        "brand_code", "catalog_code", "item_lines", "receipts")
