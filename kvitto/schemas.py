"""Column layouts of the landed feeds, the bronze tables and the silver items.

Each bronze column is described by the raw top-level key it comes from, an
optional nested key inside that value, and the kind of conversion applied.
"""

from __future__ import annotations

from dataclasses import dataclass

DEC = "decimal(18,4)"
SUM_DEC = "decimal(28,4)"

# Landed feed tables and their collection names.
FEEDS = {"receipts": "receipt_docs", "users": "user_docs", "brands": "brand_docs"}
LANDED_COLUMNS = ["src_file", "line_no", "landed_at", "body"]

# Lineage kept beside every stored bronze row: the line that wrote it.
LINEAGE = ["_landed_at", "_src_file", "_line_no"]


@dataclass(frozen=True)
class Field:
    name: str      # bronze column
    key: str       # top-level JSON key
    kind: str      # oid | date | decimal | text | boolean | list | ref_oid | ref_name
    spark_type: str


RECEIPT_FIELDS = [
    Field("id", "_id", "oid", "string"),
    Field("bonusPointsEarned", "bonusPointsEarned", "decimal", DEC),
    Field("bonusPointsEarnedReason", "bonusPointsEarnedReason", "text", "string"),
    Field("createDate", "createDate", "date", "bigint"),
    Field("dateScanned", "dateScanned", "date", "bigint"),
    Field("finishedDate", "finishedDate", "date", "bigint"),
    Field("modifyDate", "modifyDate", "date", "bigint"),
    Field("pointsAwardedDate", "pointsAwardedDate", "date", "bigint"),
    Field("pointsEarned", "pointsEarned", "decimal", DEC),
    Field("purchaseDate", "purchaseDate", "date", "bigint"),
    Field("purchasedItemCount", "purchasedItemCount", "decimal", DEC),
    Field("rewardsReceiptStatus", "rewardsReceiptStatus", "text", "string"),
    Field("rewardsReceiptItemList", "rewardsReceiptItemList", "list", "string"),
    Field("totalSpent", "totalSpent", "decimal", DEC),
    Field("userId", "userId", "text", "string"),
]

USER_FIELDS = [
    Field("id", "_id", "oid", "string"),
    Field("state", "state", "text", "string"),
    Field("createdDate", "createdDate", "date", "bigint"),
    Field("role", "role", "text", "string"),
    Field("active", "active", "boolean", "boolean"),
    Field("signUpSource", "signUpSource", "text", "string"),
    Field("lastLoginDate", "lastLogin", "date", "bigint"),
]

BRAND_FIELDS = [
    Field("id", "_id", "oid", "string"),
    Field("barcode", "barcode", "text", "string"),
    Field("brandCode", "brandCode", "text", "string"),
    Field("category", "category", "text", "string"),
    Field("categoryCode", "categoryCode", "text", "string"),
    Field("name", "name", "text", "string"),
    Field("topBrand", "topBrand", "boolean", "boolean"),
    Field("cpgId", "cpg", "ref_oid", "string"),
    Field("cpgRef", "cpg", "ref_name", "string"),
]

FIELDS = {"receipts": RECEIPT_FIELDS, "users": USER_FIELDS, "brands": BRAND_FIELDS}


def bronze_columns(collection: str) -> list[str]:
    return [f.name for f in FIELDS[collection]]


def bronze_ddl(collection: str) -> str:
    return ", ".join(f"{f.name} {f.spark_type}" for f in FIELDS[collection])


# Item keys read into silver: (JSON key, silver column, type).
ITEM_FIELDS = [
    ("barcode", "barcode", "string"),
    ("finalPrice", "final_price", DEC),
    ("itemPrice", "item_price", DEC),
    ("quantityPurchased", "qty_purchased", "int"),
    ("brandCode", "brand_code", "string"),
    ("rewardsGroup", "rewards_group", "string"),
    ("rewardsProductPartnerId", "brand_cpg_id", "string"),
    ("discountedItemPrice", "discounted_item_price", DEC),
    ("deleted", "item_deleted", "boolean"),
    ("priceAfterCoupon", "price_after_coupon", DEC),
]

# What a user or reviewer changed, beside the recorded values.
REVIEW_FIELDS = [
    ("needsReview", "needs_review", "boolean"),
    ("userFlaggedNewItem", "flagged_new_item", "boolean"),
    ("barcode", "barcode", "string"),
    ("userFlaggedBarcode", "flagged_barcode", "string"),
    ("finalPrice", "final_price", DEC),
    ("userFlaggedPrice", "flagged_price", DEC),
    ("quantityPurchased", "qty_purchased", "int"),
    ("userFlaggedQuantity", "flagged_quantity", "int"),
]

SILVER_COLUMNS = [
    "receipt_item_id", "receipt_id", "item_position", "rewardsReceiptStatus",
    "purchase_date", "finish_date", "create_date", "user_id", "user_active",
    "user_create_date",
] + [name for _, name, _ in ITEM_FIELDS]
