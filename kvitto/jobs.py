"""Runnable jobs: each takes a session and the folder holding the landed
feeds (``receipt_docs``, ``user_docs``, ``brand_docs`` Parquet tables) and
returns its result as a DataFrame.

The staged, bronze and silver layers are written once per session and
folder (``kvitto.plans.warehouse``); jobs read those stored layers. Jobs
that store a table write it under the session's shared
folder and return a read of what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvitto.functions.dates import utc_instant
from kvitto.operators.graph import connected_components
from kvitto.plans import analyses, approx, bronze, history, models, profiles, quality, refresh, silver, transfer
from kvitto.plans.warehouse import Warehouse, open_warehouse, silver_columns
from kvitto.session import configure, new_folder
from kvitto.sources.landing import read_feed, read_ndjson_lines
from kvitto.sources.store import Store
from kvitto.sources.tables import materialize

AS_OF = "2021-02-20"
REFRESH_CUTOFF = "2020-12-01T00:00:00Z"
HISTORY_CUTOFF = "2020-09-01T00:00:00Z"
COLLECTIONS = ("receipts", "users", "brands")


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return open_warehouse(spark, data_dir)


def _write(spark: SparkSession, df: DataFrame, name: str, partition_by=()) -> DataFrame:
    return materialize(df, new_folder(spark, name), partition_by)


# --- bronze ------------------------------------------------------------------

def ingest_receipts_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bronze receipts, one row per id, files applied in landing order."""
    return _wh(spark, data_dir).bronze("receipts")


def ingest_users_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bronze users, one row per id."""
    return _wh(spark, data_dir).bronze("users")


def ingest_brands_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bronze brands with the cpg reference split into id and collection."""
    return _wh(spark, data_dir).bronze("brands")


def load_collections_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded or rejected, per landed file of every collection."""
    wh = _wh(spark, data_dir)
    return reduce(DataFrame.unionByName, [wh.file_status(c) for c in COLLECTIONS])


def validate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines that reject their file, written as their own table."""
    wh = _wh(spark, data_dir)
    return _write(spark, quality.validate_document_lines({c: wh.staged(c) for c in COLLECTIONS}),
                  "quarantine")


def bronze_as_of_landing(spark: SparkSession, data_dir: str, cutoff: str = HISTORY_CUTOFF) -> DataFrame:
    """Bronze receipts as they stood at a past landing time."""
    staged = bronze.landed_until(_wh(spark, data_dir).staged("receipts"), utc_instant(cutoff))
    rows = bronze.survivors(staged, "receipts")
    return rows.select("id", "rewardsReceiptStatus", "modifyDate", "userId", "totalSpent",
                       F.col("_src_file").alias("last_src_file"))


def export_bronze_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze table as pipe-delimited transfer text, one folder each."""
    wh = _wh(spark, data_dir)
    return transfer.export_bronze(spark, {c: wh.bronze(c) for c in COLLECTIONS},
                                  new_folder(spark, "transfer"))


def load_delimited_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze receipts written as transfer text and loaded back by position."""
    folder = new_folder(spark, "transfer")
    transfer.export_bronze(spark, {"receipts": _wh(spark, data_dir).bronze("receipts")}, folder)
    return transfer.load_transfer(spark, f"{folder}/receipts", "receipts")


def flatten_landed_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Documents of each collection's folder of JSON-lines files as dotted fields."""
    parts = [profiles.flatten_documents(read_ndjson_lines(configure(spark), folder))
             .select(F.lit(c).alias("collection"), "src_file", "line_no", "fields") for c, folder in folders.items()]
    return reduce(DataFrame.unionByName, parts)


# --- silver --------------------------------------------------------------------

def build_receipt_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver items table, one row per receipt list element."""
    return silver_columns(_wh(spark, data_dir).items())


def write_receipt_items_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items stored one folder per purchase month, read back from the folder."""
    items = silver.items_by_month(_wh(spark, data_dir).items())
    return _write(spark, items, "items_by_month", ["purchase_month"]).select(
        "receipt_id", "item_position", "purchase_date", "purchase_month", "final_price")


def retain_recent_months(spark: SparkSession, data_dir: str, as_of: str = AS_OF, months: int = 6) -> DataFrame:
    """The rolling months of items analysed, written as their own table."""
    kept = silver.retain_recent_months(_wh(spark, data_dir).items(), as_of, months)
    return _write(spark, kept.select("receipt_id", "item_position", "purchase_date"), "retained_items")


def gold_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, lines, spend and units per purchase month and brand code."""
    return _write(spark, silver.gold_brand_month(_wh(spark, data_dir).items()), "gold_brand_month",
                  ["purchase_month"]).select("purchase_month", "brand_code", "receipts", "item_lines",
                                             "total_spend", "total_quantity")


def enrich_items_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with brand name and category where the cpg id names one brand."""
    wh = _wh(spark, data_dir)
    return silver.enrich_items_with_brand(wh.items(), wh.bronze("brands")).select(
        "receipt_id", "item_position", "brand_cpg_id", "brand_name", "category_name")


def brand_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with an ambiguous cpg id, resolved through their brand code."""
    wh = _wh(spark, data_dir)
    return silver.brand_link_repair(wh.items(), wh.bronze("brands"))


def _feeds(spark: SparkSession, data_dir: str, names=COLLECTIONS) -> dict[str, DataFrame]:
    return {c: read_feed(configure(spark), data_dir, c) for c in names}


def _landed(feeds: dict[str, DataFrame], condition) -> dict[str, DataFrame]:
    return {c: lines.where(condition) for c, lines in feeds.items()}


def refresh_receipt_items_incremental(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Items published at a cutoff, then refreshed for later files only."""
    store, feeds = Store(spark, new_folder(spark, "refresh")), _feeds(spark, data_dir, ("receipts", "users"))
    refresh.apply_files(store, _landed(feeds, F.col("landed_at") <= utc_instant(cutoff)))
    refresh.apply_files(store, feeds)
    return silver_columns(refresh.items_table(store))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled refresh of a new store: every landed file is new."""
    return refresh.daily_refresh(spark, _feeds(spark, data_dir), new_folder(spark, "refresh"))


def gold_restatement_report(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Brand-month figures that files landed after a cutoff change, when applied
    to tables stored from the earlier files."""
    root, feeds = new_folder(spark, "gold"), _feeds(spark, data_dir, ("receipts", "users"))
    refresh.restate_gold(spark, _landed(feeds, F.col("landed_at") <= utc_instant(cutoff)), root)
    return refresh.restate_gold(spark, feeds, root)


def publish_warehouse_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tables published once per landing month, and what each version changed."""
    root, feeds = new_folder(spark, "versions"), _feeds(spark, data_dir)
    refresh.publish_months(Store(spark, root), feeds)
    return refresh.version_changes(Store(spark, root))


def brand_buyers_rolling_months(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Distinct buyers of every brand over rolling months, from one stored sketch per month and brand."""
    return approx.brand_buyers_by_span(_wh(spark, data_dir).months(), months)


# --- analyses ------------------------------------------------------------------

def top_brands_by_receipts(spark: SparkSession, data_dir: str, as_of: str = AS_OF, k: int = 5) -> DataFrame:
    """Top brand codes by distinct receipts purchased in the trailing month."""
    return analyses.top_brands_by_receipts(_wh(spark, data_dir).items(), as_of, 1, k)


def top_brands_by_scan_date(spark: SparkSession, data_dir: str, as_of: str = AS_OF, k: int = 5) -> DataFrame:
    """Top brand codes by distinct receipts scanned in the trailing month."""
    wh = _wh(spark, data_dir)
    return analyses.top_brands_by_scan_date(wh.items(), wh.bronze("receipts"), as_of, 1, k)


def brand_rank_month_over_month(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Top-five brand ranks this calendar month beside last month."""
    return analyses.brand_rank_month_over_month(_wh(spark, data_dir).items(), as_of)


def brand_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand ranked in every purchase month."""
    return analyses.brand_rank_by_month(_wh(spark, data_dir).items())


def cohort_top_brand_by_spend(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Top brand by spend among accounts at least six months old."""
    return analyses.cohort_top_brand(_wh(spark, data_dir).items(), as_of, 6, "established", "total_spend")


def cohort_top_brand_by_transactions(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Top brand by distinct receipts among accounts at least six months old."""
    return analyses.cohort_top_brand(_wh(spark, data_dir).items(), as_of, 6, "established", "num_transactions")


def recent_cohort_top_brand_by_spend(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Top brand by spend among accounts created in the past six months."""
    return analyses.cohort_top_brand(_wh(spark, data_dir).items(), as_of, 6, "recent", "total_spend")


def recent_cohort_top_brand_by_transactions(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Top brand by distinct receipts among accounts created in the past six months."""
    return analyses.cohort_top_brand(_wh(spark, data_dir).items(), as_of, 6, "recent", "num_transactions")


def receipt_status_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, lines and units of finished versus rejected receipts."""
    return analyses.receipt_status_impact(_wh(spark, data_dir).items())


def status_impact_by_cohort(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Finished versus rejected totals split by account-age cohort."""
    return analyses.status_impact_by_cohort(_wh(spark, data_dir).items(), as_of)


def monthly_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, header spend and listed items per purchase month and status."""
    return analyses.monthly_status_trend(_wh(spark, data_dir).bronze("receipts"))


def user_receipt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt user: receipts, lines, spend, purchase range, known flag."""
    wh = _wh(spark, data_dir)
    return analyses.user_receipt_summary(wh.bronze("receipts"), wh.bronze("users"), wh.items())


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals per brand code."""
    return analyses.brand_summary(_wh(spark, data_dir).items())


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and receipts per sign-up month and purchase month."""
    return analyses.signup_cohort_activity(_wh(spark, data_dir).items())


def user_repeat_scanning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of users who scan again within 30, 60 and 90 days of their first scan."""
    wh = _wh(spark, data_dir)
    return analyses.user_repeat_scanning(wh.bronze("receipts"), wh.bronze("users"))


def reward_return_effect(spark: SparkSession, data_dir: str, as_of: str = AS_OF, months: int = 6) -> DataFrame:
    """Return to scanning and next spend after receipts, per bonus reason."""
    return analyses.reward_return_effect(_wh(spark, data_dir).bronze("receipts"), as_of, months)


def brand_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands found on the same receipts, with their lift."""
    return analyses.brand_pairs_bought_together(_wh(spark, data_dir).items())


def brand_spend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and receipts per buyer state and brand code."""
    wh = _wh(spark, data_dir)
    return analyses.brand_spend_by_state(wh.items(), wh.bronze("users"))


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, lines and receipts per resolved brand category."""
    wh = _wh(spark, data_dir)
    return analyses.category_spend(silver.enrich_items_with_brand(wh.items(), wh.bronze("brands")))


def points_awarded_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and bonus points awarded per month."""
    return analyses.points_awarded_by_month(_wh(spark, data_dir).bronze("receipts"))


def review_latency_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan-to-finish hours of finished receipts per scan month."""
    return analyses.review_latency_by_month(_wh(spark, data_dir).bronze("receipts"))


def user_signup_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, active users and scanning users per source, state and role."""
    wh = _wh(spark, data_dir)
    return analyses.user_signup_sources(wh.bronze("users"), wh.bronze("receipts"))


# --- quality -------------------------------------------------------------------

def check_users_without_create_date(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.check_users_without_create_date(wh.bronze("users"), wh.items())


def check_orphan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.check_orphan_users(wh.bronze("receipts"), wh.bronze("users"))


def check_empty_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_empty_receipts(_wh(spark, data_dir).bronze("receipts"))


def check_finished_empty_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_finished_empty_receipts(_wh(spark, data_dir).bronze("receipts"))


def check_spend_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.check_spend_reconciles(wh.bronze("receipts"), wh.items())


def receipt_points_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose header points differ from their items' points."""
    return quality.receipt_points_reconciliation(_wh(spark, data_dir).bronze("receipts"))


def item_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items marked for review or corrected by the user."""
    return quality.item_review_queue(_wh(spark, data_dir).bronze("receipts"))


def check_item_count_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.check_item_count_reconciles(wh.bronze("receipts"), wh.items())


def check_missing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.check_missing_receipts(wh.bronze("receipts"), wh.items())


def check_receipt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.check_receipt_counts(wh.bronze("receipts"), wh.items())


def check_shared_cpg(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_shared_cpg(_wh(spark, data_dir).bronze("brands"))


def check_duplicate_brand_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_duplicate_brand_codes(_wh(spark, data_dir).bronze("brands"))


def check_brand_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_brand_code_coverage(_wh(spark, data_dir).items())


def check_item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_item_key(_wh(spark, data_dir).items())


def check_unknown_item_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.check_unknown_item_brands(wh.items(), wh.bronze("brands"))


def check_receipt_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_receipt_date_order(_wh(spark, data_dir).bronze("receipts"))


def brand_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown item brand codes that a case or blank fix maps to catalog codes."""
    wh = _wh(spark, data_dir)
    return quality.brand_code_variants(wh.items(), wh.bronze("brands"))


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.receipt_reconciliation(wh.bronze("receipts"), wh.items())


CHECKS = {
    "check_users_without_create_date": check_users_without_create_date,
    "check_orphan_users": check_orphan_users,
    "check_empty_receipts": check_empty_receipts,
    "check_finished_empty_receipts": check_finished_empty_receipts,
    "check_spend_reconciles": check_spend_reconciles,
    "check_item_count_reconciles": check_item_count_reconciles,
    "check_missing_receipts": check_missing_receipts,
    "check_receipt_counts": check_receipt_counts,
    "check_shared_cpg": check_shared_cpg,
    "check_item_key": check_item_key,
    "check_duplicate_brand_codes": check_duplicate_brand_codes,
    "check_unknown_item_brands": check_unknown_item_brands,
    "check_receipt_date_order": check_receipt_date_order,
}


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending rows of every check, written as the daily scorecard table."""
    wh = _wh(spark, data_dir)
    results = {name: fn(spark, data_dir) for name, fn in CHECKS.items()}
    results["validate_document_lines"] = quality.validate_document_lines({c: wh.staged(c) for c in COLLECTIONS})
    return _write(spark, quality.scorecard(results), "scorecard")


# --- profiles and history ----------------------------------------------------------

def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and non-null count per bronze column, stored."""
    wh = _wh(spark, data_dir)
    return _write(spark, profiles.profile_columns({c: wh.bronze(c) for c in COLLECTIONS}), "bronze_profile")


def profile_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and JSON value types of raw receipt items."""
    return profiles.profile_item_keys(_wh(spark, data_dir).feed("receipts"))


def discover_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw item as a row beside its parent's id and dates."""
    return profiles.discover_item_rows(_wh(spark, data_dir).feed("receipts"))


def profile_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested field paths with JSON types and document counts per feed."""
    wh = _wh(spark, data_dir)
    return profiles.profile_raw_documents({c: wh.feed(c) for c in COLLECTIONS})


def duplicate_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed line texts repeated within a feed."""
    wh = _wh(spark, data_dir)
    return history.duplicate_documents_report({c: wh.feed(c) for c in COLLECTIONS})


def receipt_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt id: versions, modify range, statuses, out-of-order arrival."""
    return history.receipt_version_history(_wh(spark, data_dir).versions())


def late_versions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines landing after a newer version of the same receipt."""
    return history.late_versions_report(_wh(spark, data_dir).versions())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes across landed receipt versions."""
    return history.status_transitions(_wh(spark, data_dir).versions())


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored state of each user, with validity times, stored."""
    wh = _wh(spark, data_dir)
    return _write(spark, history.user_history(wh.staged("users"), wh.rejected("users")), "user_history")


# --- approximate statistics and models -------------------------------------------------

def approx_distinct_users_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_users_by_brand(_wh(spark, data_dir).months())


def approx_brand_receipt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_brand_receipt_counts(_wh(spark, data_dir).items())


def approx_receipt_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_receipt_spend_quantiles(_wh(spark, data_dir).items())


def brand_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands linked by a shared barcode or brand code, grouped into clusters."""
    brands = _wh(spark, data_dir).bronze("brands")
    code = F.col("brandCode")
    links = brands.select(F.col("id").alias("node"), F.explode(F.array_compact(F.array(
        F.when(F.col("barcode").isNotNull(), F.concat(F.lit("barcode:"), F.col("barcode"))),
        F.when(code.isNotNull() & (code != ""), F.concat(F.lit("code:"), code))))).alias("key"))
    components = connected_components(links, brands.select(F.col("id").alias("node")))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("brand_id"), F.col("component").alias("cluster_id"), "cluster_size")


def predict_receipt_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection scores for every bronze receipt from a model fitted on reviewed ones."""
    wh = _wh(spark, data_dir)
    return models.predict_receipt_rejection(wh.bronze("receipts"), wh.bronze("users"))


def impute_item_brand_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed brand codes for items without one."""
    return models.impute_item_brand_code(_wh(spark, data_dir).bronze("receipts"))
