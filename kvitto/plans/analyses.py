"""Business analyses over silver items and bronze tables.

All take DataFrames and plain parameters (``as_of`` replaces the wall
clock), and return DataFrames; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvitto import schemas
from kvitto.functions.dates import MS_PER_DAY, epoch_ms_to_date, month_start, months_before
from kvitto.functions.numeric import round_money
from kvitto.operators.joins import join_lookup
from kvitto.operators.ranking import rank_in_partition, top_k, top_n_with_ties
from kvitto.session import shared_folder

STATUSES = ("FINISHED", "REJECTED")


def _since(items: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows on or after a date; prunes month folders when stored by month."""
    if column == "purchase_date" and "purchase_month" in items.columns:
        items = items.where(F.col("purchase_month") >= month_start(cutoff))
    return items.where(F.col(column) >= cutoff)


def top_brands_by_receipts(items: DataFrame, as_of, months: int = 1, k: int = 5) -> DataFrame:
    """Top k brand codes by distinct receipts purchased since ``as_of`` minus
    ``months`` (no upper bound; NULL brand is a group)."""
    recent = _since(items, "purchase_date", months_before(as_of, months))
    counts = recent.groupBy("brand_code").agg(
        F.count_distinct("receipt_id").cast("bigint").alias("receipts_scanned"))
    return top_k(counts, "receipts_scanned", k, ["brand_code"])


def top_brands_by_scan_date(items: DataFrame, receipts: DataFrame, as_of, months: int = 1,
                            k: int = 5) -> DataFrame:
    """As top_brands_by_receipts, but on the receipt's scan date."""
    cutoff = months_before(as_of, months)
    scanned = receipts.where(epoch_ms_to_date("dateScanned") >= cutoff).select(
        F.col("id").alias("receipt_id"))
    recent = items.select("receipt_id", "brand_code").join(scanned, "receipt_id", "left_semi")
    counts = recent.groupBy("brand_code").agg(
        F.count_distinct("receipt_id").cast("bigint").alias("receipts_scanned"))
    return top_k(counts, "receipts_scanned", k, ["brand_code"])


def brand_month_counts(items: DataFrame) -> DataFrame:
    return (items.where(F.col("purchase_date").isNotNull())
            .groupBy(month_start("purchase_date").alias("month"), "brand_code")
            .agg(F.count_distinct("receipt_id").cast("bigint").alias("receipt_count")))


def brand_rank_by_month(items: DataFrame) -> DataFrame:
    """Every brand ranked within every purchase month by distinct receipts."""
    return rank_in_partition(brand_month_counts(items), ["month"], "receipt_count", "brand_rank")


def brand_rank_month_over_month(items: DataFrame, as_of, k: int = 5) -> DataFrame:
    """Top-k ranks in the calendar month of ``as_of`` beside the month before.

    NULL brand codes never match, so a NULL brand kept in both months gives
    two rows.
    """
    current = month_start(F.lit(as_of).cast("date"))
    previous = F.add_months(current, -1)
    scope = items
    if "purchase_month" in items.columns:
        scope = scope.where(F.col("purchase_month").isin(current, previous))
    scope = scope.where(month_start("purchase_date").isin(current, previous))
    ranked = top_n_with_ties(brand_month_counts(scope), ["month"], "receipt_count", k)
    prev = ranked.where(F.col("month") == previous).select(
        F.col("brand_code").alias("p_brand"), F.col("rank").alias("previous_rank"))
    cur = ranked.where(F.col("month") == current).select(
        F.col("brand_code").alias("c_brand"), F.col("rank").alias("current_rank"))
    joined = prev.join(cur, F.col("p_brand") == F.col("c_brand"), "full")
    return joined.select(F.coalesce("p_brand", "c_brand").alias("brand_code"),
                         "previous_rank", "current_rank")


def cohort_brand_totals(items: DataFrame, as_of, months: int = 6,
                        cohort: str = "established") -> DataFrame:
    """Spend and distinct receipts per brand among users of an account-age
    cohort: ``established`` created on or before ``as_of`` minus ``months``,
    ``recent`` on or after it (the boundary day is in both)."""
    cutoff = months_before(as_of, months)
    created = F.col("user_create_date")
    keep = created <= cutoff if cohort == "established" else created >= cutoff
    scoped = items.where(F.col("brand_code").isNotNull() & keep)
    return scoped.groupBy("brand_code").agg(
        F.sum("final_price").cast(schemas.SUM_DEC).alias("total_spend"),
        F.count_distinct("receipt_id").cast("bigint").alias("num_transactions"))


def cohort_top_brand(items: DataFrame, as_of, months: int = 6, cohort: str = "established",
                     by: str = "total_spend") -> DataFrame:
    """The one brand leading a cohort by spend (NULL spend first) or by
    distinct receipts."""
    return top_k(cohort_brand_totals(items, as_of, months, cohort), by, 1, ["brand_code"])


def _per_receipt(items: DataFrame, keys) -> DataFrame:
    return items.groupBy(*keys, "receipt_id").agg(
        F.sum("final_price").alias("spend"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty_purchased").alias("units"))


def _status_rollup(per_receipt: DataFrame, keys) -> DataFrame:
    return per_receipt.groupBy(*keys).agg(
        round_money(F.avg("spend")).cast("decimal(38,2)").alias("avg_total_spend"),
        round_money(F.sum("spend")).cast("decimal(38,2)").alias("total_spend"),
        F.sum("lines").cast("bigint").alias("total_items_purchased"),
        F.sum("units").cast("bigint").alias("total_quantity_purchased"))


def receipt_status_impact(items: DataFrame, statuses=STATUSES) -> DataFrame:
    """Average and total receipt spend, lines and units per status.

    Totals are first formed per receipt, then averaged per status; a receipt
    whose prices are all NULL is left out of the average but its lines count.
    """
    scoped = items.where(F.col("rewardsReceiptStatus").isin(*statuses))
    keys = ["rewardsReceiptStatus"]
    return _status_rollup(_per_receipt(scoped, keys), keys)


def status_impact_by_cohort(items: DataFrame, as_of, months: int = 6, statuses=STATUSES) -> DataFrame:
    """receipt_status_impact split by account-age cohort of the buyer."""
    cutoff = months_before(as_of, months)
    created = F.col("user_create_date")
    cohort = (F.when(created <= cutoff, "established").when(created > cutoff, "recent")
              .otherwise("unknown"))
    scoped = items.where(F.col("rewardsReceiptStatus").isin(*statuses)).withColumn("cohort", cohort)
    keys = ["cohort", "rewardsReceiptStatus"]
    return _status_rollup(_per_receipt(scoped, keys), keys)


def monthly_status_trend(receipts: DataFrame) -> DataFrame:
    """Receipts, header spend and listed items per purchase month and status."""
    month = month_start(epoch_ms_to_date("purchaseDate"))
    return receipts.groupBy(month.alias("month"), "rewardsReceiptStatus").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("totalSpent").cast(schemas.SUM_DEC).alias("total_spent"),
        F.sum(F.json_array_length("rewardsReceiptItemList")).cast("bigint").alias("list_items"))


def user_receipt_summary(receipts: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Per receipt user: receipts, finished receipts, lines, spend, first and
    last purchase date, and whether the user is known. Partial aggregation
    keeps a dominant account from overloading one task."""
    purchase = epoch_ms_to_date("purchaseDate")
    per_user = receipts.where(F.col("userId").isNotNull()).groupBy(
        F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(F.col("rewardsReceiptStatus") == "FINISHED", True)).alias("finished_receipts"),
        F.min(purchase).alias("first_purchase"),
        F.max(purchase).alias("last_purchase"))
    item_totals = items.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.sum("final_price").cast(schemas.SUM_DEC).alias("item_spend"))
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    out = per_user.join(item_totals, "user_id", "left")
    out = join_lookup(out, known, "user_id", "left")
    return out.select(
        "user_id", F.col("receipts").cast("bigint"), F.col("finished_receipts").cast("bigint"),
        F.coalesce("item_lines", F.lit(0)).cast("bigint").alias("item_lines"), "item_spend",
        "first_purchase", "last_purchase", F.coalesce("known", F.lit(False)).alias("known_user"))


def brand_summary(items: DataFrame) -> DataFrame:
    """All-time receipts, buyers, lines, spend and units per brand code."""
    return items.groupBy("brand_code").agg(
        F.count_distinct("receipt_id").cast("bigint").alias("receipts"),
        F.count_distinct("user_id").cast("bigint").alias("buyers"),
        F.count(F.lit(1)).cast("bigint").alias("item_lines"),
        F.sum("final_price").cast(schemas.SUM_DEC).alias("total_spend"),
        F.sum("qty_purchased").cast("bigint").alias("total_quantity"))


def signup_cohort_activity(items: DataFrame) -> DataFrame:
    """Active buyers and receipts per sign-up month and purchase month."""
    scoped = items.where(F.col("user_create_date").isNotNull() & F.col("purchase_date").isNotNull())
    return scoped.groupBy(month_start("user_create_date").alias("signup_month"),
                          month_start("purchase_date").alias("purchase_month")).agg(
        F.count_distinct("user_id").cast("bigint").alias("active_users"),
        F.count_distinct("receipt_id").cast("bigint").alias("receipts"))


def user_repeat_scanning(receipts: DataFrame, users: DataFrame, days: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per sign-up month, the share of scanning users whose second scan comes
    within some days of their first.

    Scans are counted against each user's first one, so an account with very
    many receipts only meets partial aggregations."""
    scans = receipts.where(F.col("dateScanned").isNotNull()).select("userId", "dateScanned")
    firsts = scans.groupBy("userId").agg(F.min("dateScanned").alias("first_scan"))
    known = users.select(F.col("id").alias("userId"), month_start(epoch_ms_to_date("createdDate")).alias("signup_month"))
    since = F.col("dateScanned") - F.col("first_scan")
    per_user = join_lookup(scans, firsts, "userId").groupBy("userId").agg(
        *[F.count_if(since <= n * MS_PER_DAY).alias(f"scans_{n}d") for n in days])
    return per_user.join(known, "userId").groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.avg((F.col(f"scans_{n}d") > 1).cast("int")).alias(f"share_{n}d") for n in days])


def reward_return_effect(receipts: DataFrame, as_of, months: int) -> DataFrame:
    """Per bonus reason, how many receipts a next one of the same user follows,
    after how many days, and what is spent on it.

    Receipts are ordered within a user's day, and days by their first receipt,
    so an account with very many receipts is spread over its days."""
    scans = (receipts.where(F.col("userId").isNotNull())
             .select("userId", epoch_ms_to_date("dateScanned").alias("day"), "dateScanned", "id",
                     "bonusPointsEarnedReason", F.struct("dateScanned", "id", "totalSpent").alias("scan"))
             .where(F.col("day") >= months_before(as_of, months)))
    in_day = Window.partitionBy("userId", "day").orderBy("dateScanned", "id")
    days = (scans.groupBy("userId", "day").agg(F.min("scan").alias("first"))
            .select("userId", "day", F.lead("first").over(Window.partitionBy("userId").orderBy("day")).alias("later_day")))
    following = (scans.withColumn("same_day", F.lead("scan").over(in_day)).join(days, ["userId", "day"])
                 .select("bonusPointsEarnedReason", "dateScanned", F.coalesce("same_day", "later_day").alias("next")))
    return following.groupBy("bonusPointsEarnedReason").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count("next").alias("returned"),
        F.avg((F.col("next.dateScanned") - F.col("dateScanned")) / MS_PER_DAY).alias("avg_days_to_next"),
        F.avg("next.totalSpent").cast("double").alias("avg_next_spend"))


def brand_pairs_bought_together(items: DataFrame) -> DataFrame:
    """Brand codes found on the same receipts, with how much more often than
    chance (lift).

    A receipt's codes meet inside its own row. Each code is paired with itself
    too, which counts its receipts in the same pass."""
    baskets = (items.where(F.col("brand_code").isNotNull()).groupBy("receipt_id")
               .agg(F.array_sort(F.collect_set("brand_code")).alias("codes")))
    together = (baskets.select("codes", F.posexplode("codes").alias("place", "brand_a"))
                .select("brand_a", F.explode(F.expr("slice(codes, place + 1, size(codes))")).alias("brand_b"))
                .groupBy("brand_a", "brand_b").agg(F.count(F.lit(1)).alias("receipts_both")))
    shared_folder(items.sparkSession)
    together = together.checkpoint()
    alone = together.where("brand_a = brand_b")
    pairs = together.where("brand_a <> brand_b")
    for side in ("a", "b"):
        pairs = join_lookup(pairs, alone.select(f"brand_{side}", F.col("receipts_both").alias(f"receipts_{side}")), f"brand_{side}")
    receipts = baskets.count()
    lift = F.col("receipts_both") * F.lit(float(receipts)) / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return pairs.select("brand_a", "brand_b", "receipts_both", "receipts_a", "receipts_b", lift.alias("lift"))


def brand_spend_by_state(items: DataFrame, users: DataFrame) -> DataFrame:
    """Spend and receipts per buyer's state and brand code (known users)."""
    states = users.select(F.col("id").alias("user_id"), "state")
    scoped = items.where(F.col("brand_code").isNotNull()).select(
        "user_id", "brand_code", "receipt_id", "final_price")
    joined = join_lookup(scoped, states, "user_id", "inner")
    return joined.groupBy("state", "brand_code").agg(
        F.sum("final_price").cast(schemas.SUM_DEC).alias("total_spend"),
        F.count_distinct("receipt_id").cast("bigint").alias("receipts"))


def category_spend(enriched: DataFrame) -> DataFrame:
    """Lines, receipts and spend per resolved brand category (NULL: unresolved)."""
    return enriched.groupBy("category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("item_lines"),
        F.count_distinct("receipt_id").cast("bigint").alias("receipts"),
        F.sum("final_price").cast(schemas.SUM_DEC).alias("total_spend"))


def points_awarded_by_month(receipts: DataFrame) -> DataFrame:
    """Points and bonus points awarded per UTC month of the award date."""
    scoped = receipts.where(F.col("pointsAwardedDate").isNotNull())
    return scoped.groupBy(month_start(epoch_ms_to_date("pointsAwardedDate")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"),
        F.sum("pointsEarned").cast(schemas.SUM_DEC).alias("points_earned"),
        F.sum("bonusPointsEarned").cast(schemas.SUM_DEC).alias("bonus_points"),
        F.count("bonusPointsEarned").cast("bigint").alias("with_bonus"))


def review_latency_by_month(receipts: DataFrame) -> DataFrame:
    """Hours from scan to finish of finished receipts, per scan month."""
    scoped = receipts.where((F.col("rewardsReceiptStatus") == "FINISHED")
                            & F.col("dateScanned").isNotNull() & F.col("finishedDate").isNotNull())
    hours = (F.col("finishedDate") - F.col("dateScanned")).cast("double") / F.lit(3_600_000.0)
    return scoped.groupBy(month_start(epoch_ms_to_date("dateScanned")).alias("scan_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"))


def user_signup_sources(users: DataFrame, receipts: DataFrame) -> DataFrame:
    """Users, active users and scanning users per sign-up source, state, role."""
    scanners = (receipts.where(F.col("userId").isNotNull()).select(F.col("userId").alias("id"))
                .distinct().withColumn("scans", F.lit(True)))
    flagged = join_lookup(users, scanners, "id", "left")
    return flagged.groupBy("signUpSource", "state", "role").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count(F.when(F.col("active"), True)).cast("bigint").alias("active_users"),
        F.count(F.when(F.col("scans"), True)).cast("bigint").alias("scanning_users"))
