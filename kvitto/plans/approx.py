"""Approximate and heavy-hitter brand statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvitto.plans.silver import SKETCH_SIZE


def approx_distinct_users_by_brand(figures: DataFrame) -> DataFrame:
    """Distinct buyers of each brand over all months, from the stored monthly sketches."""
    buyers = F.theta_sketch_estimate(F.theta_union_agg("buyers", SKETCH_SIZE))
    return (figures.where("brand_code IS NOT NULL").groupBy("brand_code").agg(buyers.alias("approx_buyers"))
            .where("approx_buyers > 0"))


def brand_buyers_by_span(sketches: DataFrame, months: int = 6) -> DataFrame:
    """Distinct buyers of each brand in every span of ``months`` calendar months that ends
    in a month with purchases, from the stored monthly figures."""
    dated = sketches.where("purchase_month IS NOT NULL AND brand_code IS NOT NULL AND theta_sketch_estimate(buyers) > 0")
    ends = F.broadcast(dated.select(F.col("purchase_month").alias("end_month")).distinct())  # one row per month
    spans = F.sequence("purchase_month", F.add_months("purchase_month", months - 1), F.expr("INTERVAL 1 MONTH"))
    return (dated.withColumn("end_month", F.explode(spans)).join(ends, "end_month", "left_semi")
            .groupBy("end_month", "brand_code")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("buyers", SKETCH_SIZE)).alias("approx_buyers")))


def approx_brand_receipt_counts(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Brand codes on at least ``share`` of all receipts, with receipt counts.

    Counts come from a two-stage distinct aggregation (brand, receipt) then
    brand, which pre-aggregates map-side and has zero error; a cardinality
    sketch could not guarantee an absolute error of a fraction of all
    receipts for the largest brands at bounded memory.
    """
    pairs = items.select("brand_code", "receipt_id").distinct()
    total = items.agg(F.count_distinct("receipt_id")).first()[0] or 0
    counts = pairs.groupBy("brand_code").agg(F.count(F.lit(1)).alias("approx_receipts"))
    return counts.where(F.col("approx_receipts") >= F.lit(share * total)).select(
        "brand_code", F.col("approx_receipts").cast("bigint"))


def approx_receipt_spend_quantiles(items: DataFrame, statuses=("FINISHED", "REJECTED"),
                                   accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of per-receipt spend per status, from
    Spark's mergeable quantile summaries (rank error about n / accuracy)."""
    per_receipt = (items.where(F.col("rewardsReceiptStatus").isin(*statuses))
                   .groupBy("rewardsReceiptStatus", "receipt_id").agg(F.sum("final_price").alias("spend"))
                   .where(F.col("spend").isNotNull()))
    q = F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy)
    return per_receipt.groupBy("rewardsReceiptStatus").agg(q.alias("q")).select(
        "rewardsReceiptStatus", *[F.col("q")[i].cast("double").alias(n)
                                  for i, n in enumerate(["p50", "p90", "p99"])])
