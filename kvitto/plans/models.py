"""Learned jobs: rejection scoring of receipts and brand-code imputation.

Features are built with column expressions (array functions over the parsed
item list, no per-row Python) and models are fitted with Spark MLlib, so
training and scoring are distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvitto.operators.items import item_ddl, parse_item_list
from kvitto.operators.joins import join_lookup

REVIEWED = ("FINISHED", "REJECTED")
HELD_OUT_DIGITS = ("0", "1", "2", "3")
FEATURE_ITEM_KEYS = ["finalPrice", "brandCode", "barcode", "needsReview", "userFlaggedNewItem",
                     "rewardsProductPartnerId", "quantityPurchased", "deleted"]


def held_out(receipt_id) -> F.Column:
    """Receipts kept out of training: id ending in hex digit 0-3."""
    return F.lower(F.substring(receipt_id, -1, 1)).isin(*HELD_OUT_DIGITS)


def _flag(c) -> F.Column:
    return F.when(c, 1.0).otherwise(0.0)


def rejection_features(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Numeric features per receipt from header fields, the item list and the
    user row; status, finishedDate and pointsAwardedDate are never used."""
    items = F.coalesce(parse_item_list(F.col("rewardsReceiptItemList"), FEATURE_ITEM_KEYS),
                       F.array().cast(f"array<{item_ddl(FEATURE_ITEM_KEYS)}>"))
    n = F.size(items).cast("double")
    price_sum = F.aggregate(items, F.lit(0.0),
                            lambda acc, x: acc + F.coalesce(x["finalPrice"].try_cast("double"), F.lit(0.0)))

    def count_of(pred):
        return F.size(F.filter(items, pred)).cast("double")

    u = users.select(F.col("id").alias("userId"), F.col("active").alias("u_active"),
                     F.col("role").alias("u_role"), F.col("createdDate").alias("u_created"))
    r = join_lookup(receipts, u, "userId", "left")
    spent = F.col("totalSpent").cast("double")
    day = F.lit(86_400_000.0)
    feats = {
        "f_spent": F.log1p(F.greatest(F.coalesce(spent, F.lit(0.0)), F.lit(0.0))),
        "f_spent_missing": _flag(spent.isNull()),
        "f_items": F.log1p(n),
        "f_no_items": _flag(n == 0),
        "f_count": F.log1p(F.greatest(F.coalesce(F.col("purchasedItemCount").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "f_count_missing": _flag(F.col("purchasedItemCount").isNull()),
        "f_count_gap": F.log1p(F.abs(F.coalesce(F.col("purchasedItemCount").cast("double"), n) - n)),
        "f_spend_gap": F.log1p(F.abs(F.coalesce(spent, price_sum) - price_sum)),
        "f_count_gap_flag": _flag(F.col("purchasedItemCount").cast("double") != n),
        "f_spend_gap_flag": _flag(F.abs(spent - price_sum) > 0.001),
        "f_bonus": F.log1p(F.greatest(F.coalesce(F.col("bonusPointsEarned").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "f_bonus_missing": _flag(F.col("bonusPointsEarned").isNull()),
        "f_points": F.log1p(F.greatest(F.coalesce(F.col("pointsEarned").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "f_points_missing": _flag(F.col("pointsEarned").isNull()),
        "f_purchase_missing": _flag(F.col("purchaseDate").isNull()),
        "f_scan_lag": F.coalesce((F.col("dateScanned") - F.col("purchaseDate")) / day, F.lit(0.0)),
        "f_future": _flag(F.col("purchaseDate") > F.col("dateScanned")),
        "f_branded": F.when(n > 0, count_of(lambda x: x["brandCode"].isNotNull()) / n).otherwise(0.0),
        "f_barcoded": F.when(n > 0, count_of(lambda x: x["barcode"].isNotNull()) / n).otherwise(0.0),
        "f_review": F.when(n > 0, count_of(lambda x: x["needsReview"] == "true") / n).otherwise(0.0),
        "f_flagged": F.when(n > 0, count_of(lambda x: x["userFlaggedNewItem"] == "true") / n).otherwise(0.0),
        "f_partner": F.when(n > 0, count_of(lambda x: x["rewardsProductPartnerId"].isNotNull()) / n).otherwise(0.0),
        "f_price_missing": F.when(n > 0, count_of(lambda x: x["finalPrice"].isNull()) / n).otherwise(0.0),
        "f_user_known": _flag(F.col("u_created").isNotNull() | F.col("u_active").isNotNull()),
        "f_user_active": _flag(F.col("u_active")),
        "f_user_staff": _flag(F.col("u_role") == "staff"),
        "f_user_missing": _flag(F.col("userId").isNull()),
        "f_account_days": F.coalesce((F.col("dateScanned") - F.col("u_created")) / day, F.lit(0.0)),
    }
    status = F.upper(F.trim(F.col("rewardsReceiptStatus")))
    return r.select(
        F.col("id").alias("receipt_id"),
        F.when(status.isin(*REVIEWED), F.when(status == "REJECTED", 1.0).otherwise(0.0)).alias("label"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in feats.items()])


def feature_names(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c.startswith("f_")]


def fit_rejection_model(features: DataFrame):
    """Logistic regression on reviewed receipts that are not held out."""
    train = features.where(F.col("label").isNotNull() & ~held_out(F.col("receipt_id")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_names(features), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    return pipeline.fit(train)


def score_rejections(model, features: DataFrame) -> DataFrame:
    """Probability of rejection for every receipt."""
    scored = model.transform(features)
    return scored.select("receipt_id", vector_to_array("probability")[1].alias("reject_score"))


def predict_receipt_rejection(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Train on reviewed, not held-out receipts; score every receipt."""
    features = rejection_features(receipts, users).cache()
    model = fit_rejection_model(features)
    return score_rejections(model, features)


# --- brand-code imputation -------------------------------------------------

EVIDENCE_WEIGHTS = {"barcode": 3.0, "description": 2.0, "partner": 1.0}
IMPUTE_ITEM_KEYS = ["barcode", "description", "rewardsProductPartnerId", "brandCode"]


def raw_items(receipts: DataFrame) -> DataFrame:
    """Bronze receipt items with the keys used for imputation."""
    exploded = receipts.select(
        F.col("id").alias("receipt_id"),
        F.posexplode(parse_item_list(F.col("rewardsReceiptItemList"), IMPUTE_ITEM_KEYS))
        .alias("item_position", "item"))
    return exploded.select(
        "receipt_id", F.col("item_position").cast("int"),
        F.col("item.barcode").alias("barcode"),
        F.lower(F.trim(F.col("item.description"))).alias("description"),
        F.col("item.rewardsProductPartnerId").alias("partner"),
        F.col("item.brandCode").alias("brand_code"))


def _has_code(c) -> F.Column:
    return c.isNotNull() & (F.trim(c) != "")


def fit_brand_votes(labeled: DataFrame) -> DataFrame:
    """For each evidence kind and value, the most frequent brand code among
    labelled items, with its share of that value's items."""
    parts = []
    for kind in EVIDENCE_WEIGHTS:
        counts = (labeled.where(F.col(kind).isNotNull())
                  .groupBy(F.col(kind).alias("value"), "brand_code").agg(F.count(F.lit(1)).alias("n")))
        best = counts.groupBy("value").agg(
            F.max_by("brand_code", F.struct("n", "brand_code")).alias("vote"),
            F.max("n").alias("top"), F.sum("n").alias("total"))
        parts.append(best.select(F.lit(kind).alias("kind"), "value", "vote",
                                 (F.col("top") / F.col("total")).alias("share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def propose_brand_codes(votes: DataFrame, items: DataFrame) -> DataFrame:
    """Best-scoring brand code per item: weighted share of each evidence vote."""
    weights = F.create_map(*[x for k, w in EVIDENCE_WEIGHTS.items() for x in (F.lit(k), F.lit(w))])
    evidence = items.select("receipt_id", "item_position", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in EVIDENCE_WEIGHTS])).alias("e"))
    evidence = evidence.select("receipt_id", "item_position", "e.kind", "e.value").where(
        F.col("value").isNotNull())
    matched = evidence.join(votes, ["kind", "value"])
    scored = matched.groupBy("receipt_id", "item_position", "vote").agg(
        F.sum(F.col("share") * weights[F.col("kind")]).alias("score"),
        F.concat_ws(",", F.sort_array(F.collect_set("kind"))).alias("evidence"))
    best = scored.groupBy("receipt_id", "item_position").agg(
        F.max_by(F.struct("vote", "evidence", "score"), F.struct("score", "vote")).alias("b"))
    total = float(sum(EVIDENCE_WEIGHTS.values()))
    return best.select("receipt_id", "item_position", F.col("b.vote").alias("proposed_brand_code"),
                       (F.col("b.score") / F.lit(total)).alias("confidence"),
                       F.col("b.evidence").alias("evidence"))


def impute_item_brand_code(receipts: DataFrame) -> DataFrame:
    """Proposed brand codes for items that carry none, learnt from items that do."""
    items = raw_items(receipts)
    labeled = items.where(_has_code(F.col("brand_code")))
    unlabeled = items.where(~_has_code(F.col("brand_code")) | F.col("brand_code").isNull())
    proposals = propose_brand_codes(fit_brand_votes(labeled), unlabeled)
    return unlabeled.select("receipt_id", "item_position", "barcode", "description", "partner").join(
        proposals, ["receipt_id", "item_position"], "left")
