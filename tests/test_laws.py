"""Laws and brute-force comparisons over the shared test tables."""

import json
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kvitto import jobs, schemas
from kvitto.plans import models
from kvitto.plans.refresh import daily_refresh
from kvitto.session import new_folder
from kvitto.sources.delimited import read_delimited, write_delimited
from kvitto.sources.landing import read_feed
from kvitto.functions.dates import utc_instant
from tests import brute


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def medium(data_root):
    return f"{data_root}/sf0.01"


def without_item_id(df):
    return sorted(tuple(r) for r in df.drop("receipt_item_id").collect())


def test_incremental_refresh_equals_full_rebuild(spark, medium):
    full = jobs.build_receipt_items(spark, medium)
    refreshed = jobs.refresh_receipt_items_incremental(spark, medium)
    assert without_item_id(refreshed) == without_item_id(full)


def test_daily_refresh_reruns_and_splits_agree(spark, small):
    feeds = {c: read_feed(spark, small, c) for c in ("receipts", "users", "brands")}
    once = sorted(tuple(r) for r in daily_refresh(spark, feeds, new_folder(spark, "refresh")).collect())
    root = new_folder(spark, "refresh")
    cut = utc_instant("2020-09-01T00:00:00Z")
    daily_refresh(spark, {c: df.where(F.col("landed_at") <= cut) for c, df in feeds.items()}, root)
    daily_refresh(spark, feeds, root)
    again = sorted(tuple(r) for r in daily_refresh(spark, feeds, root).collect())
    assert again == once
    expected_items = jobs.build_receipt_items(spark, small).count()
    assert dict((r[0], r[1]) for r in once)["receipt_items"] == expected_items


def test_transfer_round_trip(spark, medium):
    bronze = jobs.ingest_receipts_bronze(spark, medium)
    loaded = jobs.load_delimited_transfer(spark, medium)

    def norm(df):
        return sorted(tuple(json.dumps(json.loads(v), sort_keys=True) if i == 12 else v for i, v in enumerate(r))
                      for r in df.collect())
    assert norm(loaded) == norm(bronze)


def test_transfer_escapes_awkward_text(spark):
    # Made-up values with delimiters, escapes, quotes and line breaks.
    rows = [("a|b", 'q"uote', "back\\slash|\\|", "line\nbreak\r", None, "naïve ünïcode", "")]
    schema = "a string, b string, c string, d string, e string, f string, g string"
    df = spark.createDataFrame(rows, schema)
    path = new_folder(spark, "transfer-test")
    write_delimited(df, path)
    back = read_delimited(spark, path, df.schema).first()
    assert tuple(back) == rows[0][:6] + (None,)


def test_profile_item_keys_match_brute_force(spark, small):
    got = {(r.item_key, r.json_type): r.occurrences for r in jobs.profile_item_keys(spark, small).collect()}
    assert got == dict(brute.item_keys(small))


def test_profile_raw_documents_match_brute_force(spark, small):
    got = {(r.collection, r.path, r.json_type): r.documents for r in jobs.profile_raw_documents(spark, small).collect()}
    want = {}
    for c, t in schemas.FEEDS.items():
        want.update({(c, p, ty): n for (p, ty), n in brute.raw_paths(small, t).items()})
    assert got == want


def test_discover_item_rows_counts(spark, small):
    got = jobs.discover_item_rows(spark, small)
    per_line = defaultdict(int)
    for row in brute.lines(small, "receipt_docs"):
        doc = brute.as_object(row["body"])
        items = doc.get("rewardsReceiptItemList") if doc else None
        if isinstance(items, list):
            per_line[(row["src_file"], row["line_no"])] = len(items)
    assert got.count() == sum(per_line.values())


def test_late_versions_and_transitions_match_brute_force(spark, medium):
    late = {tuple(r) for r in jobs.late_versions_report(spark, medium).collect()}
    assert late == brute.late_lines(medium)
    got = {(r.from_status, r.to_status): (r.receipts, r.transitions) for r in jobs.status_transitions(spark, medium).collect()}
    assert got == brute.transitions(medium)
    history = {r.receipt_id: r.out_of_order for r in jobs.receipt_version_history(spark, medium).collect()}
    assert {rid for rid, late_flag in history.items() if late_flag} == {x[0] for x in late}


def test_duplicate_documents_match_brute_force(spark, medium):
    got = {(r.collection, r.body): (r.copies, r.files) for r in jobs.duplicate_documents_report(spark, medium).collect()}
    want = {}
    for c, t in schemas.FEEDS.items():
        want.update({(c, b): v for b, v in brute.duplicates(medium, t).items()})
    assert got == want


def test_brand_clusters_match_union_find(spark, medium):
    brands = jobs.ingest_brands_bronze(spark, medium).collect()
    keys = defaultdict(set)
    for b in brands:
        if b.barcode is not None:
            keys[("barcode", b.barcode)].add(b.id)
        if b.brandCode:
            keys[("code", b.brandCode)].add(b.id)
    want = brute.components(keys, [b.id for b in brands])
    got = {r.brand_id: (r.cluster_id, r.cluster_size) for r in jobs.brand_entity_clusters(spark, medium).collect()}
    assert got == want


def test_user_history_versions_end_in_bronze(spark, medium):
    history = jobs.user_history(spark, medium)
    current = history.where("valid_to is null").drop("valid_from", "valid_to")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, jobs.ingest_users_bronze(spark, medium).collect()))
    assert history.groupBy("id", "valid_from").count().where("count > 1").count() == 0


def test_approximate_statistics_within_bounds(spark, medium):
    items = jobs.build_receipt_items(spark, medium)
    exact = {r.brand_code: r.n for r in items.where("brand_code is not null and user_id is not null")
             .groupBy("brand_code").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.brand_code: r.approx_buyers for r in jobs.approx_distinct_users_by_brand(spark, medium).collect()}
    assert set(approx) == set(exact)
    for b, n in exact.items():
        assert approx[b] == n if n <= 100 else abs(approx[b] - n) <= 0.05 * n
    total = items.select("receipt_id").distinct().count()
    counts = {r.brand_code: r.n for r in items.groupBy("brand_code").agg(F.count_distinct("receipt_id").alias("n")).collect()}
    heavy = {r.brand_code: r.approx_receipts for r in jobs.approx_brand_receipt_counts(spark, medium).collect()}
    assert {b for b, n in counts.items() if n >= 0.01 * total} <= set(heavy)
    assert all(counts[b] >= 0.005 * total and abs(heavy[b] - counts[b]) <= 0.002 * total for b in heavy)
    q = jobs.approx_receipt_spend_quantiles(spark, medium).collect()
    assert {r.rewardsReceiptStatus for r in q} == {"FINISHED", "REJECTED"}


def test_rejection_model_ranks_held_out_receipts(spark, medium):
    wh_receipts = jobs.ingest_receipts_bronze(spark, medium)
    features = models.rejection_features(wh_receipts, jobs.ingest_users_bronze(spark, medium))
    model = models.fit_rejection_model(features)
    held = model.transform(features.where(F.col("label").isNotNull() & models.held_out(F.col("receipt_id"))))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held)
    assert auc >= 0.6
    scores = jobs.predict_receipt_rejection(spark, medium)
    assert scores.count() == wh_receipts.count()
    assert scores.where("reject_score < 0 or reject_score > 1 or reject_score is null").count() == 0


def test_brand_imputation_beats_majority_on_held_out_items(spark, medium):
    items = models.raw_items(jobs.ingest_receipts_bronze(spark, medium))
    labeled = items.where(F.col("brand_code").isNotNull() & (F.trim("brand_code") != ""))
    held = F.abs(F.hash("receipt_id", "item_position")) % 5 == 0
    votes = models.fit_brand_votes(labeled.where(~held))
    test = labeled.where(held)
    proposals = models.propose_brand_codes(votes, test).join(test, ["receipt_id", "item_position"])
    n = test.count()
    correct = proposals.where(F.col("proposed_brand_code") == F.col("brand_code")).count()
    top = labeled.where(~held).groupBy("brand_code").count().orderBy(F.desc("count")).first()[0]
    majority = test.where(F.col("brand_code") == top).count()
    assert correct / n > max(0.5, majority / n)
