"""Every analysis and check on the hand-made dataset, against hand-derived answers."""

import tempfile
from decimal import Decimal as D

import pytest

from kvitto import jobs
from tests import golden
from tests.conftest import landed


@pytest.fixture(scope="module")
def gold_dir(spark):
    return landed(spark, tempfile.mkdtemp(prefix="golden-"), golden.feeds())


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_items_skip_empty_lists_and_keep_orphans(spark, gold_dir):
    items = jobs.build_receipt_items(spark, gold_dir)
    assert items.count() == 10
    assert items.where("receipt_id in ('r5', 'r6')").count() == 0
    orphan = items.where("receipt_id = 'r4'").select("user_active", "user_create_date").first()
    assert tuple(orphan) == (None, None)
    assert items.select("receipt_item_id").distinct().count() == 10


def test_top_brands_trailing_month(spark, gold_dir):
    got = rows(jobs.top_brands_by_receipts(spark, gold_dir, as_of=golden.AS_OF))
    assert got == [("A", 2), ("B", 2), (None, 2), ("C", 1), ("D", 1)]


def test_month_over_month_null_brands_never_match(spark, gold_dir):
    got = set(rows(jobs.brand_rank_month_over_month(spark, gold_dir, as_of=golden.AS_OF)))
    assert got == {("A", 1, 2), ("B", 1, 1), ("D", None, 2), (None, 1, None), (None, None, 2)}


def test_cohorts(spark, gold_dir):
    assert rows(jobs.cohort_top_brand_by_spend(spark, gold_dir, as_of=golden.AS_OF)) == [("A", D("16.0000"), 2)]
    assert rows(jobs.cohort_top_brand_by_transactions(spark, gold_dir, as_of=golden.AS_OF)) == [("A", D("16.0000"), 2)]
    assert rows(jobs.recent_cohort_top_brand_by_spend(spark, gold_dir, as_of=golden.AS_OF)) == [("B", D("26.0000"), 2)]
    assert rows(jobs.recent_cohort_top_brand_by_transactions(spark, gold_dir, as_of=golden.AS_OF)) == [("B", D("26.0000"), 2)]


def test_status_impact(spark, gold_dir):
    got = set(rows(jobs.receipt_status_impact(spark, gold_dir)))
    assert got == {("FINISHED", D("13.00"), D("39.01"), 5, 7), ("REJECTED", D("3.00"), D("3.00"), 3, 2)}


def test_checks(spark, gold_dir):
    assert jobs.check_users_without_create_date(spark, gold_dir).count() == 0
    assert rows(jobs.check_orphan_users(spark, gold_dir)) == [("u9", 1)]
    assert {r[0] for r in rows(jobs.check_empty_receipts(spark, gold_dir))} == {"r5", "r6"}
    assert [r[0] for r in rows(jobs.check_finished_empty_receipts(spark, gold_dir))] == ["r5"]
    assert rows(jobs.check_spend_reconciles(spark, gold_dir)) == [("r2", D("30.0000"), D("24.0000"))]
    assert rows(jobs.check_item_count_reconciles(spark, gold_dir)) == [("r2", 2, D("3.0000"))]
    assert jobs.check_missing_receipts(spark, gold_dir).count() == 0
    assert jobs.check_receipt_counts(spark, gold_dir).count() == 0
    assert rows(jobs.check_shared_cpg(spark, gold_dir)) == [("c1", 2)]


def test_scorecard_counts_every_check(spark, gold_dir):
    card = {r.check_name: (r.offending_rows, r.passed) for r in jobs.quality_scorecard(spark, gold_dir).collect()}
    assert len(card) == 14
    assert card["check_orphan_users"] == (1, False)
    assert card["check_missing_receipts"] == (0, True)


def test_enrichment_keeps_every_item(spark, gold_dir):
    enriched = jobs.enrich_items_with_brand(spark, gold_dir)
    assert enriched.count() == 10
    assert enriched.where("brand_name is not null").count() == 0
