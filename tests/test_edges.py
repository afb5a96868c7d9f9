"""Edge cases of conversion, deduplication, unnesting and ranking."""

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from kvitto import jobs
from kvitto.functions.dates import epoch_ms_to_date
from kvitto.operators.ranking import top_k, top_n_with_ties
from kvitto.plans import analyses
from kvitto.plans.silver import build_receipt_items
from tests.conftest import landed, ms

U = "landing/users/u.json"


def doc(rid, modify, **extra):
    return {"_id": {"$oid": rid}, "modifyDate": {"$date": modify}, **extra}


def load(spark, receipts, users=()):
    folder = landed(spark, tempfile.mkdtemp(prefix="edge-"), {"receipts": receipts, "users": list(users)})
    return folder


def test_epoch_ms_dates_are_utc(spark):
    got = spark.range(1).select(epoch_ms_to_date(F.lit(1614643199999)), epoch_ms_to_date(F.lit(1614643200000))).first()
    assert tuple(got) == (date(2021, 3, 1), date(2021, 3, 2))


def test_greatest_modify_date_wins_within_a_file(spark):
    folder = load(spark, [("f1", "2021-01-01T00:00:00", doc("r1", 5, userId="new")),
                          ("f1", "2021-01-01T00:00:00", doc("r1", 3, userId="old"))])
    assert [r.userId for r in jobs.ingest_receipts_bronze(spark, folder).collect()] == ["new"]


def test_later_file_replaces_even_when_older_and_null(spark):
    folder = load(spark, [("f1", "2021-01-01T00:00:00", doc("r1", 9, userId="u1", totalSpent="5.00")),
                          ("f2", "2021-01-02T00:00:00", doc("r1", 1))])
    row = jobs.ingest_receipts_bronze(spark, folder).first()
    assert (row.modifyDate, row.userId, row.totalSpent) == (1, None, None)


def test_bad_line_rejects_its_whole_file_only(spark):
    folder = load(spark, [
        ("f1", "2021-01-01T00:00:00", doc("r1", 1)),
        ("f2", "2021-01-02T00:00:00", doc("r1", 2, userId="changed")),
        ("f2", "2021-01-02T00:00:00", doc("r2", 2, totalSpent="1,5")),  # decimal comma: made-up bad value
        ("f3", "2021-01-03T00:00:00", '{"_id": {"$oid": "r3"}, "modifyDate"'),  # truncated on purpose
        ("f4", "2021-01-04T00:00:00", "   "),
        ("f4", "2021-01-04T00:00:00", doc("r4", 1)),
    ])
    bronze = {r.id: r for r in jobs.ingest_receipts_bronze(spark, folder).collect()}
    assert set(bronze) == {"r1", "r4"}
    assert bronze["r1"].userId is None
    status = {r.src_file: (r.status, r.lines, r.documents) for r in jobs.load_collections_status(spark, folder).collect()}
    assert status["f2"] == ("rejected", 2, 0)
    assert status["f3"][0] == "rejected"
    assert status["f4"] == ("loaded", 1, 1)
    problems = {(r.src_file, r.problem) for r in jobs.validate_document_lines(spark, folder).collect()}
    assert problems == {("f2", "bad_value"), ("f3", "malformed")}


@pytest.mark.parametrize("raw", ['null', '[]', '[ ]'])
def test_empty_lists_give_no_items(spark, raw):
    body = '{"_id": {"$oid": "r1"}, "rewardsReceiptItemList": %s}' % raw
    folder = load(spark, [("f1", "2021-01-01T00:00:00", body)])
    assert jobs.ingest_receipts_bronze(spark, folder).first().rewardsReceiptItemList == "[]"
    assert jobs.build_receipt_items(spark, folder).count() == 0


def test_list_that_is_an_object_rejects_the_file(spark):
    body = '{"_id": {"$oid": "r1"}, "rewardsReceiptItemList": {"barcode": "1"}}'
    folder = load(spark, [("f1", "2021-01-01T00:00:00", body)])
    assert jobs.ingest_receipts_bronze(spark, folder).count() == 0


def test_elements_that_are_not_objects_are_items_without_values(spark):
    receipts = spark.createDataFrame([("r1", '[1, {"barcode": "x"}, "{", [2]]')], "id string, rewardsReceiptItemList string")
    receipts = receipts.select("id", F.lit(None).cast("string").alias("rewardsReceiptStatus"),
                               *[F.lit(None).cast("bigint").alias(c) for c in ("purchaseDate", "finishedDate", "createDate")],
                               F.lit(None).cast("string").alias("userId"), "rewardsReceiptItemList")
    users = spark.createDataFrame([], "id string, active boolean, createdDate bigint")
    items = build_receipt_items(receipts, users).orderBy("item_position").collect()
    assert [(r.item_position, r.barcode) for r in items] == [(0, None), (1, "x"), (2, None), (3, None)]


def test_empty_objects_and_nulls_are_items(spark):
    body = '{"_id": {"$oid": "r1"}, "rewardsReceiptItemList": [{}, null]}'
    folder = load(spark, [("f1", "2021-01-01T00:00:00", body)])
    items = jobs.build_receipt_items(spark, folder).collect()
    assert len(items) == 2 and all(r.final_price is None and r.barcode is None for r in items)


def test_identical_items_get_distinct_stable_ids(spark):
    item = {"barcode": "1", "finalPrice": "1.00"}
    folder = load(spark, [("f1", "2021-01-01T00:00:00", doc("r1", 1, rewardsReceiptItemList=[item, item]))])
    first = sorted(r.receipt_item_id for r in jobs.build_receipt_items(spark, folder).collect())
    assert len(set(first)) == 2
    fresh = load(spark, [("f1", "2021-01-01T00:00:00", doc("r1", 1, rewardsReceiptItemList=[item, item]))])
    assert sorted(r.receipt_item_id for r in jobs.build_receipt_items(spark, fresh).collect()) == first


def test_text_is_kept_exactly(spark):
    item = {"brandCode": "Acme ", "barcode": "", "finalPrice": 26.4, "quantityPurchased": 2}
    folder = load(spark, [("f1", "2021-01-01T00:00:00", doc("r1", 1, rewardsReceiptStatus="finished ",
                                                            bonusPointsEarnedReason="",
                                                            rewardsReceiptItemList=[item]))])
    bronze = jobs.ingest_receipts_bronze(spark, folder).first()
    assert bronze.rewardsReceiptStatus == "finished " and bronze.bonusPointsEarnedReason is None
    row = jobs.build_receipt_items(spark, folder).first()
    assert (row.brand_code, row.barcode, str(row.final_price), row.qty_purchased) == ("Acme ", "", "26.4000", 2)


def test_null_spend_ranks_first_and_ties_are_bounded(spark):
    items = spark.createDataFrame(
        [("r1", "X", None, date(2020, 1, 1)), ("r2", "Y", "5.00", date(2020, 1, 1))],
        "receipt_id string, brand_code string, final_price string, user_create_date date",
    ).withColumn("final_price", F.col("final_price").cast("decimal(18,4)"))
    top = analyses.cohort_top_brand(items, "2021-01-01", 6, "established", "total_spend").collect()
    assert top[0].brand_code == "X" and top[0].total_spend is None
    tied = spark.createDataFrame([(c, 1) for c in "ABCDEF"], "b string, n bigint")
    assert top_k(tied, "n", 5, ["b"]).count() == 5
    assert top_n_with_ties(tied.withColumn("m", F.lit(1)), ["m"], "n", 5).count() == 6


def test_header_points_are_compared_with_item_points(spark):
    lists = {"equal": (45, [{"pointsEarned": "45.0"}]), "off": (45, [{"pointsEarned": "5"}, {}, {"pointsEarned": 39.5}]),
             "unknown": (45, [{}, {"pointsEarned": None}]), "empty": (45, []), "no header": (None, [{"pointsEarned": "5"}])}
    folder = load(spark, [("f1", "2021-01-01T00:00:00", doc(k, 1, pointsEarned=p, rewardsReceiptItemList=items))
                          for k, (p, items) in lists.items()])
    rows = jobs.receipt_points_reconciliation(spark, folder).collect()
    assert [(r.receipt_id, float(r.pointsEarned), float(r.item_points)) for r in rows] == [("off", 45, 44.5)]


def test_second_scans_are_counted_from_the_first(spark):
    day = lambda n: {"$date": ms("2021-01-01") + n * 86_400_000}
    scans = {"same instant": (0, 0), "day 30": (0, 30, 80), "day 61": (5, 66), "once": (3,), "never": ()}
    users = [(U, "2021-01-01T00:00:00", {"_id": {"$oid": u}, "createdDate": {"$date": ms("2020-12-31")}}) for u in scans]
    receipts = [("f1", "2021-01-01T00:00:00", doc(f"{u}{i}", 1, userId=u, dateScanned=day(n)))
                for u, days in scans.items() for i, n in enumerate(days)]
    receipts += [("f1", "2021-01-01T00:00:00", doc(f"s{i}", 1, userId="stranger", dateScanned=day(i))) for i in range(3)]
    row, = jobs.user_repeat_scanning(spark, load(spark, receipts, users)).collect()
    assert tuple(row) == (date(2020, 12, 1), 4, 0.5, 0.5, 0.75)
