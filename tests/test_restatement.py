"""Stored tables that a later run reopens, and files read from storage."""

from pyspark.sql import functions as F

from kvitto.functions.dates import utc_instant
from kvitto.plans.refresh import GOLD, items_table, restate_gold
from kvitto.plans.silver import gold_brand_month
from kvitto.session import new_folder
from kvitto.sources.landing import read_feed
from kvitto.sources.store import Store
from tests.conftest import landed
from tests.golden import item, receipt, user

EARLY, LATE = "2021-03-01T00:00:00", "2021-03-09T00:00:00"


def test_later_files_restate_only_their_months_and_brands(spark, tmp_path):
    # Receipts made up for the test: one grows, one loses its items, one is new.
    first = [receipt("r1", "u1", "FINISHED", "2021-02-02", "5.00", 1, [item("A", "5.00", 1)]),
             receipt("r2", "u1", "FINISHED", "2021-02-03", "2.00", 1, [item("B", "2.00", 1)]),
             receipt("r3", "u1", "FINISHED", "2021-01-03", "1.00", 1, [item("A", "1.00", 1)])]
    later = [receipt("r1", "u1", "FINISHED", "2021-02-02", "7.00", 2, [item("A", "5.00", 1), item("A", "2.00", 1)]),
             receipt("r2", "u1", "FINISHED", "2021-02-03", "0.00", 0, []),
             receipt("r4", "u1", "FINISHED", None, "3.00", 1, [item(None, "3.00", 1)])]
    folder = landed(spark, str(tmp_path), {
        "receipts": [("f1", EARLY, r) for r in first] + [("f2", LATE, r) for r in later],
        "users": [("f1", EARLY, user("u1", "2020-01-01"))]})
    feeds = {c: read_feed(spark, folder, c) for c in ("receipts", "users")}
    root, at = new_folder(spark, "restated"), utc_instant("2021-03-05T00:00:00Z")
    assert restate_gold(spark, {c: f.where(F.col("landed_at") <= at) for c, f in feeds.items()}, root).count() == 3
    report = restate_gold(spark, feeds, root).collect()
    rows = {(str(r.purchase_month), r.brand_code): (r.change, r.receipts_before, r.receipts_after, r.spend_before, r.spend_after)
            for r in report}
    assert rows == {("2021-02-01", "A"): ("changed", 1, 1, 5, 7), ("2021-02-01", "B"): ("dropped", 1, None, 2, None),
                    ("None", None): ("added", None, 1, None, 3)}
    assert restate_gold(spark, feeds, root).count() == 0
    stored = Store(spark, root).table(GOLD).drop("buyers")
    whole = gold_brand_month(items_table(Store(spark, root)))
    assert set(map(tuple, stored.collect())) == set(map(tuple, whole.select(*stored.columns).collect()))
