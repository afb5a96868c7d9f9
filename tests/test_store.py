"""Stored tables across sessions, interruptions and partial changes. All documents are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from kvitto import jobs, schemas
from kvitto.plans import refresh, warehouse
from kvitto.plans.approx import brand_buyers_by_span
from kvitto.plans.bronze import accepted_lines, survivors
from kvitto.plans.silver import brand_month_figures, build_receipt_items
from kvitto.operators.documents import conform_lines
from kvitto.session import new_folder
from kvitto.sources.landing import read_feed
from kvitto.sources.store import Store
from kvitto.streaming import ingest
from tests.conftest import landed
from tests.golden import item, receipt, user

EARLY, LATE = "2021-03-01T00:00:00", "2021-03-09T00:00:00"
TABLES = [refresh.BRONZE["receipts"], refresh.BRONZE["users"], refresh.ITEMS, refresh.GOLD, refresh.FILES]


def rows(df):
    return sorted(str(sorted(r.asDict().items(), key=lambda x: x[0])) for r in df.collect())


def contents(store, version=None):
    return {t: rows(store.table(t, version).drop("_changed", "buyers", "bucket")) for t in TABLES}


def feeds_of(spark, folder):
    feeds = {c: read_feed(spark, folder, c) for c in ("receipts", "users")}
    return [{c: f.where(F.col("landed_at").cast("date") == day) for c, f in feeds.items()} for day in ("2021-03-01", "2021-03-09")]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Twenty receipts; later one grows, one moves to another month, one loses its
    items, one arrives late with an older version, a user changes and a bad file lands."""
    first = [receipt(f"r{i}", f"u{i % 3}", "FINISHED", f"2021-0{1 + i % 2}-02", "5.00", 1, [item("A", "5.00", 1)]) for i in range(20)]
    later = [receipt("r1", "u1", "FINISHED", "2021-02-02", "7.00", 2, [item("A", "5.00", 1), item("B", "2.00", 1)]),
             receipt("r2", "u2", "FINISHED", "2021-02-02", "5.00", 1, [item("A", "5.00", 1)]),
             receipt("r3", "u0", "FINISHED", "2021-02-02", "5.00", 0, [])]
    folder = landed(spark, str(tmp_path_factory.mktemp("feeds")), {
        "receipts": [("f1", EARLY, r) for r in first] + [("f2", LATE, r) for r in later] + [("f3", LATE, first[5]), ("f3", LATE, "not json, on purpose")],
        "users": [("f1", EARLY, user(f"u{i}", "2020-01-01")) for i in range(3)] + [("f2", LATE, user("u0", "2020-05-05"))]})
    return feeds_of(spark, folder)


@pytest.fixture(scope="module")
def whole(spark, feeds):
    store = Store(spark, new_folder(spark, "whole"))
    for part in feeds:
        refresh.apply_files(store, part, buckets=4)
    return store


def test_changes_equal_a_rebuild(spark, feeds, whole):
    built = {c: survivors(conform_lines(feeds[0][c].union(feeds[1][c]), c), c) for c in ("receipts", "users")}
    assert rows(refresh.bronze_table(whole, "receipts")) == rows(built["receipts"].select(*schemas.bronze_columns("receipts")))
    assert rows(refresh.items_table(whole).drop("purchase_month")) == rows(build_receipt_items(built["receipts"], built["users"]))
    counts = refresh.table_changes(whole, refresh.ITEMS, 1, 2).first()
    assert (counts["rows"], counts["added"], counts["removed"]) == (20, 1, 1)
    assert tuple(refresh.table_changes(whole, refresh.BRONZE["receipts"], 1, 2).first()) == (20, 0, 3, 0)


def test_a_stop_at_any_write_changes_nothing(spark, feeds, whole, monkeypatch):
    report = rows(refresh.restated_figures(whole, 1, 2))
    write, stopped = Store.write, 0
    store = Store(spark, new_folder(spark, "stopped"))
    refresh.apply_files(store, feeds[0], buckets=4)
    before = contents(store)
    while True:
        left = [stopped]

        def failing(self, *args, **options):
            if not left[0]:
                raise InterruptedError
            left[0] -= 1
            return write(self, *args, **options)

        monkeypatch.setattr(Store, "write", failing)
        try:
            restated = rows(refresh.restate_gold(spark, feeds[1], store.root))
            break
        except InterruptedError:
            stopped += 1
            assert store.versions() == [1] and contents(store) == before
    assert stopped >= 5 and restated == report
    monkeypatch.undo()
    assert contents(store) == contents(whole) and contents(store, 1) == before


def test_only_folders_with_changed_items_are_written(spark):
    store = Store(spark, new_folder(spark, "buckets"))
    stamp = lambda day, name, doc: spark.createDataFrame([(name, 1, day, doc)], "src_file string, line_no long, day string, body string").select(
        "src_file", "line_no", F.to_timestamp("day").alias("landed_at"), "body")
    docs = [receipt(f"r{i}", None, "FINISHED", f"2021-0{1 + i % 3}-02", "5.00", 1, [item("A", "5.00", 1)]) for i in range(40)]
    lines = [stamp(EARLY, f"f{i}", json.dumps(d)) for i, d in enumerate(docs)]
    first = lines[0]
    for other in lines[1:]:
        first = first.union(other)
    refresh.apply_files(store, {"receipts": first}, buckets=4)
    docs[7]["rewardsReceiptStatus"] = "REJECTED"
    refresh.apply_files(store, {"receipts": stamp(LATE, "later", json.dumps(docs[7]))})
    old, new = (set(store.folders(store.record(v), refresh.ITEMS)) for v in (1, 2))
    assert len(old) > 8 and len(old - new) == len(new - old) == 1
    assert [f.split("/")[0] for f in new - old] == ["purchase_month=2021-02-01"]
    assert len(set(store.folders(store.record(2), refresh.GOLD)) - set(store.folders(store.record(1), refresh.GOLD))) == 1
    docs[7]["pointsEarned"] = "9.0"  # nothing that items hold
    refresh.apply_files(store, {"receipts": stamp(LATE, "last", json.dumps(docs[7]))})
    assert store.folders(store.record(3), refresh.ITEMS) == store.folders(store.record(2), refresh.ITEMS)
    assert refresh.apply_files(store, {"receipts": first}) == 3  # nothing new, no version


def test_few_changes_leave_large_folders_as_they_are(spark, tmp_path, monkeypatch):
    """One receipt changes, one moves to another month, one loses its items and one user changes."""
    monkeypatch.setattr(refresh, "SMALL_CELL", 0)
    make = lambda i, month, *items: receipt(f"r{i}", f"u{i}", "FINISHED", f"2021-0{month}-02", "5.00", len(items), list(items))
    first = [make(i, 1 + i % 2, item("A", "5.00", 1), item("B", "1.00", 1)) for i in range(60)]
    later = [make(0, 1, item("A", "7.00", 1), item("B", "1.00", 1)), make(2, 2, item("A", "5.00", 1)), make(4, 1)]
    folder = landed(spark, str(tmp_path), {
        "receipts": [("f1", EARLY, r) for r in first] + [("f2", LATE, r) for r in later],
        "users": [("f1", EARLY, user(f"u{i}", "2020-01-01")) for i in range(60)] + [("f2", LATE, user("u7", "2020-05-05"))]})
    store = Store(spark, new_folder(spark, "large"))
    for part in feeds_of(spark, folder):
        refresh.apply_files(store, part, buckets=1)
    old, new = (set(store.folders(store.record(v), refresh.ITEMS)) for v in (1, 2))
    assert old < new
    built = build_receipt_items(refresh.bronze_table(store, "receipts"), refresh.bronze_table(store, "users"))
    assert rows(refresh.items_table(store).drop("purchase_month")) == rows(built)
    assert tuple(refresh.table_changes(store, refresh.ITEMS, 1, 2).first()) == (117, 0, 4, 3)
    assert refresh.items_table(store, 1).count() == 120
    figures = store.table(refresh.GOLD).drop("buyers")
    assert rows(figures) == rows(brand_month_figures(built).select(*figures.columns))


def test_two_runs_cannot_publish_the_same_version(spark):
    store = Store(spark, new_folder(spark, "race"))
    record = store.record()
    store.append(record, "a.b", spark.range(3))
    assert store.publish(record) == 1
    with pytest.raises(FileExistsError):
        store.publish(record)
    with pytest.raises(ValueError, match="a.b"):
        store.table("a.c")
    assert store.open_views() == ["a.b"] and spark.sql("SELECT * FROM `a.b`").count() == 3


def test_later_parts_win_and_are_merged(spark):
    store = Store(spark, new_folder(spark, "parts"))
    want = {}
    for load in range(9):
        record = store.record()
        ids = range(load * 3, load * 3 + (400 if load == 0 else 7))
        want |= {i: load for i in ids}
        store.change(record, "t", spark.createDataFrame([(i, load) for i in ids], "id long, load int"), "id")
        store.publish(record)
    assert {r["id"]: r["load"] for r in store.table("t").collect()} == want and store.table("t").count() == len(want)
    assert len(store.record()["tables"]["t"]["parts"]) < 5
    assert store.table("t", 1).agg(F.max("load")).first()[0] == 0


def test_a_later_session_parses_only_new_files(spark, tmp_path, monkeypatch):
    docs = {"receipts": [("f1", EARLY, receipt("r1", "u1", "FINISHED", "2021-02-02", "5.00", 1, [item("A", "5.00", 1)]))],
            "users": [("f1", EARLY, user("u1", "2020-01-01"))]}
    folder = landed(spark, str(tmp_path), docs)
    parsed = []
    real = refresh.conform_lines
    monkeypatch.setattr(refresh, "conform_lines", lambda lines, c: parsed.extend(r[0] for r in lines.select("src_file").distinct().collect()) or real(lines, c))
    assert warehouse.Warehouse(spark, folder).items().count() == 1 and set(parsed) == {"f1"}
    parsed.clear()
    assert warehouse.Warehouse(spark, folder).items().count() == 1 and not parsed
    more = landed(spark, str(tmp_path / "more"), {"receipts": [("f2", LATE, receipt("r2", "u1", "FINISHED", "2021-02-02", "5.00", 1, [item("A", "5.00", 1)]))]})
    read_feed(spark, more, "receipts").write.mode("append").parquet(f"{folder}/receipt_docs.parquet")
    opened = warehouse.Warehouse(spark, folder)
    assert opened.items().count() == 2 and parsed == ["f2"] and opened.store.versions() == [1, 2]
    landed(spark, folder, docs)  # replaced, not added to
    assert opened.items().count() == 1


def test_a_bronze_table_is_built_without_the_others(spark, tmp_path):
    folder = landed(spark, str(tmp_path), {
        "receipts": [("f1", EARLY, receipt("r1", "u1", "FINISHED", "2021-02-02", "5.00", 1, [item("A", "5.00", 1)]))],
        "users": [("f1", EARLY, user("u1", "2020-01-01"))]})
    opened = warehouse.Warehouse(spark, folder)
    tables = lambda: set(opened.store.record()["tables"])
    assert opened.bronze("users").count() == 1 and tables() == {refresh.BRONZE["users"], refresh.FILES}
    assert opened.bronze("receipts").count() == 1 and refresh.ITEMS not in tables()
    assert [r["user_active"] for r in opened.items().collect()] == [True] and opened.months().count() == 1
    assert opened.bronze("brands").count() == 0 and tables() == {*refresh.BRONZE.values(), *TABLES}


def test_orphan_check_builds_no_items(spark, tmp_path):
    folder = landed(spark, str(tmp_path), {
        "receipts": [("f1", EARLY, receipt("r1", "gone", "FINISHED", "2021-02-02", "5.00", 1, [item("A", "5.00", 1)]))],
        "users": [("f1", EARLY, user("u1", "2020-01-01"))]})
    assert [tuple(r) for r in jobs.check_orphan_users(spark, folder).collect()] == [("gone", 1)]
    assert set(warehouse.open_warehouse(spark, folder).store.record()["tables"]) == {refresh.BRONZE["receipts"], refresh.BRONZE["users"], refresh.FILES}


def test_surviving_lines_are_chosen_without_item_lists(spark, feeds, monkeypatch):
    """Grouping sorts its rows, and sorting whole receipts spills to disk."""
    grouped, real = [], refresh.latest_per_key
    monkeypatch.setattr(refresh, "latest_per_key", lambda rows, *args: grouped.append(rows.columns) or real(rows, *args))
    store = Store(spark, new_folder(spark, "narrow"))
    lines = feeds[0]["receipts"]
    refresh.apply_files(store, {"receipts": lines.union(lines)}, derive=False)  # every line comes twice
    assert grouped == [["id", "_order", "_sources", "_row"]]
    assert store.table(refresh.BRONZE["receipts"]).count() == 20


def test_a_stream_of_one_collection_builds_no_items(spark, feeds):
    landing, root, progress = (new_folder(spark, n) for n in ("landing", "bronze-only", "progress"))
    for wave in feeds:
        wave["receipts"].coalesce(1).write.mode("append").parquet(landing)
        ingest.start_ingest(spark, {"receipts": landing}, root, progress, derive=False).awaitTermination()
    store = Store(spark, root)
    assert set(store.record()["tables"]) == {refresh.BRONZE["receipts"], refresh.FILES} and store.versions() == [1, 2]
    assert store.table(refresh.BRONZE["receipts"]).count() == 20


def test_streams_equal_batch_loads(spark, feeds, whole):
    folders = {c: new_folder(spark, f"landing-{c}") for c in ("receipts", "users")}
    root, scans, progress = (new_folder(spark, n) for n in ("stream", "scans", "progress"))
    for wave in feeds:  # stopped and restarted in between
        for c, folder in folders.items():
            wave[c].coalesce(1).write.mode("append").parquet(folder)
        ingest.start_ingest(spark, folders, root, f"{progress}/tables").awaitTermination()
        ingest.start_daily_scan_counts(spark, folders["receipts"], scans, f"{progress}/scans").awaitTermination()
    assert contents(Store(spark, root)) == contents(whole)
    assert [r["src_file"] for r in ingest.rejected_files(spark, root, "receipts").collect()] == ["f3"]
    lines = accepted_lines(conform_lines(feeds[0]["receipts"].union(feeds[1]["receipts"]), "receipts"))
    assert ingest.daily_scan_counts(spark, scans).agg(F.sum("receipts")).first()[0] == lines.select("id").distinct().count() == 20


def test_scan_counts_filter_stored_columns(spark, feeds, monkeypatch):
    """A filter on columns that are still to be parsed parses every line many times."""
    plans, real = [], ingest.bronze_plans.accepted_lines
    monkeypatch.setattr(ingest.bronze_plans, "accepted_lines",
                        lambda lines: plans.append(lines._jdf.queryExecution().optimizedPlan().toString()) or real(lines))
    landing, scans, progress = (new_folder(spark, n) for n in ("landing", "scans", "progress"))
    feeds[0]["receipts"].coalesce(1).write.parquet(landing)
    ingest.start_daily_scan_counts(spark, landing, scans, progress).awaitTermination()
    assert plans and not any("from_json" in p for p in plans)
    assert ingest.daily_scan_counts(spark, scans).agg(F.sum("receipts")).first()[0] == 20


def test_buyers_of_any_span(spark):
    """Monthly sketches unite to exact small counts and close large ones."""
    items = spark.range(60_000).selectExpr("concat('u', id % 20000) AS user_id", "add_months(DATE'2021-01-05', cast(id % 3 AS int)) AS purchase_date",
                                           "'big' AS brand_code", "id AS receipt_id", "1BD AS final_price", "1 AS qty_purchased")
    items = items.union(spark.createDataFrame([(f"u{i % 60}", "small", i) for i in range(90)], "u string, b string, r long").selectExpr(
        "u", "DATE'2021-01-05'", "b", "r", "1BD", "1"))
    spans = {(str(r["end_month"]), r["brand_code"]): r["approx_buyers"] for r in brand_buyers_by_span(brand_month_figures(items), 2).collect()}
    assert spans["2021-01-01", "small"] == spans["2021-02-01", "small"] == 60 and ("2021-03-01", "small") not in spans
    assert abs(spans["2021-02-01", "big"] - 20_000) < 1000
