"""Refresh of the stored tables: apply newly landed files, bring everything that
follows from them up to date, and publish all of it as one version.

Only files not applied before are parsed. Of the bronze tables, only rows
with ids in those files are compared; items are built only for changed receipts and
for the receipts of changed users. They are added to the folders of their purchase month
and bucket of receipt ids, where the items that they replace are marked stale; a folder is
written anew when it is small or much of it has changed. Monthly figures are computed
for the months of those folders. A run that stops before its version is published leaves the last
version as it was, and the next run applies the same files.

| Table | One row per |
| --- | --- |
| ``bronze.receipts``, ``bronze.users``, ``bronze.brands`` | document id, with the line that supplied it |
| ``silver.receipt_items`` | line of a receipt |
| ``gold.brand_month`` | purchase month and brand code: receipts, lines, spend, units and a sketch of the buyers |
| ``landing.files`` | applied file, loaded or rejected |
"""

from __future__ import annotations

import copy
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvitto import schemas
from kvitto.functions.dates import epoch_ms_to_date, month_start
from kvitto.operators.documents import apply_order, conform_lines, with_lineage
from kvitto.operators.joins import join_stored_keys
from kvitto.operators.partitioning import spread_small_input
from kvitto.operators.upsert import latest_per_key
from kvitto.plans import bronze as bronze_plans
from kvitto.plans.silver import brand_month_figures, build_receipt_items, with_purchase_month
from kvitto.session import configure
from kvitto.sources.store import PART, Store, working_tables

LANDED_DDL = "src_file string, line_no bigint, landed_at timestamp, body string"
COLLECTIONS = ("receipts", "users", "brands")
BRONZE = {c: f"bronze.{c}" for c in COLLECTIONS}
ITEMS, GOLD, FILES = "silver.receipt_items", "gold.brand_month", "landing.files"
CELL = ["purchase_month", "bucket"]
# Bronze columns that items are built from; other changes leave the items as they are.
SOURCES = {"receipts": ["rewardsReceiptStatus", "purchaseDate", "finishedDate", "createDate", "userId", "rewardsReceiptItemList"],
           "users": ["active", "createdDate"], "brands": []}
# Receipts whose items share a bucket, by which the number of buckets of a new store is chosen.
BUCKET_RECEIPTS = 2_000_000
# Items are written anew with the others of their month and bucket where those are fewer than this,
SMALL_CELL = 20_000
# or fewer than this many times the items added and replaced since they were last written,
GROWTH = 2
# or in more parts than this.
CELL_PARTS = 8


def bronze_table(store: Store, collection: str, version: int | dict | None = None) -> DataFrame:
    """The published columns of a bronze table."""
    return bronze_plans.bronze_view(store.table(BRONZE[collection], version), collection)


def items_table(store: Store, version: int | dict | None = None) -> DataFrame:
    """Items with their purchase month, which prunes folders."""
    return store.table(ITEMS, version).select(*schemas.SILVER_COLUMNS, "purchase_month")


def _digest(columns: list[str]) -> Column:
    """A short value that tells whether columns are equal; a null differs from any value."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns)))) if columns else F.lit(b"")


def _content(columns: list[str]) -> Column:
    """A digest of published columns; item lists compare by value, generated item ids not at all."""
    return _digest([F.to_json(F.parse_json(c)).alias(c) if c == "rewardsReceiptItemList" else F.col(c)
                    for c in columns if c != "receipt_item_id"])


def _load(store: Store, record: dict, collection: str, staged: DataFrame, keep) -> DataFrame:
    """Apply staged lines to a bronze table; returns its new rows from which other items follow now.

    The lines that count are chosen by narrow columns; whole rows are only read and written. Digests
    are stored with them, so that later loads and comparisons of versions need no whole rows either."""
    columns, name = schemas.bronze_columns(collection), BRONZE[collection]
    key = lambda rows, sources, *more: rows.select("id", F.struct(*apply_order(collection)).alias("_order"), sources.alias("_sources"), *more)
    lines = with_lineage(bronze_plans.accepted_lines(staged))
    last = keep(latest_per_key(key(lines, _digest(SOURCES[collection]), "_row"), ["id"], [F.col("_order")]), "last")
    fresh = changed = F.lit(True)
    if name in record["tables"]:
        stored = key(store.table(name, record), F.col("_sources"))
        old = join_stored_keys(stored, last.select("id"), "id").withColumnsRenamed({"_order": "_old_order", "_sources": "_old_sources"})
        fresh = F.col("_old_order").isNull()
        last = last.join(old, "id", "left").where(fresh | (F.col("_order") > F.col("_old_order")))
        changed = fresh | (F.col("_sources") != F.col("_old_sources"))
    chosen = keep(last.select("_row", "_sources", changed.alias("_changed"), (~fresh).alias("_replaces")), "chosen")
    rows = join_stored_keys(lines, chosen, "_row", "inner").select(
        *columns, *schemas.LINEAGE, "_sources", _content(columns).alias("_content"), "_changed", "_replaces")
    return store.change(record, name, rows, "id", "_replaces").where("_changed")


def _bucket(receipt_id: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(receipt_id), F.lit(buckets)).cast("int").alias("bucket")


def _celled(items: DataFrame, buckets: int) -> DataFrame:
    return with_purchase_month(items).withColumn("bucket", _bucket("receipt_id", buckets))


def _cell(folder: str) -> str:
    return folder.rsplit("/", 1)[0]


def _cell_name(month: date | None, bucket: int) -> str:
    return f"purchase_month={month or '__HIVE_DEFAULT_PARTITION__'}/bucket={bucket}"


def _cells_to_rewrite(stored: DataFrame, places: DataFrame, added: DataFrame) -> tuple[set[str], set[str]]:
    """The folders of months and buckets whose items change, and those of them to be written anew."""
    sizes, changes = defaultdict(list), Counter()
    for counts in (places.groupBy(*CELL).agg(F.sum("n")), added.groupBy(*CELL).agg(F.sum("n"))):
        for month, bucket, n in counts.collect():  # one row for each month and bucket
            changes[_cell_name(month, bucket)] += n
    for month, bucket, _, n in stored.groupBy(*CELL, PART).count().collect():  # a few for each
        sizes[_cell_name(month, bucket)].append(n)

    def rewrite(cell: str) -> bool:
        total, largest = sum(sizes[cell]), max(sizes[cell], default=0)
        return total < SMALL_CELL or len(sizes[cell]) >= CELL_PARTS or largest < GROWTH * (total - largest + changes[cell])

    return set(changes), {cell for cell in changes if rewrite(cell)}


def _month(folder: str) -> str:
    return folder.split("/", 1)[0]


def _refresh_items(store: Store, record: dict, changed: dict[str, DataFrame], keep) -> set[str] | None:
    """Bring the items up to the bronze tables of ``record``. Returns the months whose
    items were rewritten, as folder names, or None if all were."""
    receipts, users = bronze_table(store, "receipts", record), bronze_table(store, "users", record)
    if ITEMS not in record["tables"]:
        record.setdefault("buckets", 1 + receipts.count() // BUCKET_RECEIPTS)
        store.replace(record, ITEMS, _celled(build_receipt_items(receipts, users), record["buckets"]), CELL)
        return None
    own = changed["receipts"]
    theirs = join_stored_keys(receipts.select("id", "userId"), changed["users"].select(F.col("id").alias("userId")), "userId")
    theirs = keep(join_stored_keys(theirs.select("id"), own.select("id"), "id", "left_anti"), "theirs")
    replaced = keep(own.where("_replaces").select("id").union(theirs).withColumnRenamed("id", "receipt_id"), "replaced")
    sources = own.select(*receipts.columns).union(join_stored_keys(receipts, theirs, "id"))
    folders = store.folders(record, ITEMS)
    stored = store.located(record, ITEMS, folders).select("receipt_id", *CELL, PART)
    places = keep(join_stored_keys(stored, replaced, "receipt_id").groupBy("receipt_id", *CELL, PART).agg(F.count(F.lit(1)).alias("n")), "places")
    added = sources.select(month_start(epoch_ms_to_date("purchaseDate")).alias("purchase_month"), _bucket("id", record["buckets"]),
                           F.json_array_length("rewardsReceiptItemList").alias("n")).where("n > 0")
    touched, anew = _cells_to_rewrite(stored, places, added)
    if not touched:
        return set()
    kept = join_stored_keys(store.part(record, ITEMS, [f for f in folders if _cell(f) in anew]), replaced, "receipt_id", "left_anti")
    rebuilt = _celled(build_receipt_items(sources, users), record["buckets"])
    store.replace(record, ITEMS, kept.unionByName(rebuilt), CELL, [f for f in folders if _cell(f) not in anew])
    if touched - anew:
        store.mark_stale(record, ITEMS, places.select("receipt_id", PART))
    store.log_changes(record, ITEMS, own.select(F.col("id").alias("receipt_id"), "_replaces").union(theirs.select("id", F.lit(True))))
    return {_month(c) for c in touched}


def _refresh_months(store: Store, record: dict, months: set[str] | None) -> None:
    """Compute the monthly figures anew for the months whose items changed."""
    items = store.part(record, ITEMS, [f for f in store.folders(record, ITEMS) if months is None or _month(f) in months])
    same = [f for f in store.folders(record, GOLD) if _month(f) not in (months or ())]
    store.replace(record, GOLD, brand_month_figures(items), ["purchase_month"], same)


def apply_files(store: Store, feeds: dict[str, DataFrame], derive: bool = True, **notes) -> int:
    """Apply the files in ``feeds`` (landed lines of each collection) that were not
    applied before, and publish the next version with ``notes`` in its record; ``buckets``
    given with the first one sets the number of buckets. Without ``derive``, a store that has no
    items yet gets only the bronze tables of ``feeds``.
    Returns the last version; without new files and notes it stays as it was."""
    spark = configure(store.spark)
    before = store.record()
    record = {**copy.deepcopy(before), **notes}
    nothing = spark.createDataFrame([], LANDED_DDL)
    derive = derive or ITEMS in record["tables"]
    collections = COLLECTIONS if derive else tuple(feeds)

    with working_tables(spark) as keep:
        def load(collection: str) -> tuple[DataFrame | None, DataFrame]:
            """The staged lines, and the new rows whose items change."""
            lines = feeds.get(collection, nothing)
            if FILES in record["tables"]:
                done = store.table(FILES, record).where(F.col("collection") == collection).select("src_file")
                lines = lines.join(done, "src_file", "left_anti")
            if BRONZE[collection] in record["tables"] and (collection not in feeds or lines.isEmpty()):
                return None, store.part(record, BRONZE[collection], [])
            staged = keep(conform_lines(spread_small_input(lines), collection).withColumn("_row", F.monotonically_increasing_id()), "staged")
            return staged, _load(store, record, collection, staged, keep)

        with ThreadPoolExecutor(len(COLLECTIONS)) as pool:  # the collections don't depend on each other
            loaded = dict(zip(collections, pool.map(load, collections)))
        files = [bronze_plans.file_status(staged, c) for c, (staged, _) in loaded.items() if staged is not None]
        if files:
            store.append(record, FILES, reduce(DataFrame.union, files))
        if derive and (ITEMS not in record["tables"] or any(loaded[c][0] is not None for c in ("receipts", "users"))):
            months = _refresh_items(store, record, {c: ids for c, (_, ids) in loaded.items()}, keep)
            if months is None or months:
                _refresh_months(store, record, months)
    return before["version"] if record == before else store.publish(record)


def daily_refresh(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Apply files not yet applied to the tables under ``root``, and report their sizes."""
    store = Store(spark, root)
    record = store.record(apply_files(store, feeds))
    files = store.table(FILES, record).groupBy(F.col("collection").alias("table_name")).agg(
        F.count(F.when(F.col("status") == "loaded", True)).alias("files_loaded"),
        F.count(F.when(F.col("status") == "rejected", True)).alias("files_rejected"))
    tables = {c: BRONZE[c] for c in COLLECTIONS if BRONZE[c] in record["tables"]} | {"receipt_items": ITEMS}
    sizes = [store.table(name, record).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("table_name"), "rows")
             for label, name in tables.items()]
    return reduce(DataFrame.unionByName, sizes).join(files, "table_name", "left").select(
        "table_name", "rows", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files_loaded", "files_rejected")))


def restated_figures(store: Store, before: int, after: int) -> DataFrame:
    """Published brand-month figures that differ between two versions (0: nothing was published).
    Only months with other files are read."""
    records = [store.record(before) if before else {"version": 0, "tables": {}}, store.record(after)]
    folders = [set(store.folders(r, GOLD)) for r in records]
    runs = [store.part(records[1], GOLD, sorted(own - other)).withColumn("_run", F.lit(i))
            for i, (own, other) in enumerate((folders, folders[::-1]))]
    figures = F.struct("receipts", "item_lines", "total_spend", "total_quantity")
    both = reduce(DataFrame.unionByName, runs).groupBy("purchase_month", "brand_code").agg(
        F.max(F.when(F.col("_run") == 0, figures)).alias("before"), F.max(F.when(F.col("_run") == 1, figures)).alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "dropped").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "purchase_month", "brand_code", change.alias("change"),
        F.col("before.receipts").alias("receipts_before"), F.col("after.receipts").alias("receipts_after"),
        F.col("before.total_spend").alias("spend_before"), F.col("after.total_spend").alias("spend_after"))


def restate_gold(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Apply newly landed files to the tables stored under ``root`` and return
    the published brand-month figures that this changed."""
    store = Store(spark, root)
    before = store.record()["version"]
    return restated_figures(store, before, apply_files(store, feeds))


def table_changes(store: Store, name: str, before: int, after: int) -> DataFrame:
    """One row: how many rows a bronze table or the items have in version ``after``, and how
    many were added, changed and removed since ``before`` (0: since nothing). Only digests of rows
    that the loads in between wrote or replaced are compared."""
    now, n = store.record(after), F.count(F.lit(1))
    was = store.record(before) if before else {"tables": {}}
    if name not in was["tables"]:
        return store.table(name, now).agg(n.alias("rows"), n.alias("added"), F.lit(0).alias("changed"), F.lit(0).alias("removed"))
    if was["tables"][name] == now["tables"][name]:
        return store.table(name, now).agg(n.alias("rows"), *(F.lit(0).alias(c) for c in ("added", "changed", "removed")))
    changes = store.changes(name, before, after)
    if name == ITEMS:
        key, content = ["receipt_id", "item_position"], _content(schemas.SILVER_COLUMNS[3:])
        new = store.part(now, name, sorted(set(store.folders(now, name)) - set(store.folders(was, name))))
    else:
        key, content, new = ["id"], F.col("_content"), store.table(name, now)
    sides = [join_stored_keys(rows.select(*key, content.alias(side)), ids.select(key[0]).distinct(), key[0], "inner")
             for side, rows, ids in (("was", store.table(name, was), changes.where("_replaces")), ("now", new, changes))]
    both = sides[1].join(sides[0], key, "full")
    gone, fresh = F.col("now").isNull(), F.col("was").isNull()
    return both.agg(F.lit(store.table(name, now).count()).alias("rows"), F.count_if(fresh).alias("added"),
                    F.count_if(~gone & ~fresh & (F.col("now") != F.col("was"))).alias("changed"), F.count_if(gone).alias("removed"))


def publish_months(store: Store, feeds: dict[str, DataFrame]) -> None:
    """Publish one version for each UTC month in which files landed, from all files landed by its end."""
    month = F.trunc("landed_at", "month")
    landed = reduce(DataFrame.union, [lines.select(month.alias("month")) for lines in feeds.values()]).distinct()
    for (last,) in sorted(landed.collect()):  # one row per month
        apply_files(store, {c: lines.where(month == F.lit(last)) for c, lines in feeds.items()}, landing_month=str(last))


def version_changes(store: Store) -> DataFrame:
    """What every version published for a landing month changed in the bronze tables and the
    items: version_month, table_name, rows, added, changed and removed."""
    versions = store.versions()
    pairs = [(name, before, after) for before, after in zip([0, *versions], versions) for name in (*BRONZE.values(), ITEMS)]

    def changes(name: str, before: int, after: int) -> tuple:
        return date.fromisoformat(store.record(after)["landing_month"]), name, *table_changes(store, name, before, after).first()

    with ThreadPoolExecutor(8) as pool:  # each gives one row
        rows = list(pool.map(changes, *zip(*pairs)))
    return store.spark.createDataFrame(rows, "version_month date, table_name string, rows long, added long, changed long, removed long")
