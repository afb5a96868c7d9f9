"""The layered tables of one folder of landed feeds.

Bronze tables, items, monthly figures and the outcome of every file are kept in a
store under the shared folder, which outlives the session: a later session opens
them as they are, and when files have landed since, only those are parsed.
Staged lines and receipt versions, which only reports on the feeds
need, are stored for the session.

Landed files never change. Where the files behind a feed were replaced instead of
added to, all tables are built anew in a store of their own.
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvitto import schemas
from kvitto.operators.documents import conform_lines
from kvitto.operators.partitioning import spread_small_input
from kvitto.plans import refresh
from kvitto.plans.history import version_lines
from kvitto.session import configure, new_folder, shared_folder
from kvitto.sources.landing import read_feed, stored_files
from kvitto.sources.store import Store
from kvitto.sources.tables import materialize

_LOCK = threading.RLock()
_OPEN: dict[tuple[str, str], "Warehouse"] = {}
# Part of the store's path; another layout of its tables takes another name.
LAYOUT = "tables-2"


def _mark(files: list[tuple[int, str, int]], until: int | None = None) -> list:
    """The time of the last file and a digest of all up to it, or up to ``until``."""
    files = [f for f in files if until is None or f[0] <= until]
    return [until if until is not None else max((f[0] for f in files), default=0), hashlib.sha256(repr(files).encode()).hexdigest()]


class Warehouse:
    """Tables over the landed feeds in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = configure(spark), data_dir
        self.home = f"{shared_folder(spark)}/{LAYOUT}/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
        self.store: Store | None = None
        self._marks: dict[str, list] = {}
        self._tables: dict[str, DataFrame] = {}  # stored for the session
        self._opened: dict[str, DataFrame] = {}  # read from the store

    def refresh(self, collections: Sequence[str] = refresh.COLLECTIONS, derive: bool = True) -> Store:
        """Apply files of ``collections`` that landed since their tables were published. Items and
        monthly figures are built when first asked for (``derive``), and kept up to date from then on."""
        with _LOCK:
            files = {c: stored_files(self.spark, self.data_dir, c) for c in refresh.COLLECTIONS}
            marks = {c: _mark(f) for c, f in files.items()}
            if self.store is None or marks != self._marks:
                generation, store = 0, None
                while store is None or not self._follows(store, files):
                    generation, store = generation + 1, Store(self.spark, f"{self.home}/{generation}")
                self.store, self._marks, self._tables, self._opened = store, marks, {}, {}
            record = self.store.record()
            landed = record.get("landed", {})
            late = [c for c in collections if landed.get(c) != marks[c]]
            if late or derive and refresh.ITEMS not in record["tables"]:
                try:
                    refresh.apply_files(self.store, {c: self.feed(c) for c in late}, derive, landed={**landed, **{c: marks[c] for c in late}})
                except FileExistsError:  # another session has just published a version
                    return self.refresh(collections, derive)
                self._opened = {}
            return self.store

    @staticmethod
    def _follows(store: Store, files: dict[str, list]) -> bool:
        """Whether ``files`` still hold what the store was built from."""
        landed = store.record().get("landed", {})
        return all(_mark(files[c], until) == [until, digest] for c, (until, digest) in landed.items())

    def _stored(self, name: str, build) -> DataFrame:
        with _LOCK:
            if name not in self._tables:
                self._tables[name] = materialize(build(), new_folder(self.spark, name))
            return self._tables[name]

    def _open(self, name: str, read, collection: str | None = None) -> DataFrame:
        """A stored table; one that needs a single collection doesn't wait for the others."""
        with _LOCK:
            store = self.refresh([collection], derive=False) if collection else self.refresh()
            if name not in self._opened:
                self._opened[name] = read(store)
            return self._opened[name]

    def feed(self, collection: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, collection)

    def staged(self, collection: str) -> DataFrame:
        """Every landed line with its typed columns and problem label."""
        return self._stored(f"staged_{collection}",
                            lambda: conform_lines(spread_small_input(self.feed(collection)), collection))

    def rejected(self, collection: str) -> DataFrame:
        return self.file_status(collection).where("status = 'rejected'").select("src_file")

    def file_status(self, collection: str) -> DataFrame:
        return self._open(refresh.FILES, lambda s: s.table(refresh.FILES), collection).where(F.col("collection") == collection)

    def bronze(self, collection: str) -> DataFrame:
        return self._open(refresh.BRONZE[collection], lambda s: refresh.bronze_table(s, collection), collection)

    def versions(self) -> DataFrame:
        """Receipt lines that are JSON objects with a text id: id, modifyDate,
        status and landing position, whatever their file's outcome."""
        return self._stored("receipt_versions", lambda: version_lines(spread_small_input(self.feed("receipts"))))

    def items(self) -> DataFrame:
        """Items with their purchase month, by which they are stored."""
        return self._open(refresh.ITEMS, refresh.items_table)

    def months(self) -> DataFrame:
        """Figures and buyer sketches per purchase month and brand code."""
        return self._open(refresh.GOLD, lambda s: s.table(refresh.GOLD))


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The session's warehouse for ``data_dir``, brought up to the files that have landed."""
    path = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = (spark.sparkContext.applicationId, path)
    with _LOCK:
        if key not in _OPEN:
            _OPEN[key] = Warehouse(spark, path)
        return _OPEN[key]


def silver_columns(items: DataFrame) -> DataFrame:
    return items.select(*schemas.SILVER_COLUMNS)
