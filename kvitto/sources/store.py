"""Named tables that outlive a session, published together in versions.

A store is a folder with the files of its tables and one small record per
version, which names the files of every table. A run writes all its files first
and the record last, so readers see all tables of a version or none, and a
stopped run leaves only files that no record names. Files never change: a new
version names new files beside those it keeps, and earlier versions stay readable.

A table with a key takes changes as small parts: where rows share a key, the one in
the latest part counts. Parts are merged when there are more than a few, the small ones
first, so that a load writes in proportion to what it brings. In a table laid out in folders,
single keys can be marked stale in the part that holds them, without writing its other rows anew.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from kvitto.operators.joins import join_stored_keys
from kvitto.session import new_folder
from kvitto.sources.tables import materialize

# Parts of a table with a key, beyond which the last ones are merged.
PARTS = 4
# Bytes up to which parts are merged at once, as each part costs a join to read.
SMALL_PART = 4_000_000
PART = "_part"
# Names of the folders beside a table that hold its stale and its changed keys.
STALE, CHANGES = "-stale", "-changes"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator:
    """Gives a function that stores an intermediate table; they are removed at the end."""
    folder = new_folder(spark, "working")
    try:
        yield lambda df, name: materialize(df, f"{folder}/{name}-{uuid.uuid4().hex[:8]}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Store:
    """The tables under one folder. ``record`` and what it returns are plain
    dictionaries; ``publish`` makes a changed one the next version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark._jvm
        self._fs = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str = ""):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def versions(self) -> list[int]:
        found = self._fs.globStatus(self._path("versions/*.json"))
        return sorted(int(s.getPath().getName()[:-5]) for s in found or [])

    def record(self, version: int | None = None) -> dict:
        """What a version holds, the last one by default; an empty record before the first."""
        version = version or max(self.versions(), default=0)
        if not version:
            return {"version": 0, "tables": {}}
        stream = self._fs.open(self._path(f"versions/{version:08d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, record: dict) -> int:
        """Make ``record`` the version after the one it was read from. Raises ``FileExistsError``
        if another run did so first."""
        record = {**record, "version": record["version"] + 1}
        draft, final = self._path(f"drafts/{uuid.uuid4().hex}.json"), self._path(f"versions/{record['version']:08d}.json")
        stream = self._fs.create(draft, True)
        stream.write(json.dumps(record).encode())
        stream.close()
        self._fs.mkdirs(final.getParent())
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path().toUri(), self.spark._jsc.hadoopConfiguration())
        # Unlike a file system's own rename, this one never replaces a file.
        plain = self.spark.sparkContext._gateway.new_array(getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
        try:
            context.rename(draft, final, plain)
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" in str(e.java_exception):
                raise FileExistsError(f"another run has published version {record['version']} of {self.root}") from None
            raise
        return record["version"]

    def write(self, table: str, rows: DataFrame, by: Sequence[str] = ()) -> dict:
        """Store ``rows`` as a part, in one folder for each combination of ``by``."""
        name = uuid.uuid4().hex[:12]
        if by:
            rows = rows.hint("rebalance", *by)  # unlike repartition, a large folder is written by several tasks
        rows.withColumn(PART, F.lit(name)).write.mode("append").partitionBy(*by, PART).parquet(f"{self.root}/{table}")
        found = self._fs.globStatus(self._path(f"{table}/{'*/' * len(by)}{PART}={name}"))
        top = self._fs.makeQualified(self._path(table)).toString()
        return {"folders": sorted(s.getPath().toString()[len(top) + 1:] for s in found or [])}

    def _write_sized(self, table: str, rows: DataFrame) -> dict:
        part = self.write(table, rows)
        return {**part, "bytes": sum(self._fs.getContentSummary(self._path(f"{table}/{f}")).getLength() for f in part["folders"])}

    def _files(self, table: str, schema: StructType, folders: list[str]) -> DataFrame:
        """The rows in some folders as they were written, with the name of their part."""
        schema, base = StructType([*schema, *StructType().add(PART, StringType())]), f"{self.root}/{table}"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{f}" for f in folders))

    def located(self, record: dict, table: str, folders: list[str]) -> DataFrame:
        """The rows in some folders of a table, with the name of the part that holds them."""
        entry = record["tables"][table]
        rows, stale = self._files(table, StructType.fromJson(entry["schema"]), folders), entry.get("stale")
        if not stale or not stale["folders"]:
            return rows
        marks = self._files(f"{table}{STALE}", StructType.fromJson(stale["schema"]), stale["folders"]).drop(PART).withColumnRenamed("place", PART)
        return join_stored_keys(rows, marks, marks.columns, "left_anti")

    def part(self, record: dict, table: str, folders: list[str]) -> DataFrame:
        """The rows in some folders of a table."""
        return self.located(record, table, folders).drop(PART)

    def mark_stale(self, record: dict, table: str, keys: DataFrame) -> None:
        """In ``record``, leave out rows by their key and part, the columns of ``keys``."""
        keys = keys.withColumnRenamed(PART, "place")
        stale = record["tables"][table].setdefault("stale", {"schema": keys.schema.jsonValue(), "folders": []})
        stale["folders"] = stale["folders"] + self.write(f"{table}{STALE}", keys)["folders"]

    def log_changes(self, record: dict, table: str, keys: DataFrame) -> None:
        """In ``record``, name the keys whose rows differ from the version before."""
        record["tables"][table]["changes"] = {"table": f"{table}{CHANGES}", "schema": keys.schema.jsonValue(),
                                              "folders": self.write(f"{table}{CHANGES}", keys)["folders"]}

    def changes(self, table: str, before: int, after: int) -> DataFrame:
        """What loads after one version and up to another logged, or wrote to a table with a key."""
        logs = [self.record(v)["tables"].get(table, {}).get("changes") for v in range(before, after + 1)]
        last = next(log for log in reversed(logs) if log)
        known = set(logs[0]["folders"]) if logs[0] else set()
        folders = sorted({f for log in logs if log for f in log["folders"]} - known)
        return self._files(last["table"], StructType.fromJson(last["schema"]), folders).drop(PART)

    def table(self, name: str, version: int | dict | None = None) -> DataFrame:
        """A table by its name, as of a version (the last one by default) or a record."""
        record = version if isinstance(version, dict) else self.record(version)
        if name not in record["tables"]:
            raise ValueError(f"no table {name} in version {record['version']} of {self.root}; there are: {', '.join(record['tables']) or 'none'}")
        entry = record["tables"][name]
        if "key" not in entry:
            return self.part(record, name, [f for p in entry["parts"] for f in p["folders"]])
        return self._merged(record, name, entry["parts"])

    def _merged(self, record: dict, name: str, parts: list[dict]) -> DataFrame:
        entry, out, newer = record["tables"][name], None, None
        key, replaces = entry["key"], entry.get("replaces")
        for part in reversed(parts):
            rows = self.part(record, name, part["folders"])
            keys = (rows.where(replaces) if replaces else rows).select(key)
            if newer is not None:
                rows = join_stored_keys(rows, newer, key, "left_anti")
            out = rows if out is None else out.unionByName(rows)
            newer = keys if newer is None else newer.union(keys)
        return self.part(record, name, []) if out is None else out

    def replace(self, record: dict, table: str, rows: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = ()) -> None:
        """In ``record``, let a table hold ``rows`` and the folders in ``keep``."""
        part = self.write(table, rows, by)
        parts = [{"folders": list(keep)}] * bool(keep) + [part] * bool(part["folders"])
        stale = {k: v for k, v in record["tables"].get(table, {}).items() if k == "stale" and keep}
        record["tables"][table] = {"schema": rows.schema.jsonValue(), "parts": parts, **stale}

    def append(self, record: dict, table: str, rows: DataFrame) -> None:
        """In ``record``, add rows to a table without a key."""
        entry = record["tables"].setdefault(table, {"schema": rows.schema.jsonValue(), "parts": []})
        entry["parts"] = entry["parts"] + [self.write(table, rows)]

    def change(self, record: dict, table: str, rows: DataFrame, key: str, replaces: str | None = None) -> DataFrame:
        """In ``record``, let ``rows`` replace those with equal keys. ``replaces`` names a column that tells
        which rows do so, if that is known; the others are new. Returns the rows as stored."""
        schema = rows.schema.jsonValue()
        entry = record["tables"].setdefault(table, {"schema": schema, "key": key, "replaces": replaces, "parts": []})
        new = self._write_sized(table, rows)
        parts = [*entry["parts"], new]
        first, size = len(parts) - 1, new["bytes"]
        while first and (parts[first - 1]["bytes"] + size < SMALL_PART
                         or len(parts) > PARTS and (first == len(parts) - 1 or parts[first - 1]["bytes"] < size)):
            first -= 1
            size += parts[first]["bytes"]
        if first < len(parts) - 1:
            parts[first:] = [self._write_sized(table, self._merged(record, table, parts[first:]))]
        entry["parts"], entry["changes"] = parts, {"table": table, "schema": schema, "folders": new["folders"]}
        return self.part(record, table, new["folders"])

    def folders(self, record: dict, table: str) -> list[str]:
        entry = record["tables"].get(table, {"parts": []})
        return [f for p in entry["parts"] for f in p["folders"]]

    def open_views(self, version: int | None = None) -> list[str]:
        """Name every table for SQL in this session, as in SELECT * FROM `silver.receipt_items`."""
        record = self.record(version)
        for name in record["tables"]:
            self.table(name, record).createOrReplaceTempView(f"`{name}`")
        return list(record["tables"])
