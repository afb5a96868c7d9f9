"""Removal of lines that many documents share, with levelled sorted runs.

Counts of line hashes are kept as runs: Parquet tables sorted by hash, each
written once. A new batch of documents is merge-anti-joined with the runs, so a
line that has already reached the limit is not counted again, and the remaining
counts become a new run. When a level holds ``fanout`` runs, they are merged
into one run of the next level, so every count is rewritten a logarithmic
number of times and few runs stay open however many batches arrive.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case, held as 128 bits of hash. Everything runs as DataFrame functions.

Defined cases: a null text is one empty line; an empty key is never dropped;
repeated rows (same id and text) count as one document and all give a result;
null ids are an id of their own; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvitto.llm.corpus import stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """Hash of a normalised line; null for an empty one."""
    bare = F.trim(line, F.lit(BLANKS))
    return F.when(F.length(bare) > 0, F.struct(
        F.xxhash64(bare).alias("h1"), F.xxhash64(F.lit(1), bare).alias("h2")))


def line_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, keys): the key of every line, in order."""
    lowered = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    return docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
                       F.transform(F.split(lowered, "\n", -1), _key).alias("keys"))


class LineRuns:
    """Levelled runs of (h1, h2, documents). ``limit`` is the number of
    documents from which on a line counts as shared."""

    def __init__(self, spark: SparkSession, limit: int, fanout: int = 4):
        self.spark, self.limit, self.fanout = spark, limit, fanout
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.union, runs).groupBy(*KEY)
                .agg(F.sum("documents").alias("documents")))

    def _write(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.repartition(*KEY).sortWithinPartitions(*KEY), f"lines-{level}"))
        if len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._write(self._merged(runs), level + 1)

    def add(self, keys: DataFrame) -> None:
        """Count a batch of ``line_keys`` rows, each document in one batch."""
        lines = (keys.dropDuplicates(["doc_id", "text_hash"])
                 .select(F.explode(F.array_distinct("keys")).alias("k")).where("k IS NOT NULL").select("k.*"))
        fresh = lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents"))
        for run in (r for level in self.levels for r in level):
            full = run.where(F.col("documents") >= self.limit).select(*KEY)
            fresh = fresh.join(full.hint("merge"), KEY, "left_anti")
        self._write(fresh, 0)

    def shared(self) -> DataFrame:
        """Keys (h1, h2) that at least ``limit`` documents hold."""
        runs = [r for level in self.levels for r in level]
        return self._merged(runs).where(F.col("documents") >= self.limit).select(*KEY)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, everywhere.

    Returns one row per input row: the columns in ``keep``, n_lines (before),
    n_dropped and text with the remaining lines joined by newlines.
    """
    keys = stored(line_keys(docs), "line-keys")
    runs = LineRuns(docs.sparkSession, min_docs)
    for n in range(batches):
        runs.add(keys.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == n))
    # Stored, so that its size is known: a small table is broadcast, and beyond
    # that a line which very many documents hold is split over tasks.
    shared = stored(runs.shared(), "shared-lines")
    hits = (keys.dropDuplicates(["doc_id", "text_hash"])
            .select("doc_id", "text_hash", F.posexplode("keys").alias("line", "k"))
            .select("doc_id", "text_hash", "line", "k.*")
            .join(shared, KEY, "left_semi")
            .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
            .agg(F.collect_list("line").alias("_drop")))
    columns = [c for c in keep if c not in ("text", "n_lines", "n_dropped")]
    body = docs.select(*dict.fromkeys(["doc_id", "text", *columns]))
    same = body["doc_id"].eqNullSafe(hits["_id"]) & (
        F.xxhash64(F.coalesce(body["text"], F.lit(""))) == hits["_hash"])
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drop"))
    # A column of its own, so that a text is split once and not for every line.
    return (body.join(hits, same, "left").withColumn("_lines", split_lines(F.col("text")))
            .select(*(body[c] for c in columns), F.size("_lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("_drop").isNull(), F.coalesce("text", F.lit("")))
                    .otherwise(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
                    .alias("text")))
