"""Shared helpers for jobs over document texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kvitto.session import configure, new_folder
from kvitto.sources.tables import materialize

# Most texts, and about how many bytes of them, that are handed to Python at once.
BATCH_ROWS, BATCH_BYTES = 500, 1 << 24


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, so it
    is computed once and a lost executor costs no recomputation."""
    return materialize(df, new_folder(df.sparkSession, name))


def in_batches(df: DataFrame) -> DataFrame:
    """``df`` in a session that hands texts to Python in small batches."""
    configure(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def most_input(spark: SparkSession) -> int:
    """The most bytes of files that the session reads in one task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: crc32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents per label
    value, picked by a hash of the id so that the choice is even and repeatable.
    With few label values the picked ids are few, and are broadcast. Ids whose
    hash lies far beyond the share wanted of a label never reach its ranking."""
    order = f"row_number() OVER (PARTITION BY {label} ORDER BY xxhash64(doc_id), doc_id)"
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label).distinct()
    sizes = known.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    near = known.join(F.broadcast(sizes), label).where(place * F.col("_size") < 1.5 * rows + 50)
    picked = near.withColumn("_nth", F.expr(order)).where(F.col("_nth") <= rows).select("doc_id", label)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def sha256(text: str | bytes) -> str:
    """Lowercase hex digest; text counts as UTF-8."""
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode("utf-8", "surrogatepass")).hexdigest()


def each_batch(function):
    """``function`` over every pandas batch, as ``mapInPandas`` wants it."""
    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            if len(batch):
                yield function(batch)
    return run


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each linked pair (a[i], b[i]). ``labels`` names the
    smallest member of each item's group, as does the result."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def quoted(column: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col(f"`{column.replace('`', '``')}`")


def with_texts_mapped(docs: DataFrame, function, results: str, columns: tuple[str, ...] = ("doc_id",),
                      given: tuple[str, ...] = ()) -> DataFrame:
    """``columns`` of ``docs`` just as they are, then what ``function`` makes of the
    texts: it takes a list of texts (null: empty), and of each column in ``given``, and
    gives one sequence of values for each column of ``results`` (a DDL list). Columns
    of those names are replaced.

    Other columns pass as Arrow data, so a null beside a large whole number
    changes neither."""
    made = StructType.fromDDL(results)
    taken = {n.lower() for n in made.names}
    names = [c for c in columns if c.lower() not in taken]
    kinds = [to_arrow_type(f.dataType) for f in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                others = (c.to_pylist() for c in batch.columns[1:len(given) + 1])
                values = function([t or "" for t in batch.column(0).to_pylist()], *others)
                arrays = [pa.array(v, k) for v, k in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[len(given) + 1:], *arrays], [*names, *made.names])

    return (in_batches(docs).select(F.col("text").alias("_text"), *(quoted(c).alias(f"_given{i}") for i, c in enumerate(given)), *map(quoted, names))
            .mapInArrow(run, StructType([*(docs.schema[c] for c in names), *made])))
