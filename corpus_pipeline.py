"""Cleaning of a document table for training, stage by stage.

Each stage takes the documents that the one before kept; what it returns is
written as Parquet and read again, so a run continues from stored files when
executors are lost. The last stage returns the tokens of what remains.

Defined cases: null and empty texts are dropped by the first stage, as they have no
letters; documents without an id stay; of repeated rows one stays; further columns
pass unchanged, whatever their names; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvitto.llm import chunked_bpe, decontamination, language_id, line_dedup, simhash_dedup
from kvitto.llm.corpus import stored
from kvitto.llm.queries import table, tokenizer_file


def apart(docs: DataFrame) -> tuple[DataFrame, list]:
    """``docs`` with all columns but doc_id and text renamed, so that none can clash with
    what a stage adds, and the selection that names them as before."""
    names = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(n).alias(c) for c, n in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or far from every language of the corpus."""
    rows, names = apart(docs)
    found = language_id.identify_languages(rows, language_id.fit_languages(docs), keep=tuple(rows.columns))
    return found.where("accepted").select(*names)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that ten or more documents hold; the documents stay."""
    rows, names = apart(docs)
    cut = line_dedup.drop_shared_lines(rows, min_docs=10, keep=tuple(rows.columns)).select(*names)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or
    any one if several rows share that id or no row of the group has an id."""
    plain, names = apart(docs)
    rows = stored(plain.withColumn("row_key", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_dedup.simhash_components(rows.select(F.col("row_key").alias("doc_id"), "text"), shingle=3, max_bits=2)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    kept = (rows.select("row_key", "doc_id").join(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "row_key")
            .groupBy("component_id").agg(F.min(order).alias("least")).select("least.row_key"))
    return rows.join(kept, "row_key", "left_semi").select(*names)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return decontamination.remove_contamination(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, and the text they decode to."""
    return chunked_bpe.encode_documents(docs, tokenizer_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
