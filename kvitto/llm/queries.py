"""Jobs over whole tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvitto.llm import (chunked_bpe, collocations, decontamination, language_id, line_dedup, passage_dedup, periodic_runs,
                        simhash_dedup, suffix_dedup, token_files, toxicity, vector_dedup)
from kvitto.llm.corpus import fold
from kvitto.session import new_folder

TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one label in five is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(fold(F.col("doc_id"), 5) != 0)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents hold."""
    return line_dedup.drop_shared_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return chunked_bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_file())


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.coverage(decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one document in three is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(fold(F.col("doc_id"), 3) != 1))
    return language_id.identify_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding, within its label, at cosine 0.93."""
    return vector_dedup.vector_components(table(spark, folder, "embeddings"), cosine=0.93)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.simhash_components(table(spark, folder, "documents"), shingle=3, max_bits=2)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words that earlier 20-word passages repeat."""
    return passage_dedup.without_repeated_passages(table(spark, folder, "documents"), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes that earlier 100-byte strings repeat."""
    return suffix_dedup.without_repeated_bytes(table(spark, folder, "documents"), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def stored_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as token files, and each document's place and checksum as read from them."""
    files = new_folder(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), files, END_OF_DOCUMENT)
    return token_files.token_checksums(token_files.read_tokens(spark, files))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"), min_count=30, top=2000)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text in ``docs``, and digests of the runs and of the text without them."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs.collapse_runs(docs, shortest=24).select(
        "doc_id", "n_runs", "start", "length", "period", F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
