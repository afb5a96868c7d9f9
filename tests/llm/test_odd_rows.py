"""Rows that are easily harmed: large ids beside missing ones, ids that stand for several
texts, and columns named like results. All texts are made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from kvitto.llm import (chat_format, chunked_bpe, decontamination, language_id, line_dedup, passage_dedup, queries,
                        simhash_dedup, suffix_dedup, toxicity, vector_dedup)

LARGE = 2 ** 60 + 1  # beyond what a floating-point number holds
IDS = [LARGE, None, 3]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, "a small text", "en", 1) for i in IDS], "doc_id long, text string, lang string, toxic int").coalesce(1)


def test_ids_stay_beside_missing_ones(spark, docs):
    tokenizer = queries.tokenizer_file()
    bench = spark.createDataFrame([("1", "other words")], "item_id string, text string")
    records = docs.selectExpr("doc_id AS conv_id", "doc_id AS turn", """'{"role":"user","text":"x"}' AS record""")
    turns = chat_format.format_records(records)
    results = [simhash_dedup.fingerprints(docs, 3), toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs)),
               chunked_bpe.encode_documents(docs, tokenizer), chunked_bpe.encoding_digests(docs, tokenizer),
               language_id.identify_languages(docs, language_id.fit_languages(docs)), decontamination.find_contamination(docs, bench),
               decontamination.remove_contamination(docs, bench), decontamination.remove_contamination(docs, bench, cut_spans=True),
               turns, chat_format.conversation_digests(turns), chat_format.unmapped_records(records.withColumn("record", records["record"].substr(1, 3))),
               line_dedup.drop_shared_lines(docs), passage_dedup.without_repeated_passages(docs), suffix_dedup.without_repeated_bytes(docs)]
    for result in results:
        assert Counter(r[0] for r in result.select(result.columns[0] if "doc_id" not in result.columns else "doc_id").collect()) == Counter(IDS), result


def test_texts_under_one_id_are_judged_apart(spark):
    """Each text under the shared id keeps what no other text holds."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (7, text("b")), (7, text("c")), (7, text("c")), (9, text("b")), (None, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = Counter([(1, text("a")), (7, text("b")), (7, text("c")), (7, text("c")), (9, ""), (None, text("d"))])
    for job in (passage_dedup.without_repeated_passages, suffix_dedup.without_repeated_bytes):
        assert Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in job(docs).collect()) == want


def test_vectors_link_within_their_length(spark):
    rows = [(i, [1.0, 0.5, float(i % 2)], 1) for i in range(6)] + [(10, [1.0, 2.0], 1), (11, [1.0, 2.0], 1), (12, [2.0, 4.1], 1)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.vector_components(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert [got[i] for i in (0, 1, 10, 11, 12)] == [(2, 0), (2, 1), (2, 10), (2, 10), (2, 10)]


def test_language_scores_do_not_depend_on_neighbours(spark):
    rng = random.Random(4)
    words = {"xa": "lorem dolor amet elit magna".split(), "xb": "zwk krz wzk rzw kwz".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(80) for lang in [("xa", "xb")[i % 2]]]
    rows.append((99, "12 34 !!", "xa"))  # without a letter, it must not loosen the limit
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    runs = [{r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_languages(d, model).collect()}
            for d in (docs.coalesce(1), docs.orderBy("text").coalesce(1), docs.repartition(80))]
    assert all(abs(runs[0][i][1] - run[i][1]) < 1e-5 and runs[0][i][0] == run[i][0] for run in runs[1:] for i in runs[0])
    foreign = spark.createDataFrame([(1, "Съешь ещё этих мягких французских булок да выпей чаю")], "doc_id long, text string")
    assert not language_id.identify_languages(foreign, model).first()["accepted"]
    # One text by hand: the weighted letter groups of its own, beside the nearest centroid.
    counts = language_id.trigram_counts([rows[0][1], rows[1][1]])
    assert (counts[0] == language_id.trigram_counts([rows[0][1]])[0]).all()
    vector = np.log1p(counts[0]) * model.idf
    assert abs((model.centroids @ vector).max() / np.linalg.norm(vector) - runs[0][0][1]) < 1e-5


def write_corpus(spark, folder):
    rng = random.Random(6)
    english = "the house stands near old river where people often meet and talk about weather in long winter evenings".split()
    german = "das haus steht an einem alten fluss wo leute sich oft treffen und über wetter reden im langen winter".split()
    rows = []
    for i in range(120):
        words, lang = ((english, "en"), (german, "de"))[i % 2]
        text = ("All rights reserved by nobody.\n" if i % 5 == 0 else "") + ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(6))
        rows.append((i, text + (". vilething here" if i % 3 == 0 else ""), lang, "web", len(text), 0.5, 7, i))
    rows += [(200, rows[4][1], "en", "web", 1, 0.5, 7, 1), (LARGE, rows[5][1] + "!", "de", "web", 1, 0.5, 7, 1), (None, None, "en", "web", None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, n_lines long, row_key long")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 AS int) AS toxic").where("doc_id IS NOT NULL").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", rows[8][1]), ("q2", "short one")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r[0]: r for r in rows}


def test_pipeline_and_reports_over_a_folder(spark, tmp_path):
    rows = write_corpus(spark, str(tmp_path))
    docs, kept = queries.table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    for name in ("language_id", "line_dedup", "simhash_dedup", "decontamination"):
        assert all((r["score"], r["n_lines"], r["row_key"], r["source"]) == (0.5, 7, rows[i][7], "web") for i, r in kept[name].items())
    assert None not in kept["language_id"] and len(kept["language_id"]) == 122
    assert not any("rights reserved" in r["text"] for r in kept["line_dedup"].values())
    assert {4, 200} & set(kept["simhash_dedup"]) == {4} and 8 not in kept["decontamination"]
    assert set(kept["bpe"]) == set(kept["decontamination"]) and kept["bpe"][0]["ids"]

    held = lambda i, folds: zlib.crc32(str("" if i is None else i).encode()) % folds
    toxic = {r["doc_id"]: r for r in queries.document_toxicity(spark, str(tmp_path)).collect()}
    assert all(r["held_out"] == (held(i, 5) == 0) and r["predicted"] == (r["score"] >= 0.5) for i, r in toxic.items())
    assert sum(r["predicted"] == ("vilething" in (rows[i][1] or "")) for i, r in toxic.items()) >= 120
    found = {r["doc_id"]: r for r in queries.document_languages(spark, str(tmp_path)).collect()}
    assert all(r["held_out"] == (held(i, 3) == 1) and r["lang_pred"] == ("und" if i is None else rows[i][2]) for i, r in found.items())
    for job in (queries.documents_without_shared_lines, queries.document_tokens, queries.benchmark_overlap, queries.simhash_groups,
                queries.documents_without_repeated_passages, queries.documents_without_repeated_bytes, queries.stored_token_checksums):
        assert Counter(r["doc_id"] for r in job(spark, str(tmp_path)).collect()) == Counter(list(rows)), job
    assert queries.language_collocations(spark, str(tmp_path)).count() == 0  # no phrase occurs often enough
