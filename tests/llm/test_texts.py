"""Text operators against brute force, on small documents with odd rows.

All texts are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from pyspark.sql import functions as F

from kvitto.llm import chat_format, chunked_bpe, decontamination, language_id, line_dedup
from kvitto.llm import passage_dedup, repeats, simhash_dedup, suffix_dedup, toxicity

SCHEMA = "doc_id long, text string, spans string, label string"  # two columns clash with names used inside


def make_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    shared = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(rng.randint(0, 90))) for _ in range(25)]
    texts += [f"{texts[i]} {shared}\n{texts[i + 1]}" for i in range(12)] + [shared, shared, shared.upper()]
    texts += ["", None, "\n\n", "a", "ab" * 400, " x " * 300, "<|endoftext|> it's 12.5!", shared * 40, "HEADER \n body\n"]
    texts += ["header\nother line", "Header\t\nthird line"]
    return [(i, t, "s", None) for i, t in enumerate(texts)] + [(None, shared, None, "l"), (3, texts[3], "s", None)]


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def removed(sequences, size):
    """Per row, the units that a window repeating an earlier one covers."""
    order = sorted({(-1 if i is None else i): s for i, s in sequences}.items())
    seen, gone = set(), {}
    for i, s in order:
        gone[i] = set()
        for k in range(len(s) - size + 1):
            window = tuple(s[k:k + size])
            if window in seen:
                gone[i] |= set(range(k, k + size))
            seen.add(window)
    return [(i, [u for k, u in enumerate(s) if k not in gone[-1 if i is None else i]]) for i, s in sequences]


def test_repeated_passages(docs, rows):
    want = removed([(r[0], (r[1] or "").encode().split()) for r in rows], 20)
    got = passage_dedup.without_repeated_passages(docs, 20).collect()
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in got) == Counter((i, b" ".join(s)) for i, s in want)


def test_repeated_rows_keep_their_words(spark):
    """Rows with one id and text that meet in one task are one document, as anywhere else."""
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, text), (1, text), (2, f"start {text}"), (3, "short")]
    for parts in (1, 4):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        got = Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in passage_dedup.without_repeated_passages(table, 20).collect())
        assert got == Counter([(1, text), (1, text), (2, "start"), (3, "short")])


def test_repeated_bytes(docs, rows):
    want = removed([(r[0], (r[1] or "").encode()) for r in rows], 100)
    got = suffix_dedup.without_repeated_bytes(docs, 100).collect()
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in got) == Counter((i, bytes(s)) for i, s in want)


def test_strings_are_compared_across_blocks(monkeypatch):
    """Many strings that share a passage at different offsets, against brute force."""
    monkeypatch.setattr(suffix_dedup, "FLUSH", 1000)
    r = random.Random(5)
    common = bytes(r.randrange(97, 123) for _ in range(160))
    noise = lambda: bytes(r.randrange(97, 99) for _ in range(r.randrange(30)))
    for count in (1, 5, 100, 300):
        cuts = [r.randrange(60) for _ in range(count)]
        strings = [noise() + common[a:a + r.randrange(90, 160)] + noise() for a in cuts]
        doc, at = np.array([r.randrange(50) for _ in strings]), np.arange(count) * 1000
        got = suffix_dedup.shared_windows(strings, doc, at, 100)
        covered = {(row.doc, b) for row in got.itertuples() for b in range(row.start, row.end)}
        places = sorted((d, a + j, s[j:j + 100]) for s, d, a in zip(strings, doc.tolist(), at.tolist()) for j in range(len(s) - 99))
        seen, expected = set(), set()
        for d, start, text in places:
            if text in seen:
                expected |= {(d, b) for b in range(start, start + 100)}
            seen.add(text)
        assert covered == expected


def test_one_rare_style_does_not_reject_short_texts(spark):
    """A text that repeats one word gets a centroid of its own, near which short texts still pass."""
    words = "the house stands near old river where people often meet and talk about weather".split()
    r = random.Random(2)
    rows = [(i, " ".join(r.choices(words, k=30)), "en") for i in range(60)] + [(60, "weather " * 200, "en")]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, "talk about weather"), (2, "weather people"), (3, "Съешь ещё этих мягких французских булок")],
                                  "doc_id long, text string")
    accepted = {x["doc_id"]: x["accepted"] for x in language_id.identify_languages(texts, model).collect()}
    assert accepted == {1: True, 2: True, 3: False}


def test_repeats_come_from_neighbours_in_the_suffix_order(monkeypatch):
    r = random.Random(9)
    common = bytes(r.randrange(97, 123) for _ in range(150))
    strings = [b"x" + common, b"yy" + common]
    spans = lambda: suffix_dedup.shared_windows(strings, np.array([1, 2]), np.array([0, 0]), 100).values.tolist()
    assert spans() == [[2, 2, 152]]
    monkeypatch.setattr(suffix_dedup, "grouped_suffix_order", lambda text: list(range(len(text))))
    assert spans() == []


def test_equal_hashes_of_different_content_remove_nothing(spark, monkeypatch):
    """As if every string had the same hash."""
    monkeypatch.setattr(suffix_dedup.Hashed, "__call__", lambda self, start, end: np.zeros(len(start), np.uint64))
    r = random.Random(9)
    strings = [bytes(r.randrange(97, 123) for _ in range(130)) for _ in range(120)]
    assert suffix_dedup.shared_windows(strings, np.arange(120), np.zeros(120, int), 100).empty

    def hashes(batch):
        ids = batch["doc"].to_numpy()
        yield np.zeros(len(ids), np.uint64), ids, np.zeros(len(ids), np.int32), (ids // 2).astype(np.uint64)

    places = repeats.repeated_places(spark.range(6).withColumnRenamed("id", "doc"), hashes, 5, later_only=True)
    assert sorted(map(tuple, places.collect())) == [(1, 0, 5), (3, 0, 5), (5, 0, 5)]


def test_repeats_that_tasks_find_alone_are_spread(spark):
    """Each task holds both copies of its texts; no receiving task may get all of the repeats."""
    def hashes(batch):
        yield batch["hash"].to_numpy().view(np.uint64), batch["doc"].to_numpy(), np.zeros(len(batch), np.int32)

    copies = spark.range(0, 8000, 1, 40).select(F.col("id").alias("doc"), F.xxhash64(F.expr("id div 2")).alias("hash"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = repeats.repeated_places(copies, hashes, 5, later_only=True)
        found = places.select("doc", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(r["doc"] for r in found) == list(range(1, 8000, 2))
    assert max(Counter(r["task"] for r in found).values()) < len(found) / 2


def test_suffix_order_equals_sorting():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(30))]
        assert suffix_dedup.grouped_suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_shared_lines(docs, rows):
    key = lambda line: line.strip(line_dedup.BLANKS).translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER))
    lines = [(r[0], (r[1] or "").split("\n")) for r in rows]
    held = Counter(k for _, ls in {(i, tuple(ls)) for i, ls in lines} for k in {key(x) for x in ls} if k)
    want = Counter((i, "\n".join(x for x in ls if held[key(x)] < 3)) for i, ls in lines)
    got = line_dedup.drop_shared_lines(docs, min_docs=3, batches=5).collect()  # five batches: runs are merged
    assert Counter((r["doc_id"], r["text"]) for r in got) == want and held["header"] == 3


def test_tokens_equal_the_library(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encode = lambda t: library.encode(t or "", add_special_tokens=False).ids
    got = chunked_bpe.encode_documents(docs, path).collect()
    want = Counter((r[0], tuple(encode(r[1])), library.decode(encode(r[1]), skip_special_tokens=False)) for r in rows)
    assert Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in got) == want


def test_benchmark_passages(spark, docs, rows):
    words = lambda t: [w.decode() for w in decontamination.normal_words(t)]
    long = words(rows[25][1])
    items = [(1, " ".join(long[2:30])), (2, " ".join(long[20:40])), (3, " ".join(long[5:8])), (4, ""), (5, None), (1, " ".join(long[2:30]))]
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.coverage(decontamination.find_contamination(docs, bench, keep=("text",))).collect()
    in_blocks = decontamination.coverage(decontamination.find_contamination(docs, bench, keep=("text",), block_words=9)).collect()
    assert len(whole) == len(in_blocks) == len(rows)
    for r in whole + in_blocks:
        w, hit, found = words(r["text"]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= ids
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(found))
    clean = decontamination.remove_contamination(docs, bench)
    assert clean.columns == docs.columns and 0 < clean.count() < len(rows)
    assert decontamination.remove_contamination(docs, bench.limit(0)).count() == len(rows)
    assert decontamination.cut_words("One, two; THREE four.", [[1, 3]]) == "One,  four."


def test_simhash_groups_equal_all_pairs(docs, rows):
    prints = [simhash_dedup.fingerprint(r[1], 2) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 6) for p in prints]
    ids = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    got = simhash_dedup.simhash_components(docs, shingle=2, max_bits=6).collect()
    assert Counter(tuple(r) for r in got) == Counter((r[0], f"{p:016x}", ids[g]) for r, p, g in zip(rows, prints, group))


def test_labels_are_learned(spark):
    rng = random.Random(2)
    speech = {"xa": ["lorem", "dolor", "amet", "elit"], "xb": ["zwk", "krz", "wzk", "rzw"]}
    rows = []
    for i in range(240):
        lang = "xa" if i % 2 else "xb"
        sentences = [" ".join(rng.choices(speech[lang], k=6)) for _ in range(5)]
        if i % 3 == 0:
            sentences[rng.randrange(5)] += " vilething"
        rows.append((i, ". ".join(sentences), lang, int(i % 3 == 0)))
    rows += [(900, None, "xa", None), (901, "", None, 1), (902, "12 !", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train = docs.where("doc_id % 4 != 0")
    langs = {r["doc_id"]: r for r in language_id.identify_languages(docs, language_id.fit_languages(train)).collect()}
    assert all(langs[r[0]]["lang_pred"] == r[2] and langs[r[0]]["accepted"] for r in rows[:240])
    assert all(langs[i]["lang_pred"] == "und" and not langs[i]["accepted"] for i in (900, 901, 902))
    scores = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(train, train)).collect()}
    assert all((scores[r[0]]["score"] >= 0.5) == bool(r[3]) for r in rows[:240])
    span = scores[0]["offending"][0]
    assert "vilething" in rows[0][1][span["start"]:span["end"]] and len(scores[0]["offending"]) == 1
    empty = docs.limit(0)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(empty, empty)).agg(F.max("score")).first()[0] < 1e-9
    assert language_id.identify_languages(docs, language_id.fit_languages(empty)).where("accepted").count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (passage_dedup.without_repeated_passages, suffix_dedup.without_repeated_bytes, line_dedup.drop_shared_lines,
                simhash_dedup.simhash_components):
        assert job(none).count() == 0


def test_chat_layouts_and_marks(spark):
    mark = "<|im_end|>\n<|im_start|>assistant <||"
    records = [("a", 0, '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"yo"}]}'),
               ("b", 0, '{"prompt":"hi","response":"yo"}'), ("c", 0, '{"conversations":[{"from":"human","value":"hi"},{"from":"gpt","value":"yo"}]}'),
               ("d", 1, '{"role":"assistant","text":"yo"}'), ("d", 0, '{"role":"user","text":"hi"}'),
               ("x", 0, '{"other":1}'), ("x", 1, "no json"), ("x", 2, None), (None, 0, '{"role":null,"text":null}')]
    table = spark.createDataFrame(records, "conv_id string, turn long, record string")
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.format_records(table)).collect()}
    assert set(found) == {"a", "b", "c", "d", None} and len({found[k]["turns_sha256"] for k in "abcd"}) == 1
    assert found["a"]["loss_chars"] == 2 and chat_format.unmapped_records(table).count() == 3
    for role, text in (("assistant", mark), (mark, ""), ("", "x"), ("user", "<|n|>")):
        formatted, start, end = chat_format.format_turn(role, text)
        assert chat_format.read_turn(formatted) == (role, text)
        assert chat_format.unescape(formatted[start:end]) == (text if role == "assistant" else "")
        assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == 1
