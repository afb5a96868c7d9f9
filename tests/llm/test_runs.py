"""Periodic runs against a plain search over all periods. All texts are made up for the tests."""

import random

from kvitto.llm import periodic_runs


def plain_runs(words, shortest=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 3 * period):
                found.setdefault((start, end), period)
            start = max(start, end - period) + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def made_up_text(rng):
    words = []
    for _ in range(rng.randrange(6)):
        letters = rng.choice([1, 2, 3, 20])
        part = [b"w%d" % rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 5, 9, 33, 40, 48, 49, 60, 72, 73, 130]))]
        words += (part * rng.randrange(1, 6))[rng.randrange(10):]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(60):
        texts = [made_up_text(rng) for _ in range(rng.randrange(1, 8))]
        assert [sorted(r) for r in periodic_runs.text_runs(texts, 24)] == [plain_runs(t) for t in texts]
    similar = [b"%d" % (i.bit_count() & 1) for i in range(1500)] * 3  # a sequence that simple hashes confuse
    assert sorted(periodic_runs.text_runs([similar], 24)[0]) == plain_runs(similar)


def test_runs_are_collapsed_to_one_period(spark):
    large = 2 ** 60 + 1  # beyond what a floating-point number holds
    rows = [(large, "start " + "one two three " * 10 + "end", "x"), (None, None, "x"), (3, "", "x"), (3, "no run here", None), (3, "no run here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period string").coalesce(1)
    got = {(r["doc_id"], r["collapsed"]): r for r in periodic_runs.collapse_runs(docs).collect()}
    run = got[large, "start one two three end"]
    assert (run["n_runs"], run["start"], run["length"], run["period"]) == (1, 1, 30, 3)
    assert set(got) == {(large, "start one two three end"), (None, ""), (3, ""), (3, "no run here")}
    assert got[None, ""]["start"] is None and got[3, "no run here"]["runs"] == []
    assert periodic_runs.collapse_runs(docs).count() == 5 and periodic_runs.collapse_runs(docs.limit(0)).count() == 0
