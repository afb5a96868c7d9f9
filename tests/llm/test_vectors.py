"""Near-duplicate vectors against all pairs, with odd rows."""

import numpy as np

from kvitto.llm.vector_dedup import passes_needed, vector_components


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 16))
    vectors = [(c + rng.standard_normal(16) * 0.15).astype("f4") for c in centres for _ in range(12)]
    vectors += [v for v in rng.standard_normal((60, 16)).astype("f4")] + [vectors[0]] * 5
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [None] * 16, 1), (504, rows[0][1], None), (505, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vector_components(table, cosine=0.93, passes=12, window=16).collect()}
    unit = np.array(vectors, float) / np.linalg.norm(np.array(vectors, float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[n].min() for n in near])
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(len(rows))] == list(zip(near.sum(1) - 1, group))
    assert all((got[r[0]]["n_links"], got[r[0]]["component_id"], got[r[0]]["kept"]) == (0, r[0], True) for r in odd)
    assert vector_components(table.limit(0)).count() == 0


def test_no_near_pair_is_missed_among_similar_vectors(spark):
    """Isolated near pairs in one large label whose vectors all lean the same way."""
    rng = np.random.default_rng(8)
    vectors = (rng.standard_normal((6000, 64)) + 2).astype("f4")
    vectors[3000:3300] = vectors[:300] + rng.standard_normal((300, 64)) * 0.5
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.97).sum(1) - 1
    assert near.sum() >= 500
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    for options in ({}, {"exact": True}, {"exact": True, "block": 1000}):
        got = {r["vec_id"]: r["n_links"] for r in vector_components(table, cosine=0.97, **options).collect()}
        assert [got[i] for i in range(len(vectors))] == near.tolist()


def test_small_windows_find_nearly_all_pairs_and_no_others(spark):
    """Counts stay exact although several passes compare the same pairs."""
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((4000, 32)).astype("f4")
    vectors[2000:] = vectors[:2000] + rng.standard_normal((2000, 32)) * 0.3
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.93).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vector_components(table, window=100).collect()}
    found = np.array([got[i] for i in range(len(vectors))])
    assert (found <= near).all() and found.sum() >= 0.98 * near.sum() > 3000


def test_larger_and_leaning_labels_take_more_passes():
    assert passes_needed(100, 0, 0.93, 100) == 1
    assert 1 < passes_needed(10_000, 0, 0.93, 100) < passes_needed(1_000_000, 0, 0.93, 100) < passes_needed(1_000_000, 0.5, 0.93, 100)
