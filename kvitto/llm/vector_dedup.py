"""Near-duplicate vectors by sorted projection passes.

A pass hashes every vector to the signs of random projections and sorts each label by
these bits, so that near vectors mostly stand close together. The sorted row of all
vectors is cut into windows; each vector is compared with those of its own window and
of the next one, wherever partitions end. Labels no larger than a window are thereby
compared in full by one pass. Larger ones take as many passes as a pair just at the
limit needs to be missed with probability ``MISSED`` at most: more for more vectors,
and more where all vectors of a label lean the same way, which is measured. The mean of
a label is taken off before hashing, so that leaning vectors still part.

A link counts in the first pass that compares its ends. Tasks know the windows of earlier
passes, so links add up to exact counts without being listed. Equal vectors are one entry
with a weight, and a task returns a count for each vector that has near ones and a spanning
set of links instead of all pairs.

With ``exact``, every pair of a label is compared instead, block against block, and so
are always labels that would need more than ``MOST_PASSES``, being too alike to sort. That work
grows with the square of a label's distinct vectors.

Vectors of different lengths are never near. Defined cases: vectors that are null,
zero, or hold null or non-finite components link with nothing, nor do null labels; repeated
rows are links of each other; null ids link but name no component unless alone;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvitto.llm.corpus import merge_labels, stored
from kvitto.operators.graph import link_components
from kvitto.session import configure

# Vectors of a block, and how many of them are compared with another block at once.
BLOCK, SLAB = 1 << 14, 128
# Vectors of a window, signs that order them, and the chance of missing a pair at the limit.
WINDOW, BITS, MISSED = 2048, 32, 0.001
MOST_PASSES = 64
LINKS = "a long, b long, reached long"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def packed_blocks(classes: DataFrame, block: int) -> DataFrame:
    """One row for each block of about ``block`` vectors of a label."""
    kind = classes.schema["label"].dataType.simpleString()
    large = (classes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
             .where("blocks > 1"))  # few, as each stands for more than a block of vectors
    dealt = (classes.join(F.broadcast(large), "label", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod("node", "blocks").cast("int")))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"label": rows["label"][:1], "block": rows["block"][:1], "blocks": rows["blocks"][:1],
                             "nodes": [rows["node"].to_numpy(np.int64).tobytes()],
                             "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
                             "vectors": [np.array(rows["embedding"].tolist(), np.float32).tobytes()]})

    return (dealt.select("label", "block", "blocks", "node", "copies", "embedding").groupBy("label", "block")
            .applyInPandas(pack, f"label {kind}, block int, blocks int, nodes binary, copies binary, vectors binary"))


def links_within(nodes: np.ndarray, copies: np.ndarray, unit: np.ndarray, end: int, apart: bool, cosine: float,
                 counts=None) -> pd.DataFrame:
    """Compare the first ``end`` vectors with all later ones or, if ``apart``, with those
    from ``end`` on. For each vector with near ones: the node, a node that links reach from
    it (or itself), and the number of near vectors. ``counts`` tells which pairs count."""
    labels, reached = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    for start in range(0, end, SLAB):
        other = end if apart else start
        a, b = np.nonzero(unit[start:min(start + SLAB, end)] @ unit[other:].T >= cosine)
        a, b = a + start, b + other
        a, b = a[a < b], b[a < b]
        if counts is not None:
            new = counts(a, b)
            a, b = a[new], b[new]
        if len(a):
            np.add.at(reached, a, copies[b])
            np.add.at(reached, b, copies[a])
            labels = merge_labels(labels, a, b)
    near = reached > 0
    return pd.DataFrame({"a": nodes[near], "b": nodes[labels[near]], "reached": reached[near]})


def links_of_all_pairs(classes: DataFrame, cosine: float, block: int) -> DataFrame:
    """Links (see ``links_within``) of each pair of blocks of a label."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        nodes, copies = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("nodes", "copies"))
        unit = unit_rows(np.frombuffer(b"".join(rows["vectors"]), np.float32).reshape(len(nodes), -1))
        apart = rows["low"].iloc[0] != rows["high"].iloc[0]
        return links_within(nodes, copies, unit, len(rows["nodes"].iloc[0]) // 8, apart, cosine)

    pairs = (packed_blocks(classes, block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return (pairs.select("label", "low", "high", "block", "nodes", "copies", "vectors").groupBy("label", "low", "high")
            .applyInPandas(compare, LINKS))


def passes_needed(vectors: int, lean: float, cosine: float, window: int) -> int:
    """Passes for a label of ``vectors`` whose mean unit vector has the squared length ``lean``."""
    spread = max(1 - lean, 1e-9)
    same = 1 - np.arccos(max(-1.0, 1 - (1 - cosine) / spread)) / np.pi  # chance that a sign agrees
    together = min(same ** np.log2(max(vectors / window, 1)), 1 - 1e-9)
    return int(min(np.ceil(np.log(MISSED) / np.log1p(-together)), 1 << 30)) if together > 1e-9 else 1 << 30


def wide_labels(classes: DataFrame, cosine: float, window: int, passes: int | None) -> DataFrame:
    """(label, mean, passes) of each label larger than a window."""
    large = classes.groupBy("label").agg(F.count(F.lit(1)).alias("vectors")).where(F.col("vectors") > window)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, rows in batch.groupby(["label", "vectors"]):
                sums[key] = sums.get(key, 0) + unit_rows(np.stack(rows["embedding"])).sum(0)
        yield pd.DataFrame([(*key, total) for key, total in sums.items()], columns=["label", "vectors", "total"])

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = int(rows["vectors"].iloc[0])
        mean = np.stack(rows["total"]).sum(0) / vectors
        return pd.DataFrame({"label": rows["label"][:1], "mean": [mean],
                             "passes": passes or passes_needed(vectors, float(mean @ mean), cosine, window)})

    return (classes.join(large, "label").select("label", "vectors", "embedding").mapInPandas(add, "label string, vectors long, total array<double>")
            .groupBy("label").applyInPandas(plan, "label string, mean array<double>, passes int"))


@lru_cache(MOST_PASSES)
def projections(size: int, turn: int) -> np.ndarray:
    return np.random.default_rng([size, turn]).standard_normal((size, BITS))


def sign_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each vector and pass the signs of its projections, as one number."""
    weights = 1 << np.arange(BITS, dtype=np.int64)[::-1]
    for batch in batches:
        for (_, passes), rows in batch.groupby(["label", "passes"]):
            unit = unit_rows(np.stack(rows["embedding"])) - rows["mean"].iloc[0]
            keys = np.stack([(unit @ projections(unit.shape[1], turn) > 0) @ weights for turn in range(passes)], 1)
            yield pd.DataFrame({"node": rows["node"], "keys": list(keys)})


def sorted_windows(classes: DataFrame, wide: DataFrame, window: int) -> DataFrame:
    """(node, windows): the number of each vector's window in every pass over its label."""
    keys = classes.join(wide, "label").select("node", "label", "passes", "mean", "embedding").mapInPandas(sign_keys, "node long, keys array<long>")
    order = ["turn", "label", "key", "node"]
    placed = stored(classes.select("node", "label").join(keys, "node", "left")
                    .select("node", "label", F.posexplode(F.coalesce("keys", F.array(F.lit(0).cast("long")))).alias("turn", "key"))
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("node", "turn", F.monotonically_increasing_id().alias("at")), "vector-order")
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    # One row for each partition of the sorted table: how many vectors stand before it.
    before = (placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
              .select("part", F.expr("sum(rows) OVER (ORDER BY part) - rows").alias("before")))
    return (placed.withColumn("part", part).join(F.broadcast(before), "part")
            .select("node", F.struct("turn", F.floor((F.col("before") + row) / window).alias("window")).alias("place"))
            .groupBy("node").agg(F.sort_array(F.collect_list("place")).alias("places"))  # one for each pass
            .select("node", F.col("places.window").alias("windows")))


def links_of_passes(classes: DataFrame, wide: DataFrame, cosine: float, window: int) -> DataFrame:
    """Links (see ``links_within``) of each window with itself and the next one."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ahead")
        labels = pd.factorize(rows["label"])[0]
        earlier = np.stack(rows["earlier"])

        def counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            same = labels[a] == labels[b]
            for windows in earlier.T:
                same &= np.abs(windows[a] - windows[b]) > 1
            return same
        return links_within(rows["node"].to_numpy(), rows["copies"].to_numpy(), unit_rows(np.stack(rows["embedding"])),
                            int((rows["ahead"] == 0).sum()), False, cosine, counts)

    places = (classes.join(sorted_windows(classes, wide, window), "node")
              .select("node", "label", "copies", "embedding", "windows", F.posexplode("windows").alias("turn", "own"))
              .withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1)))))
    return (places.select("node", "label", "copies", "embedding", "turn", "ahead", F.size("embedding").alias("size"),
                          (F.col("own") - F.col("ahead")).alias("window"), F.expr("slice(windows, 1, turn)").alias("earlier"))
            .groupBy("turn", "window", "size").applyInPandas(compare, LINKS))


def near_vectors(classes: DataFrame, cosine: float, passes: int | None, window: int, block: int, exact: bool) -> DataFrame:
    """Links by passes, and by all pairs where that is asked for or needed."""
    if exact:
        return links_of_all_pairs(classes, cosine, block)
    wide = stored(wide_labels(classes, cosine, window, passes), "wide-labels")
    alike = wide.where(F.col("passes") > MOST_PASSES).select("label")
    if alike.isEmpty():
        return links_of_passes(classes, wide, cosine, window)
    return (links_of_passes(classes.join(alike, "label", "left_anti"), wide, cosine, window)
            .union(links_of_all_pairs(classes.join(alike, "label", "left_semi"), cosine, block)))


def vector_components(vectors: DataFrame, cosine: float = 0.93, passes: int | None = None,
                      window: int = WINDOW, block: int = BLOCK, exact: bool = False) -> DataFrame:
    """``vectors`` has vec_id, embedding and label. Returns per row vec_id, n_links
    (other vectors of its label within ``cosine``), component_id (the smallest id
    that links reach) and kept (whether it is that one). ``passes`` sets the number of
    passes over labels larger than ``window``; ``block`` is the block of all pairs."""
    configure(vectors.sparkSession)
    e = F.col("embedding")
    sound = (F.col("label").isNotNull() & (F.size(e) > 0) & F.exists(e, lambda x: x != 0)
             & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", "label", e.cast("array<float>").alias("embedding"),
                          F.coalesce(sound, F.lit(False)).alias("sound"))
    key = F.when(F.col("sound"), F.struct(F.xxhash64("label", "embedding").alias("h1"), F.xxhash64(F.lit(1), "label", "embedding").alias("h2")))
    keyed = rows.withColumn("key", key)
    # A class of equal vectors is named by half of its hash; ids stay free of nulls and repeats.
    classes = stored(keyed.where("sound").groupBy("key")
                     .agg(F.first(F.to_json(F.struct("label", F.size("embedding")))).alias("label"), F.first("embedding").alias("embedding"),
                          F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("node", F.col("key.h1")), "vector-classes")
    near = stored(near_vectors(classes, cosine, passes, window, block, exact), "near-vectors")
    groups = link_components(near.where("a != b").select("a", "b"))
    reached = near.groupBy(F.col("a").alias("node")).agg(F.sum("reached").alias("reached"))
    members = classes.join(groups, "node")
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = (classes.join(members.select("node", "component").join(least, "component"), "node", "left").join(reached, "node", "left")
             .select("key", (F.coalesce("reached", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")))
    found = (keyed.select("vec_id", "key.*").join(named.select("key.*", "n_links", "component_id"), ["h1", "h2"], "left")
             .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                     F.coalesce("component_id", "vec_id").alias("component_id")))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
