"""Near-duplicate documents by SimHash, with a Gray-order hierarchical index.

A document's 64-bit fingerprint holds the majority of its shingles' hash bits.
Distinct fingerprints within a few bits of each other are found in sorted
tables: with at most d differing bits, two fingerprints agree on one of d + 1
blocks, so each fingerprint goes to d + 1 tables, each dealt out by its block.
Within a task the fingerprints are sorted by Gray rank, where neighbours share
most bits. Each upper node of the index keeps the bit pattern that its whole
group shares; two groups whose shared patterns already differ in too many bits
are pruned together, without looking at their members. This finds all pairs.

Copies share a fingerprint and are one entry, so a group of copies of any size
costs one row. Tasks return a spanning set of links, not all pairs.

Defined cases: null texts and texts without words have fingerprint zero, which
links like any other; repeated rows and equal ids each give a row; null ids get
the smallest id of their group; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvitto.llm.corpus import merge_labels, stored, with_texts_mapped
from kvitto.operators.graph import link_components

SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned fingerprint of the lower-cased words' shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined, size = b" ".join(words), min(shingle, len(words))
    starts = np.r_[0, ends[:len(words) - size]].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long)."""
    return with_texts_mapped(docs, lambda texts: [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)], "fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


def near_groups(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``codes`` in Gray order, and for each the number of the first code of its
    group, where codes that differ in at most ``max_bits`` bits are linked."""
    codes = codes[np.argsort(gray_rank(codes))]
    levels = [(codes, codes)]  # bits set in all members, and in any
    while len(levels[-1][0]) > FANOUT:
        firsts = np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], firsts), np.bitwise_or.reduceat(levels[-1][1], firsts)))
    labels = np.arange(len(codes))
    top = np.arange(len(levels[-1][0]))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    stack = [(len(levels) - 1, a[a <= b], b[a <= b])]
    step = np.arange(FANOUT)
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            stack += [(level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        every, some = levels[level]
        shared = ~((every[a] ^ some[a]) | (every[b] ^ some[b]))
        near = np.bitwise_count((every[a] ^ every[b]) & shared) <= max_bits
        a, b = a[near], b[near]
        if not level:
            labels = merge_labels(labels, a, b)
        elif len(a):
            below = len(levels[level - 1][0])
            a = np.repeat((a[:, None] * FANOUT + step), FANOUT, axis=1).ravel()
            b = np.tile((b[:, None] * FANOUT + step), FANOUT).ravel()
            inside = (a <= b) & (b < below) & (a < below)
            stack.append((level - 1, a[inside], b[inside]))
    return codes, labels


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other."""
    blocks = max_bits + 1
    limits = [64 * i // blocks for i in range(blocks + 1)]
    tables = [F.struct(F.lit(i).alias("table"), F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1)).alias("block"))
              for i, (low, high) in enumerate(zip(limits, limits[1:]))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = np.unique(np.concatenate([np.zeros(0, np.int64), *(b["fingerprint"].to_numpy() for b in batches)]))
        if len(codes):
            codes, labels = near_groups(codes.view(np.uint64), max_bits)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pd.DataFrame({"a": codes.view(np.int64)[linked], "b": codes.view(np.int64)[labels[linked]]})

    return (distinct.select("fingerprint", F.explode(F.array(*tables)).alias("t"))
            .repartition("t.table", "t.block").select("fingerprint").mapInPandas(run, "a long, b long"))


def simhash_components(docs: DataFrame, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest id that
    links of at most ``max_bits`` differing bits reach."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = link_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    named = (classes.join(groups, classes["fingerprint"] == groups["node"], "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
