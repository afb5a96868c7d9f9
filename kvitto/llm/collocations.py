"""Phrase collocations, counted with weighted acyclic automata.

A phrase is a sequence of words inside a piece of text. Each task reads its shard
and builds an automaton from the sorted phrases: a phrase adds states only for
the words it doesn't share with the one before, and the weight of its last state
counts it. The automata are cut by prefix, so that each range of prefixes is
united by one task, which sums the weights of equal paths. Parts of a phrase are
then looked up by joining the cuts of all phrases with the counts.

Two passes keep this small. The first counts single words and pairs. A longer
phrase can only be frequent if all its pairs are, so the second pass follows
only paths of frequent pairs. It knows them by a bitmap of fixed size, which may
let a rare pair through, but never stops a frequent one; such phrases are counted
exactly and then fall below the limit.

Ranges are dealt by the first two words of a phrase, so a word that is everywhere
is spread over all tasks, and a passage that many texts share reaches a range
once per shard.

Defined cases: null and empty texts have no words; a null language is ``und``;
repeated rows count again; empty tables give no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvitto.llm.corpus import in_batches, most_input, stored
from kvitto.llm.repeats import planes, unplaned

UNKNOWN = "und"
BREAK = b"."
# A-Z to lower case, tabs to blanks, and all marks that end a piece to one.
PIECES = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 46 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
# Text read at once, words held before a shard's automaton is passed on, and input bytes per range.
SLICE, FLUSH, RANGE_BYTES = 1 << 20, 1 << 19, 1 << 22
FILTER_BITS, BITMAP = 27, 15
PACKED = "range int, words binary, shared binary, length binary, labels binary, weights binary"
COUNTED = "lang string, phrase string, size int, f long, code long"


class Numbers(dict):
    """Numbers words in the order in which they come up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def united(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``paths`` in order, with the sum of their weights. States are
    numbered step by step: one for each distinct state before and word."""
    state = np.zeros(len(paths), np.int64)
    for labels in paths.T:
        _, state = np.unique(state << 32 | labels, return_inverse=True)
    total = np.bincount(state, weights).astype(np.int64)
    one = np.zeros(len(total), np.int64)
    one[state] = np.arange(len(state))
    return paths[one], total


def pack(paths: np.ndarray, weights: np.ndarray, words: list[bytes]) -> tuple[bytes, ...]:
    """An automaton from sorted paths: for each, how many states it shares with the
    one before, its length, the labels of its new states, and its weight."""
    local = np.zeros(len(words), np.int32)
    local[paths] = 1
    used = np.flatnonzero(local)
    local[used] = np.arange(len(used))
    differs = np.ones((len(paths), paths.shape[1] + 1), bool)
    differs[1:, :-1] = paths[1:] != paths[:-1]
    shared, length = differs.argmax(1), (paths > 0).sum(1)
    step = np.arange(paths.shape[1])
    labels = local[paths[(step >= shared[:, None]) & (step < length[:, None])]]
    return (b"\n".join([words[i] for i in used.tolist()]), shared.astype(np.uint8).tobytes(), length.astype(np.uint8).tobytes(),
            planes(labels), planes(weights))


def unpack(part: pd.Series, numbers: Numbers, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The paths of a packed automaton, in the numbers that all automata of a range share, and their weights."""
    shared, length = (np.frombuffer(part[c], np.uint8)[:, None] for c in ("shared", "length"))
    own = np.fromiter(map(numbers.__getitem__, part["words"].split(b"\n")), np.int32)
    step, paths = np.arange(depth), np.zeros((len(shared), depth), np.int32)
    paths[(step >= shared) & (step < length)] = own[unplaned([part["labels"]], np.int32)]
    last = np.maximum.accumulate(np.where(step >= shared, np.arange(len(shared))[:, None], 0), axis=0)
    return np.where(step < length, np.take_along_axis(paths, last, axis=0), 0), unplaned([part["weights"]], np.int64)


def path_code(hashes: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """A hash of the language and first two words of each path, which deals the ranges."""
    code = np.zeros(len(paths), np.uint64)
    for labels in paths.T[:3]:
        code = (code ^ code >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + hashes[labels]
    return (code ^ code >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def shard_words(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """The words of a shard, a bounded number at a time: all different ones, then the
    language and the word at each place as numbers of these. Number 0 ends a piece."""
    numbers, held, size = Numbers({BREAK: 0}), [], 0

    def read(lang: str, texts: list[bytes]) -> int:
        words = BREAK.join([*texts, b""]).translate(PIECES).replace(BREAK, b" . ").split()
        found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        # Words hold no mark, so a language after one can't be taken for a word.
        held.append((np.full(len(found), numbers[BREAK + lang.encode().hex().encode()], np.int32), found))
        return len(found)

    for batch in batches:
        for lang, group in batch.groupby("lang"):
            texts, length = [], 0
            for text in [*group["text"], None]:
                if text is None or length > SLICE:
                    size += read(lang, texts)
                    texts, length = [], 0
                if text:
                    texts.append(text.encode("utf-8", "surrogatepass"))
                    length += len(text)
        if size >= FLUSH:
            yield list(numbers), *(np.concatenate(x) for x in zip(*held))
            numbers, held, size = Numbers({BREAK: 0}), [], 0
    if size:
        yield list(numbers), *(np.concatenate(x) for x in zip(*held))


def shard_automata(batches: Iterator[pd.DataFrame], sizes: range, ranges: int, frequent: np.ndarray | None) -> Iterator[pd.DataFrame]:
    """Packed automata of a shard's phrases, one for each range that its words reach."""
    for words, langs, found in shard_words(batches):
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        places = np.flatnonzero(found)
        parts = []
        for size in range(1, sizes[-1] + 1):  # places from which ``size`` words follow without a break
            if size > 1:
                places = places[found[places + size - 1] > 0]  # a shard ends with a break
            if size > 1 and frequent is not None:
                pairs = np.stack([langs[places], found[places + size - 2], found[places + size - 1]], 1)
                bit = (path_code(hashes, pairs) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                places = places[frequent[bit >> 3] >> (bit & 7) & 1 > 0]
            if size in sizes:
                paths = np.zeros((len(places), sizes[-1] + 1), np.int32)
                paths[:, 0] = langs[places]
                for i in range(size):
                    paths[:, i + 1] = found[places + i]
                parts.append(paths)
        paths = np.concatenate(parts)
        if len(paths):
            paths, weights = united(paths, np.ones(len(paths)))
            own = (path_code(hashes, paths) % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(own, kind="stable")
            limits = np.searchsorted(own[order], np.arange(ranges + 1))
            rows = [(i, *pack(paths[at], weights[at], words)) for i in np.flatnonzero(np.diff(limits))
                    for at in [order[limits[i]:limits[i + 1]]]]
            yield pd.DataFrame(rows, columns=["range", "words", "shared", "length", "labels", "weights"])


def count_phrases(texts: DataFrame, sizes: range, min_count: int, frequent: np.ndarray | None = None) -> DataFrame:
    """Phrases with a number of words in ``sizes`` that occur at least ``min_count`` times
    in a language: lang, phrase, size, f and code. With single words come rows of
    size 0, whose f sums to all words of a language. ``frequent`` is a bitmap of
    the pairs that longer phrases may hold."""
    spark, depth = texts.sparkSession, sizes[-1] + 1
    ranges = max(12, texts.rdd.getNumPartitions() * -(-most_input(spark) // RANGE_BYTES))
    known = spark.sparkContext.broadcast(frequent)  # 16 MB, whatever the corpus

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return shard_automata(batches, sizes, ranges, known.value)

    def unite(parts: pd.DataFrame) -> pd.DataFrame:
        numbers = Numbers({BREAK: 0})
        paths, weights = united(*(np.concatenate(x) for x in zip(*(unpack(part, numbers, depth) for _, part in parts.iterrows()))))
        words = list(numbers)
        name = {i: bytes.fromhex(words[i][1:].decode()).decode() for i in np.unique(paths[:, 0]).tolist()}
        size = (paths > 0).sum(1) - 1
        total = np.bincount(paths[size == 1, 0], weights[size == 1])
        kept = weights >= min_count
        paths, weights, size = paths[kept], weights[kept], size[kept]
        needed = np.unique(paths[:, :3])
        hashes = np.zeros(len(words), np.uint64)
        hashes[needed] = [xxhash.xxh64_intdigest(words[i]) for i in needed.tolist()]
        rows = [(name[p[0]], b" ".join([words[i] for i in p[1:n + 1]]).decode("utf-8", "surrogatepass"), n, f, c) for p, n, f, c in
                zip(paths.tolist(), size.tolist(), weights.tolist(), path_code(hashes, paths).view(np.int64).tolist())]
        rows += [(name[i], "", 0, int(total[i]), 0) for i in np.flatnonzero(total).tolist()]
        return pd.DataFrame(rows, columns=["lang", "phrase", "size", "f", "code"])

    return texts.mapInPandas(send, PACKED).groupBy("range").applyInPandas(unite, COUNTED)


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """Bits set for the codes of ``pairs``; its size is fixed."""
    bit = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    rows = (pairs.groupBy(F.shiftright(bit, BITMAP).alias("part"))
            .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << BITMAP) - 1))).alias("bits")).collect())
    bitmap = np.zeros((1 << FILTER_BITS - BITMAP, 1 << BITMAP - 3), np.uint8)
    for row in rows:
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, absorbed: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``docs`` has text and lang. A phrase of 2 to ``longest`` words that occurs a times is
    cut after each of its words; with l and r occurrences of the two parts, the cut
    scores 2,000,000 a / (l + r), rounded down, and the lowest score counts. Phrases of
    which ``absorbed`` percent stand inside one longer phrase are left out. Returns
    lang, rank, phrase, a, l, r, n (words of the language) and score."""
    texts = in_batches(docs).select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    short = stored(count_phrases(texts, range(1, 3), min_count), "word-pairs")
    counts = short.where("size > 0")
    if longest > 2:
        long = count_phrases(texts, range(3, longest + 1), min_count, pair_bitmap(short.where("size = 2")))
        counts = stored(counts.union(long), "phrases")
    totals = short.where("size = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    words, size = F.split("phrase", " "), F.col("size")
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), words.alias("words"))
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    known = counts.select("lang", "phrase", "f")
    cuts = found.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, size - F.col("k")).alias("rest"))
    score = F.expr("2000000BD * a div (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")  # products may pass 64 bits
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")))
    inner = (found.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("part"))
             .select("lang", "a", "words", "part", F.explode(F.sequence(F.lit(1), size - F.col("part") + 1)).alias("start"))
             .groupBy("lang", joined(F.col("start"), F.col("part")).alias("phrase")).agg(F.max("a").alias("within")))
    free = scored.join(inner, ["lang", "phrase"], "left").where(
        f"within IS NULL OR 100BD * within < {absorbed}BD * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
