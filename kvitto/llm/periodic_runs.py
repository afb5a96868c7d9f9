"""Detection and removal of periodic runs: the same few words over and over.

A run is a stretch of words that repeats with a smallest period q, at least
three times and over at least ``shortest`` words, and that no neighbouring word
continues. Short periods are found by comparing every word with the one q places
on. Longer ones are found scale by scale with minimizers: of every window of
hashed blocks, the least is picked. Inside a run, windows one period apart hold
the same blocks, so the same block is picked again exactly one period later. Such
pairs of equal minimizers are the seeds, which comparing words extends to the run.

A scale covers periods from p + 1 to 1.5 p. Its blocks are as long as its longest
period, so an equal block can't lie nearer than a period; its windows are
short enough for two of them, a period apart, to fit into three periods.

Texts are laid end to end in slices, each parted by a mark of its own, and never
leave their task. The work grows with n log n for a text of n words.

Defined cases: null and empty texts have no words and no runs; repeated rows give
equal results; null ids stay; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from kvitto.llm.corpus import with_texts_mapped

# Periods up to this one are found by comparing words at that distance.
DIRECT = 32
COPIES = 3
SLICE_WORDS = 1 << 18

RUNS = "n_runs long, start long, length long, period long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes. It isn't linear, so periodic or self-similar texts don't cancel out."""
    h = (a ^ b >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ h >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)


def lag_runs(words: np.ndarray, period: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of all long enough stretches that repeat after ``period`` words."""
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    np.equal(words[:-period], words[period:], out=same[1:-1].view(bool))
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2] + period
    for i in np.flatnonzero(ends - starts >= max(shortest, COPIES * period)):
        yield int(starts[i]), int(ends[i]), period


def minimizer_pairs(blocks: np.ndarray, window: int, low: int, high: int) -> np.ndarray:
    """(period, place) of equal minimizers next to each other that lie ``low`` + 1 to ``high`` apart."""
    places = np.uint64((1 << len(blocks).bit_length()) - 1)  # in the low bits, they settle ties for the leftmost
    least, reach = blocks & ~places | np.arange(len(blocks), dtype=np.uint64), 1
    while reach * 2 <= window:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    if reach < window:
        least = np.minimum(least[:reach - window], least[window - reach:])
    at = (least & places).astype(np.int64)
    at = at[np.r_[True, at[1:] != at[:-1]][:len(at)]]
    at = at[np.argsort(blocks[at], kind="stable")]
    gap = np.diff(at)
    seeds = (blocks[at[1:]] == blocks[at[:-1]]) & (gap > low) & (gap <= high)
    return np.stack([gap[seeds], at[:-1][seeds]], 1)


def reach_of(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their start."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        differ = np.flatnonzero(a[at:min(at + step, end)] != b[at:min(at + step, end)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return end


def all_runs(words: np.ndarray, limits: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs in ``words``, sorted. Texts end at ``limits``,
    longest first, and no word stands in two of them."""
    found = [r for q in range(1, DIRECT + 1) for r in lag_runs(words, q, shortest)] if len(words) > DIRECT else []
    low, size, hashes = DIRECT, 1, mixed(words.astype(np.uint64), np.uint64(7) + np.zeros(len(words), np.uint64))
    lengths = np.diff(limits)
    while len(lengths) and lengths[0] >= COPIES * (low + 1):
        part = int(limits[np.searchsorted(-lengths, -COPIES * (low + 1), "right")])  # texts long enough for this scale
        words, hashes, high = words[:part], hashes[:part], low * 3 // 2
        while size * 2 <= high:
            hashes, size = mixed(hashes[:-size], hashes[size:]), size * 2
        blocks = mixed(hashes[:len(words) - high + 1], hashes[high - size:len(words) - size + 1])
        end = last = 0
        for period, at in sorted(minimizer_pairs(blocks, (COPIES - 1) * (low + 1) + 1 - high, low, high).tolist()):
            if period == last and at + period < end:
                continue  # in the run just found
            start = at - reach_of(words[:at][::-1], words[:at + period][::-1])
            end, last = at + period + reach_of(words[at:], words[at + period:]), period
            if end - start >= max(shortest, COPIES * period):
                found.append((start, end, period))
        low = high
    # Multiples of a period repeat over the same stretch; the smallest is the period.
    found.sort()
    return [r for i, r in enumerate(found) if not i or r[:2] != found[i - 1][:2]]


def text_runs(texts: list[list[bytes]], shortest: int) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, as (start, end, period) in word numbers."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    while order and len(texts[order[0]]) >= shortest:
        taken = size = 0
        while taken < len(order) and (not taken or size + len(texts[order[taken]]) < SLICE_WORDS):
            size += len(texts[order[taken]]) + 1
            taken += 1
        group, order = order[:taken], order[taken:]
        numbers: dict = {}
        words = np.fromiter((numbers.setdefault(w, len(numbers)) for i in group for w in (*texts[i], i)), np.int64, size)
        limits = np.r_[0, np.cumsum([len(texts[i]) + 1 for i in group])]
        for start, end, period in all_runs(words, limits, shortest):
            text = int(np.searchsorted(limits, start, "right")) - 1
            first = int(limits[text])
            out[group[text]].append((start - first, end - first, period))
    return out


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by blanks, without those that a run repeats after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, end) for start, end, period in runs):
        kept += words[at:max(at, start)]
        at = max(at, end)
    return b" ".join(kept + words[at:]).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """doc_id, n_runs, the run with the most copies of its period (start, length,
    period; null without runs), all runs by start and period, and the collapsed text."""
    def rows(texts: list[str]) -> Iterator[tuple]:
        words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
        for own, runs in zip(words, text_runs(words, shortest)):
            listed = sorted((start, end - start, period) for start, end, period in runs)
            top = max(listed, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
            yield len(listed), *top, [dict(zip(("start", "length", "period"), r)) for r in listed], collapsed(own, runs)
    return with_texts_mapped(docs, lambda texts: zip(*rows(texts)), RUNS)
