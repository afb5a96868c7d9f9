"""Removal of benchmark passages from training text.

The words of all benchmark items form one generalised suffix automaton. A
document streams through it once; the automaton then knows, at every word, the
longest passage ending there that some item also holds. Passages of ``window``
words or more are hits, and so are whole items shorter than that. A document is
contaminated when its hit words reach the coverage limit; its hit spans can
then be cut out.

Items are dealt into blocks of about ``BLOCK_WORDS`` words. Tasks build an automaton for
each block and store it, and the documents pass one block after the other, so no
passage is skipped and memory stays bounded by a block, however large the benchmark.
Items longer than a piece are cut into pieces that overlap by a window less one word.

Defined cases: null texts and texts without words have no hits; null or empty
items match nothing; repeated items or ids count once; without items nothing is
contaminated; repeated documents are judged alike; other columns pass through
``remove_contamination`` and are ignored elsewhere.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvitto.llm.corpus import quoted, stored, with_texts_mapped

WINDOW = 13
BLOCK_WORDS, PIECE_WORDS = 200_000, 10_000
# ASCII letters to lower case; other ASCII characters but digits to blanks.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile(rb"[^ ]+")


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set[str]] = {}
        whole: list[tuple[int, int, str]] = []
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, self.words.setdefault(word, len(self.words) + 1))
                ends.setdefault(last, set()).add(item)
            if len(words) < window:
                whole.append((last, len(words), item))
        self.shortest = min([window, *(n for _, n, _ in whole)])
        # Items that hold the window ending a state: those ending in any longer state too.
        self.windows: dict[int, set[str]] = {}
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            held = ends.pop(state, set())
            if self.length[self.link[state]] >= window:
                ends.setdefault(self.link[state], set()).update(held)
            elif self.length[state] >= window:
                self.windows[state] = held
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for state, n, item in whole:
            self.whole.setdefault(state, []).append((n, item))
        # The nearest state up the links, from each state itself, where a short item ends.
        self.up = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.up[state] = state if state in self.whole else self.up[self.link[state]]

    def _extend(self, last: int, symbol: int) -> int:
        if (known := self.next[last].get(symbol)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, known, symbol)
        state = len(self.link)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][symbol]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._clone(last, known, symbol)
        return state

    def _clone(self, last: int, known: int, symbol: int) -> int:
        copy = len(self.link)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(symbol) == known:
            self.next[last][symbol] = copy
            last = self.link[last]
        return copy

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans [start, end) of hit words, and the items whose passages hit."""
        get, spans, items = self.words.get, [], set()
        symbols = np.fromiter((get(w, 0) for w in words), np.int32, len(words))
        gaps = np.flatnonzero(np.r_[True, symbols == 0, True])
        for i in np.flatnonzero(np.diff(gaps) > self.shortest):  # runs of known words, long enough to match
            state = matched = 0
            for at in range(gaps[i], gaps[i + 1] - 1):
                symbol = int(symbols[at])
                while state and symbol not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if symbol in self.next[state]:
                    state, matched = self.next[state][symbol], matched + 1
                if matched >= self.window:
                    holder = state
                    while self.length[self.link[holder]] >= self.window:
                        holder = self.link[holder]
                    items |= self.windows[holder]
                    spans.append((at + 1 - matched, at + 1))
                short = self.up[state]
                while short:
                    for n, item in self.whole.get(short, ()):
                        if n <= matched:
                            items.add(item)
                            spans.append((at + 1 - n, at + 1))
                    short = self.up[self.link[short]]
        return spans, items


def item_blocks(benchmark: DataFrame, window: int, block_words: int) -> DataFrame:
    """(block, automaton): the pickled automaton of each block of items."""
    piece = min(PIECE_WORDS, block_words)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = normal_words(text)
                for start in range(0, max(len(words) - window + 1, min(len(words), 1)), piece):
                    part = words[start:start + piece + window - 1]
                    rows.append((item, start, len(part), b" ".join(part)))
            yield pd.DataFrame(rows, columns=["item", "start", "n", "words"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        automaton = ItemAutomaton([(i, w.split()) for i, w in zip(rows["item"], rows["words"])], window)
        return pd.DataFrame({"block": rows["block"][:1], "automaton": [pickle.dumps(automaton)]})

    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    pieces = stored(items.mapInPandas(cut, "item string, start long, n long, words binary"), "benchmark-pieces")
    blocks = -(-(pieces.agg(F.sum("n")).first()[0] or 0) // block_words)
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("item", "start"), F.lit(max(blocks, 1))))
    return stored(dealt.groupBy("block").applyInPandas(build, "block long, automaton binary"), "benchmark-automata")


@lru_cache(1)
def opened(automaton: bytes) -> ItemAutomaton:
    """A stored automaton; a worker process keeps the last one."""
    return pickle.loads(automaton)


def merged(spans: list) -> list[list[int]]:
    """Overlapping or touching [start, end) spans joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def judged(block: ItemAutomaton | None, text: str, spans: list = (), items: list = ()) -> tuple[int, list, list]:
    """Number of words, hit spans and items of a text, with those of earlier blocks."""
    words = normal_words(text)
    new, names = block.matches(words) if block else ([], set())
    return len(words), merged([*new, *spans]), sorted(names.union(items))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: tuple[str, ...] = (),
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """All columns named in ``keep``, then n_words, spans (hit words, as
    [start, end) word numbers) and items (ids, sorted)."""
    made = "n_words long, spans array<array<long>>, items array<string>"
    columns = tuple(c for c in dict.fromkeys(["doc_id", *keep]) if c.lower() not in ("n_words", "spans", "items"))
    automata = item_blocks(benchmark, window, block_words)
    blocks = [r["block"] for r in automata.select("block").collect()]  # numbers only

    def matched(texts: DataFrame, number: int, names: tuple[str, ...]) -> tuple:
        """The texts with their hits in one block, and the block as sent to the tasks."""
        block = texts.sparkSession.sparkContext.broadcast(bytes(automata.where(F.col("block") == number).first()["automaton"]))
        return with_texts_mapped(texts, lambda t: zip(*(judged(opened(block.value), x) for x in t)), made, names), block

    if len(blocks) == 1:
        return matched(docs, blocks[0], columns)[0]
    if not blocks:
        return with_texts_mapped(docs, lambda t: zip(*(judged(None, x) for x in t)), made, columns)
    key = "contamination_row"
    texts = stored(docs.select(*map(quoted, dict.fromkeys([*columns, "text"]))).withColumn(key, F.monotonically_increasing_id()), "numbered-texts")
    hits = None
    for number in blocks:
        found, block = matched(texts, number, (key,))
        found = stored(found.where(F.size("spans") > 0).select(key, "spans", "items"), "benchmark-hits")
        block.destroy()
        hits = found if hits is None else hits.union(found)
    # At most one row of each block for a text.
    joined = texts.join(hits.groupBy(key).agg(F.flatten(F.collect_list("spans")).alias("spans"),
                                              F.flatten(F.collect_list("items")).alias("items")), key, "left")
    return with_texts_mapped(joined, lambda *rows: zip(*(judged(None, t, s or (), i or ()) for t, s, i in zip(*rows))),
                             made, columns, ("spans", "items"))


def coverage(found: DataFrame, limit: int = 20) -> DataFrame:
    """Adds n_hit and contaminated: at least one word in ``limit`` is hit."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return (found.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * limit >= F.col("n_words"))))


def cut_words(text: str, spans: list) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    raw = text.encode("utf-8", "surrogatepass")
    at = [m.span() for m in WORD.finditer(raw.translate(NORMAL))]
    kept, start = [], 0
    for first, end in spans:
        kept.append(raw[start:at[int(first)][0]])
        start = at[int(end) - 1][1]
    return b"".join([*kept, raw[start:]]).decode("utf-8", "surrogatepass")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, limit: int = 20,
                         cut_spans: bool = False) -> DataFrame:
    """``docs`` without its contaminated documents or, with ``cut_spans``, with
    only their hit spans cut out. All others, and the columns, stay as they are."""
    names = {c: f"_{i}" if c not in ("doc_id", "text") else c for i, c in enumerate(docs.columns)}  # free of clashes
    plain = docs.withColumnsRenamed(names)
    judged = coverage(find_contamination(plain, benchmark, window, tuple(plain.columns)), limit)
    if not cut_spans:
        return judged.where("NOT contaminated").select(*(F.col(n).alias(c) for c, n in names.items()))

    def cut(_: list[str], texts: list, spans: list, contaminated: list) -> list[list]:
        return [[cut_words(t, s) if c else t for t, s, c in zip(texts, spans, contaminated)]]

    kept = with_texts_mapped(judged, cut, "text string", tuple(plain.columns), ("text", "spans", "contaminated"))
    return kept.select(*(F.col(n).alias(c) for c, n in names.items()))
