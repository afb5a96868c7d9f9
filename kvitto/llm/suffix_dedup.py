"""Removal of repeated byte strings with suffix arrays.

A byte is removed where a string of ``length`` bytes that covers it also starts
earlier in the corpus. Equal strings contain the same smallest hashed gram, so
runs of strings that share that gram, called pieces, can be compared apart from
all others. The search has three steps:

1. Grams of pieces are hashed; only pieces whose gram occurs twice go on.
2. Equal pieces collapse to the earliest one; the others are repeats as a whole.
3. Where different pieces share a gram, as at the edges of copied passages, a
   suffix array of them brings equal strings together.

The suffix array is built by linear grouping. Suffixes are grouped by the
longest Lyndon word they start with: groups are taken in descending order, and
each suffix extends the word of the nearest earlier suffix that is smaller. The
finished groups then emit their suffixes in order, without recursive renaming.

Defined cases: null and empty texts have no bytes; strings never cross
documents; repeated rows are one document and keep their bytes; a
missing id comes before all others, texts that share an id are documents of their
own; other columns are ignored. Ids are numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from kvitto.llm.corpus import each_batch
from kvitto.llm.repeats import (FLUSH, SPAN, Hashed, buckets, joined_spans, numbered, own_id, planes,
                                repeated_places, slices, unplaned, with_spans)

GRAM = 32
# Strings whose suffixes are ordered together: few enough for a processor's cache.
BLOCK = 48


def grouped_suffix_order(text: list[int]) -> list[int]:
    """Start positions of all suffixes of ``text``, in order."""
    n = len(text)
    letters = sorted(set(text))
    number = {c: i for i, c in enumerate(letters)}
    group = [number[c] for c in text]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    size = [1] * len(letters)
    below = list(range(-1, len(letters) - 1))
    above = [*range(1, len(letters)), -1]
    smaller = list(range(-1, n - 1))  # a position before which no open suffix is skipped
    done = bytearray(n)
    finished = []
    current = len(letters) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        if own:
            members[current] = own
            finished.append(current)
            for i in own:
                done[i] = 1
            times: dict[int, int] = {}
            for i in own:
                p = smaller[i]
                while p >= 0 and done[p]:
                    p = smaller[p]
                smaller[i] = p
                if p >= 0:
                    times[p] = times.get(p, 0) + 1
            moved: dict[tuple[int, int], list[int]] = {}
            for p, k in times.items():
                moved.setdefault((-k, group[p]), []).append(p)
            for k, old in sorted(moved) if len(moved) > 1 else moved:
                new = len(size)
                members.append(moved[k, old])
                for p in moved[k, old]:
                    group[p] = new
                size.append(size[old] - k * size[current])
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
        current = below[current]
    slot, start = [0] * len(size), 0
    for g in reversed(finished):
        slot[g] = start
        start += len(members[g])
    follows, chain = [-1] * (n + 1), [-1] * n  # suffixes whose word ends at a position
    for i in range(n):
        end = i + size[group[i]]
        chain[i], follows[end] = follows[end], i
    order = [0] * n
    at, j = 0, n
    while True:
        i = follows[j]
        while i >= 0:
            g = group[i]
            order[slot[g]] = i
            slot[g] += 1
            i = chain[i]
        if at == n:
            return order
        j = order[at]
        at += 1


def pieces(limits: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same smallest gram: (document, first start, number
    of starts, place of the gram) in ``data``, and the hasher."""
    hashed = Hashed(data)
    count = max(0, len(data) - GRAM + 1)
    at = np.arange(count)
    # The place in the low bits settles ties, for the leftmost.
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    least = hashed(at, at + GRAM) >> bits << bits | at.astype(np.uint64)
    width, reach = length - GRAM + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    room = np.maximum(np.diff(limits) - length + 1, 0)
    owner = np.repeat(np.arange(len(room)), room)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(room) - room, room) + limits[owner]
    gram = (least[starts] & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    fresh = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])][:len(gram)])
    return owner[fresh], starts[fresh], np.diff(np.r_[fresh, len(gram)]), gram[fresh], hashed


def run_starts(key: np.ndarray, order: np.ndarray, equal: Callable) -> np.ndarray:
    """Whether each item in ``order`` differs from the one before it. ``equal`` compares the
    content of items whose keys agree, so that no chance agreement counts."""
    first = np.r_[True, key[order][1:] != key[order][:-1]][:len(order)]
    alike = np.flatnonzero(~first)
    first[alike] = ~equal(order[alike - 1], order[alike])
    return first


def later_ones(order: np.ndarray, first: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the earliest string of each run, and of those that start later."""
    lead = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    return order[first], order[(doc[order] != doc[lead]) | (start[order] != start[lead])]


def equal_strings(text: bytes, length: int) -> Callable:
    """Compares strings of ``length`` bytes of ``text`` by their places, eight bytes at once."""
    words = np.ndarray(max(0, len(text) - 7), np.uint64, text, strides=(1,))

    def equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        left = np.arange(len(a))
        for step in (*range(0, length - 8, 8), length - 8):
            left = left[words[a[left] + step] == words[b[left] + step]]
        same = np.zeros(len(a), bool)
        same[left] = True
        return same
    return equal


def shared_windows(strings: list[bytes], doc: np.ndarray, at: np.ndarray, length: int) -> pd.DataFrame:
    """Spans of all strings of ``length`` bytes in ``strings`` that start earlier too;
    string i lies at ``at[i]`` in document ``doc[i]``.

    Suffixes are ordered ``BLOCK`` strings at a time, which bounds memory however
    many strings there are. Neighbours in the order that share ``length`` bytes are equal
    strings. Each block passes on only the earliest of them, and these are compared
    across blocks, again byte by byte where their hashes agree."""
    text = b"".join(s + b"\0" for s in strings)
    limits = np.r_[0, np.cumsum([len(s) + 1 for s in strings])]
    equal = equal_strings(text, length)
    leads, later, spans, limit = [], [], [], FLUSH
    for i in range(0, len(strings), BLOCK):
        end = min(i + BLOCK, len(strings))
        own = text[limits[i]:limits[end]]
        place = np.array(grouped_suffix_order(list(own)), np.int64) + limits[i]
        owner = np.searchsorted(limits, place, "right") - 1
        whole = place + length < limits[owner + 1]  # the mark after each string stays outside
        place, owner = place[whole], owner[whole]
        d, start = doc[owner], at[owner] + place - limits[owner]
        run = np.cumsum(np.r_[True, ~equal(place[:-1], place[1:])][:len(place)])
        order = np.lexsort((start, d, run))
        first, again = later_ones(order, np.r_[True, run[1:] != run[:-1]][:len(run)], d, start)
        later.append((d[again], start[again]))
        from_block = place[first] - limits[i]
        key = Hashed(np.frombuffer(own, np.uint8))(from_block, from_block + length) if len(strings) > BLOCK else from_block
        leads.append((key, d[first], start[first], place[first]))
        if end == len(strings) or sum(len(x[0]) for x in leads) > limit:
            if len(leads) > 1:
                key, d, start, place = (np.concatenate(x) for x in zip(*leads))
                order = np.lexsort((start, d, key))
                first, again = later_ones(order, run_starts(key, order, lambda a, b: equal(place[a], place[b])), d, start)
                leads, limit = [(key[first], d[first], start[first], place[first])], max(FLUSH, 2 * len(first))
                later.append((d[again], start[again]))
            d, start = (np.concatenate(x) for x in zip(*later))
            spans.append(joined_spans(d, start, start + length))
            later = []
    return joined_spans(*(np.concatenate([x[c].to_numpy() for x in spans]) for c in ("doc", "start", "end")))


def equal_texts(text: Callable[[int], bytes]) -> Callable:
    """Compares items by their texts."""
    return lambda a, b: np.fromiter((text(i) == text(j) for i, j in zip(a.tolist(), b.tolist())), bool, len(a))


PACKED = "bucket int, gram binary, content binary, doc binary, at binary, size binary, text binary"


def removed_bytes(texts: DataFrame, length: int = 100) -> DataFrame:
    """Spans (doc, start, end) of bytes that a string repeating an earlier one covers."""
    if length < GRAM:
        raise ValueError(f"strings need at least {GRAM} bytes")
    n = buckets(texts)

    def laid(batch: pd.DataFrame) -> Iterator[tuple]:
        return slices(batch["doc"].tolist(), [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]])

    def grams(batch: pd.DataFrame) -> Iterator[tuple]:
        for ids, limits, data in laid(batch):
            owner, start, _, gram, hashed = pieces(limits, data, length)
            yield hashed(gram, gram + GRAM), ids[owner], (start - limits[owner]).astype(np.int32)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0

        def packed() -> Iterator[pd.DataFrame]:
            g, c, doc, at, size = (np.concatenate([h[i] for h in held]) for i in range(5))
            text = [t for h in held for t in h[5]]
            order = np.lexsort((at, doc, c))
            sent, later = later_ones(order, run_starts(c, order, equal_texts(text.__getitem__)), doc, at)
            known = joined_spans(doc[later], at[later], at[later] + size[later])
            yield pd.DataFrame([(int(g[0] % np.uint64(n)), b"", b"", planes(known["doc"].to_numpy()),
                                 planes(known["start"].to_numpy()), planes(known["end"].to_numpy()), b"")], columns=columns)
            bucket = (g[sent] % np.uint64(n)).astype(np.int64)
            sent, bucket = sent[np.argsort(bucket, kind="stable")], np.sort(bucket)
            limits = np.searchsorted(bucket, np.arange(n + 1))
            for i in np.flatnonzero(np.diff(limits)):
                own = sent[limits[i]:limits[i + 1]]
                yield pd.DataFrame([(i, *(planes(x[own]) for x in (g, c, doc, at, size)), b"".join([text[k] for k in own]))], columns=columns)

        columns = ["bucket", "gram", "content", "doc", "at", "size", "text"]
        for batch in batches:
            spans = dict(zip(batch["doc"], batch["spans"]))
            for ids, limits, data in laid(batch):
                owner, start, runs, gram, hashed = pieces(limits, data, length)
                at = start - limits[owner]
                near = np.zeros(len(owner), bool)
                cut = np.searchsorted(owner, np.arange(len(ids) + 1))
                for i, doc in enumerate(ids.tolist()):
                    own = slice(cut[i], cut[i + 1])
                    near[own] = np.searchsorted(np.asarray(spans[doc]), at[own], "right") % 2 == 1
                start, end = start[near], (start + runs + length - 1)[near]
                raw = data.tobytes()
                held.append((hashed(gram[near], gram[near] + GRAM), hashed(start, end), ids[owner[near]], at[near],
                             end - start, [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]))
                count += len(start)
            if count >= FLUSH // 4:
                yield from packed()
                held, count = [], 0
        if count:
            yield from packed()

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["gram"].map(len) == 0
        sent = rows[~known]
        g, c = unplaned(sent["gram"], np.uint64), unplaned(sent["content"], np.uint64)
        doc, at, size = (unplaned(sent[k], np.int64) for k in ("doc", "at", "size"))
        text, ends = b"".join(sent["text"]), np.cumsum(size)
        order = np.lexsort((at, doc, c, g))
        first = run_starts(c, order, equal_texts(lambda i: text[ends[i] - size[i]:ends[i]]))
        _, later = later_ones(order, first, doc, at)
        out = [(unplaned(rows["doc"][known], np.int64), unplaned(rows["at"][known], np.int64), unplaned(rows["size"][known], np.int64)),
               (doc[later], at[later], at[later] + size[later])]
        mixed = order[first]  # different pieces; those alone with their gram need no comparison
        same = g[mixed][1:] == g[mixed][:-1]
        mixed = mixed[np.r_[False, same][:len(mixed)] | np.r_[same, False][:len(mixed)]]
        limits = np.r_[np.flatnonzero(np.r_[True, g[mixed][1:] != g[mixed][:-1]][:len(mixed)]), len(mixed)]
        block = 0
        for i in range(1, len(limits)):  # whole gram groups, many small ones together
            if limits[i] - limits[block] >= 4096 or i == len(limits) - 1:
                own = mixed[limits[block]:limits[i]]
                strings = [text[e - s:e] for s, e in zip(size[own].tolist(), ends[own].tolist())]
                found = shared_windows(strings, doc[own], at[own], length)
                out.append(tuple(found[c].to_numpy() for c in ("doc", "start", "end")))
                block = i
        return joined_spans(*(np.concatenate(x) for x in zip(*out)))

    # A piece starts at most length - GRAM + 1 after the last, so neighbours join into one span.
    near = repeated_places(texts, grams, length - GRAM + 1, later_only=False)
    return with_spans(texts, near, "inner").mapInPandas(send, PACKED).groupBy("bucket").applyInPandas(settle, SPAN)


def without_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and the kept bytes."""
    def cut(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            raw = (text or "").encode("utf-8", "surrogatepass")
            spans = np.asarray([] if spans is None else spans, np.int64).reshape(-1, 2).tolist()
            limits = [0, *(x for s in spans for x in s), len(raw)]
            kept = b"".join([raw[a:b] for a, b in zip(limits[::2], limits[1::2])])
            rows.append((len(raw), len(raw) - len(kept), len(spans), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(id=batch["id"].to_numpy())
    texts = numbered(docs)
    found = with_spans(texts, removed_bytes(texts, length), "left")
    return (found.mapInPandas(each_batch(cut), "n_bytes long, n_removed long, n_spans long, kept binary, id long")
            .select(own_id(), "n_bytes", "n_removed", "n_spans", "kept"))
