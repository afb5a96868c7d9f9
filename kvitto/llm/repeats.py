"""Search for content that occurs in several places of a corpus.

Tasks hash many places of their texts and deal the hashes out in packed blocks,
one row per block instead of one per place. Each task first settles what it can
alone: of equal places it has seen, only the earliest is dealt by its hash. So a
passage in a third of all documents costs each receiving task one entry per
sending task. The others leave the task as joined spans, spread over all
receiving tasks, and no place is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvitto.llm.corpus import in_batches, stored

# Bytes of text hashed at once, and places held before a task passes them on.
SLICE, FLUSH = 1 << 20, 1 << 19
# Stands for a missing id while ids are numbers.
NO_ID = -(1 << 63)
# Spans are attached by broadcast up to this many numbers (64 MB), else by a shuffle join.
BROADCAST_SPANS = 1 << 24

_random = np.random.default_rng(11)
BYTE_VALUES, CHECK_VALUES = _random.integers(1, 1 << 63, (2, 256), np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(n, base)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class Hashed:
    """Hashes of any stretch of a byte string, from prefix sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.data = data
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of data[start:end], well mixed; the length counts too."""
        h = (self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64)
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(29)

    def second(self) -> Hashed:
        """Independent hashes of the same bytes."""
        return Hashed(self.data, CHECK_VALUES)


def slices(ids: list, parts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts laid end to end in slices: (ids, limits, bytes)."""
    start = 0
    while start < len(parts):
        end, size = start, 0
        while end < len(parts) and (end == start or size + len(parts[end]) <= SLICE):
            size += len(parts[end])
            end += 1
        limits = np.r_[0, np.cumsum([len(p) for p in parts[start:end]])]
        yield np.array(ids[start:end], np.int64), limits, np.frombuffer(b"".join(parts[start:end]), np.uint8)
        start = end


def planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def unplaned(blocks: list[bytes], kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(b, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for b in blocks)])


def buckets(df: DataFrame) -> int:
    """Receiving tasks, in proportion to the input."""
    return max(12, 4 * df.rdd.getNumPartitions())


PACKED = "bucket int, hash binary, check binary, doc binary, at binary, end binary, again binary"
SPAN = "doc long, start long, end long"


def repeated_places(texts: DataFrame, hashes: Callable, size: int, later_only: bool) -> DataFrame:
    """Spans (doc, start, end) of ``size`` units at places whose hash occurs at
    two places or more; with ``later_only`` without the earliest of each.

    ``hashes`` takes a pandas batch and yields (hash, doc, at) arrays, and where the
    result must hold without a look at the texts a second hash: places whose
    second hashes differ are never taken as equal.
    """
    n = buckets(texts)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0

        def packed() -> pd.DataFrame:
            h, doc, at, *more = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((at, doc, h))
            h, doc, at = h[order], doc[order], at[order]
            check = more[0][order] if more else h
            # A repeated row brings the same places once more; they are no repeats of themselves.
            other = np.r_[True, (h[1:] != h[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] != at[:-1])]
            h, doc, at, check = h[other], doc[other], at[other], check[other]
            first = np.r_[True, (h[1:] != h[:-1]) | (check[1:] != check[:-1])]
            again = np.r_[~first[1:], False][first]
            known = joined_spans(doc[~first], at[~first].astype(np.int64), at[~first] + np.int64(size))
            # They need no comparison, so any bucket will do: one that differs from batch to batch.
            rows = [(int((h + doc.view(np.uint64)).sum() % np.uint64(n)), b"", b"", *(planes(known[c].to_numpy()) for c in ("doc", "start", "end")), b"")]
            bucket = (h[first] % np.uint64(n)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            limits = np.searchsorted(bucket[order], np.arange(n + 1))
            h, doc, at, check = h[first][order], doc[first][order], at[first][order], check[first][order]
            again = again[order]
            for i in np.flatnonzero(np.diff(limits)):
                own = slice(limits[i], limits[i + 1])
                rows.append((i, planes(h[own]), planes(check[own]) if more else b"", planes(doc[own]), planes(at[own]), b"", again[own].tobytes()))
            return pd.DataFrame(rows, columns=["bucket", "hash", "check", "doc", "at", "end", "again"])

        for batch in batches:
            for found in hashes(batch):
                if len(found[0]):
                    held.append(found)
                    count += len(found[0])
            if count >= FLUSH:
                yield packed()
                held, count = [], 0
        if held:
            yield packed()

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["hash"].map(len) == 0
        sent = rows[~known]
        h, doc, at = unplaned(sent["hash"], np.uint64), unplaned(sent["doc"], np.int64), unplaned(sent["at"], np.int32)
        again = np.frombuffer(b"".join(sent["again"]), bool)
        order = np.lexsort((at, doc, h))
        check = unplaned(sent["check"], np.uint64)
        h, doc, at, again, check = h[order], doc[order], at[order], again[order], check[order] if len(check) else h[order]
        first = np.r_[True, (h[1:] != h[:-1]) | (check[1:] != check[:-1])]
        lead = np.maximum.accumulate(np.where(first, np.arange(len(h)), 0))
        keep = (doc != doc[lead]) | (at != at[lead])
        if not later_only:
            keep = ~first | np.r_[~first[1:], False] | again
        at = at[keep].astype(np.int64)
        return joined_spans(*(np.r_[found, unplaned(rows[c][known], np.int64)]
                              for found, c in ((doc[keep], "doc"), (at, "at"), (at + size, "end"))))

    return texts.mapInPandas(send, PACKED).groupBy("bucket").applyInPandas(settle, SPAN)


def joined_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Spans of each document with overlapping and touching ones joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        rank = np.cumsum(np.r_[0, doc[1:] != doc[:-1]]) << 36
        reach = np.maximum.accumulate(end + rank)
        fresh = np.r_[True, start[1:] + rank[1:] > reach[:-1]]
        last = np.r_[fresh[1:], True]
        doc, start, end = doc[fresh], start[fresh], (reach - rank)[last]
    return pd.DataFrame({"doc": doc, "start": start, "end": end})


def spans_by_document(spans: DataFrame) -> DataFrame:
    """(doc, spans): all spans of a document as one flat array start, end, ..."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [joined_spans(*(b[c].to_numpy() for c in ("doc", "start", "end"))) for b in batches]
        if parts:
            whole = pd.concat(parts)
            whole = joined_spans(*(whole[c].to_numpy() for c in ("doc", "start", "end")))
            ids, firsts = np.unique(whole["doc"].to_numpy(), return_index=True)
            flat = np.split(whole[["start", "end"]].to_numpy(), firsts[1:]) if len(ids) else []
            for i in range(0, len(ids), 10_000):
                yield pd.DataFrame({"doc": ids[i:i + 10_000], "spans": [f.ravel() for f in flat[i:i + 10_000]]})
    return spans.repartition("doc").mapInPandas(run, "doc long, spans array<long>")


def numbered(docs: DataFrame) -> DataFrame:
    """doc, id and text. ``id`` is the document id, with a number for a missing one, and so
    is ``doc`` unless one id stands for several texts. Then doc numbers all different
    documents, by id and then by a hash of the text, so that each is looked up by itself."""
    texts = in_batches(docs).select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    keyed = texts.withColumn("hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    if keyed.groupBy("id").agg((F.min("hash") != F.max("hash")).alias("several")).where("several").isEmpty():
        return texts.select(F.col("id").alias("doc"), "id", "text")
    order = stored(keyed.select("id", "hash").distinct().repartitionByRange("id", "hash").sortWithinPartitions("id", "hash")
                   .withColumn("doc", F.monotonically_increasing_id()), "numbers")
    return keyed.join(order, ["id", "hash"]).select("doc", "id", "text")


def with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``texts`` with the spans of each document, broadcast only if small."""
    found = stored(spans_by_document(spans), "spans")
    numbers = found.agg(F.sum(F.size("spans") + 4)).first()[0] or 0
    return texts.join(F.broadcast(found) if numbers <= BROADCAST_SPANS else found, "doc", how)


def own_id() -> Column:
    """The document id again."""
    return F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id")
