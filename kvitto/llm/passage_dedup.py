"""Removal of repeated passages of words, with difference-cover anchors.

A passage of ``window`` words is removed where the same words start earlier in
the corpus. Hashing every window would move the whole corpus; instead, shorter
anchors are hashed only at positions whose number modulo a period lies in a
difference cover. For any two starting points some shift below the period takes
both onto cover positions, so equal windows always share an aligned anchor,
wherever they stand. Only around anchors found twice are whole windows hashed,
and so anchors extend to the exact passages. Windows count as equal when two independent
64-bit hashes agree.

Defined cases: null and empty texts have no words; windows never cross
documents; repeated rows are one document and keep their words; a
missing id comes before all others, texts that share an id are documents of their
own; other columns are ignored. Ids are numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from kvitto.llm.corpus import each_batch
from kvitto.llm.repeats import Hashed, numbered, own_id, repeated_places, slices, with_spans

# Every difference modulo 13 is a difference of two of these.
PERIOD, COVER = 13, np.array([0, 1, 3, 9])
COVERED = np.isin(np.arange(PERIOD), COVER)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_slices(batch: pd.DataFrame) -> Iterator[tuple]:
    """(ids, first word of each document, word starts, hasher); words stand with
    one blank after each, so equal word sequences are equal bytes."""
    parts = [b" ".join([*words_of(t), b""]) for t in batch["text"]]
    for ids, limits, data in slices(batch["doc"].tolist(), parts):
        starts = np.r_[0, np.flatnonzero(data == 32) + 1]
        yield ids, np.searchsorted(starts, limits), starts, Hashed(data)


def removed_words(texts: DataFrame, window: int = 20) -> DataFrame:
    """Spans (doc, start, end) of words that a window repeating an earlier one covers."""
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"windows need at least {PERIOD} words")

    def anchors(batch: pd.DataFrame) -> Iterator[tuple]:
        for ids, firsts, starts, hashed in word_slices(batch):
            owner = np.repeat(np.arange(len(ids)), np.diff(firsts))
            at = np.arange(len(owner)) - firsts[owner]
            use = np.flatnonzero(COVERED[at % PERIOD] & (np.arange(len(owner)) + anchor <= firsts[owner + 1]))
            yield hashed(starts[use], starts[use + anchor]), ids[owner[use]], at[use].astype(np.int32)

    def windows(batch: pd.DataFrame) -> Iterator[tuple]:
        spans = dict(zip(batch["doc"], batch["spans"]))
        for ids, firsts, starts, hashed in word_slices(batch):
            second = hashed.second()
            for i, doc in enumerate(ids.tolist()):
                marks = np.zeros(firsts[i + 1] - firsts[i] + 1, np.int32)
                near = np.asarray(spans[doc]).reshape(-1, 2)
                np.add.at(marks, np.clip(near[:, 0] - PERIOD + 1, 0, len(marks) - 1), 1)
                np.add.at(marks, np.clip(near[:, 1], 0, len(marks) - 1), -1)
                at = np.flatnonzero(np.cumsum(marks)[:max(0, len(marks) - window)])
                use = at + firsts[i]
                yield hashed(starts[use], starts[use + window]), np.full(len(at), doc), at.astype(np.int32), second(starts[use], starts[use + window])

    # Spans reach to the next cover position, so those of neighbouring anchors join.
    near = repeated_places(texts, anchors, int(np.diff([*COVER, PERIOD]).max()), later_only=False)
    return repeated_places(with_spans(texts, near, "inner"), windows, window, later_only=True)


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words joined by blanks (binary)."""
    def cut(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = words_of(text)
            kept, at = [], 0
            for start, end in np.asarray([] if spans is None else spans, np.int64).reshape(-1, 2).tolist():
                kept += words[at:start]
                at = end
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"]).assign(id=batch["id"].to_numpy())
    texts = numbered(docs)
    found = with_spans(texts, removed_words(texts, window), "left")
    return (found.mapInPandas(each_batch(cut), "n_words long, n_removed long, kept binary, id long")
            .select(own_id(), "n_words", "n_removed", "kept"))
