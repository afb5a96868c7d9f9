"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of its letter trigrams, hashed to a fixed number
of features and normalised. Each language has several centroids, found by
clustering its sample by cosine, so a language written in different styles keeps
a close centroid for each. A text gets the language of the nearest centroid and
is rejected when it lies much farther from it than the sample did.

The model is fitted on at most ``per_language`` labelled texts per language,
each language in a task of its own; every text is then scored whole.

Defined cases: null texts and texts without a letter are ``und`` with score 0
and rejected; with no labelled text everything is; null labels teach nothing;
repeated rows are scored alike; other columns are ignored; ties go to the
language first in the alphabet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from kvitto.llm.corpus import each_batch, in_batches, labelled_sample, stored, with_texts_mapped

FEATURES = 4096
UNKNOWN = "und"
ENOUGH = 50
# Characters counted at once, so that very long texts stay within memory.
SLICE = 1 << 20


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Hashed counts of the letter trigrams of each text, in lower case."""
    counts = np.zeros((len(texts), FEATURES), np.float32)
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) < SLICE):
            size += len(texts[end])
            end += 1
        rows = [f" {t.lower()} " for t in texts[start:end]]
        codes = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(end - start), [len(r) for r in rows])
        codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
        # One blank between words, whatever stood there; each text keeps its own at both ends.
        kept = np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32) | (owner[1:] != owner[:-1])]
        codes, owner = codes[kept], owner[kept]
        own = owner[2:] == owner[:-2]
        mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
        mixed ^= mixed >> np.uint32(15)
        cell = (owner[2:] * FEATURES + (mixed * np.uint32(0x27D4EB2F) >> np.uint32(20)))[own]
        counts[start:end] = np.bincount(cell, minlength=(end - start) * FEATURES).reshape(end - start, FEATURES)
        start = end
    return counts


def vectors(texts: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors, and how much of ``ENOUGH`` trigrams each text has (up
    to 1): a short text is far from every centroid without being foreign."""
    counts = trigram_counts(texts)
    weighted = np.log1p(counts) * idf
    evidence = np.minimum(1, (counts > 0).sum(1) / ENOUGH)
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9), evidence


def cluster(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of spherical k-means, begun with points far apart."""
    centres = [points.mean(0)]
    for _ in range(min(k, len(points)) - 1):
        centres.append(points[(points @ np.array(centres).T).max(1).argmin()])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        centres = np.array([points[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


@dataclass
class LanguageModel:
    """Centroids by row, with the language and the least accepted cosine of each."""
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    floors: np.ndarray


def fit_languages(labelled: DataFrame, per_language: int = 1000, centroids: int = 3,
                  slack: float = 0.5) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang). A text is accepted down to
    ``slack`` times the lowest cosine that its language's sample has to the nearest
    centroid; for short texts that limit shrinks with the number of trigrams."""
    texts = in_batches(labelled).where(r"text RLIKE '\\p{L}'")  # others say nothing about a language
    sample = stored(labelled_sample(texts, texts, "lang", per_language), "language-sample")

    def presence(batch: pd.DataFrame) -> pd.DataFrame:
        seen = (trigram_counts(batch["text"].tolist()) > 0).sum(0)
        return pd.DataFrame({"seen": [seen.tolist()], "n": [len(batch)]})

    parts = sample.mapInPandas(each_batch(presence), "seen array<long>, n long").collect()
    total = sum(p["n"] for p in parts)
    seen = np.sum([p["seen"] for p in parts], axis=0) if parts else np.zeros(FEATURES)
    idf = np.log((1 + total) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        points, evidence = vectors(group["text"].tolist(), idf)
        found = cluster(points, centroids)
        # One limit for the language: a centroid with few members says little about how far its texts stray.
        floor = float(((points @ found.T).max(1) / np.maximum(evidence, 1 / ENOUGH)).min()) * slack
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": found.tolist(), "floor": floor})

    rows = sorted(sample.groupBy("lang").applyInPandas(centres, "lang string, centre array<float>, floor double").collect(),
                  key=lambda r: (r["lang"], r["centre"]))
    return LanguageModel(idf, np.array([r["centre"] for r in rows], np.float32).reshape(-1, FEATURES),
                         np.array([r["lang"] for r in rows], object), np.array([r["floor"] for r in rows]))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep``, then lang_pred, score (cosine to the nearest
    centroid, 0 to 1) and accepted (false where the text is too far from every
    language). Columns of these names in ``docs`` are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few centroids

    def predict(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        m = shared.value
        names, scores, accepted = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        known = np.array([next(filter(str.isalpha, t), None) is not None for t in texts])
        if len(m.languages) and known.any():
            points, evidence = vectors([t for t, k in zip(texts, known) if k], m.idf)
            near = points @ m.centroids.T
            best = near.argmax(1)
            names[known], scores[known] = m.languages[best], near.max(1).clip(0, 1)
            accepted[known] = scores[known] >= m.floors[best] * evidence
        return names, scores, accepted

    return with_texts_mapped(docs, predict, "lang_pred string, score double, accepted boolean", keep)
