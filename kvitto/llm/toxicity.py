"""Toxicity scores by multiple-instance learning.

Only whole documents are labelled, yet a few sentences make one toxic. So every
sentence gets a probability of its own, and a document's is the noisy-or of its
sentences: one minus the chance that none is toxic. Fitting that document
probability to the labels teaches the sentence model, which then also points at
the offending sentences.

A sentence's evidence is the sum of weights of its hashed character 5-grams.
Only grams that differ significantly between toxic and other sample documents
carry a weight. The model is fitted on at most ``per_label`` documents per
label value; every text is then scored whole, in linear time.

Defined cases: null and empty texts are one empty sentence and get the base
probability; null labels teach nothing; without both labels every score is 0;
repeated rows are scored alike; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvitto.llm.corpus import each_batch, in_batches, labelled_sample, stored, with_texts_mapped

BITS = 20
GRAM = 5
SENTENCE_ENDS = np.array([ord(c) for c in "\n!.?"], np.uint32)
MAX_FEATURES = 2000


@dataclass
class ToxicityModel:
    """Weight of every hashed gram, and the log-odds of a plain sentence."""
    weights: np.ndarray
    base: float


def hashed_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed 5-gram starting at each character of the lower-cased text, where
    ASCII marks and digits count as blanks, and the character codes. Both begin
    with one blank before the text."""
    lowered = text.lower()
    if len(lowered) != len(text):  # keep offsets: lower only where length stays
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(f" {lowered}{' ' * GRAM}".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    n, mixed = len(text) + 1, np.zeros(len(text) + 1, np.uint32)
    for i in range(GRAM):
        mixed = (mixed ^ letters[i:i + n]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return mixed >> np.uint32(32 - BITS), codes[:n]


def sentence_starts(codes: np.ndarray) -> np.ndarray:
    """Positions where a sentence begins; marks in a row end it together."""
    ends = np.isin(codes, SENTENCE_ENDS)
    return np.r_[0, np.flatnonzero(ends[:-1] & ~ends[1:]) + 1]


def evidence(grams: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sentence, gram) of every gram with a non-zero entry in ``table``; a gram
    repeated within a sentence counts once."""
    at = np.flatnonzero(table[grams])
    pairs = np.unique(np.searchsorted(starts, at, "right") - 1 << BITS | grams[at])
    return pairs >> BITS, pairs & (1 << BITS) - 1


def fit_noisy_or(sentences: np.ndarray, documents: np.ndarray, features: np.ndarray, plain: np.ndarray,
                 toxic: np.ndarray, n_features: int, steps: int = 400, l2: float = 1e-4) -> tuple[np.ndarray, float]:
    """Maximise the likelihood of the document labels by gradient steps. Entry i says that
    feature ``features[i]`` occurs in sentence ``sentences[i]``; sentence s is in
    ``documents[s]``; ``plain`` counts each document's sentences without features."""
    w, moment, speed = np.r_[np.full(n_features, 0.1), -6.0], 0.0, 0.0
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(sentences, w[features], minlength=len(documents))
        p, p0 = 1 / (1 + np.exp(-np.clip(z, -30, 30))), 1 / (1 + np.exp(-w[-1]))
        clean = np.bincount(documents, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(toxic)) + plain * np.log1p(-p0)
        # Of -log(1 - clean chance) for toxic and -log(clean chance) for others, by log clean chance.
        pull = np.where(toxic == 1, 1 / np.maximum(np.expm1(-clean), 1e-6), -1.0) / len(toxic)
        by_sentence = pull[documents] * -p
        grad = np.r_[np.bincount(features, by_sentence[sentences], minlength=n_features),
                     by_sentence.sum() - (pull * plain).sum() * p0]
        grad += l2 * np.r_[w[:-1], 0]
        moment, speed = 0.9 * moment + 0.1 * grad, 0.99 * speed + 0.01 * grad * grad
        w = w - 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-9)
        w[-1] = np.clip(w[-1], -12, -3)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000, significance: float = 30.0) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1)."""
    sample = stored(labelled_sample(in_batches(docs), labels, "toxic", per_label)
                    .repartition(docs.sparkSession.sparkContext.defaultParallelism), "toxicity-sample")

    def presence(batch: pd.DataFrame) -> pd.DataFrame:
        seen = np.zeros((2, 1 << BITS), np.int64)
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen[int(toxic), np.unique(hashed_grams(text or "")[0])] += 1
        grams = np.flatnonzero(seen.any(0))
        return pd.DataFrame({"gram": grams, "other": seen[0, grams], "toxic": seen[1, grams]})

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    if not n1 or not n0:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -np.inf)
    share = n1 / (n1 + n0)
    surprise = (F.col("toxic") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n"))
    picked = (sample.mapInPandas(each_batch(presence), "gram long, other long, toxic long")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum(F.col("other") + F.col("toxic")).alias("n"))
              .withColumn("chi", surprise * surprise).where(F.col("chi") > significance)
              .orderBy(F.desc("chi"), "gram").limit(MAX_FEATURES).collect())
    index = np.zeros(1 << BITS, np.int64)
    index[[r["gram"] for r in picked]] = range(1, len(picked) + 1)

    def bags(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, toxic in zip(batch["text"], batch["toxic"]):
            grams, codes = hashed_grams(text or "")
            starts = sentence_starts(codes)
            own, gram = evidence(grams, starts, index)
            rows.append((int(toxic), len(starts) - len(np.unique(own)), own.tolist(), (index[gram] - 1).tolist()))
        return pd.DataFrame(rows, columns=["toxic", "plain", "sentences", "features"])

    rows = sample.mapInPandas(each_batch(bags), "toxic int, plain long, sentences array<long>, features array<long>").collect()
    document = np.repeat(np.arange(len(rows)), [len(r["sentences"]) for r in rows])
    at = np.concatenate([np.asarray(r["sentences"], np.int64) for r in rows])
    features = np.concatenate([np.asarray(r["features"], np.int64) for r in rows])
    ids, sentence = np.unique(document << 32 | at, return_inverse=True)
    weights, base = fit_noisy_or(sentence, ids >> 32, features, np.array([r["plain"] for r in rows]),
                                 np.array([r["toxic"] for r in rows]), len(picked))
    table = np.zeros(1 << BITS, np.float32)
    table[[r["gram"] for r in picked]] = weights
    return ToxicityModel(table, base)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), and the sentences likelier toxic than not, as
    (start, end, score) with character offsets into the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB, whatever the corpus

    def score(texts: list[str]) -> tuple[list, list]:
        m, scores, found = shared.value, [], []
        for text in texts:
            grams, codes = hashed_grams(text)
            starts = sentence_starts(codes)
            own, gram = evidence(grams, starts, m.weights)
            logit = m.base + np.bincount(own, m.weights[gram], minlength=len(starts))
            p = 1 / (1 + np.exp(-np.clip(logit, -700, 30)))
            scores.append(float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-9)).sum())))
            ends = np.r_[starts[1:], len(codes)]
            found.append([{"start": max(int(starts[i]) - 1, 0), "end": int(ends[i]) - 1, "score": float(p[i])}
                          for i in np.flatnonzero(p >= 0.5)])
        return scores, found

    return with_texts_mapped(docs, score, "score double, offending array<struct<start:long,end:long,score:double>>")
