"""Toxicity of texts: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text's features are its distinct character n-grams (hashed).  Each weighs
as much as the log of how much more often toxic training texts hold it than
clean ones; n-grams that tell little are left out.  Logistic regression then
learns one coefficient per scaled feature.  Training uses a bounded sample
of the labelled texts; scoring reads every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (5, 7)
BITS = 20
#: The classifier learns from at most this many labelled texts of each class.
SAMPLE_PER_CLASS = 1500
#: n-grams in fewer sampled texts, or with a log-count ratio nearer to 0, are left out.
LEAST_TEXTS, LEAST_RATIO = 4, 1.5

_BASE = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str | None) -> np.ndarray:
    """Hashes below 2**BITS of all character n-grams of ``text`` in lower case, repeats included."""
    spaced = f" {' '.join((text or '').lower().split())} "
    letters = np.frombuffer(spaced.encode("utf-32-le", "replace"), dtype=np.uint32) * _BASE
    letters ^= letters >> np.uint64(32)
    running, found = letters, []
    for n in range(2, min(max(SIZES), len(letters)) + 1):
        running = running[:-1] * _BASE + letters[n - 1 :]
        if n in SIZES:
            scrambled = (running ^ (running >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((scrambled >> np.uint64(64 - BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int32)


@dataclass
class ToxicityModel:
    """``ratio`` per n-gram (0: not used), its ``weight``, and the ``bias``."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float

    def text_score(self, text: str | None) -> float:
        """Likelihood from 0 to 1 that ``text`` is toxic; an empty or null text scores by the bias alone."""
        grams = ngrams(text)
        grams = np.unique(grams[self.ratio[grams] != 0])
        ratio = self.ratio[grams]
        length = np.sqrt(np.dot(ratio, ratio)) or 1.0
        return float(1 / (1 + np.exp(-(np.dot(ratio, self.weight[grams]) / length + self.bias))))

    def score(self, text: Column) -> Column:
        """``text_score`` as a Spark column."""

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series([self.text_score(t) for t in texts], dtype="float64")

        return toxicity(text)


def learn(features: list[np.ndarray], toxic: np.ndarray, rounds: int = 200, decay: float = 1e-5) -> ToxicityModel:
    """Fits the model to the distinct n-grams of some texts and their 0/1 labels.

    Without both classes there is nothing to tell apart: every score is then 0.5.
    """
    size, n = 1 << BITS, len(features)
    if n == 0 or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 0.0)
    y = toxic.astype(np.float64)
    counts = np.zeros((2, size), dtype=np.int32)
    for grams, label in zip(features, toxic):
        counts[label, grams] += 1
    ratio = np.log((counts[1] + 1) / (y.sum() + 2)) - np.log((counts[0] + 1) / (n - y.sum() + 2))
    ratio[(np.abs(ratio) < LEAST_RATIO) | (counts.sum(axis=0) < LEAST_TEXTS)] = 0
    features = [grams[ratio[grams] != 0] for grams in features]
    gram, row = np.concatenate(features), np.repeat(np.arange(n), [len(f) for f in features])
    value = ratio[gram]
    length = np.sqrt(np.bincount(row, value * value, n))
    value = value / length[row]
    weight, bias = np.zeros(size), 0.0
    steps, bias_step = np.full(size, 1e-8), 1e-8
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(np.bincount(row, value * weight[gram], n) + bias))) - y
        slope = np.bincount(gram, value * error[row], size) / n + decay * weight
        steps += slope * slope
        weight -= 0.1 * slope / np.sqrt(steps)
        bias_step += error.mean() ** 2
        bias -= 0.1 * error.mean() / np.sqrt(bias_step)
    return ToxicityModel(ratio.astype(np.float32), weight.astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    Of each class, the ``per_class`` labelled documents with the smallest
    hashed ids are used.  Labels that are null or have no document are ignored.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    first = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(first[0].union(first[1])), "doc_id")

    @F.pandas_udf("binary")
    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(ngrams(t)).tobytes() for t in texts], dtype="object")

    features, toxic = [], []
    for row in sample.select("toxic", distinct("text").alias("grams")).toLocalIterator():
        features.append(np.frombuffer(bytes(row.grams), dtype=np.int32))
        toxic.append(row.toxic)
    return learn(features, np.array(toxic, dtype=np.int64))
