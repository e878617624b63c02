"""Toxicity scores: a linear classifier over character n-grams.

Features are the rates of hashed character n-grams in a text, each scaled by
its naive Bayes log-count ratio; logistic regression weighs the scaled
features.  Rates tell apart texts that repeat an n-gram from those where it
turns up by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.ngrams import character_buckets, code_points

SIZES = (4, 5, 6)
BITS = 20
#: Labelled documents of each class to train on, at most.
SAMPLE_PER_CLASS = 3000
#: N-grams seen in fewer sample documents, or whose log-count ratio is nearer to zero, are no features.
_MIN_DOCUMENTS, _MIN_RATIO = 5, 1.5
#: Characters added to every text's length, so that one n-gram in a short text weighs little.
_CONTEXT = 500
_STEPS, _RATE, _PENALTY = 300, 0.02, 1e-3


def _buckets(text: str) -> np.ndarray:
    grams = character_buckets(code_points(text.lower()), SIZES, BITS)
    return np.concatenate(grams) if grams else np.empty(0, np.uint32)


def _per_thousand(text: str) -> float:
    """What one n-gram adds to its rate per thousand characters of ``text``."""
    return 1000 / (_CONTEXT + len(text))


def _rates(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of ``text`` and their rates."""
    buckets, times = np.unique(_buckets(text), return_counts=True)
    return buckets, times * _per_thousand(text)


@dataclass
class ToxicityModel:
    """One weight per n-gram bucket (ratio times coefficient) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; a null text counts as empty."""
        text = text or ""
        total = self.intercept + _per_thousand(text) * float(self.weights[_buckets(text)].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fits the model; without examples of both labels every text scores the one label known, or 0."""
    y = np.asarray(labels, np.float64)
    size = 1 << BITS
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(size, np.float32), 500.0 if y.sum() else -500.0)
    counts, documents = np.zeros((2, size)), np.zeros(size)
    for text, label in zip(texts, labels):
        buckets, rates = _rates(text)
        counts[label, buckets] += rates
        documents[buckets] += 1
    positives = y.sum()
    ratio = (np.log((counts[1] + 1) / (positives + 2)) - np.log((counts[0] + 1) / (len(y) - positives + 2)))
    ratio[(documents < _MIN_DOCUMENTS) | (np.abs(ratio) < _MIN_RATIO)] = 0
    # Texts are read again rather than kept as n-grams, few of which are features.
    used = np.flatnonzero(ratio)
    place = np.zeros(size, np.int64)
    place[used] = np.arange(len(used))
    features, values = [], []
    for text in texts:
        buckets, rates = _rates(text)
        known = ratio[buckets] != 0
        features.append(place[buckets[known]])
        values.append(rates[known] * ratio[buckets[known]])
    doc = np.repeat(np.arange(len(texts)), [len(f) for f in features])
    feature, scaled = np.concatenate(features), np.concatenate(values)
    del features, values

    # Logistic regression by Adam steps over the whole sample; the last parameter is the intercept.
    beta = np.zeros(len(used) + 1)
    mean, square = np.zeros_like(beta), np.zeros_like(beta)
    for step in range(1, _STEPS + 1):
        z = np.bincount(doc, beta[feature] * scaled, len(y)) + beta[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y) / len(y)
        slope = np.append(np.bincount(feature, error[doc] * scaled, len(used)) + _PENALTY * beta[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        beta -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(size, np.float32)
    weights[used] = beta[:-1] * ratio[used]
    return ToxicityModel(weights, float(beta[-1]))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Column of toxicity scores, 0 to 1, of whole texts."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
