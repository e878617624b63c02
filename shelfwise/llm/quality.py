"""Quality scores: supervised subword embeddings.

A document is the average of the learned vectors of its hashed words, word
pairs and character n-grams; a softmax layer turns that average into the
probability of each label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.ngrams import character_buckets, code_points, word_buckets

SIZES = (3,)
BITS = 16
#: Labelled documents of each class to train on, at most.
SAMPLE_PER_CLASS = 3000
_DIMENSIONS, _EPOCHS, _BATCH = 8, 5, 16
_RATE, _VECTOR_RATE = 0.5, 20.0
#: Weight of the empty context that every average holds; it keeps short texts near the prior.
_CONTEXT = 30


def features(text: str) -> np.ndarray:
    """Rows of the vector table for a text: n-grams in the lower half, words and pairs above.

    The bucket of a pair is the difference of its words' buckets, so every
    word that follows itself falls into one bucket.
    """
    points = code_points(text)
    words = word_buckets(points, BITS)
    pairs = (words[1:] - words[:-1]) & np.uint32((1 << BITS) - 1)
    above = np.uint32(1 << BITS)
    return np.concatenate([*character_buckets(points, SIZES, BITS), words + above, pairs + above])


@dataclass
class QualityModel:
    """The trained network in the form that scoring needs.

    With two labels the softmax depends only on the difference of their
    outputs, which is linear in the average; so each vector is kept as its
    share of that difference.
    """

    share: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is good; a null text counts as empty."""
        rows = features(text or "")
        margin = float(self.share[rows].sum(dtype=np.float64)) / (_CONTEXT + len(rows)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def train(texts: list[str], labels: list[int], seed: int = 1) -> QualityModel:
    """Fits the vectors and the output layer by stochastic gradient descent.

    Without examples of both labels every text scores the one label known, or 1.
    """
    size = 2 << BITS
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(size, np.float32), -500.0 if labels and not labels[0] else 500.0)
    rng = np.random.default_rng(seed)
    docs = []
    for text in texts:
        rows, times = np.unique(features(text), return_counts=True)
        docs.append((rows, (times / (_CONTEXT + times.sum())).astype(np.float32)))
    y = np.asarray(labels)
    vectors = rng.uniform(-1 / _DIMENSIONS, 1 / _DIMENSIONS, (size, _DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((_DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    batches = -(-len(docs) // _BATCH)
    for epoch in range(_EPOCHS):
        order = rng.permutation(len(docs))
        for i in range(batches):
            rate = _RATE * (1 - (epoch * batches + i) / (_EPOCHS * batches))
            chosen = order[i * _BATCH:(i + 1) * _BATCH]
            rows = np.concatenate([docs[d][0] for d in chosen])
            parts = np.concatenate([docs[d][1] for d in chosen])[:, None]
            owner = np.repeat(np.arange(len(chosen)), [len(docs[d][0]) for d in chosen])
            starts = np.searchsorted(owner, np.arange(len(chosen)))
            average = np.add.reduceat(vectors[rows] * parts, starts, axis=0)
            logits = average @ output + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), y[chosen]] -= 1
            back = error @ output.T
            output -= rate * average.T @ error
            bias -= 0.1 * rate * error.sum(axis=0)
            np.add.at(vectors, rows, -rate * _VECTOR_RATE * back[owner] * parts)
    share = vectors @ (output[:, 1] - output[:, 0])
    seen = np.zeros(size, bool)
    for rows, _ in docs:
        seen[rows] = True
    share[~seen] = 0  # vectors that no text has trained say nothing
    return QualityModel(share, float(bias[1] - bias[0]))


def quality(model: QualityModel, text: Column) -> Column:
    """Column of quality scores, 0 to 1, of whole texts."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
