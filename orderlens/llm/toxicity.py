"""Toxicity scores from embeddings of character n-grams.

Each n-gram bucket has a small vector. A text is the mean of its n-grams' vectors, and a linear
softmax on top tells toxic from other texts; both are trained together. A misspelt insult shares most
n-grams with the word as it is usually written, so it gets much the same vector without having been
seen in training.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashed_text import Adam, Bags, Sample, means, subwords, training_sample
from orderlens.llm.wordhash import blocks

_BITS = 16
BUCKETS = 2**_BITS
#: Texts that the model learns from, at most; they are all that comes to the driver.
TRAINING_ROWS = 8000

#: N-grams without any leaning that every text has besides its own. A few words alone then prove little.
NEUTRAL = 80

#: Means over hundreds of n-grams are small, so they are scaled up before the softmax.
_GAIN = 400.0


def _bag(texts: pa.Array) -> Bags:
    return subwords(texts, _BITS)


class ToxicityModel(NamedTuple):
    """The log-odds that each bucket adds (its vector times the softmax weights), and their base."""

    odds: np.ndarray
    base: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; null counts as an empty text."""
        parts = [means(_bag(texts[part]), self.odds, NEUTRAL) for part in blocks(texts, 500_000)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]) + self.base, -50, 50)))


def fit(sample: Sample, dimensions: int = 8, epochs: int = 120) -> ToxicityModel:
    """Train n-gram vectors and the softmax on a sample with labels 0 and 1."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.01, (sample.n_items, dimensions))
    weights = rng.normal(0, 0.1, (dimensions, 2)) + [-0.25, 0.25]
    bias = np.log(np.maximum(np.bincount(sample.labels.astype(int), minlength=2), 0.5) / max(1, len(sample.labels)))
    truth = np.eye(2)[sample.labels.astype(int)]
    adam = Adam(0.03)
    for _ in range(epochs):
        # The mean of the vectors times the weights is the mean of their products, one for each bucket.
        outputs = np.stack([_GAIN * sample.times(column) for column in (vectors @ weights).T], axis=1) + bias
        chances = np.exp(outputs - outputs.max(axis=1, keepdims=True))
        errors = (chances / chances.sum(axis=1, keepdims=True) - truth) / max(1, len(truth))
        by_bucket = np.stack([_GAIN * sample.back(column) for column in errors.T], axis=1)
        adam.step(
            vectors=(vectors, by_bucket @ weights.T + 1e-6 * vectors),
            weights=(weights, vectors.T @ by_bucket + 1e-5 * weights),
            bias=(bias, errors.sum(axis=0)),
        )
    odds = vectors @ (weights[:, 1] - weights[:, 0])
    return ToxicityModel((_GAIN * odds).astype(np.float32), float(bias[1] - bias[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``most_rows`` of the texts that ``labels`` (``doc_id``, ``label``) marks 0 or 1."""
    return fit(training_sample(docs, labels, _bag, BUCKETS, most_rows, min_texts=20, neutral=NEUTRAL))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row; null and empty texts get the base rate."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("score"))
