"""Text quality as an ordinal regression on graded ratings.

One set of weights on hashed text features places every text on a line, and ordered thresholds cut
the line into grades (a cumulative-link model). A rating of 3 is thereby nearer to 2 than to 0, and
all grades train the same weights. The model gives the expected grade and the probability of
reaching any given grade.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashed_text import Adam, Bags, Sample, means, shapes, subwords, training_sample
from orderlens.llm.wordhash import blocks

_SHAPE_BITS, _WORD_BITS = 14, 16
N_ITEMS = 2**_SHAPE_BITS + 1 + 2**_WORD_BITS
#: Texts that the model learns from, at most; they are all that comes to the driver.
TRAINING_ROWS = 6000

_GAIN = 100.0


def features(texts: pa.Array) -> Bags:
    """Shapes and subwords of each text, hashed into one range of items."""
    (first, items), (word_first, word_items) = shapes(texts, _SHAPE_BITS), subwords(texts, _WORD_BITS)
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(f)) for f in (first, word_first)])
    items = np.concatenate([items, word_items + np.uint32(2**_SHAPE_BITS + 1)])
    return first + word_first, items[np.argsort(owner, kind="stable")]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class QualityModel(NamedTuple):
    """A weight for each item, the thresholds between grades in ascending order, and the grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def reaches(self, texts: pa.Array) -> np.ndarray:
        """For each text the probability of each grade but the lowest, or a higher one."""
        parts = [means(features(texts[part]), self.weights) for part in blocks(texts, 500_000)]
        return _logistic(np.concatenate([np.zeros(0), *parts])[:, None] - self.thresholds)


def fit(sample: Sample, epochs: int = 100) -> QualityModel:
    """Train shared weights and ordered thresholds on a sample whose labels are grades."""
    grades, grade = np.unique(sample.labels, return_inverse=True)
    weights = np.zeros(sample.n_items)
    above = np.array([(grade > k).mean() for k in range(len(grades) - 1)])
    start = np.log((1 - above) / above) if len(above) else np.zeros(0)
    # The first threshold and the logarithms of the steps to the next ones, so that they stay in order.
    steps = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    adam = Adam(0.03)
    for _ in range(epochs if len(above) else 0):
        thresholds = np.cumsum(np.concatenate([steps[:1], np.exp(steps[1:])]))
        place = _GAIN * sample.times(weights)
        below = np.column_stack([np.zeros(len(place)), _logistic(thresholds - place[:, None]), np.ones(len(place))])
        rows = np.arange(len(place))
        chance = np.maximum(below[rows, grade + 1] - below[rows, grade], 1e-9)
        slope = below * (1 - below)
        pull = (slope[rows, grade + 1] - slope[rows, grade]) / chance / len(place)
        by_threshold = np.zeros((len(place), len(grades) + 1))
        by_threshold[rows, grade + 1] = -slope[rows, grade + 1] / chance
        by_threshold[rows, grade] += slope[rows, grade] / chance
        by_threshold = by_threshold[:, 1:-1].mean(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        adam.step(
            weights=(weights, _GAIN * sample.back(pull) + 1e-6 * weights),
            steps=(steps, later * np.concatenate([[1.0], np.exp(steps[1:])])),
        )
    thresholds = np.cumsum(np.concatenate([steps[:1], np.exp(steps[1:])]))
    return QualityModel((_GAIN * weights).astype(np.float32), thresholds, grades)


def train_quality(docs: DataFrame, ratings: DataFrame, most_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``most_rows`` of the texts that ``ratings`` (``doc_id``, ``label``) grades."""
    return fit(training_sample(docs, ratings, features, N_ITEMS, most_rows, min_texts=5))


def quality_of(text: Column, model: QualityModel) -> Column:
    """A struct of the ``expected`` grade and ``reaches``, a probability for each grade but the lowest.

    Null and empty texts are placed by the thresholds alone.
    """

    @F.arrow_udf("expected double, reaches array<double>")
    def rate(texts: pa.Array) -> pa.Array:
        reaches = model.reaches(texts)
        expected = (model.grades[0] if len(model.grades) else 0) + reaches @ np.diff(model.grades)
        return pa.StructArray.from_arrays(
            [pa.array(expected, pa.float64()), pa.array(list(reaches), pa.list_(pa.float64()))], ["expected", "reaches"]
        )

    return rate(text)


def above_lowest(text: Column, model: QualityModel) -> Column:
    """Whether a text is at least as likely as not above the lowest grade; all are if only one is known."""
    return F.coalesce(F.get(quality_of(text, model)["reaches"], F.lit(0)) >= 0.5, F.lit(True))
