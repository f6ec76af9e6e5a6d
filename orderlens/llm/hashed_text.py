"""Texts as bags of hashed character n-grams, and bounded training samples of them."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.wordhash import text_bytes, words

#: Characters (bytes) in an n-gram.
SIZE = 4

_BYTES = np.arange(256, dtype=np.uint8)
_LETTERS = np.where((_BYTES < 128) & ~np.array([chr(b).isalnum() for b in _BYTES]), 0x20, _BYTES).astype(np.uint8)
_LETTERS[ord("A") : ord("Z") + 1] += 32
_SHAPES = np.array(
    [0x20 if chr(b).isspace() else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b for b in range(128)]
    + [ord("a")] * 128,
    dtype=np.uint8,
)
_SHAPES[ord("a") : ord("z") + 1] = ord("a")

#: Text ``i`` has the items ``first[i]:first[i + 1]``.
Bags = tuple[np.ndarray, np.ndarray]


def _grams(texts: pa.Array, codes: np.ndarray, bits: int, within_words: bool) -> Bags:
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    padded = pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()).fill_null(""), nothing, space)
    data, offsets = text_bytes(padded)
    data = codes[data]
    n = max(0, len(data) - SIZE + 1)
    hashes, inside = np.zeros(n, dtype=np.uint32), np.ones(n, dtype=bool)
    for i in range(SIZE):
        hashes = hashes * np.uint32(257) + data[i : i + n]
        if within_words and 0 < i < SIZE - 1:
            inside &= data[i : i + n] != 0x20
    if not within_words:  # then only the edges between texts keep n-grams apart
        edges = (offsets[1:-1, None] - np.arange(1, SIZE)).ravel()
        inside[edges[(edges >= 0) & (edges < n)]] = False
    at = np.flatnonzero(inside)
    return np.searchsorted(at, offsets), (hashes[at] * np.uint32(2654435761)) >> np.uint32(32 - bits)


def subwords(texts: pa.Array, bits: int = 18) -> Bags:
    """N-grams of the words' letters and digits, in lower case; a space marks either end of a word."""
    return _grams(texts, _LETTERS, bits, within_words=True)


def shapes(texts: pa.Array, bits: int = 14) -> Bags:
    """What a text looks like: n-grams of its letter case, digits and punctuation, and repeated words."""
    first, items = _grams(texts, _SHAPES, bits, within_words=False)
    found = words(texts)
    again = np.zeros(len(found.hashes), dtype=bool)
    again[1:] = found.hashes[1:] == found.hashes[:-1]
    again[found.first[:-1][found.first[:-1] < len(again)]] = False
    repeats = np.add.reduceat(np.append(again, False), found.first[:-1]) * (np.diff(found.first) > 0) if len(texts) else np.zeros(0, int)
    counts = np.diff(first)
    owner = np.concatenate([np.repeat(np.arange(len(texts)), counts), np.repeat(np.arange(len(texts)), repeats * SIZE)])
    order = np.argsort(owner, kind="stable")
    items = np.concatenate([items, np.full(len(owner) - len(items), 2**bits, dtype=np.uint32)])[order]
    return np.concatenate([[0], np.cumsum(counts + repeats * SIZE)]), items


def means(bags: Bags, values: np.ndarray, neutral: int = 0) -> np.ndarray:
    """Each text's mean of its items' values and of ``neutral`` further ones of 0; 0 for a text without items."""
    first, items = bags
    sizes = np.diff(first)
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), values[items], len(sizes)) / np.maximum(sizes + neutral, 1)


class Sample(NamedTuple):
    """A training sample as a sparse matrix: the share of each item in each text, and the labels."""

    text: np.ndarray
    item: np.ndarray
    share: np.ndarray
    labels: np.ndarray
    n_items: int

    def times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, self.share * values[self.item], len(self.labels))

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.item, self.share * values[self.text], self.n_items)


def training_sample(
    docs: DataFrame, labels: DataFrame, bag: Callable[[pa.Array], Bags], n_items: int, most_rows: int, min_texts: int = 1, neutral: int = 0
) -> Sample:
    """The bags of at most ``most_rows`` labelled texts, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``. Items that fewer than
    ``min_texts`` of the texts have are left out, and ``neutral`` counts as in :func:`means`. Only this sample comes to the driver: ``most_rows``
    rows, each with at most ``n_items`` counts.
    """

    @F.arrow_udf("items binary, shares binary")
    def counted(texts: pa.Array) -> pa.Array:
        first, items = bag(texts)
        rows = [np.unique(items[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
        return pa.StructArray.from_arrays(
            [
                pa.array([i.astype(np.int32).tobytes() for i, _ in rows], pa.binary()),
                pa.array([(n / max(1, n.sum() + neutral)).astype(np.float32).tobytes() for _, n in rows], pa.binary()),
            ],
            ["items", "shares"],
        )

    chosen = labels.filter("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", counted("text").alias("bag"))
    table = rows.select("doc_id", "label", "bag.items", "bag.shares").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    items = [np.frombuffer(x, np.int32) for x in table["items"].to_pylist()]
    text = np.repeat(np.arange(len(items), dtype=np.int32), [len(x) for x in items])
    item = np.concatenate([np.zeros(0, np.int32), *items])
    share = np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(x, np.float32) for x in table["shares"].to_pylist())])
    common = np.bincount(item, minlength=n_items)[item] >= min_texts
    return Sample(text[common], item[common], share[common], table["label"].to_numpy(), n_items)


class Adam:
    """Gradient steps whose size adapts to each parameter."""

    def __init__(self, rate: float):
        self.rate, self.steps, self.moments = rate, 0, {}

    def step(self, **changes: tuple[np.ndarray, np.ndarray]) -> None:
        """Move each named parameter array, in place, against its gradient."""
        self.steps += 1
        for name, (values, gradient) in changes.items():
            mean, square = self.moments.setdefault(name, (np.zeros_like(values), np.zeros_like(values)))
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            values -= self.rate * mean / (1 - 0.9**self.steps) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)
