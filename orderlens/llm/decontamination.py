"""Benchmark items that leaked into documents, also with some words changed.

A CGK embedding reads a sequence with a random walk: at each step, a random bit of the current word
decides whether to move on to the next one. Two sequences that differ by a few edits soon fall back
into step, so a small edit distance becomes a small Hamming distance. Comparing a few steps of the
walk (bit sampling) then finds similar passages by equality. Every word of a document begins such a
walk, and walks with other sampled steps are added until few items would be missed. What is found
counts only if the item's exact edit distance to the passage is small enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.wordhash import Words, blocks, sequences, words

#: Walks are added until they find this share of items with as many edits as are allowed.
RECALL = 0.99
#: Edited copies of items that the share is measured on, and the most walks that are tried.
TRIALS = 1000
MOST_WALKS = 64
#: The fewest words of an item that is looked for with edits, and the steps between the samples of the
#: first walk, which takes in just as many words.
SHORTEST = 8
FIRST_GAPS = (2, 3, 2)
#: Items that are looked for in one pass over the documents. More take further passes.
ITEMS_IN_A_PASS = 50_000

_FOUND = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, edits bigint"


def walk_keys(found: Words, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of one walk from every word on, and where each begins.

    A key holds the first word and those at three later steps, which are drawn for each walk. Walks that
    leave the text before their last sampled step have no key. The first walk moves on at every step and
    takes ``SHORTEST`` words, so any verbatim copy of that many words is found.
    """
    n = len(found.hashes)
    rng = np.random.default_rng(walk)
    gaps = rng.integers(2, 6, 3) if walk else FIRST_GAPS
    factor = rng.integers(2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    bits = np.append((found.hashes * factor) >> np.uint64(48), np.uint64(0)).astype(np.uint16)
    if not walk:
        bits[:-1] = 2**16 - 1
    word = np.append(found.hashes >> np.uint64(32), np.uint64(0)).astype(np.uint32)
    at, key, step = np.arange(n), word[:-1] * np.uint32(0x9E3779B1), 0
    for gap in gaps:
        for _ in range(gap):
            at += ((bits >> step) & 1).astype(np.int8)[at]
            step += 1
        key = (key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA77) + word[at]
    whole = np.flatnonzero(at < np.repeat(found.first[1:], np.diff(found.first)))
    return (key ^ (key >> np.uint32(16)))[whole] * np.uint32(0x9E3779B1), whole


def edit_distance(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The fewest word edits that turn ``item`` into a part of ``passage``, and that part."""
    cost = np.zeros(len(passage) + 1, dtype=np.int64)
    begin = np.arange(len(passage) + 1)
    steps = np.arange(len(passage) + 1)
    for i, word in enumerate(item, 1):
        diagonal = np.append(i, cost[:-1] + (passage != word))
        from_diagonal = np.append(False, diagonal[1:] <= cost[1:] + 1)
        best = np.where(from_diagonal, diagonal, cost + 1)
        origin = np.where(from_diagonal, np.append(0, begin[:-1]), begin)
        best[0], origin[0] = i, 0
        reach = np.minimum.accumulate(best - steps) + steps  # words of the passage that the item lacks
        source = np.maximum.accumulate(np.where(best == reach, steps, 0))
        cost, begin = reach, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


class _Items:
    """The keys of all items, for each walk."""

    def __init__(self, ids: list[int], texts: list[str], min_words: int, max_edit_percent: int):
        found = words(pa.array(texts, pa.string()), lower=True)
        items = [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        kept = [(i, w) for i, w in zip(ids, items, strict=True) if len(w) >= min_words]
        self.short = _ShortItems([(i, w) for i, w in zip(ids, items, strict=True) if 0 < len(w) < min_words])
        self.ids, self.words = [i for i, _ in kept], [w for _, w in kept]
        self.lists = [w.tolist() for w in self.words]
        every = _joined(self.words)
        owner = every.text_of_word()
        self.tables = []
        rng = np.random.default_rng(0)
        tried = rng.integers(len(kept), size=TRIALS) if kept else np.zeros(0, dtype=np.int64)
        copies = _joined([_edited(self.words[i], len(self.words[i]) * max_edit_percent // 100, rng) for i in tried])
        copy, missed = copies.text_of_word(), np.ones(len(tried), dtype=bool)
        while missed.sum() > (1 - RECALL) * len(tried):
            if (walk := len(self.tables)) == MOST_WALKS:
                raise ValueError(f"items with {max_edit_percent} % of their words edited can't be found reliably")
            keys, at = walk_keys(every, walk)
            of_copy, begins = walk_keys(copies, walk)
            same = np.isin(_with_owner(tried[copy[begins]], of_copy), _with_owner(owner[at], keys))
            missed[copy[begins[same]]] = False
            order = np.argsort(keys)
            keys, at = keys[order], at[order]
            bits = min(32, max(16, len(keys).bit_length() + 6))
            maybe = np.zeros(2**bits, dtype=bool)
            maybe[keys >> np.uint32(32 - bits)] = True
            offset = at - every.first[owner[at]]
            self.tables.append((keys, owner[at].astype(np.int32), offset.astype(np.int32), maybe, np.uint32(32 - bits)))

    def candidates(self, found: Words) -> set[tuple[int, int, int]]:
        """Text, item and the word at which the item would begin, for each walk that agrees."""
        near: set[tuple[int, int, int]] = set()
        text = found.text_of_word()
        for walk, (known, owner, offset, maybe, shift) in enumerate(self.tables):
            keys, at = walk_keys(found, walk)
            some = np.flatnonzero(maybe[keys >> shift])
            keys, at = keys[some], at[some]
            first, last = (np.searchsorted(known, keys, side) for side in ("left", "right"))
            for k in np.flatnonzero(first < last):
                for j in range(first[k], last[k]):
                    near.add((int(text[at[k]]), int(owner[j]), int(at[k] - offset[j])))
        return near


class _ShortItems:
    """Items too short for edits, looked up by all their words."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in {len(w) for _, w in items}:
            own = [(i, w) for i, w in items if len(w) == n]
            keys, _ = sequences(_joined([w for _, w in own]), n)
            order = np.argsort(keys, kind="stable")
            self.by_length[n] = keys[order], np.array([i for i, _ in own], dtype=np.int64)[order]

    def find(self, found: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first word, number of words and edits (0), for the first place in each text."""
        text = found.text_of_word()
        for n, (known, ids) in self.by_length.items():
            keys, at = sequences(found, n)
            first = np.searchsorted(known, keys)
            hit = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == keys)
            _, once = np.unique(text[at[hit]] * len(known) + first[hit], return_index=True)
            for k in hit[once]:
                for item in ids[first[k] : np.searchsorted(known, keys[k], side="right")]:
                    yield int(text[at[k]]), int(item), int(at[k] - found.first[text[at[k]]]), n, 0


def _with_owner(owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return owner.astype(np.uint64) << np.uint64(32) | keys


def _edited(item: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """A copy with words replaced, deleted or inserted at random."""
    copy = item.tolist()
    for _ in range(edits):
        at, (removed, added) = int(rng.integers(max(1, len(copy)))), ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
        copy[at : at + removed] = rng.integers(2**63, size=added).tolist()
    return np.array(copy, dtype=np.uint64)


def _joined(items: list[np.ndarray]) -> Words:
    """Texts of the given words; only their hashes are known."""
    first = np.concatenate([[0], np.cumsum([len(w) for w in items], dtype=np.int64)])
    none = np.zeros(0, dtype=np.int64)
    return Words(first, np.concatenate([np.zeros(0, np.uint64), *items]), none, none, none)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    max_edit_percent: int = 20,
    min_words: int = 8,
) -> DataFrame:
    """Passages of documents that are a benchmark item, but for a few edited words.

    An item is found where at most ``max_edit_percent`` of its number of words are inserted, deleted or
    replaced. Words are split at white space, with A-Z lower-cased. Returns the closest passage for each
    document and item: ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``edits``.

    Documents without such a passage have no row. Null texts hold and are no passage, and rows without
    an id are left out. Items of fewer than ``min_words`` words are only found verbatim, and those without words
    never.
    """
    items = items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    items = items.filter("id is not null and text is not null").distinct()
    passes = items.count() // ITEMS_IN_A_PASS + 1
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")

    def one_pass(number: int) -> DataFrame:
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).toArrow()
        known = _Items(part["id"].to_pylist(), part["text"].to_pylist(), min_words, max_edit_percent)

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch["text"]):
                    found = words(batch["text"][block], lower=True)
                    ids = batch["id"][block].to_pylist()
                    rows = [(ids[t], known.ids[i], *rest) for (t, i), rest in _leaks(found, known, max_edit_percent).items()]
                    rows += [(ids[t], *rest) for t, *rest in known.short.find(found)]
                    columns = zip(*rows, strict=True)
                    arrays = [pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * 5
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "first_word", "n_words", "edits"])

        return docs.mapInArrow(search, _FOUND)

    found = reduce(DataFrame.union, map(one_pass, range(passes)))
    best = F.min(F.struct("edits", "first_word", "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.first_word", "best.n_words", "best.edits")


def _leaks(found: Words, known: _Items, max_edit_percent: int) -> dict[tuple[int, int], tuple[int, int, int]]:
    """First word, number of words and edits of the closest passage, by text and item."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    tried: set[tuple[int, int, int]] = set()
    for text, item, at in sorted(known.candidates(found)):
        wanted = known.words[item]
        most = len(wanted) * max_edit_percent // 100
        place = (text, item, at // (most + 1))
        if place in tried or best.get((text, item), (0, 0, 1))[2] == 0:
            continue
        tried.add(place)
        first, last = found.first[text], found.first[text + 1]
        if at >= first and np.array_equal(found.hashes[at : min(last, at + len(wanted))], wanted):
            best[text, item] = int(at - first), len(wanted), 0
            continue
        low, high = max(first, at - 2 * most - 1), min(last, at + len(wanted) + 2 * most + 1)
        there = set(found.hashes[low:high].tolist())
        if sum(map(there.__contains__, known.lists[item])) < len(wanted) - most:  # each missing word is an edit
            continue
        edits, begin, end = edit_distance(wanted, found.hashes[low:high])
        if edits <= most and edits < best.get((text, item), (0, 0, most + 1))[2]:
            best[text, item] = int(low + begin - first), end - begin, edits
    return best
