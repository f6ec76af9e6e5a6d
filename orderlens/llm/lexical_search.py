"""Ranked search of many queries at once, with the work that they share done once.

Scores add up over the terms of a query, so any set of terms that several queries have can be scored once for
each document. Such sets are mined from the queries: two terms that often come together form a set, which then
joins with further terms or sets. The result is a graph in which every query is the sum of a few nodes, and
every node the sum of two others. Documents pass through it in blocks, one row of partial scores for each node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.wordhash import blocks, text_bytes, words
from orderlens.sources.storage import shared_root

#: Bytes of query text that are searched for in one pass over the documents. More take further passes.
QUERY_BYTES_IN_A_PASS = 4_000_000
#: Partial scores that are held at a time.
SCORES = 2_000_000

#: Terms consist of ASCII letters and digits and of all characters beyond ASCII. A-Z become a-z.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[ord("A") : ord("Z") + 1] += 32
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")


class _Terms:
    """Terms of a block of texts, in order: text ``i`` has terms ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTES[data]))
        self.found = words(plain)
        self.first, self.hashes = self.found.first, self.found.hashes

    def bytes_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the given terms one after another, and the length of each."""
        starts = self.found.starts[at]
        sizes = self.found.ends[at] - starts
        before = np.cumsum(sizes) - sizes
        return self.found.data[np.repeat(starts - before, sizes) + np.arange(sizes.sum())], sizes


class Plan:
    """Queries as sums of shared sets of terms.

    Nodes ``0 .. n_terms - 1`` are terms. Each level of ``levels`` holds three arrays: new nodes and the two nodes
    that each is the sum of, all of earlier levels. ``parts[q]`` are the nodes that make up query ``q``.
    """

    def __init__(self, queries: list[set[int]], n_terms: int):
        holders = Counter(t for q in queries for t in q)
        # Frequent terms come first, so that terms of a shared set tend to be neighbours.
        self.parts = [sorted(q, key=lambda t: (-holders[t], t)) for q in queries]
        self.n_terms, self.n_nodes = n_terms, n_terms
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while pairs := self._shared_pairs():
            new = {pair: self.n_nodes + i for i, pair in enumerate(pairs)}
            left, right = np.array(pairs).T
            self.levels.append((np.arange(self.n_nodes, self.n_nodes + len(pairs)), left, right))
            self.n_nodes += len(pairs)
            self.parts = [_joined(part, new) for part in self.parts]

    def _shared_pairs(self) -> list[tuple[int, int]]:
        """Neighbours that at least two queries would join, if each prefers the pair that most queries have."""
        counts = Counter(pair for part in self.parts for pair in zip(part, part[1:]))
        known = {pair: n for pair, n in counts.items() if n > 1}
        chosen: Counter[tuple[int, int]] = Counter()
        for part in self.parts:
            free = [True] * len(part)
            for i in sorted((i for i in range(len(part) - 1) if (part[i], part[i + 1]) in known), key=lambda i: (-known[part[i], part[i + 1]], i)):
                if free[i] and free[i + 1]:
                    free[i] = free[i + 1] = False
                    chosen[part[i], part[i + 1]] += 1
        return sorted(pair for pair, n in chosen.items() if n > 1)

    def scores(self, of_terms: np.ndarray) -> np.ndarray:
        """A row of scores for each query, from a row for each term."""
        nodes = np.zeros((self.n_nodes, of_terms.shape[1]), dtype=np.int64)
        nodes[: self.n_terms] = of_terms
        for new, left, right in self.levels:
            nodes[new] = nodes[left] + nodes[right]
        return np.stack([nodes[part].sum(axis=0) for part in self.parts])


def _joined(part: list[int], new: dict[tuple[int, int], int]) -> list[int]:
    """The nodes of a query after neighbours that form a new node are joined, from left to right."""
    out, i = [], 0
    while i < len(part):
        node = new.get((part[i], part[i + 1])) if i + 1 < len(part) else None
        out.append(part[i] if node is None else node)
        i += 1 if node is None else 2
    return out


class _Queries:
    """The distinct terms of a pass's queries, and the plan that scores them."""

    def __init__(self, ids: list[int], texts: list[str]):
        terms = _Terms(pa.array(texts, pa.string()))
        self.hashes, at, number = np.unique(terms.hashes, return_index=True, return_inverse=True)
        self.bytes, self.sizes = terms.bytes_of(at)
        self.begins = np.cumsum(self.sizes) - self.sizes
        of_query: dict[int, set[int]] = {}
        for i, a, b in zip(ids, terms.first[:-1], terms.first[1:], strict=True):
            of_query.setdefault(i, set()).update(number[a:b].tolist())
        self.ids = np.array([i for i, q in of_query.items() if q], dtype=np.int64)
        self.plan = Plan([q for q in of_query.values() if q], len(self.hashes))

    def count(self, terms: _Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences, for the terms of the queries only."""
        number = np.minimum(np.searchsorted(self.hashes, terms.hashes), len(self.hashes) - 1)
        at = np.flatnonzero(self.hashes[number] == terms.hashes)
        found, sizes = terms.bytes_of(at)
        own = self.sizes[number[at]]
        alike = own == sizes  # terms with one hash can still differ
        if not alike.all():
            at = at[alike]
            found, sizes = terms.bytes_of(at)
        before = np.cumsum(sizes) - sizes
        same = found == self.bytes[np.repeat(self.begins[number[at]] - before, sizes) + np.arange(len(found))]
        at = at[np.logical_and.reduceat(same, before)] if len(at) else at
        text = np.searchsorted(terms.first, at, side="right") - 1
        pairs, times = np.unique(text * len(self.hashes) + number[at], return_counts=True)
        return pairs // len(self.hashes), pairs % len(self.hashes), times


_COUNTED = "doc_id bigint, n bigint, terms array<int>, times array<int>"
_SCORED = "item_id bigint, doc_id bigint, score bigint"


def _counted(docs: DataFrame, queries: _Queries) -> DataFrame:
    """For each document its number of terms, and how often it has each term of the queries."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                terms = _Terms(batch["text"][block])
                text, term, times = queries.count(terms)
                offsets = pa.array(np.searchsorted(text, np.arange(len(terms.first))), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (term, times)]
                columns = [batch["doc_id"][block], pa.array(np.diff(terms.first)), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(count, _COUNTED)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0; of equal ones, those with the smallest ids."""
    at = np.flatnonzero(scores > 0)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _scored(counted: DataFrame, queries: _Queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The k best documents of every query among those of each task."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = queries.plan
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
        step = max(1, SCORES // plan.n_nodes)
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                ids, n = (part[c].to_numpy() for c in ("doc_id", "n"))
                doc = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
                term, times = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                length = 10 + (90 * n * n_docs) // n_terms
                of_terms = np.zeros((len(weights), len(part)), dtype=np.int64)
                of_terms[term, doc] = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[doc]))
                for q, scores in enumerate(plan.scores(of_terms)):
                    top = _best(ids, scores, k)
                    both = np.concatenate([best[q][0], ids[top]]), np.concatenate([best[q][1], scores[top]])
                    kept = _best(*both, k)
                    best[q] = both[0][kept], both[1][kept]
        item = np.repeat(queries.ids, [len(ids) for ids, _ in best])
        columns = [pa.array(x, pa.int64()) for x in (item, *map(np.concatenate, zip(*best, strict=True)))]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return counted.mapInArrow(score, _SCORED)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each query best: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A score adds up the weights of the query's terms in the document, as BM25 does: rare terms count for more,
    repeats for ever less, and long documents need more of them. All steps but the weights are integers, so
    scores don't depend on how the data is split. Of equal scores, the smallest ``doc_id`` comes first.

    A query has fewer rows if fewer documents share a term with it, and none without terms. Rows of queries
    that share an id are one query. Rows without an id, of documents or queries, take no part. Null texts have no
    terms. Exactly repeated documents each have their rank.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    queries = queries.select(F.col(query_id_col).cast("long").alias("id"), F.col(query_text_col).alias("text"))
    queries = queries.filter("id is not null and text is not null").distinct()
    passes = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES_IN_A_PASS + 1

    def one_pass(number: int) -> DataFrame:
        asked = queries.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).orderBy("id", "text").toArrow()
        known = _Queries(asked["id"].to_pylist(), asked["text"].to_pylist())
        if not len(known.ids):
            return docs.sparkSession.createDataFrame([], _SCORED)
        counted = _counted(docs, known).checkpoint()
        n_docs, n_terms = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = np.zeros(len(known.hashes))
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
        return _scored(counted, known, weights, n_docs, max(1, n_terms), k)

    found = reduce(DataFrame.union, map(one_pass, range(passes)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
