"""Passages that repeat across documents, found as paths of a de Bruijn graph of words.

Every run of ``SPAN`` words is an edge, from its first words to its last. An edge that occurs in
several documents belongs to a repeated passage, and its source is the smallest of their ids. Edges
that follow one another in a document and have the same source form a path, which is compacted into
one span.

Documents are dealt into blocks of bounded size. A block sends each edge at most twice, with the
smallest and the largest id that it has there, so neither many copies of a document nor a passage in
very many of them fill a task. Most edges are never sent. Each run of words is marked by the smallest
hash of the short runs in it. Equal edges have equal marks, so only edges whose mark occurs in two
documents have to be compared. The mark also lengthens the edge's hash to 96 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.wordhash import Words, blocks, sequences, words

#: Words in a repeated passage, at least, and in the short runs that mark it.
SPAN, MARK = 13, 5
#: Bytes of text in a block of documents, on average.
BLOCK = 32_000_000


def edges(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, mark and first word of every run of ``SPAN`` words within a text."""
    runs, at = sequences(found, SPAN)
    if not len(at):
        return runs, runs, at
    short = np.full(len(found.hashes), 2**64 - 1, dtype=np.uint64)
    hashes, starts = sequences(found, MARK)
    short[starts] = hashes
    lowest, width, reach = short, 1, SPAN - MARK + 1
    while 2 * width <= reach:
        lowest, width = np.minimum(lowest, np.append(lowest[width:], lowest[-1:].repeat(width))), 2 * width
    lowest = np.minimum(lowest[at], lowest[at + reach - width])
    return runs, lowest, at


class _Part(NamedTuple):
    """A few megabytes of a block's texts, with the edges of those that have an id."""

    rows: pa.RecordBatch
    words: Words
    edges: np.ndarray
    marks: np.ndarray
    at: np.ndarray
    text: np.ndarray
    ids: np.ndarray


def _parts(block: pa.Table) -> Iterator[_Part]:
    for batch in block.to_batches():
        for part in blocks(batch["text"]):
            rows = batch.slice(part.start, part.stop - part.start)
            found = words(rows["text"])
            runs, marks, at = edges(found)
            text = found.text_of_word()[at]
            known = rows["id"].is_valid().to_numpy(zero_copy_only=False)[text]
            ids = rows["id"].fill_null(0).to_numpy()[text]
            yield _Part(rows, found, runs[known], marks[known], at[known], text[known], ids[known])


def _joined(parts: list, dtype: type) -> np.ndarray:
    """One array of all parts, which are arrays or the bytes of arrays."""
    parts = [np.frombuffer(p, dtype) if isinstance(p, bytes) else p for p in parts]
    return np.concatenate([np.zeros(0, dtype), *parts])


def _places(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the values are in ``known``, which is sorted, and where."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hit = np.flatnonzero(known[place] == values)
    return hit, place[hit]


def _dealt(block: int, keys: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.Table:
    """A row for each bucket of keys, with the bytes of its part of every column."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    packed = {n: pa.array([x.tobytes() for x in np.split(c[order], first)[1:]], pa.binary()) for n, c in columns.items()}
    return pa.table({"block": pa.array(np.full(len(numbers), block), pa.int64()), "bucket": numbers, **packed})


def _shared_marks(sent: pa.Table) -> pa.Table:
    """For each block those of its marks that were sent more than once."""
    rows = [np.frombuffer(x, np.uint64) for x in sent["marks"].to_pylist()]
    every = np.sort(np.concatenate(rows))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    marks = [np.unique(row[_places(row, shared)[0]]).tobytes() for row in rows]
    return pa.table({"block": sent["block"], "marks": pa.array(marks, pa.binary())})


def _earlier_sources(sent: pa.Table) -> pa.Table:
    """For each block those of its edges that a smaller id has, with the smallest such id."""
    rows = sent["edges"].to_pylist()
    found, checks, ids = (_joined(sent[c].to_pylist(), t) for c, t in (("edges", np.uint64), ("checks", np.uint32), ("ids", np.int64)))
    order = np.lexsort((ids, checks, found))
    new = np.append(True, (np.diff(found[order]) != 0) | (np.diff(checks[order]) != 0))
    sources = np.empty_like(ids)
    sources[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = ids > sources
    ends = np.cumsum([len(row) // 8 for row in rows])[:-1]
    columns = {
        name: pa.array([x[hit].tobytes() for x, hit in zip(np.split(values, ends), np.split(later, ends), strict=True)], pa.binary())
        for name, values in (("edges", found), ("sources", sources))
    }
    return pa.table({"block": sent["block"], **columns})


def _in_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Documents with the number of their block, and how many blocks there are."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    n = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1
    spread = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    return docs.withColumn("block", F.pmod(spread, F.lit(n))), n


def _repeated_edges(docs: DataFrame, n_blocks: int) -> DataFrame:
    """For each block the edges that a smaller id has, with their sources."""
    buckets = n_blocks // 2 + 1

    def send_marks(block: pa.Table) -> pa.Table:
        every = []
        for part in _parts(block):
            new = np.append(True, (np.diff(part.marks) != 0) | (np.diff(part.text) != 0))[: len(part.marks)]
            marks, text = part.marks[new], part.text[new]
            order = np.lexsort((marks, text))
            marks, text = marks[order], text[order]
            every.append(marks[np.append(True, (np.diff(marks) != 0) | (np.diff(text) != 0))[: len(marks)]])
        marks = np.sort(_joined(every, np.uint64))
        marks = marks[np.append([True, True], marks[2:] != marks[:-2])[: len(marks)]]  # twice is enough
        return _dealt(block["block"][0].as_py(), marks, buckets, marks=marks)

    def send_edges(block: pa.Table, shared: pa.Table) -> pa.Table:
        wanted = np.sort(_joined(shared["marks"].to_pylist(), np.uint64))
        found, checks, ids = [], [], []
        for part in _parts(block):
            hit, _ = _places(part.marks, wanted)
            found.append(part.edges[hit])
            checks.append(part.marks[hit].astype(np.uint32))
            ids.append(part.ids[hit])
        found, checks, ids = _joined(found, np.uint64), _joined(checks, np.uint32), _joined(ids, np.int64)
        order = np.lexsort((ids, found))
        found, checks, ids = found[order], checks[order], ids[order]
        new = np.append(True, np.diff(found) != 0)[: len(found)]
        last = np.append(new[1:], True)[: len(found)]
        ends = new | (last & (ids != ids[np.flatnonzero(new)[np.cumsum(new) - 1]]))
        number = block["block"][0].as_py() if len(block) else 0
        return _dealt(number, found[ends], buckets, edges=found[ends], checks=checks[ends], ids=ids[ends])

    marks = docs.groupBy("block").applyInArrow(send_marks, "block bigint, bucket bigint, marks binary")
    shared = marks.groupBy("bucket").applyInArrow(_shared_marks, "block bigint, marks binary")
    sent = docs.groupBy("block").cogroup(shared.groupBy("block"))
    sent = sent.applyInArrow(send_edges, "block bigint, bucket bigint, edges binary, checks binary, ids binary")
    return sent.groupBy("bucket").applyInArrow(_earlier_sources, "block bigint, edges binary, sources binary")


def _with_sources(block: pa.Table, repeated: pa.Table) -> Iterator[tuple[_Part, np.ndarray, np.ndarray]]:
    """Parts of a block, which of their edges a smaller id has, and the sources of these."""
    known, sources = _joined(repeated["edges"].to_pylist(), np.uint64), _joined(repeated["sources"].to_pylist(), np.int64)
    order = np.argsort(known)
    known, sources = known[order], sources[order]
    for part in _parts(block):
        hit, place = _places(part.edges, known)
        later = part.ids[hit] > sources[place]
        yield part, hit[later], sources[place[later]]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``SPAN`` or more words that also stand in a document with a smaller id.

    Returns ``doc_id``, ``first_word``, ``n_words`` and ``source_id``, the smallest id with the passage.
    Passages of one document may overlap if their sources differ. Words are split at ASCII white space
    and compared as they are. Null texts have no words; rows without an id are neither searched nor
    sources, and rows that repeat an id don't count as sources of each other.
    """

    def spans(block: pa.Table, repeated: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        for part, hit, sources in _with_sources(block, repeated):
            at, text = part.at[hit], part.text[hit]
            goes_on = (np.diff(at) == 1) & (np.diff(text) == 0) & (np.diff(sources) == 0)
            first = np.flatnonzero(np.append(True, ~goes_on)[: len(at)])
            length = np.diff(np.append(first, len(at))) + SPAN - 1
            found.append(np.stack([part.ids[hit][first], at[first] - part.words.first[text[first]], length, sources[first]]))
        return pa.table(dict(zip(("doc_id", "first_word", "n_words", "source_id"), np.concatenate(found, axis=1), strict=True)))

    docs, n = _in_blocks(docs, id_col, text_col)
    both = docs.groupBy("block").cogroup(_repeated_edges(docs, n).groupBy("block"))
    return both.applyInArrow(spans, "doc_id bigint, first_word bigint, n_words bigint, source_id bigint")


def without_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of the passages that ``repeated_spans`` finds in it.

    Returns a row for each input row: ``doc_id``, ``n_words`` (before), ``n_removed`` and ``text`` (the
    words that are left, joined by single spaces; empty if there are none).
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    def cut(block: pa.Table, repeated: pa.Table) -> pa.Table:
        done = []
        for part, hit, _ in _with_sources(block, repeated):
            first = part.words.first
            change = np.zeros(len(part.words.hashes) + 1, dtype=np.int64)
            change[part.at[hit]] += 1
            change[part.at[hit] + SPAN] -= 1
            kept = np.cumsum(change)[:-1] == 0
            before = np.append(0, np.cumsum(kept))[first]
            texts = [
                b" ".join(compress((text or "").encode().split(), kept[a:b].tolist())).decode()
                for text, a, b in zip(part.rows["text"].to_pylist(), first[:-1], first[1:], strict=True)
            ]
            columns = [part.rows["id"], np.diff(first), np.diff(first) - np.diff(before), texts]
            done.append(pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema))
        return pa.Table.from_batches(done, schema)

    docs, n = _in_blocks(docs, id_col, text_col)
    both = docs.groupBy("block").cogroup(_repeated_edges(docs, n).groupBy("block"))
    return both.applyInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")
