"""Repeated passages over several blocks of documents, against a plain search."""

from __future__ import annotations

import random

from orderlens.llm import repeated_spans as search


def test_passages_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 2_000)
    draw = random.Random(5)
    some_words = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    shared = [some_words(n) for n in (12, 13, 30, 60)]  # made-up passages; the first is too short to count
    docs = {i: some_words(20) + draw.choice(shared) + some_words(9) + draw.choice(shared)[3:] for i in range(60)}
    docs |= {i: docs[7] for i in range(60, 75)}

    source: dict[tuple[str, ...], int] = {}
    runs = lambda text: [tuple(text[at : at + search.SPAN]) for at in range(len(text) - search.SPAN + 1)]
    for i, text in sorted(docs.items()):
        for run in runs(text):
            source.setdefault(run, i)
    edges = {(i, at, source[run]) for i, text in docs.items() for at, run in enumerate(runs(text)) if source[run] < i}
    left = {}
    for i, text in docs.items():
        gone = {at + k for j, at, _ in edges if j == i for k in range(search.SPAN)}
        left[i] = (len(text), len(gone), " ".join(w for at, w in enumerate(text) if at not in gone))

    table = spark.createDataFrame([(i, " ".join(text)) for i, text in docs.items()], "doc_id bigint, text string").repartition(5)
    spans = search.repeated_spans(table).collect()
    found = [(s.doc_id, s.first_word + k, s.source_id) for s in spans for k in range(s.n_words - search.SPAN + 1)]
    assert len(found) == len(edges) and set(found) == edges
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in search.without_repeated_spans(table).collect()} == left
