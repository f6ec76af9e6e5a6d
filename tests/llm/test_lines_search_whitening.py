"""Repeated lines, lexical search and whitening on small made-up rows: nulls, ties, repeats and empty tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.bidiagonal import right_vectors
from orderlens.llm.lexical_search import Plan, rank_documents
from orderlens.llm.repeated_lines import kept_text, line_bitmaps
from orderlens.llm.whitening import whiten

#: Extra columns with names that the operators use themselves.
DOCS = "doc_id bigint, text string, row_key string, position string, kept string, terms string, n string"


def documents(spark, *rows):
    return spark.createDataFrame([(i, t, *"abcde") for i, t in rows], DOCS)


def test_lines_of_odd_rows(spark):
    menu, other = "Home | About | Contact", "A line of its own"
    docs = documents(
        spark, (2, f"{menu}\n{menu}\nshort\n{other}"), (5, f"  {menu.upper()}\t\nshort\n\n"), (5, f"{other}\n"),
        (2, f"{menu}\n{menu}\nshort\n{other}"), (None, menu), (None, f"{menu}\nnot seen before"), (7, None), (8, ""), (9, "ÀÉÎÕÜ ÀÉÎÕÜ"), (10, "àéîõü àéîõü"),
    )
    got = sorted((r[0] or 0, *r[1:]) for r in line_bitmaps(docs).select("doc_id", "n_lines", "n_dropped", kept_text("text", "kept")).collect())
    whole = f"{menu}\n{menu}\nshort\n{other}"
    assert got == [
        (0, 1, 1, ""), (0, 2, 1, "not seen before"), (2, 4, 0, whole), (2, 4, 0, whole), (5, 2, 1, ""), (5, 4, 1, "short\n\n"),
        (7, 1, 0, ""), (8, 1, 0, ""), (9, 1, 0, "ÀÉÎÕÜ ÀÉÎÕÜ"), (10, 1, 0, "àéîõü àéîõü"),
    ]
    assert line_bitmaps(docs.limit(0)).count() == 0


def test_bitmap_is_compressed_to_runs(spark):
    long = "\n".join(f"line number {i}" for i in range(5000))
    docs = documents(spark, (1, "line number 7\nline number 4000"), (2, long))
    kept = line_bitmaps(docs).filter("doc_id = 2").first()["kept"]
    assert [tuple(r) for r in kept] == [(0, 7), (8, 3992), (4001, 999)]


def test_line_in_every_document_stays_in_one(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("All rights reserved\nnumber "), "id", F.lit(" of many")).alias("text"))
    assert [r.doc_id for r in line_bitmaps(docs).filter("n_dropped = 0").collect()] == [0]


def test_lines_need_no_python(spark):
    docs = documents(spark, (1, "x"))
    plan = line_bitmaps(docs).select("doc_id", kept_text("text", "kept"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_search_with_odd_rows(spark):
    docs = documents(spark, (3, "red fox"), (1, "Red-Fox"), (2, "blue whale"), (2, "blue whale"), (4, None), (5, "!?"), (None, "red fox"))
    queries = spark.createDataFrame(
        [(1, "FOX fox"), (2, None), (3, ""), (4, "blue"), (4, "whale"), (5, "unknown"), (None, "fox")], "item_id bigint, text string"
    )
    got = [(r.item_id, r["rank"], r.doc_id) for r in rank_documents(docs, queries).orderBy("item_id", "rank").collect()]
    assert got == [(1, 1, 1), (1, 2, 3), (4, 1, 2), (4, 2, 2)]
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0


def test_shared_terms_are_added_once():
    common = set(range(8))
    queries = [common | {10 + i, 20 + i} for i in range(6)] + [{0, 1, 2}, {30}]
    plan = Plan(queries, 31)
    scores = np.arange(62, dtype=np.int64).reshape(31, 2) ** 2
    assert (plan.scores(scores) == [scores[sorted(q)].sum(axis=0) for q in queries]).all()
    apart = sum(len(q) - 1 for q in queries)
    assert plan.n_nodes - plan.n_terms + sum(len(p) - 1 for p in plan.parts) < apart / 2


@pytest.mark.parametrize("seed", range(4))
def test_singular_vectors(seed):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(90, 24)) * np.logspace(0, -2 * seed, 24)
    rows[:, 3] = rows[:, 4]
    matrix = np.linalg.qr(rows, mode="r")
    values, vectors = right_vectors(matrix, 24)
    assert np.allclose(values, np.linalg.svd(rows, compute_uv=False) ** 2, atol=1e-13 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(24), atol=1e-13)
    assert np.allclose(matrix.T @ (matrix @ vectors), values * vectors, atol=1e-13 * values[0])


def test_equal_singular_values():
    turned = np.linalg.qr(np.random.default_rng(0).normal(size=(7, 7)))[0]
    for matrix in (np.diag([3.0, 3, 3, 1, 1, 0, 0]), np.diag([3.0, 3, 3, 1, 1, 0, 0]) @ turned, np.eye(7), np.zeros((7, 7))):
        values, vectors = right_vectors(matrix, 7)
        assert np.allclose(vectors.T @ vectors, np.eye(7)) and np.allclose(matrix.T @ matrix @ vectors, values * vectors)


def test_whitening_of_odd_rows(spark):
    nan, large = float("nan"), 1e30
    vectors = [[1.0, 0.0, 5.0], [2.0, 1.0, 5.0], [3.0, 5.0, 5.0], [3.0, 5.0, 5.0], None, [], [nan, 1.0, 1.0], [None, 1.0, 1.0], [large, 1.0, 1.0], [1.0, 2.0]]
    df = spark.createDataFrame([(i if i else None, v, "a", "b") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, x string, n string")
    got = whiten(df).collect()
    assert sorted(r.vec_id or 0 for r in got) == [0, 1, 2, 3] and {r.n for r in got} == {4}
    z = np.array([r.whitened[:2] for r in got])
    assert np.allclose(np.cov(z.T, bias=True), np.eye(2)) and got[0].identity_error < 1e-12
    assert all(r.whitened[2] is None for r in got)  # the third component never varies
    assert whiten(df.limit(0)).count() == 0
    alone = whiten(df.filter("vec_id = 1")).first()
    assert alone.deviation == 0 and alone.whitened == [None] * 3 and alone.identity_error is None


def test_deviation_beyond_64_bits_is_exact(spark):
    df = spark.createDataFrame([(i, [float(2**30 * i), 1.0]) for i in range(3)], "vec_id bigint, embedding array<double>")
    assert {r.vec_id: int(r.deviation) for r in whiten(df, scale=8).collect()} == {0: (3 * 2**33) ** 2, 1: 0, 2: (3 * 2**33) ** 2}
