"""Matrix operators against NumPy and the shape rules."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.operators import matrix as mx
from orderlens.plans import matrices
from orderlens.sources import tables


def wide(spark, rows):
    width = len(rows[0]) - 1
    schema = "_c0 bigint, " + ", ".join(f"_c{n} double" for n in range(1, width + 1))
    return spark.createDataFrame([tuple([r[0]] + [float(x) for x in r[1:]]) for r in rows], schema)


def as_array(df, n_cols):
    rows = df.orderBy("index").collect()
    return np.array([[r[f"value_{j}"] for j in range(n_cols)] for r in rows])


def test_small_product(spark):
    a = wide(spark, [(0, 1, 2, 3), (1, 4, 5, 6)])
    b = wide(spark, [(0, 7, 8), (1, 9, 10), (2, 11, 12)])
    assert as_array(matrices.matrix_product(a, b), 2).tolist() == [[58, 64], [139, 154]]


def test_skipped_and_repeated_rows(spark):
    ident = wide(spark, [(0, 1, 0), (1, 0, 1)])
    skipped = matrices.matrix_product(wide(spark, [(0, 1, 2), (2, 3, 4)]), ident)
    assert as_array(skipped, 2).tolist() == [[1, 2], [0, 0], [3, 4]]
    repeated = matrices.matrix_product(wide(spark, [(0, 1, 2), (0, 3, 4)]), ident)
    assert as_array(repeated, 2).tolist() == [[4, 6]]


def test_shape_mismatch_is_rejected(spark):
    a = wide(spark, [(0, 1, 2)])
    b = wide(spark, [(1, 1, 1), (2, 1, 1)])
    with pytest.raises(mx.ShapeMismatchError):
        matrices.matrix_product(a, b)


@settings(max_examples=8, deadline=None)
@given(
    m=st.integers(1, 5),
    k=st.integers(1, 5),
    n=st.integers(1, 4),
    seed=st.integers(0, 10_000),
)
def test_product_matches_numpy(spark, m, k, n, seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(-5, 6, size=(m, k)).astype(float)
    b = rng.integers(-5, 6, size=(k, n)).astype(float)
    da = wide(spark, [(i, *a[i]) for i in range(m)])
    db = wide(spark, [(i, *b[i]) for i in range(k)])
    assert np.allclose(as_array(matrices.matrix_product(da, db), n), a @ b)


def _dense(spark, data_dir):
    pdf = tables.matrix_left(spark, data_dir).toPandas()
    n = int(pdf["_c0"].max()) + 1
    dense = np.zeros((n, 64))
    for _, row in pdf.iterrows():
        dense[int(row["_c0"])] += row[[f"_c{c}" for c in range(1, 65)]].to_numpy(dtype=float)
    return dense


def test_gram_and_power_iteration_match_numpy(spark, sf001):
    a = _dense(spark, sf001)
    g = a.T @ a
    got = np.zeros((64, 64))
    for r in matrices.matrix_gram(tables.matrix_left(spark, sf001)).collect():
        got[r.p, r.q] = r.g
    assert np.allclose(got, g, rtol=1e-9)
    vals, vecs = np.linalg.eigh(g)
    lam, vec = vals[-1], vecs[:, -1]
    vec = vec * np.sign(vec[np.argmax(np.abs(vec))])
    rows = matrices.matrix_power_iteration(tables.matrix_left(spark, sf001)).orderBy("k").collect()
    assert abs(rows[0]["lambda"] - lam) <= 1e-6 * lam
    x = np.array([r.x for r in rows])
    big = np.abs(vec) > 1e-3
    assert np.allclose(x[big], vec[big], rtol=1e-6)


def test_entries_and_wide_round_trip(spark, sf001):
    left = tables.matrix_left(spark, sf001)
    assert matrices.matrix_to_entries(left).count() == 64 * left.count()
    back = matrices.matrix_entries_to_wide(left).orderBy("index").collect()
    dense = _dense(spark, sf001)
    assert np.allclose(np.array([r["values"] for r in back]), dense)


def test_csv_round_trip_keeps_every_cell(spark, sf001, out_dir):
    left = tables.matrix_left(spark, sf001)
    back = matrices.matrix_csv_roundtrip(spark, left, f"{out_dir}/m")
    original = sorted((r[0], tuple(r[1:])) for r in left.collect())
    got = sorted((r["index"], tuple(r["values"])) for r in back.collect())
    assert got == original


@pytest.mark.parametrize("bound", [0, 1000])  # 0: the right operand is too large to broadcast
def test_product_has_every_cell_also_zeros(spark, bound):
    rng = np.random.default_rng(3)
    a = rng.integers(-4, 5, size=(7, 5)).astype(float)
    b = rng.integers(-4, 5, size=(5, 6)).astype(float)
    a[2] = 0  # a row of zeros, and one whose products cancel out
    a[3], b[1] = [1, 1, 0, 0, 0], -b[0]
    ea = mx.to_entries(wide(spark, [(i, *a[i]) for i in range(7)]))
    eb = mx.to_entries(wide(spark, [(i, *b[i]) for i in range(5)]))
    got = {(r.i, r.j): r.v for r in mx.multiply(ea, eb, broadcast_max_entries=bound).collect()}
    assert got == {(i, j): v for (i, j), v in np.ndenumerate(a @ b)}


@pytest.mark.parametrize("block_cells", [1, 12, 10**6])  # one column at a time, two, and all
def test_wide_product_in_blocks(spark, block_cells):
    rng = np.random.default_rng(4)
    a, b = rng.integers(-4, 5, size=(7, 6)).astype(float), rng.integers(-4, 5, size=(6, 5)).astype(float)
    left, right = (wide(spark, [(i, *m[i]) for i in range(len(m))]) for m in (a, b))
    assert np.array_equal(as_array(mx.multiply_wide(left, right, block_cells=block_cells), 5), a @ b)


def test_null_cells_fail(spark):
    good, bad = wide(spark, [(0, 1, 2), (1, 3, 4)]), wide(spark, [(0, 1, 2), (1, 3, 4)]).withColumn("_c2", F.when(F.col("_c0") == 0, F.col("_c2")))
    for operands in ((good, bad), (bad, good)):
        with pytest.raises(Exception, match="matrix cell is null"):
            matrices.matrix_multiply_entries(*operands).collect()


def test_low_rank_is_as_close_as_can_be(spark, sf001):
    dense = _dense(spark, sf001)
    got = {r["index"]: r["values"] for r in matrices.matrix_low_rank(tables.matrix_left(spark, sf001)).collect()}
    values = np.linalg.svd(dense, compute_uv=False)
    close = np.array([got.get(i, [0.0] * 64) for i in range(len(dense))])
    assert ((dense - close) ** 2).sum() <= 1.0001 * (values[10:] ** 2).sum()
    assert np.linalg.svd(close, compute_uv=False)[10] < 1e-9 * values[0]
    assert len(got) == tables.matrix_left(spark, sf001).select("_c0").distinct().count()


def test_matrix_of_low_rank_stays_as_it_is(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=(30, 2)) @ rng.normal(size=(2, 6))
    got = {r["index"]: r["values"] for r in matrices.matrix_low_rank(wide(spark, [(i, *a[i]) for i in range(30)]), 3).collect()}
    assert np.allclose([got[i] for i in range(30)], a)


def test_gram_paths_agree_with_numpy(spark):
    rows = [(0, 1, 2, 3), (2, 4, 5, 6), (0, -1, 0, 2), (3, 1, 1, 1), (3, 2, 0, 0), (3, 0, 0, 5)]
    a = np.zeros((4, 3))
    for r in rows:
        a[r[0]] += r[1:]
    want = a.T @ a
    for bound in (0, 10):  # 0 forces the merge-first path, 10 the correction path
        got = np.zeros((3, 3))
        for r in mx.gram(wide(spark, rows), broadcast_max_keys=bound).collect():
            got[r.p, r.q] = r.g
        assert np.allclose(got, want)


def test_csv_read_widens_integer_columns(spark, out_dir):
    path = f"{out_dir}/ints.csv"
    with open(path, "w") as f:
        f.write("0,1,2.5\n1,3,4.0\n1,5,0.5\n")
    back = matrices.read_wide_csv(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["bigint", "double", "double"]
    product = matrices.matrix_product(back, wide(spark, [(0, 1.0), (1, 2.0)]))
    assert as_array(product, 1).tolist() == [[6.0], [17.0]]
