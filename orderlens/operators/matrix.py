"""Distributed matrices as DataFrames.

Two shapes are used:

* **wide**: one row per matrix row, an index column followed by one value column per matrix
  column (``_c0`` index and ``_c1`` .. ``_cN`` values, as headerless CSV reads them);
* **entries**: coordinate form ``(i, j, v)`` with zero-based indices.

Rows that share an index add up, and an index that does not occur is a row of zeros.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Right operands up to this many entries are broadcast to every task (about 24 bytes each).
BROADCAST_MAX_ENTRIES = 2_000_000
# Cells of the right operand that a wide product sends to its tasks at a time (8 bytes each).
BLOCK_CELLS = 4_000_000


class ShapeMismatchError(ValueError):
    """Raised when the inner sizes of a matrix product differ."""


def value_columns(wide: DataFrame, index: str = "_c0") -> list[str]:
    """Value columns of a wide matrix in matrix-column order (``_c1``, ``_c2``, ... ``_c10``)."""

    def position(name: str) -> int:
        m = re.search(r"(\d+)$", name)
        return int(m.group(1)) if m else 0

    return sorted((c for c in wide.columns if c != index), key=position)


def _checked(v):
    return F.when(v.isNull(), F.raise_error(F.lit("matrix cell is null"))).otherwise(v)


def to_entries(wide: DataFrame, index: str = "_c0") -> DataFrame:
    """Unpivot to ``(i, j, v)``: column position ``p`` among the values becomes ``j = p``.

    Zero cells are kept and repeated indices are not merged. A null cell fails the job,
    since a join would silently drop it.
    """
    cols = value_columns(wide, index)
    exploded = wide.select(
        F.col(index).cast("bigint").alias("i"),
        F.posexplode(F.array(*[F.col(c).cast("double") for c in cols])).alias("j", "v"),
    )
    return exploded.select("i", F.col("j").cast("bigint").alias("j"), _checked(F.col("v")).alias("v"))


def merge_rows(wide: DataFrame, index: str = "_c0") -> DataFrame:
    """Add up wide rows that share an index, cell by cell."""
    cols = value_columns(wide, index)
    return wide.groupBy(index).agg(*[F.sum(F.col(c).cast("double")).alias(c) for c in cols])


def row_count(entries: DataFrame, column: str = "i") -> int:
    """Largest index plus one (0 for an empty matrix)."""
    top = entries.agg(F.max(column)).first()[0]
    return 0 if top is None else int(top) + 1


def multiply(
    a: DataFrame,
    b: DataFrame,
    broadcast_max_entries: int = BROADCAST_MAX_ENTRIES,
    right_entries: int | None = None,
) -> DataFrame:
    """``A x B`` for entries ``a(i, j, v)`` and ``b(i, j, v)``; the result is ``(i, j, v)``.

    The result has a cell wherever ``a`` and ``b`` have entries to multiply, also if it adds up to
    zero. Partial sums per ``(i, j)`` are combined before they are shuffled. When ``b`` has at most
    ``broadcast_max_entries`` entries (checked with a count), it is broadcast, so that only these
    sums move; otherwise the engine joins both operands on the inner index and splits indices that
    hold many entries. A caller that knows an upper bound on the entries of ``b`` passes it as
    ``right_entries`` to skip the count.
    """
    left = a.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("x"))
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("y"))
    size = b.count() if right_entries is None else right_entries
    if size <= broadcast_max_entries:
        right = F.broadcast(right)
    products = left.join(right, "k").select(
        "i", "j", (F.col("x") * F.col("y")).alias("p")
    )
    return products.groupBy("i", "j").agg(F.sum("p").alias("v"))


def _dense(wide: DataFrame, n_rows: int, cols: list[str], index: str) -> np.ndarray:
    """The given columns of a matrix of at most ``n_rows`` rows, as an array."""
    cells = wide.select(F.col(index).alias("_row"), *[_checked(F.col(c).cast("double")).alias(c) for c in cols])
    table = merge_rows(cells, "_row").toArrow()
    out = np.zeros((n_rows, len(cols)))
    out[table["_row"].to_numpy()] = np.column_stack([table[c].to_numpy() for c in cols])
    return out


def rows_times(wide: DataFrame, factors: list[np.ndarray], names: list[str], index: str = "_c0") -> DataFrame:
    """Every row of ``wide`` times the ``factors``, one after another, as ``index`` and the columns ``names``.

    Tasks multiply whole batches of rows with NumPy. A null cell fails the job.
    """
    cols = value_columns(wide, index)

    def multiply_batches(batches):
        for batch in batches:
            cells = [batch.column(c) for c in cols]
            if any(c.null_count for c in cells):
                raise ValueError("matrix cell is null")
            rows = np.column_stack([c.to_numpy() for c in cells])
            for factor in factors:
                rows = rows @ factor
            yield pa.RecordBatch.from_arrays([batch.column(index), *map(pa.array, rows.T)], ["index", *names])

    rows = wide.select(F.col(index).cast("bigint").alias(index), *[F.col(c).cast("double").alias(c) for c in cols])
    return rows.mapInArrow(multiply_batches, ", ".join(["index bigint", *(f"{n} double" for n in names)]))


def multiply_wide(a: DataFrame, b: DataFrame, index: str = "_c0", all_rows: bool = False, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``A x B`` of wide matrices, as ``index`` and ``value_0`` .. ``value_{n-1}``: a row for each index of ``A``.

    ``B`` is sent to the tasks in blocks of columns, each of at most ``block_cells`` cells. Rows that share an
    index add up after the product, which is the same and moves one short row for each index and task. With
    ``all_rows``, indices that ``A`` skips have rows of zeros.
    """
    inner, cols = len(value_columns(a, index)), value_columns(b, index)
    if (n := row_count(b, index)) != inner:
        raise ShapeMismatchError(f"inner sizes differ: left has {inner} columns, right has {n} rows")
    step, names = max(1, block_cells // inner), [f"value_{j}" for j in range(len(cols))]
    parts = [
        rows_times(a, [_dense(b, inner, cols[at : at + step], index)], names[at : at + step], index) for at in range(0, len(cols), step)
    ]
    if all_rows:
        parts.append(a.sparkSession.range(row_count(a, index)).select(F.col("id").alias("index"), F.lit(0.0).alias(names[0])))
    rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return rows.groupBy("index").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in names])


def low_rank(wide: DataFrame, rank: int, index: str = "_c0") -> DataFrame:
    """The matrix of at most ``rank`` that is closest to ``wide``, as ``index`` and the value columns' names.

    Its rows are those of ``wide`` projected on the ``rank`` directions in which the matrix is largest: the first
    eigenvectors of its Gram matrix, which has one row for each column.
    """
    cols = value_columns(wide, index)
    square = np.zeros((len(cols), len(cols)))
    for p, q, g in gram(wide, index).collect():
        square[p, q] = g
    main = np.linalg.eigh(square)[1][:, ::-1][:, :rank]
    rows = rows_times(wide, [main, main.T], cols, index)
    return rows.groupBy("index").agg(*[F.sum(c).alias(c) for c in cols])


def to_wide(
    entries: DataFrame,
    n_rows: int,
    n_cols: int,
    index_name: str = "index",
    value_prefix: str | None = None,
) -> DataFrame:
    """Pivot entries to one row per index ``0 .. n_rows-1``, zero-filled.

    Values land in one ``array<double>`` column ``values``, or, with ``value_prefix``, in
    columns ``{prefix}0 .. {prefix}{n_cols-1}``. Equal coordinates add up. Every index from
    ``spark.range`` joins the pivot input as an empty entry, so rows without entries appear
    from the same single shuffle, with no join. Rows are not sorted; writers sort when the
    output must be ordered.
    """
    spark = entries.sparkSession
    every_index = spark.range(n_rows).select(
        F.col("id").alias("i"), F.lit(None).cast("bigint").alias("j"), F.lit(None).cast("double").alias("v")
    )
    cells = entries.select("i", "j", "v").unionByName(every_index)
    pivoted = cells.groupBy("i").pivot("j", list(range(n_cols))).agg(F.sum("v"))
    values = [F.coalesce(F.col(f"`{j}`"), F.lit(0.0)) for j in range(n_cols)]
    if value_prefix is None:
        return pivoted.select(F.col("i").alias(index_name), F.array(*values).alias("values"))
    return pivoted.select(
        F.col("i").alias(index_name), *[c.alias(f"{value_prefix}{j}") for j, c in enumerate(values)]
    )


def _partial_gram(cols: list[str], sign: float = 1.0):
    n = len(cols)

    def run(batches):
        acc = np.zeros((n, n))
        seen = False
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            acc += x.T @ x
            seen = seen or len(pdf) > 0
        if seen:
            p, q = np.meshgrid(np.arange(n), np.arange(n), indexing="ij")
            yield pd.DataFrame(
                {"p": p.ravel().astype(np.int32), "q": q.ravel().astype(np.int32), "g": sign * acc.ravel()}
            )

    return run


# Repeated indices up to this many are broadcast to find their rows without a shuffle.
BROADCAST_MAX_KEYS = 1_000_000


def gram(wide: DataFrame, index: str = "_c0", broadcast_max_keys: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """``transpose(A) x A`` as entries ``(p int, q int, g double)``, rows sharing an index added.

    Every task multiplies its own rows into one ``n x n`` partial sum with NumPy, so the
    shuffle carries ``n * n`` values per task, not per row. Rows that share an index must be
    added before squaring. By linearity that only changes the result for repeated indices:
    ``G = sum(a a') + sum over repeated indices of (m m' - sum(a a'))``, with ``m`` the merged
    row. Repeated indices are found from the index column alone. When there are at most
    ``broadcast_max_keys`` of them they are broadcast to pick out their rows, and no full row
    is shuffled; otherwise all rows are merged by index first.
    """
    cols = value_columns(wide, index)
    schema = "p int, q int, g double"
    raw = wide.select(F.col(index), *[F.col(c).cast("double").alias(c) for c in cols])
    repeated = raw.groupBy(index).count().where(F.col("count") > 1).select(index)
    if repeated.count() > broadcast_max_keys:
        merged = merge_rows(raw, index)
        partial = merged.mapInPandas(_partial_gram(cols), schema)
    else:
        dup_rows = raw.join(F.broadcast(repeated), index, "left_semi")
        partial = (
            raw.mapInPandas(_partial_gram(cols), schema)
            .unionByName(merge_rows(dup_rows, index).mapInPandas(_partial_gram(cols), schema))
            .unionByName(dup_rows.mapInPandas(_partial_gram(cols, -1.0), schema))
        )
    return partial.groupBy("p", "q").agg(F.sum("g").alias("g"))


def dominant_eigenpair(sym: DataFrame, squarings: int = 12) -> DataFrame:
    """Largest eigenvalue and unit eigenvector of a symmetric matrix given as ``(i, j, v)``.

    Repeated squaring with distributed products: after ``s`` squarings the matrix is
    ``M^(2^s)``, normalized after each step so values stay finite. Its column with the
    largest diagonal is then parallel to the dominant eigenvector; 12 squarings raise the
    ratio of the two top eigenvalues to the power 4096. Each step is checkpointed to keep the
    plan small. The eigenvalue is the Rayleigh quotient ``x'Mx``. The vector is scaled so its
    largest-magnitude component is positive. Returns ``(k int, x double, lambda double)``.
    """
    m = sym.select("i", "j", "v")
    n = row_count(m)
    for _ in range(squarings):
        # Materialize the product once; its scale is then read from the stored copy and the
        # division folds into the next product's projection.
        sq = multiply(m, m, right_entries=n * n).checkpoint()
        scale = sq.agg(F.max(F.abs("v"))).first()[0]
        if not scale:
            break
        m = sq.select("i", "j", (F.col("v") / F.lit(scale)).alias("v"))
    pick = m.where(F.col("i") == F.col("j")).orderBy(F.desc("v"), "j").first()
    if pick is None:
        raise ValueError("matrix has no diagonal entries")
    col = m.where(F.col("j") == pick["j"]).select(F.col("i").alias("k"), F.col("v").alias("x"))
    norm = col.agg(F.sqrt(F.sum(F.col("x") * F.col("x")))).scalar()
    unit = col.select("k", (F.col("x") / norm).alias("x"))
    vec = unit.select(F.col("k").alias("i"), F.lit(0).cast("bigint").alias("j"), F.col("x").alias("v"))
    mx = multiply(sym.select("i", "j", "v"), vec, right_entries=n).select(F.col("i").alias("k"), F.col("v").alias("mx"))
    lam = unit.join(mx, "k").agg(F.sum(F.col("x") * F.col("mx"))).scalar()
    lead = unit.orderBy(F.desc(F.abs("x")), "k").limit(1).agg(F.first("x")).scalar()
    sign = F.when(lead < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return unit.select(
        F.col("k").cast("int").alias("k"), (F.col("x") * sign).alias("x"), lam.alias("lambda")
    )
