"""Whitening of embeddings: directions in which all vectors together vary, each scaled to variance 1.

Tasks reduce their centred vectors to a small triangular matrix by QR decomposition, block by block, and these
are reduced in turn until few are left. Covariances are never formed, so no accuracy is lost to squaring. The
singular values and vectors of the last matrix give the directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bidiagonal import right_vectors
from orderlens.sources.storage import shared_root

#: Triangular matrices that one task brings together.
FAN_IN = 16
#: Components whose scaled size is beyond this are too large to add up exactly, and count as non-finite.
LARGEST = 2.0**40


class Whitening(NamedTuple):
    """How vectors of whole numbers are whitened."""

    n: int
    sums: list[int]
    variances: np.ndarray  # of all directions, falling
    directions: np.ndarray  # a column for each direction that is used

    def explained(self) -> list[float | None]:
        """The share of all variance that each direction has, or none if nothing varies."""
        total = self.variances.sum()
        return [float(v / total) if total else None for v in self.variances[: self.directions.shape[1]]]

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each component from its mean, as whole numbers."""
        fits = self.n * LARGEST < 2**62 or self.n * (int(np.abs(x).max(initial=0)) + 1) < 2**62
        return (x if fits else x.astype(object)) * self.n - np.array(self.sums, dtype=np.int64 if fits else object)

    def whitened(self, deviations: np.ndarray) -> np.ndarray:
        """Coordinates of variance 1. Directions in which nothing varies have NaN."""
        own = self.variances[: self.directions.shape[1]]
        least = 1e-14 * self.variances.max(initial=0.0) * len(self.sums)
        with np.errstate(divide="ignore"):
            scaled = self.directions / np.sqrt(np.where(own > least, own, np.nan))
        return (deviations / self.n).astype(float) @ scaled


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, offset: int) -> DataFrame:
    """``vec_id`` and ``x``: the vectors as whole numbers, ``floor(scale * component) + offset``."""
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + offset)
    small = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < LARGEST)
    usable = F.forall(vector_col, small) & (F.size(vector_col) > 0)
    sized = vectors.filter(usable).select(F.col(id_col).alias("vec_id"), whole.alias("x"))
    common = sized.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sized.filter(F.size("x") == (common["size"] if common else 0))


def _summed(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all blocks of vectors, at each place of the array that ``of_block`` returns."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            part = of_block(_matrix(batch["x"]))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([[str(v) for v in total.tolist()]])], ["parts"])

    parts = vectors.select("x").mapInArrow(partial, "parts array<string>").select(F.posexplode("parts").alias("at", "v"))
    return [v for _, v in sorted(parts.groupBy("at").agg(F.sum(F.col("v").cast(kind))).collect())]


def _reduced(blocks: Iterable[np.ndarray]) -> np.ndarray | None:
    """The triangular factor of all blocks under one another."""
    r = None
    for block in blocks:
        r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
    return r


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of :func:`usable_vectors`, with their first ``components`` directions; none without vectors."""
    totals = _summed(vectors, lambda x: np.append(len(x), x.sum(axis=0).astype(object)), "decimal(38,0)")
    if not totals:
        return None
    n, *sums = map(int, totals)
    size = len(sums)
    model = Whitening(n, sums, np.zeros(size), np.zeros((size, 0)))

    def one_row(part: int, r: np.ndarray | None) -> pa.Table:
        rows = [] if r is None else [r.tobytes()]
        return pa.table({"part": pa.array([part] * len(rows), pa.int64()), "r": pa.array(rows, pa.binary())})

    def reduce_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred = ((model.deviations(_matrix(b["x"])) / n).astype(float) for b in batches if len(b))
        yield from one_row(TaskContext.get().partitionId(), _reduced(centred)).to_batches()

    def reduce_group(group: pa.Table) -> pa.Table:
        parts = (np.frombuffer(r).reshape(-1, size) for r in group["r"].to_pylist())
        return one_row(group["part"][0].as_py() // FAN_IN, _reduced(parts))

    factors = vectors.select("x").mapInArrow(reduce_rows, "part bigint, r binary").checkpoint()
    parts = factors.agg(F.max("part")).first()[0] + 1
    while parts > FAN_IN:
        factors = factors.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(reduce_group, "part bigint, r binary")
        parts = -(-parts // FAN_IN)
    last = _reduced(np.frombuffer(r["r"]).reshape(-1, size) for r in factors.orderBy("part").collect())
    square = np.zeros((size, size))
    square[: len(last)] = last
    values, directions = right_vectors(square, min(components, size))
    return model._replace(variances=values / n, directions=directions)


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at most, among directions that vary."""
    used = model.directions.shape[1]

    def moments(x: np.ndarray) -> np.ndarray:
        z = model.whitened(model.deviations(x))
        return np.append(z.sum(axis=0), z.T @ z)

    total = np.array(_summed(vectors, moments, "double")) / model.n
    mean, products = total[:used], total[used:].reshape(used, used)
    errors = np.abs(products - np.outer(mean, mean) - np.eye(used))
    return None if np.isnan(errors).all() else float(np.nanmax(errors))


def whiten(
    vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024, offset: int = 0
) -> DataFrame:
    """Whiten all vectors along the ``components`` directions in which they vary most.

    Components count as whole numbers, ``floor(scale * x) + offset``. Returns for each vector:

    - ``vec_id``
    - ``n``: the number of vectors
    - ``deviation``: sum of the squares of ``n`` times each component's distance from its mean, exactly
    - ``whitened``: its coordinates, which have variance 1 and no correlation over all vectors; null in
      directions in which nothing varies
    - ``explained``: the share of all variance in each direction, null if nothing varies
    - ``identity_error``: how far the coordinates' covariance is from the identity at most; null if nothing varies

    Vectors that are null or empty, or have a null, non-finite or extremely large component, take no part, and
    neither do those of another length than most. Exactly repeated rows all count. Ids may be null or repeated.
    """
    shared_root(vectors.sparkSession)
    schema = "vec_id bigint, deviation decimal(38,0), whitened array<double>"
    usable = usable_vectors(vectors, id_col, vector_col, scale, offset)
    model = fit_whitening(usable, components)
    error = identity_error(usable, model) if model else None

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            deviations = model.deviations(_matrix(batch["x"]))
            large = int(np.abs(deviations).max()) ** 2 * deviations.shape[1] >= 2**63
            squares = ((deviations.astype(object) if large else deviations) ** 2).sum(axis=1)
            exact = pa.array([str(v) for v in squares]).cast(pa.decimal128(38, 0)) if large else pa.array(squares).cast(pa.decimal128(38, 0))
            z = model.whitened(deviations)
            flat = pa.array(z.ravel(), from_pandas=True)
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(z) + 1) * z.shape[1], pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], exact, rows], ["vec_id", "deviation", "whitened"])

    one = lambda value, kind: F.lit(value).cast(kind)
    shares: Column = F.array(*map(F.lit, model.explained())) if model else F.array()
    return usable.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(apply, schema).select(
        "vec_id",
        one(model.n if model else 0, "long").alias("n"),
        "deviation",
        "whitened",
        shares.cast("array<double>").alias("explained"),
        one(error, "double").alias("identity_error"),
    )
