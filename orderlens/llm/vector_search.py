"""Exact top-k search by inner product, with a KD-tree over each shard of the vectors.

A tree splits its shard at medians and keeps the tight bounding box of every leaf. The largest inner
product that a box allows bounds the scores in it, so leaves are visited best first, until no box can
beat the k-th score that is already known. That k-th score goes along from shard to shard: a first
search in one shard gives each query a bound with which the other shards start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import shared_root

#: Vectors in a leaf, in a shard, and queries that search a shard together.
LEAF, SHARD, BLOCK = 256, 8192, 1024

_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _leaves(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The rows of each leaf: split at the median of the widest dimension. Empty vectors stay together."""
    if len(rows) <= LEAF or not vectors.shape[1]:
        return [rows]
    spread = np.ptp(vectors[rows], axis=0)
    half = len(rows) // 2
    order = np.argpartition(vectors[rows, spread.argmax()], half)
    return _leaves(vectors, rows[order[:half]]) + _leaves(vectors, rows[order[half:]])


def _search(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best vectors of a shard for each query that can beat the query's known bound."""
    ids, query_ids, bounds = (t[c].to_numpy() for t, c in ((shard, "vec_id"), (queries, "query_id"), (queries, "bound")))
    found: list[tuple[np.ndarray, ...]] = []
    sizes, query_sizes = (np.array(t["vector"].combine_chunks().value_lengths()) for t in (shard, queries))
    for size in np.intersect1d(sizes, query_sizes):  # vectors of different length have no product
        own, asked = np.flatnonzero(sizes == size), np.flatnonzero(query_sizes == size)
        vectors, wanted = (
            t["vector"].combine_chunks().take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)
            for t, rows in ((shard, own), (queries, asked))
        )
        leaves = _leaves(vectors, np.arange(len(vectors)))
        low, high = (np.stack([f(vectors[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
        for q, query in zip(asked, wanted, strict=True):
            most = np.maximum(low * query, high * query).sum(axis=1)
            best_ids, best, least = np.zeros(0, np.int64), np.zeros(0, np.int64), bounds[q]
            for leaf in np.argsort(-most):
                if most[leaf] < least:
                    break
                rows = leaves[leaf]
                rows = rows[ids[own[rows]] != query_ids[q]]
                scores = np.concatenate([best, vectors[rows] @ query])
                near = np.concatenate([best_ids, ids[own[rows]]])
                top = np.lexsort((near, -scores))[:k]
                best_ids, best = near[top], scores[top]
                if len(best) == k:
                    least = max(least, best[-1])
            kept = best >= bounds[q]
            found.append((np.full(kept.sum(), query_ids[q]), best_ids[kept], best[kept]))
    columns = zip(*found, strict=True) if found else [[np.zeros(0, np.int64)]] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns), strict=True)))


def _searched(queries: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """Search for each query in the shards that its rows name."""

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        return _search(shard, queries, k)

    return queries.groupBy("block", "shard").cogroup(shards.groupBy("block", "shard")).applyInArrow(search, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, the query's own id left out.

    Components count as ``floor(scale * x)``, so scores are exact integers. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; of equal scores, the smaller ``vec_id`` comes first.
    A query has fewer rows if there are fewer other vectors.

    Rows without an id, and vectors that are null or have a null or non-finite component, take no
    part, as queries or as results. Exactly repeated rows count once. Vectors are only compared with
    those of the same length.
    """
    shared_root(vectors.sparkSession)
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col(id_col).isNotNull() & F.forall(F.col(vector_col), finite)
    clean = lambda df: df.filter(usable).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector")).distinct()
    vectors, queries = clean(vectors), clean(queries)

    shards, blocks = (df.count() // most + 1 for df, most in ((vectors, SHARD), (queries, BLOCK)))
    dealt = lambda n, salt: F.pmod(F.xxhash64("vec_id", "vector", F.lit(salt)), F.lit(n))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    shard_rows = vectors.withColumn("shard", dealt(shards, 1)).withColumn("block", numbers(blocks))
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector", dealt(blocks, 2).alias("block"))

    home = F.pmod("block", F.lit(shards))
    lowest = F.lit(-(2**63)).cast("long")
    first = _searched(
        asked.select("*", home.alias("shard"), lowest.alias("bound")), shard_rows.filter(F.col("shard") == home), k
    ).checkpoint()
    bounds = _best(first, k).filter(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    others = (
        asked.join(bounds, "query_id", "left")
        .withColumn("bound", F.coalesce("bound", lowest))
        .withColumn("shard", numbers(shards))
        .filter(F.col("shard") != home)
    )
    rest = _searched(others, shard_rows.filter(F.col("shard") != home), k)
    return _best(first.union(rest), k).select("query_id", "rank", "vec_id", "score")
