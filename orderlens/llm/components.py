"""Connected components of a distributed table of links.

Each task first joins its own links with union-find and passes on one link per row of its forest.
Alternating star contractions (large-star, small-star) then merge the forests through joins and
partial aggregates, so no component is ever gathered in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS = "high bigint, low bigint"


def _forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.get(top, top) != top:
            top = parent[top]
        while parent.get(x, x) != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    tied = [(x, root(x)) for x in list(parent)]
    tied = [(x, top) for x, top in tied if x != top]
    for at in range(0, len(tied), 50_000):
        high, low = zip(*tied[at : at + 50_000], strict=True)
        yield pa.RecordBatch.from_pydict({"high": pa.array(high, pa.int64()), "low": pa.array(low, pa.int64())})


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    around = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select("low", "high")
    )
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    return (
        around.filter("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that ``links`` (two id columns) names.

    Returns ``node`` and ``component``, the smallest node that can be reached. Links may repeat
    and have either order; a link with a null end or from a node to itself ties nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(a.isNotNull() & b.isNotNull() & (a != b))
    links = links.mapInArrow(_forests, LINKS).checkpoint()
    before = _state(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = _state(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
