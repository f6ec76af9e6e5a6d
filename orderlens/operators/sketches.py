"""Bounded-memory estimates: distinct counts, heavy hitters and percentiles.

All are Spark aggregate functions with partial aggregation. Every task builds a small sketch
per group, and only sketches are shuffled and merged, so a hot key costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(value: Column | str, lg_k: int = 12) -> Column:
    """Estimated distinct non-null values with an HLL sketch of ``2^lg_k`` buckets.

    Small sets are kept as exact coupon lists inside the sketch, so counts below a few hundred
    come out exact; above that, the relative standard error is about ``1.04 / sqrt(2^lg_k)``
    (1.6% for ``lg_k=12``). Memory per group never exceeds ``2^lg_k`` bytes.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))


def distinct_per_key(
    df: DataFrame, keys: Sequence[str], value: str, name: str, lg_k: int = 12
) -> DataFrame:
    return df.groupBy(*keys).agg(approx_distinct(value, lg_k).alias(name))


def heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01, max_items_tracked: int = 10_000
) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with estimated row counts.

    One pass: the row count and a frequent-items sketch are computed together. The sketch
    tracks at most ``max_items_tracked`` items, and its count error is a small fraction of
    the row count (well under 0.1% at the default). At most ``1 / min_share`` values can
    qualify, so ``2 / min_share`` candidates are read from the sketch.
    """
    k = int(2 / min_share) + 1
    summary = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{column}`, {k}, {max_items_tracked})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias(column), F.col("t.count").cast("bigint").alias("est_rows"), "n"
    )
    return items.where(F.col("est_rows") >= F.lit(min_share) * F.col("n")).select(
        column, "est_rows", (F.col("est_rows") / F.col("n")).alias("share")
    )


def approx_percentiles(
    value: Column | str, percentages: Sequence[float], accuracy: int = 10_000
) -> Column:
    """Approximate percentiles; each is a value of the group whose rank is within
    ``count / accuracy`` of the exact rank."""
    return F.percentile_approx(value, list(percentages), accuracy)
