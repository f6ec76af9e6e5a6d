"""Joins and aggregation shapes used by the integrity and sales jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import exact, round_money


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose key matches no ``parent`` key; a null child key never matches.

    Adaptive execution splits keys that hold many child rows. Rows with a null key can't match, so
    a second join column spreads them over all tasks. A caller whose parent repeats its keys many
    times reduces it to distinct keys first.
    """
    keys = parent.select(F.col(parent_key).alias("_parent_key"), F.lit(0).cast("bigint").alias("_parent_spread"))
    spread = F.when(F.col(child_key).isNull(), F.xxhash64(*child.columns)).otherwise(F.lit(0).cast("bigint"))
    return child.join(keys, (F.col(child_key) == F.col("_parent_key")) & (spread == F.col("_parent_spread")), "left_anti")


def reconcile(
    bought: DataFrame, sold: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two per-key aggregates ``(key, total_bought)`` and ``(key, total_sold)``.

    With ``how="inner"`` only keys on both sides remain. With ``how="full"`` every key of
    either side remains; a side that has no rows for the key gets 0, while a side whose rows
    all had null quantities keeps its null sum. ``is_valid`` is ``total_bought >= total_sold``.
    """
    b = bought.withColumn("_in_bought", F.lit(True))
    s = sold.withColumn("_in_sold", F.lit(True))
    if how == "inner":
        joined = b.join(s, key, "inner")
        bought_col, sold_col = F.col("total_bought"), F.col("total_sold")
    elif how in ("full", "outer", "full_outer"):
        joined = b.join(s, key, "full_outer")
        bought_col = F.when(F.col("_in_bought").isNull(), F.lit(0).cast("bigint")).otherwise(
            F.col("total_bought")
        )
        sold_col = F.when(F.col("_in_sold").isNull(), F.lit(0).cast("bigint")).otherwise(
            F.col("total_sold")
        )
    else:
        raise ValueError(f"unsupported join type for reconcile: {how}")
    return joined.select(
        F.col(key),
        bought_col.alias("total_bought"),
        sold_col.alias("total_sold"),
        (bought_col >= sold_col).alias("is_valid"),
    )


def frequency_distribution(df: DataFrame, key: str) -> DataFrame:
    """``(purchases_count, clients_count)``: rows per key, then non-null keys per row count.

    A null key forms one group whose row count appears but adds 0 keys.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("purchases_count"))
    return per_key.groupBy("purchases_count").agg(F.count(F.col(key)).alias("clients_count"))


def normalized_text(c: Column) -> Column:
    """Text with surrounding Unicode white space removed and Unicode lower case applied."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, broadcast_facts: bool = False) -> DataFrame:
    """Inner join of ``facts`` to ``dim`` on differently named keys, dropping the dimension key.

    Pass ``broadcast_facts=True`` only when ``facts`` has a proven small size (for example the
    output of a top-k), so the dimension table is read in place without a shuffle.
    """
    right = F.broadcast(facts) if broadcast_facts else facts
    joined = dim.join(right, dim[dim_key] == right[fact_key], "inner")
    return joined.drop(dim[dim_key])


def totals(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Grouped sum of ``value`` per ``key`` (null when all values are null)."""
    return df.groupBy(key).agg(F.sum(value).alias(name or f"total_{value}"))


def summarize(df: DataFrame, keys: list[str], **measures: Column) -> DataFrame:
    """Several aggregates over one or more keys, named by keyword."""
    return df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])


def value_stats(df: DataFrame, key: str, value: str, digits: int | None = None) -> DataFrame:
    """Mean, minimum and maximum of ``value`` per ``key``; the mean is exact and optionally
    rounded half to even."""
    mean = F.avg(exact(value))
    return df.groupBy(key).agg(
        (round_money(mean, digits) if digits is not None else mean.cast("double")).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )


def global_max(df: DataFrame, expr: Column) -> Column:
    """The whole-table maximum of ``expr``, as a scalar subquery for use in a later step."""
    return df.agg(F.max(expr)).scalar()
