"""Approximate reports and sampling over client orders, at bounded cost per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import hour_label, parse_local_datetime
from orderlens.operators import sketches


def approx_distinct_clients_per_product(orders: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct buying clients per product; a product without known clients has 0."""
    return sketches.distinct_per_key(orders, ["product_id"], "client_id", "est_clients", lg_k)


def approx_daily_active_clients(orders: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct clients per calendar day of valid order time."""
    days = orders.select(
        F.to_date(parse_local_datetime("timestamp")).alias("day"), "client_id"
    ).where(F.col("day").isNotNull() & F.col("client_id").isNotNull())
    return sketches.distinct_per_key(days, ["day"], "client_id", "est_clients", lg_k)


def approx_top_products(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of order rows, from one sketch pass."""
    return sketches.heavy_hitters(orders, "product_id", min_share)


def approx_total_percentiles_by_hour(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order total per hour (null hour kept)."""
    ts = parse_local_datetime("timestamp")
    pct = sketches.approx_percentiles("total", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.select(hour_label(ts).alias("hour"), "total")
        .groupBy("hour")
        .agg(pct.alias("_p"))
        .select(
            "hour",
            F.col("_p")[0].alias("p50"),
            F.col("_p")[1].alias("p90"),
            F.col("_p")[2].alias("p99"),
        )
    )


def order_sample(orders: DataFrame, fraction: float = 0.001, seed: int = 20170101) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    A row is chosen by its place: the name of its Parquet file and its position there. So the same
    seed over the same files gives the same rows, however the files are split into tasks, and
    repeated rows are chosen independently. ``orders`` has to come straight from Parquet files.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return orders.where(F.pmod(place, F.lit(10**12)) < round(fraction * 10**12))
