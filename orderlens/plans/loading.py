"""Loading raw feeds into typed tables. Loading the same feeds again adds nothing.

Orders and stock only ever gain rows. A load appends those that the table lacks, so one that broke off halfway is
mended by running it again. The client table holds one row for each client and is replaced as a whole. Two loads
into the same tables must not run at the same time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import month_start, parse_local_datetime
from orderlens.plans.integrity import order_problem, registry_latest_version
from orderlens.sources import storage
from orderlens.sources.versions import current_version, new_version, publish_version


def append_missing(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append the distinct rows that the Parquet table at ``path`` doesn't hold yet. Nulls are equal.

    The files of a partition are sized by its rows: large ones are split and small ones put together.
    """
    spark = rows.sparkSession
    rows = rows.distinct()
    if storage.path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)
        rows = rows.join(stored, reduce(and_, (rows[c].eqNullSafe(stored[c]) for c in rows.columns)), "left_anti")
    writer = rows.hint("rebalance", *[partition_by] if partition_by else []).write.mode("append")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def stock_problem() -> Column:
    """What makes a stock order unusable, or null."""
    return (
        F.when(parse_local_datetime("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("product_id").isNull(), F.lit("missing_product"))
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))
    )


def _load_events(feed: DataFrame, problem: Column, root: str, name: str) -> None:
    """Usable rows with their time and month to ``name``, the others with their reason to ``name_rejected``."""
    judged = feed.withColumn("reason", problem)
    at = parse_local_datetime("timestamp")
    usable = judged.filter("reason is null").drop("reason").withColumns({"placed_at": at, "month": month_start(at)})
    append_missing(usable, f"{root}/{name}", "month")
    append_missing(judged.filter("reason is not null"), f"{root}/{name}_rejected")


def _load_clients(log: DataFrame, root: str) -> None:
    """The newest record of every client, of those loaded before and those in ``log``."""
    spark = log.sparkSession
    day = F.translate(F.substring("registration_date", 1, 10), "/", "-").try_cast("date")
    newest = registry_latest_version(log).withColumns({"registration_date": day, "received_at": parse_local_datetime("received_at")})
    if old := current_version(spark, root):
        stored = spark.read.schema(newest.schema).parquet(old)
        known = stored.select(F.col("id").alias("known"), F.col("ingest_seq").alias("seq"))
        if newest.join(known, (newest["id"] == known["known"]) & (known["seq"] >= newest["ingest_seq"]), "left_anti").isEmpty():
            return
        newest = registry_latest_version(stored.unionByName(newest))
    folder = new_version(spark, root)
    newest.write.parquet(folder)
    publish_version(spark, folder)


def load_retail_tables(orders: DataFrame, stock: DataFrame, log: DataFrame, root: str) -> None:
    """Load the feeds into the tables ``orders``, ``stock`` (both by month) and ``clients`` under ``root``.

    Rows that are equal in every column are stored once; those that share an id but differ are all stored. Unusable
    rows go to ``orders_rejected`` and ``stock_rejected`` with a ``reason``.
    """
    _load_events(orders, order_problem(), root, "orders")
    _load_events(stock, stock_problem(), root, "stock")
    _load_clients(log, f"{root}/clients")


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and units of each table under ``root``, by month for orders and stock, to compare with the feeds."""

    def totals(name: str, path: str, by_month: bool) -> DataFrame:
        month = F.col("month").cast("date") if by_month else F.lit(None).cast("date")
        units = F.sum("quantity") if by_month else F.lit(None).cast("bigint")
        found = spark.read.parquet(path).groupBy(month.alias("month")).agg(F.count("*").alias("rows"), units.alias("units"))
        return found.select(F.lit(name).alias("table_name"), "month", "rows", "units")

    parts = [totals(name, f"{root}/{name}", name in ("orders", "stock")) for name in ("orders", "orders_rejected", "stock", "stock_rejected")]
    return reduce(DataFrame.unionByName, [*parts, totals("clients", current_version(spark, f"{root}/clients"), False)])


def retail_tables_load(spark: SparkSession, orders: DataFrame, stock: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """:func:`load_retail_tables`, then :func:`stored_totals`."""
    load_retail_tables(orders, stock, log, root)
    return stored_totals(spark, root)
