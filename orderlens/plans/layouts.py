"""Partitioning study: skew profiles of order layouts and file-count control of exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import month_name, parse_local_datetime
from orderlens.operators import layout as lay
from orderlens.sources import files, schemas

LAYOUT_PARTITIONS = 15
EXPORT_FILE_COUNTS = (10, 150, 800)


def with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("month", month_name(parse_local_datetime("timestamp")))


def order_layouts(orders: DataFrame, n: int = LAYOUT_PARTITIONS, stored: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five layouts of client orders compared by the study.

    The scan's layout is that of ``orders``. The others, which read all rows up to twice each, are made from
    ``stored`` if it is given: the same rows in a form that is cheaper to read.
    """
    stored = orders if stored is None else stored
    return {
        "scan": lay.layout(orders),
        "range_id": lay.layout(stored, range_by=["id"]),
        f"round_robin_{n}": lay.layout(stored, n),
        f"range_client_{n}": lay.layout(stored, n, range_by=["client_id"]),
        f"range_product_month_{n}": lay.layout(with_month(stored), n, range_by=["product_id", "month"]),
    }


def partition_size_profile(orders: DataFrame, n: int = LAYOUT_PARTITIONS, stored: DataFrame | None = None) -> DataFrame:
    """Rows per partition of every layout, empty partitions included.

    Inside a union, tasks are numbered across all layouts, so each layout's partitions are
    renumbered 0..n-1 in task order (one row per partition, so the window is small).
    """
    reports = [
        lay.rows_per_partition(df, n if name.endswith(f"_{n}") else None).select(
            F.lit(name).alias("layout"), "partition_index", "partition_size"
        )
        for name, df in order_layouts(orders, n, stored).items()
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    renumber = Window.partitionBy("layout").orderBy("partition_index")
    return out.select(
        "layout",
        (F.row_number().over(renumber) - 1).cast("int").alias("partition_index"),
        F.col("partition_size").cast("int").alias("partition_size"),
    )


def client_range_layout_check(orders: DataFrame, n: int = LAYOUT_PARTITIONS) -> DataFrame:
    """Range-partition by client and check that no client spans partitions or ranges overlap."""
    laid = lay.layout(orders, n, range_by=["client_id"])
    sizes = lay.rows_per_partition(laid, n)
    placement = files.checkpointed(lay.key_placement(laid, ["client_id"]))
    split = lay.keys_split_across_partitions(placement, ["client_id"])
    overlaps = lay.count_overlapping_ranges(lay.partition_key_ranges(placement, "client_id"))
    return sizes.agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.sum("partition_size").cast("bigint").alias("total_rows"),
    ).select(
        "partitions",
        "total_rows",
        split.agg(F.count(F.lit(1))).scalar().alias("split_clients"),
        overlaps.alias("overlapping_ranges"),
    )


def product_month_range_layout_check(orders: DataFrame, n: int = LAYOUT_PARTITIONS) -> DataFrame:
    """Range-partition by (product, month name) and check that each pair stays together."""
    laid = lay.layout(with_month(orders), n, range_by=["product_id", "month"])
    sizes = lay.rows_per_partition(laid, n)
    split = lay.keys_split_across_partitions(lay.key_placement(laid, ["product_id", "month"]), ["product_id", "month"])
    return sizes.agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.sum("partition_size").cast("bigint").alias("total_rows"),
    ).select("partitions", "total_rows", split.agg(F.count(F.lit(1))).scalar().alias("split_keys"))


def write_layout_reports(orders: DataFrame, folder: str, n: int = LAYOUT_PARTITIONS, stored: DataFrame | None = None) -> DataFrame:
    """Write one header CSV of partition sizes per layout, largest first; return the profile."""
    profile = files.checkpointed(partition_size_profile(orders, n, stored))
    for name in order_layouts(orders, n):
        report = profile.where(F.col("layout") == name).select("partition_size").orderBy(
            F.desc("partition_size")
        )
        files.write_csv(report, f"{folder}/{name}", single_file=True)
    return profile


def layout_report_rows(
    spark: SparkSession, folder: str, n: int = LAYOUT_PARTITIONS, rows: Column | None = None
) -> DataFrame:
    """``(output, rows)``: data rows found in each written layout report, or another aggregate."""
    rows = F.count(F.lit(1)) if rows is None else rows
    parts = []
    for name in ("scan", "range_id", f"round_robin_{n}", f"range_client_{n}", f"range_product_month_{n}"):
        back = files.read_csv(spark, f"{folder}/{name}", schema="partition_size int", header=True)
        parts.append(back.agg(rows.alias("rows")).select(F.lit(name).alias("output"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stock_export_layout(
    spark: SparkSession, stock: DataFrame, folder: str, counts=EXPORT_FILE_COUNTS
) -> DataFrame:
    """Export ``stock`` once per requested file count and describe the files written.

    Rows are spread without a key over at most ``n`` files per export. Each folder is read
    back to count the files holding data rows and the rows themselves.
    """
    reports = []
    for n in counts:
        path = files.write_csv(stock, f"{folder}/export_{n}", partitions=n)
        per_file = files.rows_per_file(spark, path, schemas.STOCK_ORDERS)
        reports.append(
            per_file.agg(
                F.count(F.lit(1)).alias("files_with_rows"), F.sum("rows").cast("bigint").alias("total_rows")
            ).select(F.lit(n).cast("int").alias("requested_files"), "files_with_rows", "total_rows")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
