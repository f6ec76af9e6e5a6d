"""Whole jobs: read the feeds, write every report of a run, and report what was written.

Each job writes under one run folder that must not exist yet, and returns a manifest counted
back from the written files, not from the DataFrames that produced them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import (
    exact,
    hour_label,
    minus_months,
    month_name,
    parse_local_datetime,
    round_money,
    weekday_name,
)
from orderlens.operators.relational import reconcile
from orderlens.plans import integrity, layouts, sales
from orderlens.sources import files, schemas, storage


def _manifest(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rows_written(spark: SparkSession, path: str, schema, name_col: str, name: str) -> DataFrame:
    back = files.read_csv(spark, path, schema=schema, header=True)
    return back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(name_col), "rows")


# ---------------------------------------------------------------- calendar rankings

CALENDAR_RANKINGS = (
    ("top_products_by_weekday_items", "weekday", sales.rank_weekday_items),
    ("top_products_by_weekday_orders", "weekday", sales.rank_weekday_orders),
    ("top_clients_by_month_orders", "month", sales.rank_month_orders),
    ("top_clients_by_month_spent", "month", sales.rank_month_spent),
)


def calendar_totals(orders: DataFrame) -> DataFrame:
    """Weekday x product and month x client totals from one scan, as grouping sets.

    Rows without a valid time are left out. Columns: ``weekday, product_id, month, client_id,
    total_items, total_orders, total_spent`` and ``set`` (``weekday`` or ``month``).
    """
    ts = parse_local_datetime("timestamp")
    valid = orders.select(
        weekday_name(ts).alias("weekday"),
        month_name(ts).alias("month"),
        "product_id",
        "client_id",
        "quantity",
        "total",
    ).where(F.col("weekday").isNotNull())
    agg = valid.groupingSets(
        [["weekday", "product_id"], ["month", "client_id"]], "weekday", "product_id", "month", "client_id"
    ).agg(
        F.sum("quantity").alias("total_items"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(exact("total")).cast("double").alias("total_spent"),
        F.grouping("weekday").alias("_no_weekday"),
    )
    return agg.withColumn(
        "set", F.when(F.col("_no_weekday") == 0, F.lit("weekday")).otherwise(F.lit("month"))
    ).drop("_no_weekday")


def calendar_rankings(orders: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The four calendar rankings from one checkpointed set of totals."""
    totals = files.checkpointed(calendar_totals(orders))
    by_weekday = totals.where(F.col("set") == "weekday")
    by_month = totals.where(F.col("set") == "month")
    return {
        name: rank(by_weekday if label == "weekday" else by_month, k)
        for name, label, rank in CALENDAR_RANKINGS
    }


def calendar_rankings_run(spark: SparkSession, orders: DataFrame, folder: str) -> DataFrame:
    """Write the four rankings, one ``by_<label>=<name>`` folder per label, and report rows.

    Manifest: ``(ranking, label, rows)`` counted from the written folders.
    """
    storage.claim_run_folder(spark, folder)
    parts = []
    for name, ranking in calendar_rankings(orders).items():
        label = "weekday" if "weekday" in name else "month"
        path = files.write_by_group(ranking, f"{folder}/{name}", label, cluster=True)
        parts.append(files.rows_per_label(spark, path, label).select(F.lit(name).alias("ranking"), "label", "rows"))
    return files.checkpointed(_manifest(parts))


# ---------------------------------------------------------------- sales insights


def sales_totals(orders: DataFrame, cutoff) -> DataFrame:
    """Hourly, recent per-product and per-client totals from one scan, as grouping sets."""
    ts = parse_local_datetime("timestamp")
    recent = ts >= cutoff
    rows = orders.select(
        hour_label(ts).alias("hour"),
        "product_id",
        "client_id",
        "quantity",
        "total",
        recent.alias("_recent"),
    )
    is_recent = F.coalesce(F.col("_recent"), F.lit(False))
    return rows.groupingSets([["hour"], ["product_id"], ["client_id"]], "hour", "product_id", "client_id").agg(
        F.grouping_id().alias("_set"),
        F.avg(exact("total")).alias("_avg_total"),
        F.min("total").alias("min_spending"),
        F.max("total").alias("max_spending"),
        F.sum(F.when(is_recent, F.col("quantity"))).alias("total_items_sold"),
        F.count(F.when(is_recent, F.lit(1))).alias("total_registered_sales"),
        F.sum(F.when(is_recent, exact("total"))).alias("revenue"),
        F.count(F.lit(1)).alias("purchases_count"),
    )


def sales_insights(
    orders: DataFrame, months: int = 6, k: int = 10, factor: float = 0.9, digits: int = 2
) -> dict[str, DataFrame]:
    """Hourly spending, best-seller discounts and order distribution from one read of orders.

    The columns that the reports need are stored once, since the window of the discounts depends on
    the latest order time of all rows.
    """
    orders = files.checkpointed(orders.select("timestamp", "product_id", "client_id", "quantity", "total"))
    latest = orders.agg(F.max(parse_local_datetime("timestamp"))).first()[0]
    # The value travels as ISO text: a Python datetime literal would pass through time zones.
    cutoff = (
        minus_months(F.lit(latest.isoformat()).cast("timestamp_ntz"), months)
        if latest is not None
        else F.lit(None).cast("timestamp_ntz")
    )
    totals = files.checkpointed(sales_totals(orders, cutoff))
    # grouping_id bits are (hour, product_id, client_id); 0 marks a grouped column.
    hourly = totals.where(F.col("_set") == 3).select(
        "hour",
        round_money(F.col("_avg_total"), digits).alias("average_spending"),
        "min_spending",
        "max_spending",
    ).orderBy(F.asc("average_spending"), F.asc("hour"))
    per_product = totals.where((F.col("_set") == 5) & (F.col("total_registered_sales") > 0))
    discounts = sales.price_best_sellers(per_product, k, factor, digits)
    per_client = totals.where(F.col("_set") == 6).select("client_id", "purchases_count")
    return {
        "hourly_spending": hourly,
        "best_seller_discounts": discounts,
        "client_order_distribution": sales.distribution_from_counts(per_client),
    }


def sales_insights_run(spark: SparkSession, orders: DataFrame, folder: str) -> DataFrame:
    """Write the three sales reports as header CSV and report ``(report, rows)``."""
    storage.claim_run_folder(spark, folder)
    parts = []
    for name, report in sales_insights(orders).items():
        path = files.write_csv(report, f"{folder}/{name}", single_file=True)
        parts.append(_rows_written(spark, path, report.schema, "report", name))
    return files.checkpointed(_manifest(parts))


# ---------------------------------------------------------------- integrity


def integrity_totals(orders: DataFrame, digits: int = 2) -> DataFrame:
    """Per-client totals and per-product units from one scan.

    One grouping-sets aggregate computes both groupings together; ``_set`` tells them apart
    (grouping_id bits are client_id, product_id; 0 marks a grouped column, so 1 is per client
    and 2 per product).
    """
    return orders.groupingSets([["client_id"], ["product_id"]], "client_id", "product_id").agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("rows"),
        round_money(F.sum(exact("total")), digits).alias("amount"),
        F.sum("quantity").alias("units"),
    )


def order_integrity_run(
    spark: SparkSession,
    orders: DataFrame,
    stock: DataFrame,
    registry: DataFrame,
    folder: str,
) -> DataFrame:
    """Write best clients, unknown-client orders and stock checks; report ``(report, rows)``.

    Each input is read once: the orders' columns that the reports need, their aggregate
    (:func:`integrity_totals`) and the registry are stored in the shared folder. Unknown-client orders
    are found among the stored rows, since a group for each order would fill a task's memory.
    """
    storage.claim_run_folder(spark, folder)
    orders = files.checkpointed(orders.select("id", "client_id", "product_id", "quantity", "total"))
    totals, registry = files.checkpointed(integrity_totals(orders)), files.checkpointed(registry)
    per_client = totals.where(F.col("_set") == 1).select(
        "client_id",
        F.col("rows").alias("total_transactions"),
        F.col("amount").alias("total_amount"),
        F.col("units").alias("total_products"),
    )
    sold = totals.where((F.col("_set") == 2) & F.col("product_id").isNotNull()).select(
        "product_id", F.col("units").alias("total_sold")
    )
    bought = (
        stock.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_bought"))
    )
    invalid = integrity.invalid_client_orders(orders.select("client_id", "id"), registry)
    reports = {
        "best_clients": (integrity.rank_best_clients(per_client, registry), True),
        "invalid_client_orders": (invalid, False),
        "stock_reconciliation": (reconcile(bought, sold, "product_id", "inner"), False),
    }
    parts = []
    for name, (report, single) in reports.items():
        path = files.write_csv(report, f"{folder}/{name}", single_file=single)
        parts.append(_rows_written(spark, path, report.schema, "report", name))
    recon = files.read_csv(
        spark,
        f"{folder}/stock_reconciliation",
        schema=reports["stock_reconciliation"][0].schema,
        header=True,
    )
    parts.append(
        recon.agg(F.count(F.when(~F.col("is_valid"), F.lit(1))).alias("rows")).select(
            F.lit("stock_reconciliation_invalid").alias("report"), "rows"
        )
    )
    return files.checkpointed(_manifest(parts))


# ---------------------------------------------------------------- layout study


def layout_study_run(
    spark: SparkSession, orders: DataFrame, stock: DataFrame, folder: str, stored: DataFrame | None = None
) -> DataFrame:
    """Profile five order layouts and export stock at three file counts; report ``(output, rows)``.

    A layout report has one row per partition; an export's rows are the data rows written. ``stored``
    may give the same orders in a form that is cheaper to read: see :func:`layouts.order_layouts`.
    """
    storage.claim_run_folder(spark, folder)
    layouts.write_layout_reports(orders, f"{folder}/layouts", stored=stored)
    layout_rows = layouts.layout_report_rows(spark, f"{folder}/layouts")
    exports = layouts.stock_export_layout(spark, stock, f"{folder}/exports")
    export_rows = exports.select(
        F.concat(F.lit("export_"), F.col("requested_files").cast("string")).alias("output"),
        F.col("total_rows").alias("rows"),
    )
    return files.checkpointed(layout_rows.unionByName(export_rows))


# ---------------------------------------------------------------- versioned writes and folders


def versioned_run_write(
    spark: SparkSession, stock: DataFrame, base: str, run_label: str
) -> DataFrame:
    """Write ``stock`` under ``base/run_label``, then try again with the same label.

    The second attempt is refused because the folder exists; nothing is overwritten or
    appended. Returns ``(attempt, outcome, rows)`` with rows read back from the first run.
    """
    path = f"{base}/{run_label}"
    outcomes = []
    for attempt in (1, 2):
        try:
            files.write_csv(stock, path, mode="errorifexists")
            outcomes.append((attempt, "written"))
        except AnalysisException as error:
            if attempt == 1 or error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            outcomes.append((attempt, "refused"))
    back = files.read_csv(spark, path, schema=schemas.STOCK_ORDERS, header=True)
    written = back.agg(F.count(F.lit(1)).alias("n"))
    parts = [
        written.select(
            F.lit(attempt).cast("int").alias("attempt"),
            F.lit(outcome).alias("outcome"),
            (F.col("n") if outcome == "written" else F.lit(0)).cast("bigint").alias("rows"),
        )
        for attempt, outcome in outcomes
    ]
    return files.checkpointed(_manifest(parts))


def orders_weekday_folders(spark: SparkSession, orders: DataFrame, folder: str) -> DataFrame:
    """Write all orders as header CSV into one folder per weekday; report rows per folder.

    Rows with an invalid time go under a null label. Files keep the six original columns and
    the weekday. Counts come from reading the folders back.
    """
    labelled = orders.withColumn("weekday", weekday_name(parse_local_datetime("timestamp")))
    path = files.write_by_group(labelled, folder, "weekday")
    counts = files.rows_per_label(spark, path, "weekday")
    return files.checkpointed(counts.select(F.col("label").alias("weekday"), "rows"))


# ---------------------------------------------------------------- JSON Lines feeds


def product_units_ranking_run(spark: SparkSession, orders_dir: str, folder: str) -> DataFrame:
    """:func:`write_units_ranking` of ``*.jsonl.gz`` orders, read with the declared schema."""
    return write_units_ranking(spark, files.read_jsonl(spark, orders_dir, schemas.CLIENT_ORDERS), folder)


def write_units_ranking(spark: SparkSession, orders: DataFrame, folder: str) -> DataFrame:
    """Rank products by units, and write the ranking as one JSON Lines file in rank order."""
    storage.claim_run_folder(spark, folder)
    ranking = files.checkpointed(sales.product_units_ranking(orders))
    files.write_json(
        ranking.orderBy(F.desc_nulls_last("orders_count"), F.asc("product_id")),
        f"{folder}/product_units_ranking",
        single_file=True,
    )
    return ranking


def first_shard_scan(spark: SparkSession, orders_dir: str) -> DataFrame:
    """Quick-run read of only the first shard (``*00000.jsonl.gz``) of an order folder."""
    return files.read_jsonl(spark, orders_dir, schemas.CLIENT_ORDERS, first_shard=True)


def ingest_orders(spark: SparkSession, orders_dir: str, folder: str) -> DataFrame:
    """Validate ``*.jsonl.gz`` orders read with the declared schema.

    Clean rows go to a Parquet table, rows with a problem to a quarantine folder, and the
    counts per problem to a header CSV report. Returns clean and quarantined rows, read back,
    as one validated table.
    """
    storage.claim_run_folder(spark, folder)
    validated = integrity.orders_validated(files.read_jsonl(spark, orders_dir, schemas.CLIENT_ORDERS))
    staged = files.checkpointed(validated)
    staged.where(F.col("problem").isNull()).write.mode("errorifexists").parquet(f"{folder}/clean")
    staged.where(F.col("problem").isNotNull()).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    written = spark.read.schema(schemas.VALIDATED_ORDERS).parquet(f"{folder}/clean", f"{folder}/quarantine")
    files.write_csv(problem_counts(written), f"{folder}/problem_counts", single_file=True)
    return written


def problem_counts(validated: DataFrame) -> DataFrame:
    """``(problem, rows)`` over validated orders; clean rows count under ``ok``."""
    return validated.groupBy(F.coalesce("problem", F.lit("ok")).alias("problem")).agg(
        F.count(F.lit(1)).alias("rows")
    )
