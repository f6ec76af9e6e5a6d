"""Every job of the package as ``job(spark, data_dir)`` over a folder of Parquet tables.

``data_dir`` holds one ``<table>.parquet`` dataset per table (``client_orders``,
``stock_orders``, ``client_registry``, ``profiles``, ``matrix_left``, ``matrix_right``). Jobs
that write reports put them under ``output_root`` (by default a folder inside the cluster's
``spark.checkpoint.dir``), in a fresh folder per run label, and return the result as a
DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import (
    baskets,
    columns,
    drivers,
    estimates,
    exports,
    forecasts,
    history,
    integrity,
    layouts,
    loading,
    lookup_layout,
    matrices,
    profiles,
    release,
    runs,
    sales,
    stock,
    suggestions,
)
from orderlens.sources import files, storage, tables


def _run_folder(spark: SparkSession, job: str, output_root: str | None, run_id: str | None) -> str:
    root = output_root or storage.default_output_root(spark)
    return storage.claim_run_folder(spark, f"{root}/{job}/{run_id or storage.new_run_id()}")


def _csv_report(
    spark: SparkSession,
    job: str,
    result: DataFrame,
    output_root: str | None,
    run_id: str | None,
    single_file: bool = True,
) -> DataFrame:
    """Compute ``result`` once, write it as header CSV under a new run folder, return it."""
    done = files.checkpointed(result)
    folder = _run_folder(spark, job, output_root, run_id)
    files.write_csv(done, f"{folder}/{job}", single_file=single_file)
    return done


def _grouped_report(
    spark: SparkSession,
    job: str,
    result: DataFrame,
    label: str,
    output_root: str | None,
    run_id: str | None,
) -> DataFrame:
    done = files.checkpointed(result)
    folder = _run_folder(spark, job, output_root, run_id)
    files.write_by_group(done, f"{folder}/{job}", label, cluster=True)
    return done


# ---------------------------------------------------------------- sales reports


def hourly_spending(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Mean, min and max order total per hour of day; written as one header CSV file."""
    result = sales.hourly_spending(tables.client_orders(spark, data_dir))
    return _csv_report(spark, "hourly_spending", result, output_root, run_id)


def best_seller_discounts(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """10% discount prices for the ten best sellers of the last six months of data."""
    result = sales.best_seller_discounts(tables.client_orders(spark, data_dir))
    return _csv_report(spark, "best_seller_discounts", result, output_root, run_id)


def client_order_distribution(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """How many clients placed exactly N orders; written as one header CSV file."""
    result = sales.client_order_distribution(tables.client_orders(spark, data_dir))
    return _csv_report(spark, "client_order_distribution", result, output_root, run_id)


def top_products_by_weekday_items(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Ten products with most units per weekday; one CSV folder per weekday."""
    result = sales.top_products_by_weekday_items(tables.client_orders(spark, data_dir))
    return _grouped_report(
        spark, "top_products_by_weekday_items", result, "weekday", output_root, run_id
    )


def top_products_by_weekday_orders(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Ten products with most order rows per weekday; one CSV folder per weekday."""
    result = sales.top_products_by_weekday_orders(tables.client_orders(spark, data_dir))
    return _grouped_report(
        spark, "top_products_by_weekday_orders", result, "weekday", output_root, run_id
    )


def top_clients_by_month_orders(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Ten clients with most order rows per month name; one CSV folder per month."""
    result = sales.top_clients_by_month_orders(tables.client_orders(spark, data_dir))
    return _grouped_report(
        spark, "top_clients_by_month_orders", result, "month", output_root, run_id
    )


def top_clients_by_month_spent(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Ten clients with highest spend per month name; one CSV folder per month."""
    result = sales.top_clients_by_month_spent(tables.client_orders(spark, data_dir))
    return _grouped_report(spark, "top_clients_by_month_spent", result, "month", output_root, run_id)


def daily_sales_summary(spark, data_dir) -> DataFrame:
    """Order rows, distinct clients, units and revenue per calendar day."""
    return sales.daily_sales_summary(tables.client_orders(spark, data_dir))


def product_monthly_sales(spark, data_dir) -> DataFrame:
    """Units, order rows and revenue per product and calendar month."""
    return sales.product_monthly_sales(tables.client_orders(spark, data_dir))


def weekday_hour_activity(spark, data_dir) -> DataFrame:
    """Order rows, units and spend per weekday and hour of day."""
    return sales.weekday_hour_activity(tables.client_orders(spark, data_dir))


def product_price_list(spark, data_dir) -> DataFrame:
    """Average unit price per product and its 10% discounted price."""
    return sales.product_price_list(tables.client_orders(spark, data_dir))


def order_total_histogram(spark, data_dir) -> DataFrame:
    """Order rows and amount per fixed bucket of order total."""
    return sales.order_total_histogram(tables.client_orders(spark, data_dir))


def hot_product_share(spark, data_dir) -> DataFrame:
    """Twenty products with most order rows and their share of all rows."""
    return sales.hot_product_share(tables.client_orders(spark, data_dir))


def client_spend_summary(spark, data_dir) -> DataFrame:
    """Lifetime orders, units, spend and first and last order time per client."""
    return sales.client_spend_summary(tables.client_orders(spark, data_dir))


def product_basket_affinity(spark, data_dir) -> DataFrame:
    """How many baskets hold both of two products, for all pairs bought together."""
    return baskets.product_basket_affinity(tables.client_orders(spark, data_dir))


def product_stockout_spells(spark, data_dir) -> DataFrame:
    """Periods in which a product had sold more units than had been bought."""
    return stock.product_stockout_spells(tables.stock_orders(spark, data_dir), tables.client_orders(spark, data_dir))


def stock_lot_sellout(spark, data_dir) -> DataFrame:
    """When each stock order was sold out, oldest stock first."""
    return stock.stock_lot_sellout(tables.stock_orders(spark, data_dir), tables.client_orders(spark, data_dir))


def orders_with_client_as_of(spark, data_dir) -> DataFrame:
    """Every order with its client's details as they stood when it was placed."""
    return integrity.orders_with_client_as_of(tables.client_orders(spark, data_dir), tables.read_table(spark, data_dir, "client_registry_log"))


def export_compaction(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Stock orders exported to many small CSV files, which are then merged: both states."""
    folder = _run_folder(spark, "export_compaction", output_root, run_id)
    return exports.export_compaction(spark, tables.stock_orders(spark, data_dir), folder)


def retail_tables_load(spark, data_dir, root=None) -> DataFrame:
    """The raw feeds loaded into typed tables under ``root``, by default a new folder, and the stored totals."""
    root = root or _run_folder(spark, "retail_tables_load", None, None)
    log = tables.read_table(spark, data_dir, "client_registry_log")
    return loading.retail_tables_load(spark, tables.client_orders(spark, data_dir), tables.stock_orders(spark, data_dir), log, root)


def _tested_forecast(spark: SparkSession, job: str, found: tuple[DataFrame, DataFrame], output_root: str | None, run_id: str | None) -> DataFrame:
    """Write a forecast and, beside it, its ``back_test``; return the forecast."""
    forecast, back_test = found
    folder = _run_folder(spark, job, output_root, run_id)
    files.write_csv(forecast, f"{folder}/{job}")
    files.write_csv(back_test, f"{folder}/back_test", single_file=True)
    return forecast


def stock_order_proposals(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """What to order of every product for the next month."""
    found = forecasts.stock_order_proposals(tables.client_orders(spark, data_dir), tables.stock_orders(spark, data_dir))
    return _tested_forecast(spark, "stock_order_proposals", found, output_root, run_id)


def client_return_forecast(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """The chance that each client orders again within a month."""
    found = forecasts.client_return_forecast(tables.client_orders(spark, data_dir))
    return _tested_forecast(spark, "client_return_forecast", found, output_root, run_id)


def orders_shareable_release(spark, data_dir, secret: bytes | None = None, output_root=None, run_id=None) -> DataFrame:
    """Client orders without names and real client ids, written as Parquet.

    Pass the same ``secret`` to get the same client keys again. By default it is new, and forgotten afterwards.
    """
    log = tables.read_table(spark, data_dir, "client_registry_log")
    shared = release.shareable_orders(tables.client_orders(spark, data_dir), log, secret or secrets.token_bytes(32))
    folder = _run_folder(spark, "orders_shareable_release", output_root, run_id)
    shared.write.parquet(f"{folder}/orders")
    return spark.read.schema(shared.schema).parquet(f"{folder}/orders")


def client_detail_history(spark, data_dir, root=None) -> DataFrame:
    """The registry log added to the history of client details under ``root``, by default a new folder."""
    root = root or _run_folder(spark, "client_detail_history", None, None)
    return spark.read.parquet(history.add_to_history(tables.read_table(spark, data_dir, "client_registry_log"), root))


def feed_column_profile(spark, data_dir) -> DataFrame:
    """Gaps, distinct values and skew of every column of the order, stock and client feeds."""
    names = ("client_orders", "stock_orders", "client_registry", "client_registry_log")
    return columns.feed_column_profile({name: tables.read_table(spark, data_dir, name) for name in names})


def revenue_change_drivers(spark, data_dir) -> DataFrame:
    """Each month's change in revenue by prices, volumes, and products that came or went."""
    return drivers.revenue_change_drivers(tables.client_orders(spark, data_dir))


def client_product_suggestions(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Ten new products for each client; the back-test is written beside them as ``back_test``."""
    suggested, back_test = suggestions.client_product_suggestions(tables.client_orders(spark, data_dir))
    folder = _run_folder(spark, "client_product_suggestions", output_root, run_id)
    files.write_csv(suggested, f"{folder}/client_product_suggestions")
    files.write_csv(back_test, f"{folder}/back_test", single_file=True)
    return suggested


def product_demand_trend(spark, data_dir) -> DataFrame:
    """Least-squares monthly demand trend per product."""
    return sales.product_demand_trend(tables.client_orders(spark, data_dir))


def client_order_gaps(spark, data_dir) -> DataFrame:
    """Count, mean and largest gap between a client's consecutive orders."""
    return sales.client_order_gaps(tables.client_orders(spark, data_dir))


def client_monthly_cohorts(spark, data_dir) -> DataFrame:
    """Cohort retention: clients by month of first order, active in each later month."""
    return sales.client_monthly_cohorts(tables.client_orders(spark, data_dir))


def monthly_revenue_growth(spark, data_dir) -> DataFrame:
    """Order rows and revenue per calendar month with growth over the previous month."""
    return sales.monthly_revenue_growth(tables.client_orders(spark, data_dir))


def product_repeat_buyers(spark, data_dir) -> DataFrame:
    """Per product, distinct buyers and those who bought it again in another month."""
    return sales.product_repeat_buyers(tables.client_orders(spark, data_dir))


def product_repeat_purchase_rate(spark, data_dir) -> DataFrame:
    """Per product, buyers who ordered it again within 30 days."""
    return sales.product_repeat_purchase_rate(tables.client_orders(spark, data_dir))


def client_rfm_scores(spark, data_dir) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per client."""
    return sales.client_rfm_scores(tables.client_orders(spark, data_dir))


def trailing_months_orders(spark, data_dir, months: int = 6) -> DataFrame:
    """Client orders of the last ``months`` calendar months of data."""
    return sales.trailing_months(tables.client_orders(spark, data_dir), months)


# ---------------------------------------------------------------- integrity and clients


def best_clients(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Ten clients with the highest rounded spend, with registry details; one CSV file."""
    result = integrity.best_clients(
        tables.client_orders(spark, data_dir), tables.client_registry(spark, data_dir)
    )
    return _csv_report(spark, "best_clients", result, output_root, run_id)


def invalid_client_orders(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Every order row whose client is unknown; written as header CSV in parallel."""
    result = integrity.invalid_client_orders(
        tables.client_orders(spark, data_dir), tables.client_registry(spark, data_dir)
    )
    return _csv_report(spark, "invalid_client_orders", result, output_root, run_id, single_file=False)


def stock_reconciliation(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Units bought against units sold for products in both tables; header CSV."""
    result = integrity.stock_reconciliation(
        tables.stock_orders(spark, data_dir), tables.client_orders(spark, data_dir)
    )
    return _csv_report(spark, "stock_reconciliation", result, output_root, run_id, single_file=False)


def stock_reconciliation_full(spark, data_dir) -> DataFrame:
    """Units bought against units sold for every product in either table."""
    return integrity.stock_reconciliation_full(
        tables.stock_orders(spark, data_dir), tables.client_orders(spark, data_dir)
    )


def stock_balance_by_month(spark, data_dir) -> DataFrame:
    """Month-end running stock balance per product."""
    return integrity.stock_balance_by_month(
        tables.stock_orders(spark, data_dir), tables.client_orders(spark, data_dir)
    )


def orphan_client_summary(spark, data_dir) -> DataFrame:
    """Orders, ids, spend and units per client id unknown to the registry."""
    return integrity.orphan_client_summary(
        tables.client_orders(spark, data_dir), tables.client_registry(spark, data_dir)
    )


def inactive_registered_clients(spark, data_dir) -> DataFrame:
    """Registered clients who never ordered."""
    return integrity.inactive_registered_clients(
        tables.client_registry(spark, data_dir), tables.client_orders(spark, data_dir)
    )


def registry_latest_version(spark, data_dir) -> DataFrame:
    """The latest record of every client, to join against instead of all versions."""
    return integrity.registry_latest_version(tables.read_table(spark, data_dir, "client_registry_log"))


def order_price_outliers(spark, data_dir) -> DataFrame:
    """Orders whose unit price is more than ten times off the product's usual price."""
    return integrity.order_price_outliers(tables.client_orders(spark, data_dir))


def client_registry_conflicts(spark, data_dir) -> DataFrame:
    """Client ids recorded more than once with differing details."""
    return integrity.client_registry_conflicts(tables.client_registry(spark, data_dir))


def corrected_order_ids(spark, data_dir) -> DataFrame:
    """Order ids that arrive more than once with different contents."""
    return integrity.corrected_order_ids(tables.client_orders(spark, data_dir))


def orders_distinct(spark, data_dir) -> DataFrame:
    """Client orders without exact re-sent copies."""
    return integrity.orders_distinct(tables.client_orders(spark, data_dir))


def country_revenue(spark, data_dir) -> DataFrame:
    """Order rows, distinct clients and revenue per client country."""
    return integrity.country_revenue(
        tables.client_orders(spark, data_dir), tables.client_registry(spark, data_dir)
    )


def best_clients_by_country(spark, data_dir) -> DataFrame:
    """Three highest-spending registered clients per country."""
    return integrity.best_clients_by_country(
        tables.client_orders(spark, data_dir), tables.client_registry(spark, data_dir)
    )


def order_quality_summary(spark, data_dir) -> DataFrame:
    """Raw client orders counted by their first validation problem."""
    return integrity.order_quality_summary(tables.client_orders(spark, data_dir))


def orders_for_client(spark, data_dir, client: int | None = None) -> DataFrame:
    """One client's orders by null-safe equality; the default selects orders without client."""
    from orderlens.operators.ranking import where_equal

    return where_equal(tables.client_orders(spark, data_dir), "client_id", client)


# ---------------------------------------------------------------- estimates


def approx_distinct_clients_per_product(spark, data_dir) -> DataFrame:
    """Estimated distinct buying clients per product, from HLL sketches."""
    return estimates.approx_distinct_clients_per_product(tables.client_orders(spark, data_dir))


def approx_daily_active_clients(spark, data_dir) -> DataFrame:
    """Estimated distinct clients ordering on each calendar day."""
    return estimates.approx_daily_active_clients(tables.client_orders(spark, data_dir))


def approx_top_products(spark, data_dir) -> DataFrame:
    """Products holding at least 1% of order rows, from one frequent-items pass."""
    return estimates.approx_top_products(tables.client_orders(spark, data_dir))


def approx_total_percentiles_by_hour(spark, data_dir) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order total per hour."""
    return estimates.approx_total_percentiles_by_hour(tables.client_orders(spark, data_dir))


def order_sample(spark, data_dir, fraction: float = 0.001, seed: int = 20170101) -> DataFrame:
    """Reproducible sample of about one order row in a thousand."""
    return estimates.order_sample(tables.client_orders(spark, data_dir), fraction, seed)


# ---------------------------------------------------------------- matrices


def matrix_to_entries(spark, data_dir) -> DataFrame:
    """The left matrix as coordinate entries."""
    return matrices.matrix_to_entries(tables.matrix_left(spark, data_dir))


def matrix_entries_to_wide(spark, data_dir) -> DataFrame:
    """The left matrix's entries pivoted back to zero-filled wide rows."""
    return matrices.matrix_entries_to_wide(tables.matrix_left(spark, data_dir))


def matrix_multiply_entries(spark, data_dir) -> DataFrame:
    """Left times right matrix in coordinate form."""
    return matrices.matrix_multiply_entries(
        tables.matrix_left(spark, data_dir), tables.matrix_right(spark, data_dir)
    )


def matrix_low_rank(spark, data_dir) -> DataFrame:
    """The left matrix's closest approximation of rank 10."""
    return matrices.matrix_low_rank(tables.matrix_left(spark, data_dir))


def matrix_gram(spark, data_dir) -> DataFrame:
    """Gram matrix of the left matrix."""
    return matrices.matrix_gram(tables.matrix_left(spark, data_dir))


def matrix_power_iteration(spark, data_dir) -> DataFrame:
    """Dominant eigenpair of the left matrix's Gram matrix."""
    return files.checkpointed(matrices.matrix_power_iteration(tables.matrix_left(spark, data_dir)))


def matrix_csv_roundtrip(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """The left matrix written as headerless CSV and read back with inferred types."""
    folder = _run_folder(spark, "matrix_csv_roundtrip", output_root, run_id)
    return matrices.matrix_csv_roundtrip(spark, tables.matrix_left(spark, data_dir), f"{folder}/matrix")


# ---------------------------------------------------------------- profiles


def profile_image_metadata(spark, data_dir) -> DataFrame:
    """Profiles with the header of their embedded image added as nested metadata."""
    return profiles.profile_image_metadata(tables.profiles(spark, data_dir))


def image_format_summary(spark, data_dir) -> DataFrame:
    """Profile images counted by header magic and readability."""
    return profiles.image_format_summary(tables.profiles(spark, data_dir))


def profile_damaged_images(spark, data_dir) -> DataFrame:
    """Profiles whose image is unreadable or cut off."""
    return profiles.profile_damaged_images(tables.profiles(spark, data_dir))


def profile_images_converted(spark, data_dir) -> DataFrame:
    """The undamaged profile images as plain red, green and blue bytes."""
    return profiles.profile_images_converted(tables.profiles(spark, data_dir))


def profile_phone_directory(spark, data_dir) -> DataFrame:
    """One row per listed phone number with the owner's names."""
    return profiles.profile_phone_directory(tables.profiles(spark, data_dir))


def profiles_by_state(spark, data_dir) -> DataFrame:
    """Profile counts, living profiles and mean age per state."""
    return profiles.profiles_by_state(tables.profiles(spark, data_dir))


def profiles_json_roundtrip(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Profiles written as JSON Lines in parallel and read back with the declared schema."""
    folder = _run_folder(spark, "profiles_json_roundtrip", output_root, run_id)
    return profiles.profiles_json_roundtrip(spark, tables.profiles(spark, data_dir), f"{folder}/profiles")


# ---------------------------------------------------------------- layouts


def partition_size_profile(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Rows per partition of client orders under five layouts; one CSV report per layout."""
    folder = _run_folder(spark, "partition_size_profile", output_root, run_id)
    return layouts.write_layout_reports(tables.client_orders(spark, data_dir), folder)


def orders_two_key_layout(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Orders stored so that one client or one product is found in few files, and how few."""
    folder = _run_folder(spark, "orders_two_key_layout", output_root, run_id)
    return lookup_layout.orders_two_key_layout(spark, tables.client_orders(spark, data_dir), f"{folder}/orders")


def client_range_layout_check(spark, data_dir) -> DataFrame:
    """Client orders in 15 client ranges: every client in one partition, no overlaps."""
    return layouts.client_range_layout_check(tables.client_orders(spark, data_dir))


def product_month_range_layout_check(spark, data_dir) -> DataFrame:
    """Client orders in 15 (product, month) ranges: every pair in one partition."""
    return layouts.product_month_range_layout_check(tables.client_orders(spark, data_dir))


# ---------------------------------------------------------------- whole runs


def calendar_rankings_run(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Four calendar rankings from one read of orders, one folder per label; a manifest."""
    root = output_root or storage.default_output_root(spark)
    folder = f"{root}/calendar_rankings_run/{run_id or storage.new_run_id()}"
    return runs.calendar_rankings_run(spark, tables.client_orders(spark, data_dir), folder)


def sales_insights_run(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Hourly spending, discounts and order distribution from one read; a manifest."""
    root = output_root or storage.default_output_root(spark)
    folder = f"{root}/sales_insights_run/{run_id or storage.new_run_id()}"
    return runs.sales_insights_run(spark, tables.client_orders(spark, data_dir), folder)


def versioned_run_write(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Stock orders written under a run label, and a refused second write to the same label."""
    root = output_root or storage.default_output_root(spark)
    return runs.versioned_run_write(
        spark,
        tables.stock_orders(spark, data_dir),
        f"{root}/versioned_run_write",
        run_id or storage.new_run_id(),
    )


def orders_weekday_folders(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """All orders written into one folder per weekday; rows per folder."""
    folder = _run_folder(spark, "orders_weekday_folders", output_root, run_id)
    return runs.orders_weekday_folders(spark, tables.client_orders(spark, data_dir), f"{folder}/orders")


# ---------------------------------------------------------------- streams

ORDERS_FILE = "client_orders.parquet"
STOCK_FILE = "stock_orders.parquet"


def _stream_setup(spark, job, data_dir, output_root, run_id):
    from orderlens.sources import schemas
    from orderlens.streaming.io import table_stream

    folder = _run_folder(spark, job, output_root, run_id)
    orders = table_stream(spark, data_dir, schemas.CLIENT_ORDERS, ORDERS_FILE)
    return folder, orders


def streaming_product_units(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Units per product kept current over orders arriving as a stream."""
    from orderlens.streaming import io, reports

    folder, orders = _stream_setup(spark, "streaming_product_units", data_dir, output_root, run_id)
    io.run_available(reports.product_units(orders, f"{folder}/result", f"{folder}/_checkpoint"))
    return io.read_latest(spark, f"{folder}/result", "product_id bigint, orders_count bigint")


def streaming_hourly_spending(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Hourly mean, minimum and maximum order total over a stream of orders."""
    from orderlens.streaming import io, reports

    folder, orders = _stream_setup(spark, "streaming_hourly_spending", data_dir, output_root, run_id)
    io.run_available(reports.hourly_spending(orders, f"{folder}/result", f"{folder}/_checkpoint"))
    return io.read_latest(
        spark,
        f"{folder}/result",
        "hour string, average_spending double, min_spending double, max_spending double",
    )


def streaming_top_products_by_weekday(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Ten products with most units per weekday, kept current over a stream."""
    from orderlens.streaming import io, reports

    folder, orders = _stream_setup(spark, "streaming_top_products_by_weekday", data_dir, output_root, run_id)
    io.run_available(reports.top_products_by_weekday(orders, f"{folder}/result", f"{folder}/_checkpoint"))
    return io.read_latest(spark, f"{folder}/result", "product_id bigint, weekday string, total_items bigint")


def streaming_stock_balance(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Units bought against units sold per product from two streams."""
    from orderlens.sources import schemas
    from orderlens.streaming import io, reports

    folder, orders = _stream_setup(spark, "streaming_stock_balance", data_dir, output_root, run_id)
    stock = io.table_stream(spark, data_dir, schemas.STOCK_ORDERS, STOCK_FILE)
    io.run_available(reports.stock_balance(stock, orders, f"{folder}/result", f"{folder}/_checkpoint"))
    return io.read_latest(
        spark, f"{folder}/result", "product_id bigint, total_bought bigint, total_sold bigint, is_valid boolean"
    )


def streaming_invalid_client_orders(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Orders with unknown clients, flagged as they arrive."""
    from orderlens.streaming import io, reports

    folder, orders = _stream_setup(spark, "streaming_invalid_client_orders", data_dir, output_root, run_id)
    registry = tables.client_registry(spark, data_dir)
    io.run_available(
        reports.invalid_client_orders(orders, registry, f"{folder}/result", f"{folder}/_checkpoint")
    )
    return spark.read.schema("invalid_client_id bigint, order_id string").parquet(f"{folder}/result")


def streaming_distinct_orders(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Each order id emitted once from a stream of orders."""
    from orderlens.sources import schemas
    from orderlens.streaming import io, reports

    folder, orders = _stream_setup(spark, "streaming_distinct_orders", data_dir, output_root, run_id)
    io.run_available(reports.distinct_orders(orders, f"{folder}/result", f"{folder}/_checkpoint"))
    return spark.read.schema(schemas.CLIENT_ORDERS).parquet(f"{folder}/result")


def streaming_orders_ingest(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Orders validated into a clean table and a quarantine as they arrive."""
    from orderlens.sources import schemas
    from orderlens.streaming import io, reports

    folder, orders = _stream_setup(spark, "streaming_orders_ingest", data_dir, output_root, run_id)
    io.run_available(reports.ingest_orders(orders, folder, f"{folder}/_checkpoint"))
    clean = io.read_all_batches(spark, f"{folder}/clean", schemas.VALIDATED_ORDERS)
    quarantine = io.read_all_batches(spark, f"{folder}/quarantine", schemas.VALIDATED_ORDERS)
    return clean.unionByName(quarantine)


def streaming_client_spend_upsert(spark, data_dir, output_root=None, run_id=None) -> DataFrame:
    """Client totals table upserted from each batch of arriving orders."""
    from orderlens.streaming import io, reports

    folder, orders = _stream_setup(spark, "streaming_client_spend_upsert", data_dir, output_root, run_id)
    io.run_available(reports.client_spend_upsert(spark, orders, f"{folder}/table", f"{folder}/_checkpoint"))
    return io.read_keyed_table(
        spark,
        f"{folder}/table",
        "client_id bigint, orders bigint, units bigint, spend double, "
        "first_order timestamp_ntz, last_order timestamp_ntz",
    )
