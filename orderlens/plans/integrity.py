"""Joins of orders, stock and the client registry, and integrity checks on each feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import exact, month_start, parse_local_datetime, round_money
from orderlens.operators.ranking import top_k, top_k_per_group
from orderlens.operators.relational import enrich, normalized_text, orphans, reconcile
from orderlens.operators.timeline import as_of

REGISTRY_DETAILS = ["name", "gender", "country", "registration_date"]


def client_totals(orders: DataFrame, digits: int = 2) -> DataFrame:
    """``(client_id, total_transactions, total_amount, total_products)``; null client is a group."""
    return orders.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        round_money(F.sum(exact("total")), digits).alias("total_amount"),
        F.sum("quantity").alias("total_products"),
    )


def rank_best_clients(per_client: DataFrame, registry: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of :func:`client_totals`, joined to their registry details.

    The ranking is by rounded spend descending, then fewer transactions, then client id. It
    happens before the join, so a top client missing from the registry leaves fewer than ``k``
    rows and a repeated registry id gives several. The ranked side has at most ``k`` rows, so
    it is broadcast.
    """
    best = top_k(
        per_client,
        [
            F.desc_nulls_last("total_amount"),
            F.asc("total_transactions"),
            F.asc_nulls_first("client_id"),
        ],
        k,
    )
    joined = enrich(best, registry, "client_id", "id", broadcast_facts=True)
    return joined.select(
        "client_id",
        *REGISTRY_DETAILS,
        "total_transactions",
        "total_amount",
        "total_products",
    ).orderBy(F.desc_nulls_last("total_amount"), F.asc("total_transactions"), F.asc("client_id"))


def best_clients(orders: DataFrame, registry: DataFrame, k: int = 10, digits: int = 2) -> DataFrame:
    """The ``k`` clients with the highest rounded spend, joined to their registry details."""
    return rank_best_clients(client_totals(orders, digits), registry, k)


def invalid_client_orders(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """Every order row whose client id is null or unknown to the registry (not deduplicated)."""
    return orphans(orders, registry, "client_id", "id").select(
        F.col("client_id").alias("invalid_client_id"), F.col("id").alias("order_id")
    )


def orphan_client_summary(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """Per unknown client id (null as one group): order rows, distinct ids, spend and units."""
    return (
        orphans(orders, registry, "client_id", "id")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_distinct("id").alias("distinct_orders"),
            F.sum("total").alias("spend"),
            F.sum("quantity").alias("units"),
        )
    )


def registry_latest_version(log: DataFrame) -> DataFrame:
    """One row per client id: the whole record with the highest ``ingest_seq``.

    Details that the latest record lacks stay null; they are not filled from earlier ones.
    """
    columns = ["id", "name", "gender", "country", "registration_date", "ingest_seq", "received_at"]
    latest = F.max(F.struct("ingest_seq", *(c for c in columns if c != "ingest_seq"))).alias("latest")
    return log.groupBy("id").agg(latest).select(*(F.col("latest")[c].alias(c) for c in columns))


def orders_with_client_as_of(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Every order row with the client's details as they stood when it was placed.

    Of the records received by then, the one with the highest ``ingest_seq`` is in force, also if an older
    record has a later ``received_at``. Details that it lacks stay null. All three columns are null if the order
    has no known client or valid time, or precedes the client's first record.
    """
    timed = orders.withColumn("at", parse_local_datetime("timestamp"))
    version = F.struct("ingest_seq", F.col("gender").alias("client_gender"), F.col("country").alias("client_country"))
    versions = log.select(F.col("id").alias("client_id"), parse_local_datetime("received_at").alias("at"), version.alias("version"))
    return as_of(timed, versions, "client_id", "at").select(*orders.columns, "version.*")


def order_price_outliers(orders: DataFrame, factor: float = 10.0) -> DataFrame:
    """Order rows whose unit price is over ``factor`` times the product's usual price, or under its ``factor``-th part.

    The usual price is the exact lower median over the product's rows. Rows without a total or with
    a quantity of 0 or less have no unit price and are left out.
    """
    priced = orders.filter("quantity > 0 and total is not null").withColumn("unit_price", F.col("total") / F.col("quantity"))
    usual = priced.groupBy("product_id").agg(F.expr("percentile_disc(0.5) within group (order by unit_price)").alias("usual_price"))
    far = (F.col("unit_price") > factor * F.col("usual_price")) | (F.col("unit_price") * factor < F.col("usual_price"))
    return priced.join(usual, "product_id").filter(far).select(
        "id", "client_id", "product_id", "quantity", "total", "unit_price", "usual_price"
    )


def inactive_registered_clients(registry: DataFrame, orders: DataFrame) -> DataFrame:
    """Registered ids that placed no order, with how many registry rows carry each."""
    records = registry.groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    buyers = orders.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    return orphans(records, buyers, "id", "client_id").select("id", "records")


def _units_per_product(df: DataFrame, name: str) -> DataFrame:
    return (
        df.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias(name))
    )


def stock_reconciliation(stock: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Units bought against units sold per product; ``is_valid`` when stock covers sales.

    Both sides are aggregated before the join, so the join sees one row per product. With the
    default inner join only products on both sides appear; ``how="full"`` keeps all.
    """
    return reconcile(
        _units_per_product(stock, "total_bought"),
        _units_per_product(orders, "total_sold"),
        "product_id",
        how,
    )


def stock_reconciliation_full(stock: DataFrame, orders: DataFrame) -> DataFrame:
    """:func:`stock_reconciliation` over every product seen in either table."""
    return stock_reconciliation(stock, orders, how="full")


def stock_balance_by_month(stock: DataFrame, orders: DataFrame) -> DataFrame:
    """Month-end running balance per product: cumulative units bought minus units sold."""

    def monthly(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            "product_id",
            month_start(parse_local_datetime("timestamp")).alias("month"),
            F.lit(side).alias("side"),
            "quantity",
        ).where(
            F.col("month").isNotNull()
            & F.col("product_id").isNotNull()
            & F.col("quantity").isNotNull()
        )

    both = monthly(stock, "bought").unionByName(monthly(orders, "sold"))
    per_month = both.groupBy("product_id", "month").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "bought", F.col("quantity"))), F.lit(0)).alias(
            "bought"
        ),
        F.coalesce(F.sum(F.when(F.col("side") == "sold", F.col("quantity"))), F.lit(0)).alias(
            "sold"
        ),
    )
    # One row per product and active month, so each window partition stays small.
    running = Window.partitionBy("product_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return per_month.withColumn(
        "balance", F.sum(F.col("bought") - F.col("sold")).over(running)
    ).select("product_id", "month", "bought", "sold", "balance")


def client_countries(registry: DataFrame) -> DataFrame:
    """Distinct ``(id, country)`` pairs with the country trimmed and lower-cased."""
    return registry.select("id", normalized_text(F.col("country")).alias("country")).distinct()


def _spend_per_client(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.sum(exact("total")).cast("double").alias("spend"))
    )


def country_revenue(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """Order rows, distinct clients and revenue per client country.

    Orders are reduced to one row per client before the join, so the join never sees a hot
    client's rows. A client registered under two countries counts under both.
    """
    joined = _spend_per_client(orders).join(
        client_countries(registry), F.col("client_id") == F.col("id"), "inner"
    )
    return joined.groupBy("country").agg(
        F.sum("order_rows").alias("order_rows"),
        F.count(F.lit(1)).alias("clients"),
        F.sum("spend").alias("revenue"),
    )


def best_clients_by_country(orders: DataFrame, registry: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-spending registered clients in each (normalized) country."""
    countries = client_countries(registry).where(F.col("country").isNotNull())
    joined = _spend_per_client(orders).join(countries, F.col("client_id") == F.col("id"), "inner")
    ranked = top_k_per_group(
        joined,
        ["country"],
        [F.desc_nulls_last("spend"), F.asc("client_id")],
        k,
        rank_col="rank",
    )
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "client_id", "spend")


def client_registry_conflicts(registry: DataFrame) -> DataFrame:
    """Client ids recorded with at least two distinct rows, with their sorted countries."""
    versions = registry.groupBy(*registry.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("id")
        .agg(
            F.sum("_copies").alias("records"),
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("country")).alias("countries"),
        )
        .where(F.col("versions") >= 2)
    )


def corrected_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids that arrive with at least two different contents, with variant counts."""
    variants = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        variants.groupBy("id")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("variants"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
        .where(F.col("variants") >= 2)
    )


def orders_distinct(orders: DataFrame) -> DataFrame:
    """Client orders without exact re-sent copies (all columns equal, nulls equal)."""
    return orders.distinct()


# Validation checks, in the order they are applied; a row gets the first that fails.
ORDER_PROBLEMS = ("bad_timestamp", "missing_client", "bad_quantity", "missing_total")


def order_problem() -> Column:
    """The first thing that makes an order unusable, or null."""
    return (
        F.when(parse_local_datetime("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("client_id").isNull(), F.lit("missing_client"))
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))
        .when(F.col("total").isNull(), F.lit("missing_total"))
    )


def orders_validated(orders: DataFrame) -> DataFrame:
    """Typed orders: ``timestamp`` parsed into ``order_ts`` and the row's first ``problem``.

    ``problem`` is null for clean rows, so clean rows and the quarantine split on it.
    """
    return orders.select(
        "id",
        "client_id",
        "product_id",
        "quantity",
        "total",
        parse_local_datetime("timestamp").alias("order_ts"),
        order_problem().alias("problem"),
    )


def order_quality_summary(orders: DataFrame) -> DataFrame:
    """Rows and distinct order ids per validation problem (``ok`` for clean rows)."""
    return (
        orders_validated(orders)
        .withColumn("problem", F.coalesce("problem", F.lit("ok")))
        .groupBy("problem")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
    )
