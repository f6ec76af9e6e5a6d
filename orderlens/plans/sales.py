"""Sales reports over client orders: rankings, calendar top lists, spend and pricing.

Every function takes the raw client orders (``id, client_id, product_id, quantity, total,
timestamp``) and returns a new DataFrame. Order times are text; each report parses them with
:func:`orderlens.functions.parse_local_datetime`, and rows whose time is needed but invalid
are left out (or form a null group where a report says so).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    hour_label,
    minus_months,
    month_name,
    month_start,
    parse_local_datetime,
    safe_ratio,
    scale_money,
    weekday_name,
)
from orderlens.functions.money import exact
from orderlens.operators.layout import in_pieces
from orderlens.operators.ranking import top_k, top_k_per_group
from orderlens.operators.relational import global_max, totals, value_stats


def with_order_ts(orders: DataFrame, name: str = "order_ts") -> DataFrame:
    return orders.withColumn(name, parse_local_datetime("timestamp"))


def product_units_ranking(orders: DataFrame) -> DataFrame:
    """Units sold per product, most first (``orders_count`` counts units, not orders).

    Null quantities are skipped, zero and negative corrections count as they are, and a
    product whose quantities are all null gets a null count, ranked last.
    """
    return totals(orders, "product_id", "quantity", "orders_count").orderBy(
        F.desc_nulls_last("orders_count"), F.asc("product_id")
    )


def _weekday_orders(orders: DataFrame) -> DataFrame:
    ts = parse_local_datetime("timestamp")
    return orders.select(
        "product_id", "quantity", weekday_name(ts).alias("weekday")
    ).where(F.col("weekday").isNotNull())


def rank_weekday_items(per_weekday_product: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of ``(weekday, product_id, total_items)`` per weekday, ties to lower product id."""
    top = top_k_per_group(
        per_weekday_product, ["weekday"], [F.desc_nulls_last("total_items"), F.asc("product_id")], k
    )
    return top.select("product_id", "weekday", "total_items")


def rank_weekday_orders(per_weekday_product: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of ``(weekday, product_id, total_orders)`` per weekday, ties to lower product id."""
    top = top_k_per_group(
        per_weekday_product, ["weekday"], [F.desc("total_orders"), F.asc("product_id")], k
    )
    return top.select("product_id", "weekday", "total_orders")


def rank_month_orders(per_month_client: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of ``(month, client_id, total_orders)`` per month, ties to lower id, null first."""
    top = top_k_per_group(
        per_month_client, ["month"], [F.desc("total_orders"), F.asc_nulls_first("client_id")], k
    )
    return top.select("client_id", "month", "total_orders")


def rank_month_spent(per_month_client: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of ``(month, client_id, total_spent)`` per month, null spend last."""
    top = top_k_per_group(
        per_month_client,
        ["month"],
        [F.desc_nulls_last("total_spent"), F.asc_nulls_first("client_id")],
        k,
    )
    return top.select("client_id", "month", "total_spent")


def top_products_by_weekday_items(orders: DataFrame, k: int = 10) -> DataFrame:
    """For each weekday, the ``k`` products with most units sold (ties: lower product id)."""
    agg = _weekday_orders(orders).groupBy("weekday", "product_id").agg(
        F.sum("quantity").alias("total_items")
    )
    return rank_weekday_items(agg, k)


def top_products_by_weekday_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """For each weekday, the ``k`` products with most order rows (ties: lower product id)."""
    agg = _weekday_orders(orders).groupBy("weekday", "product_id").agg(
        F.count(F.lit(1)).alias("total_orders")
    )
    return rank_weekday_orders(agg, k)


def _month_orders(orders: DataFrame) -> DataFrame:
    ts = parse_local_datetime("timestamp")
    return orders.select("client_id", "total", month_name(ts).alias("month")).where(
        F.col("month").isNotNull()
    )


def top_clients_by_month_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """For each month name (years pooled), the ``k`` clients with most order rows.

    A null client id is one group and competes like any client; ties go to the lower id,
    null first.
    """
    agg = _month_orders(orders).groupBy("month", "client_id").agg(
        F.count(F.lit(1)).alias("total_orders")
    )
    return rank_month_orders(agg, k)


def top_clients_by_month_spent(orders: DataFrame, k: int = 10) -> DataFrame:
    """For each month name (years pooled), the ``k`` clients with the highest unrounded spend."""
    agg = _month_orders(orders).groupBy("month", "client_id").agg(
        F.sum(exact("total")).cast("double").alias("total_spent")
    )
    return rank_month_spent(agg, k)


def hourly_spending(orders: DataFrame, digits: int = 2) -> DataFrame:
    """Mean (rounded half-to-even), minimum and maximum order total per hour ``"00"``-``"23"``.

    Rows with an invalid time form one group with a null hour. Sorted by mean, ascending.
    """
    ts = parse_local_datetime("timestamp")
    stats = value_stats(orders.select(hour_label(ts).alias("hour"), "total"), "hour", "total", digits)
    return stats.select(
        "hour",
        F.col("mean").alias("average_spending"),
        F.col("min").alias("min_spending"),
        F.col("max").alias("max_spending"),
    ).orderBy(F.asc("average_spending"), F.asc("hour"))


def latest_order_time(orders: DataFrame) -> Column:
    """The latest valid order time, as a scalar subquery evaluated once per query."""
    return global_max(orders, parse_local_datetime("timestamp"))


def trailing_months(
    orders: DataFrame, months: int = 6, latest: Column | datetime.datetime | None = None
) -> DataFrame:
    """Orders at or after (latest order time - ``months`` calendar months), plus ``order_ts``.

    The anchor is the data, not the clock: the latest valid order time. The cutoff keeps the
    time of day and clamps the day to the month's end (Aug 31 gives Feb 28). ``latest`` may be
    passed in when several reports share one anchor.
    """
    anchor = latest_order_time(orders) if latest is None else latest
    if isinstance(anchor, datetime.datetime):
        # As ISO text, so the wall-clock value reaches Spark without any time-zone shift.
        anchor = F.lit(anchor.isoformat()).cast("timestamp_ntz")
    cutoff = minus_months(anchor, months)
    return with_order_ts(orders).where(F.col("order_ts") >= cutoff)


def price_best_sellers(
    per_product: DataFrame, k: int = 10, factor: float = 0.9, digits: int = 2
) -> DataFrame:
    """Discount prices for the ``k`` products with most units.

    Takes ``(product_id, total_items_sold, total_registered_sales, revenue)`` with revenue as
    an exact decimal. Chosen by units descending (ties: lower product id), presented by units
    ascending.
    """
    best = top_k(per_product, [F.desc_nulls_last("total_items_sold"), F.asc("product_id")], k)
    unit = F.bround(safe_ratio(F.col("revenue"), F.col("total_items_sold")), digits)
    return (
        best.withColumn("new_unit_product_price", scale_money(unit, factor, digits))
        .withColumn("unit_product_price", unit.cast("double"))
        .select(
            "product_id",
            "total_items_sold",
            "total_registered_sales",
            "unit_product_price",
            "new_unit_product_price",
        )
        .orderBy(F.asc("total_items_sold"), F.asc("product_id"))
    )


def best_seller_discounts(
    orders: DataFrame,
    months: int = 6,
    k: int = 10,
    factor: float = 0.9,
    digits: int = 2,
    latest: Column | datetime.datetime | None = None,
) -> DataFrame:
    """Discounted unit prices for the ``k`` best-selling products of the last ``months``.

    Unit price is revenue / units rounded half-to-even (null when units are 0 or null); the
    new price is the rounded unit price times ``factor``, rounded again.
    """
    recent = trailing_months(orders, months, latest)
    per_product = recent.groupBy("product_id").agg(
        F.sum("quantity").alias("total_items_sold"),
        F.count(F.lit(1)).alias("total_registered_sales"),
        F.sum(exact("total")).alias("revenue"),
    )
    return price_best_sellers(per_product, k, factor, digits)


def distribution_from_counts(per_client: DataFrame) -> DataFrame:
    """``(purchases_count, clients_count)`` from ``(client_id, purchases_count)``."""
    return (
        per_client.groupBy("purchases_count")
        .agg(F.count("client_id").alias("clients_count"))
        .orderBy(F.asc("clients_count"), F.asc("purchases_count"))
    )


def client_order_distribution(orders: DataFrame) -> DataFrame:
    """How many clients placed exactly N orders, for each N that occurs.

    Rows with a null client form one pseudo-client whose N appears but adds 0 clients.
    Sorted by ``clients_count`` ascending.
    """
    per_client = orders.groupBy("client_id").agg(F.count(F.lit(1)).alias("purchases_count"))
    return distribution_from_counts(per_client)


def daily_sales_summary(orders: DataFrame) -> DataFrame:
    """Order rows, distinct clients, units and revenue per calendar day of valid order time."""
    return (
        orders.select(
            F.to_date(parse_local_datetime("timestamp")).alias("day"),
            "client_id",
            "quantity",
            "total",
        )
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_distinct("client_id").alias("clients"),
            F.sum("quantity").alias("units"),
            F.sum("total").alias("revenue"),
        )
    )


def product_monthly_sales(orders: DataFrame) -> DataFrame:
    """Units, order rows and revenue per product and calendar month (years kept apart)."""
    return (
        orders.select(
            "product_id",
            month_start(parse_local_datetime("timestamp")).alias("month"),
            "quantity",
            "total",
        )
        .where(F.col("month").isNotNull())
        .groupBy("product_id", "month")
        .agg(
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("order_rows"),
            F.sum("total").alias("revenue"),
        )
    )


def weekday_hour_activity(orders: DataFrame) -> DataFrame:
    """Order rows, units and spend for each weekday and hour of day (0-23) with orders."""
    ts = parse_local_datetime("timestamp")
    return (
        orders.select(
            weekday_name(ts).alias("weekday"), F.hour(ts).alias("hour"), "quantity", "total"
        )
        .where(F.col("weekday").isNotNull())
        .groupBy("weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.sum("quantity").alias("units"),
            F.sum("total").alias("spend"),
        )
    )


def product_price_list(orders: DataFrame, factor: float = 0.9, digits: int = 2) -> DataFrame:
    """Average unit price per product over all orders, and the price after the discount."""
    per_product = orders.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(exact("total")).alias("_revenue")
    )
    unit = F.bround(safe_ratio(F.col("_revenue"), F.col("units")), digits)
    return per_product.select(
        "product_id",
        "units",
        unit.cast("double").alias("unit_price"),
        scale_money(unit, factor, digits).alias("discounted_price"),
    )


# Lower bounds of the order-total buckets; the last bucket is open-ended.
TOTAL_BUCKET_BOUNDS = (0.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0, 5000.0)


def order_total_histogram(orders: DataFrame, bounds=TOTAL_BUCKET_BOUNDS) -> DataFrame:
    """Order rows and amount per bucket of order total.

    A bucket holds totals from its lower bound up to, not including, the next bound. Negative
    totals form a bucket with a null bound; null totals one with a null bound and ``is_null``.
    """
    total = F.col("total")
    bucket = F.lit(None).cast("double")
    for b in bounds:  # later (higher) bounds take precedence
        bucket = F.when(total >= F.lit(b), F.lit(b)).otherwise(bucket)
    return (
        orders.select(bucket.alias("lower_bound"), total.isNull().alias("is_null"), "total")
        .groupBy("lower_bound", "is_null")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("total").alias("amount"))
    )


def hot_product_share(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with most order rows, their share of all rows and the running share."""
    per_product = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("order_rows"))
    # The row total is summed from the per-product counts, so the scan and its exchange are
    # shared with the ranking instead of read again.
    n = per_product.agg(F.sum("order_rows")).scalar()
    best = top_k(per_product, [F.desc("order_rows"), F.asc("product_id")], k)
    # The window runs over at most k rows, after the limit.
    w = Window.orderBy(F.desc("order_rows"), F.asc("product_id"))
    share = F.col("order_rows") / n
    return best.select(
        F.row_number().over(w).alias("rank"),
        "product_id",
        "order_rows",
        share.alias("share"),
    ).withColumn(
        "cumulative_share",
        F.sum("share").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)),
    )


def client_spend_summary(orders: DataFrame) -> DataFrame:
    """Lifetime orders, units, spend and first and last valid order time per known client id.

    Spend is summed exactly, so the same orders give the same total however they are batched.
    """
    return (
        with_order_ts(orders)
        .where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum(exact("total")).cast("double").alias("spend"),
            F.min("order_ts").alias("first_order"),
            F.max("order_ts").alias("last_order"),
        )
    )


def months_since(ts: Column, year: int = 2017) -> Column:
    """Whole calendar months from January of ``year`` (January is 0)."""
    return (F.year(ts) - F.lit(year)) * 12 + F.month(ts) - 1


def product_demand_trend(orders: DataFrame, base_year: int = 2017) -> DataFrame:
    """Least-squares line of monthly units per product, ``units = intercept + slope * t``.

    ``t`` counts months from January of ``base_year``. Months without orders between a
    product's first and last active month count as 0 units. Their sums are added in closed
    form, so no zero rows are generated. With one month the slope is null.
    """
    ts = parse_local_datetime("timestamp")
    monthly = (
        orders.select("product_id", months_since(ts, base_year).alias("t"), "quantity")
        .where(F.col("t").isNotNull())
        .groupBy("product_id", "t")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("y"))
    )
    per_product = monthly.groupBy("product_id").agg(
        F.min("t").alias("a"),
        F.max("t").alias("b"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    n = b - a + 1
    st = (a + b) * n / 2

    def squares_to(x: Column) -> Column:
        return x * (x + 1) * (2 * x + 1) / 6

    stt = squares_to(b) - squares_to(a - 1)
    slope = (n * F.col("sty") - st * F.col("sy")) / (n * stt - st * st)
    slope = F.when(n > 1, slope)
    intercept = F.when(n > 1, (F.col("sy") - slope * st) / n).otherwise(F.col("sy"))
    return per_product.select(
        "product_id",
        n.cast("int").alias("months"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )


def client_order_gaps(orders: DataFrame) -> DataFrame:
    """Count, mean and largest gap in days between a client's consecutive distinct order times.

    The mean needs no ordering: the gaps telescope to (last - first) / count. The largest gap
    is found in two levels so that a very active client is never sorted in one task: first
    within each (client, day), then across that client's days, comparing a day's first order
    with the previous day's last. Repeated times need no separate distinct step: sorted within
    the day, a repeat is a zero gap, so a day's distinct times are one plus its positive gaps.
    Both levels are laid out in pieces of a fixed size, since they sort and group in memory.
    """
    rows = orders.count()
    times = (
        with_order_ts(orders)
        .where(F.col("order_ts").isNotNull() & F.col("client_id").isNotNull())
        .select("client_id", "order_ts", F.to_date("order_ts").alias("day"))
    )
    in_day = Window.partitionBy("client_id", "day").orderBy("order_ts")
    gap_us = F.timestamp_diff("MICROSECOND", F.lag("order_ts").over(in_day), F.col("order_ts"))
    days = (
        in_pieces(times, rows, "client_id", "day")
        .withColumn("gap_us", gap_us)
        .groupBy("client_id", "day")
        .agg(
            F.min("order_ts").alias("first_ts"),
            F.max("order_ts").alias("last_ts"),
            F.max("gap_us").alias("max_in_day"),
            (F.count(F.when(F.col("gap_us") > 0, F.lit(1))) + 1).alias("times"),
        )
    )
    across = Window.partitionBy("client_id").orderBy("day")
    between = F.timestamp_diff("MICROSECOND", F.lag("last_ts").over(across), F.col("first_ts"))
    per_day = in_pieces(days, rows, "client_id").withColumn("max_gap_us", F.greatest("max_in_day", between))
    us_per_day = 86400.0 * 1e6
    return (
        per_day.groupBy("client_id")
        .agg(
            (F.sum("times") - 1).alias("gaps"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("max_gap_us").alias("max_gap_us"),
        )
        .where(F.col("gaps") >= 1)
        .select(
            "client_id",
            "gaps",
            (
                F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts"))
                / F.col("gaps")
                / us_per_day
            ).alias("mean_gap_days"),
            (F.col("max_gap_us") / us_per_day).alias("max_gap_days"),
        )
    )


def client_monthly_cohorts(orders: DataFrame) -> DataFrame:
    """Clients grouped by month of first order, counted as active in each later month.

    Works on distinct (client, month) pairs, at most one per client and month, so a very
    active client never makes a large group.
    """
    active = (
        orders.select("client_id", month_start(parse_local_datetime("timestamp")).alias("month"))
        .where(F.col("client_id").isNotNull() & F.col("month").isNotNull())
        .distinct()
    )
    with_cohort = active.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("client_id"))
    )
    offsets = with_cohort.select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("offset"),
        "client_id",
    )
    counts = offsets.groupBy("cohort", "offset").agg(F.count(F.lit(1)).alias("active_clients"))
    sizes = (
        offsets.where(F.col("offset") == 0)
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    return counts.join(sizes, "cohort").select("cohort", "offset", "active_clients", "cohort_size")


def monthly_revenue_growth(orders: DataFrame) -> DataFrame:
    """Order rows and revenue per calendar month, with growth over the previous month.

    Months come from valid order times (years kept apart). ``growth`` is
    ``(revenue - previous) / previous`` against the closest earlier month with orders; it is
    null for the first month and when the previous revenue is zero or null. Revenue is summed
    exactly. The window runs over one row per month, after the aggregation.
    """
    monthly = (
        orders.select(month_start(parse_local_datetime("timestamp")).alias("month"), "total")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.sum(exact("total")).alias("_revenue"))
    )
    previous = F.lag("_revenue").over(Window.orderBy("month"))
    return monthly.select(
        "month",
        "order_rows",
        F.col("_revenue").cast("double").alias("revenue"),
        previous.cast("double").alias("previous_revenue"),
        safe_ratio(F.col("_revenue") - previous, previous).cast("double").alias("growth"),
    )


def product_repeat_buyers(orders: DataFrame) -> DataFrame:
    """Per product: distinct known buyers, buyers who came back in another month, and the rate.

    A repeat buyer ordered the product in at least two different calendar months (valid order
    times only; years kept apart). Works on distinct (product, client, month) triples, so a hot
    product or client never puts its raw rows into one group.
    """
    triples = (
        orders.select(
            "product_id", "client_id", month_start(parse_local_datetime("timestamp")).alias("month")
        )
        .where(F.col("client_id").isNotNull() & F.col("month").isNotNull())
        .distinct()
    )
    per_buyer = triples.groupBy("product_id", "client_id").agg(F.count(F.lit(1)).alias("months"))
    return per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("months") >= 2, F.lit(1))).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


RFM_QUANTILES = (0.2, 0.4, 0.6, 0.8)


def client_rfm_measures(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per known client with a valid order time.

    ``recency_days`` counts whole days from the client's last order to the latest order in the
    data (a scalar subquery), ``frequency`` is the client's order rows and ``monetary`` the
    exact sum of its non-null totals.
    """
    valid = with_order_ts(orders).where(F.col("client_id").isNotNull() & F.col("order_ts").isNotNull())
    latest = global_max(valid, F.col("order_ts"))
    per_client = valid.groupBy("client_id").agg(
        F.max("order_ts").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(exact("total")), F.lit(0)).cast("double").alias("monetary"),
    )
    return per_client.select(
        "client_id",
        F.datediff(F.to_date(latest), F.to_date("_last")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def client_rfm_scores(orders: DataFrame, quantiles=RFM_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """RFM segmentation: each client scored 1-5 on recency, frequency and monetary value.

    Score boundaries are approximate quintiles over all clients, from one aggregate over the
    per-client table, used as a scalar subquery (one row of three small arrays). A higher
    score is better: more recent, more frequent, more spent. ``segment`` joins the three
    digits, e.g. ``"545"``.
    """
    measures = client_rfm_measures(orders)
    qs = list(quantiles)
    cuts = measures.select(
        F.struct(
            F.percentile_approx("recency_days", qs, accuracy).alias("r"),
            F.percentile_approx("frequency", qs, accuracy).alias("f"),
            F.percentile_approx("monetary", qs, accuracy).alias("m"),
        )
    ).scalar()

    def above(value: str, cut: str) -> Column:
        """How many cut points lie strictly below the value (0..len(qs))."""
        count = F.lit(0)
        for i in range(len(qs)):
            count = count + F.when(F.col(value) > cuts.getField(cut)[i], 1).otherwise(0)
        return count

    scored = measures.select(
        "client_id",
        "recency_days",
        "frequency",
        "monetary",
        (F.lit(len(qs) + 1) - above("recency_days", "r")).cast("int").alias("r_score"),
        (above("frequency", "f") + 1).cast("int").alias("f_score"),
        (above("monetary", "m") + 1).cast("int").alias("m_score"),
    )
    return scored.withColumn(
        "segment",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )


def product_repeat_purchase_rate(orders: DataFrame, days: int = 30) -> DataFrame:
    """Per product: known buyers, buyers who ordered it again within ``days``, and the rate.

    A buyer repeats when two of its distinct order times for the product are at most ``days``
    apart (valid times only). Times are grouped into ``days``-long buckets, so any two in one
    bucket are close enough; across buckets only neighbours can be, through the earlier
    bucket's last time and the later bucket's first. So each (product, client) needs only
    per-bucket counts and extremes, from partial aggregation, never its raw rows in one task.
    """
    span_us = F.lit(int(days) * 86_400_000_000)
    ts = parse_local_datetime("timestamp")
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    valid = orders.select(
        "product_id", "client_id", ts.alias("order_ts")
    ).where(F.col("client_id").isNotNull() & F.col("order_ts").isNotNull())
    bucket = F.floor(F.timestamp_diff("MICROSECOND", base, F.col("order_ts")) / span_us)
    per_bucket = valid.groupBy("product_id", "client_id", bucket.alias("bucket")).agg(
        F.count_distinct("order_ts").alias("times"),
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
    )
    # One row per bucket a client used, so the window stays small for every client.
    w = Window.partitionBy("product_id", "client_id").orderBy("bucket")
    previous_last = F.lag("last_ts").over(w)
    previous_bucket = F.lag("bucket").over(w)
    close_to_previous = (F.col("bucket") == previous_bucket + 1) & (
        F.timestamp_diff("MICROSECOND", previous_last, F.col("first_ts")) <= span_us
    )
    flagged = per_bucket.withColumn(
        "repeat", (F.col("times") >= 2) | F.coalesce(close_to_previous, F.lit(False))
    )
    per_buyer = flagged.groupBy("product_id", "client_id").agg(F.max("repeat").alias("repeat"))
    return per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("repeat"), F.lit(1))).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
