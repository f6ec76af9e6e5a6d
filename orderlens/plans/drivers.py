"""What moves revenue from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_start, parse_local_datetime
from orderlens.functions.money import exact


def revenue_change_drivers(orders: DataFrame) -> DataFrame:
    """Each month's change in revenue, split into new and lost products, volumes and prices.

    Only months whose preceding calendar month has sales too are compared. The four parts add up to
    ``revenue_change``. Orders without a valid time, a total or a positive quantity are left out.

    Every product's month is counted twice, as itself and as the one before the next. So one grouping brings
    both months together, and neither orders nor months are joined.
    """
    monthly = (
        orders.select("product_id", month_start(parse_local_datetime("timestamp")).alias("month"), "quantity", "total")
        .filter("month is not null and quantity > 0 and total is not null")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"), F.sum(exact("total")).alias("revenue"))
    )
    own = F.struct("month", "units", "revenue", F.lit(False).alias("past"))
    next_month = F.struct(F.add_months("month", 1).alias("month"), "units", "revenue", F.lit(True).alias("past"))
    of = lambda column, past: F.sum(F.when(F.col("past") == past, F.col(column)))
    both = (
        monthly.select("product_id", F.inline(F.array(own, next_month)))
        .groupBy("product_id", "month")
        .agg(of("units", False).alias("units"), of("revenue", False).alias("now"), of("units", True).alias("old_units"), of("revenue", True).alias("old"))
    )
    at_old_price = F.col("old").cast("double") * F.col("units") / F.col("old_units")  # null unless sold in both months
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("double")
    return (
        both.withColumn("at_old_price", at_old_price)
        .groupBy("month")
        .agg(
            (total("now") - total("old")).alias("revenue_change"),
            total(F.when(F.col("old").isNull(), F.col("now"))).alias("added_products"),
            (-total(F.when(F.col("now").isNull(), F.col("old")))).alias("lost_products"),
            total(F.col("at_old_price") - F.col("old")).alias("volume_effect"),
            total(F.col("now") - F.col("at_old_price")).alias("price_effect"),
            (F.count("now") > 0).alias("sold_now"),
            (F.count("old") > 0).alias("sold_before"),
        )
        .filter("sold_now and sold_before")
        .drop("sold_now", "sold_before")
    )
