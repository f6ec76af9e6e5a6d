"""What clients buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse_local_datetime

#: Products of a basket that one task pairs with each other or with as many more.
BASKET_PART = 1000


def product_basket_affinity(orders: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """In how many baskets each two products were bought together.

    A basket holds what a client bought on a calendar day, each product once. Rows without a client or a valid
    time are left out. A basket of more than ``part`` products is split into parts, and each two parts are paired
    on their own, so that no task or row ever holds a large basket.
    """
    items = orders.select("client_id", F.to_date(parse_local_datetime("timestamp")).alias("day"), "product_id")
    items = items.filter("client_id is not null and day is not null and product_id is not null").distinct()
    basket = ["client_id", "day"]
    large = items.groupBy(*basket).agg(F.ceil(F.count("*") / part).cast("int").alias("parts")).filter("parts > 1")
    parts = items.join(large, basket, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    parts = parts.withColumn("own", F.pmod(F.xxhash64("product_id"), "parts").cast("int"))
    parts = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    halves = (
        parts.groupBy(*basket, low.alias("low"), high.alias("high"))
        .agg(
            F.collect_list(F.when(F.col("own") == low, F.col("product_id"))).alias("left"),
            F.collect_list(F.when(F.col("own") == high, F.col("product_id"))).alias("right"),
        )
        .filter("low < high or size(left) > 1")
    )
    pairs = halves.select("low", "high", F.explode("left").alias("a"), "right")
    pairs = pairs.select("a", F.explode(F.filter("right", lambda b: (F.col("low") < F.col("high")) | (b > F.col("a")))).alias("b"))
    return pairs.groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")).agg(F.count("*").alias("baskets"))
