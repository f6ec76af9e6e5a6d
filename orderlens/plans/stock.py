"""Stock over time: when products ran short, and when each delivery was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import parse_local_datetime
from orderlens.operators.timeline import as_of, running_total
from orderlens.sources.files import checkpointed

#: Units in a slice of a product's running totals. A row has at least one unit, so a slice has no more rows.
UNITS_IN_A_SLICE = 50_000


def _timed(rows: DataFrame) -> DataFrame:
    """Rows with a product, a quantity and a valid time ``at``."""
    return rows.withColumn("at", parse_local_datetime("timestamp")).filter("at is not null and product_id is not null and quantity is not null")


def product_stockout_spells(stock: DataFrame, orders: DataFrame) -> DataFrame:
    """Every period in which a product had sold more units than had been bought, with its worst shortage.

    A spell lasts from the time the balance falls below 0 to the next time it is 0 or more; ``ended_at`` is null
    if it never is. Rows of the same time take effect together. Rows without a valid time, product or quantity
    don't count.
    """
    moves = _timed(stock).select("product_id", "at", "quantity").unionAll(_timed(orders).select("product_id", "at", -F.col("quantity")))
    moves = moves.groupBy("product_id", "at").agg(F.sum("quantity").alias("change"))
    short = F.col("total") < 0
    was_short = F.col("total") - F.col("change") < 0
    rows = running_total(moves, "product_id", "at", "change").filter(short | was_short).select(
        "product_id",
        F.to_date("at").alias("day"),
        "at",
        F.when(short & ~was_short, F.col("at")).alias("started_at"),
        F.when(~short, F.col("at")).alias("ended_at"),
        F.when(short, F.col("total")).alias("balance"),
    )
    values = F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at"), F.min("balance").alias("balance")
    nth = lambda window: F.count("started_at").over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The spells of each day first. Only those that reach over midnight are then put together.
    parts = rows.withColumn("part", nth(Window.partitionBy("product_id", "day").orderBy("at")))
    parts = parts.groupBy("product_id", "day", "part").agg(*values)
    parts = parts.withColumn("whole", F.when(F.col("ended_at").isNotNull(), F.col("started_at")))
    spells = parts.withColumn("spell", nth(Window.partitionBy("product_id", "whole").orderBy("day", "part")))
    spells = spells.groupBy("product_id", "whole", "spell").agg(*values)
    return spells.select("product_id", "started_at", "ended_at", F.col("balance").alias("lowest_balance"))


def stock_lot_sellout(stock: DataFrame, orders: DataFrame) -> DataFrame:
    """When each stock order was sold out, if a product's oldest stock is sold first.

    A stock order is sold out as soon as all sales cover it and every earlier one, but not before it arrived.
    ``sold_out_at`` is null if that hasn't happened. Rows without a valid time, product or positive quantity don't
    count, and rows that share a stock id are one stock order, whose quantities add up.
    """
    stock, orders = (_timed(t).filter("quantity > 0") for t in (stock, orders))
    lots = stock.groupBy(F.col("id").alias("stock_id")).agg(
        F.min("product_id").alias("product_id"), F.sum("quantity").alias("quantity"), F.min("at").alias("stocked_at")
    )
    lots = checkpointed(running_total(lots, "product_id", "stocked_at", "quantity", then=("stock_id",)))
    sales = orders.groupBy("product_id", "at").agg(F.sum("quantity").alias("quantity"))
    sales = checkpointed(running_total(sales, "product_id", "at", "quantity"))
    # Along falling totals, the sales before a lot are those that cover it; the earliest of them sold it out.
    covered = as_of(
        lots.withColumn("place", -F.col("total")),
        sales.select("product_id", (-F.col("total")).alias("place"), F.col("at").alias("version")),
        "product_id",
        "place",
        slice_of=lambda place: F.floor(place / UNITS_IN_A_SLICE),
        best=F.min,
    )
    sold_out = F.when(F.col("version").isNotNull(), F.greatest("version", "stocked_at"))
    return covered.select("stock_id", "product_id", "quantity", "stocked_at", sold_out.alias("sold_out_at"))
