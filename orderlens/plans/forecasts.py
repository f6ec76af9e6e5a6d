"""Forecasts for the coming month, each tested on the last month of data, which it can't see."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import minus_months, parse_local_datetime
from orderlens.sources.files import checkpointed

#: Months of sales that tell a product's usual share.
SALES_MONTHS = 11


def _timed(events: DataFrame, *columns: str) -> DataFrame:
    """Rows with a valid time ``at`` and a value in all ``columns``."""
    return events.select(*columns, parse_local_datetime("timestamp").alias("at")).dropna()


def _middle(values: Column) -> Column:
    """Half way between the mean and the median of an array; 0 if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    median = (F.get(ordered, F.floor((n - 1) / 2)) + F.get(ordered, F.floor(n / 2))) / 2
    mean = F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / n
    return F.when(n > 0, (mean + median) / 2).otherwise(0.0)


def stock_order_proposals(orders: DataFrame, stock: DataFrame, months: int = SALES_MONTHS) -> tuple[DataFrame, DataFrame]:
    """What to order of every product to cover its expected sales, one month before the end of the data.

    A product is expected to have its usual share, over the last ``months`` months, of all units of the last one. So
    the season moves all products alike, and single large orders count little.

    Returns ``product_id``, the stock ``balance``, ``expected_units`` and ``to_order``. The back-test has one row:
    ``error``, the sum of all differences between expected and real sales, and ``naive``, the same for repeating
    each product's previous month.
    """
    sold, bought = (_timed(t, "product_id", "quantity") for t in (orders, stock))
    as_of = sold.agg(minus_months(F.max("at"), 1)).scalar()
    since = [as_of, *[minus_months(as_of, k) for k in range(1, months + 1)]]
    units = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("quantity"))), F.lit(0))
    before = F.col("at") < as_of
    products = checkpointed(
        sold.groupBy("product_id")
        .agg(
            F.min("at").alias("first"),
            units(before).alias("sold"),
            units(~before).alias("next_month"),
            F.array(*[units((F.col("at") >= since[k]) & (F.col("at") < since[k - 1])) for k in range(1, months + 1)]).alias("by_month"),
        )
        .filter(F.col("first") < as_of)
    )
    totals = F.lit([n or 0 for n in products.agg(*[F.sum(F.get("by_month", F.lit(k))) for k in range(months)]).first()])
    shares = F.filter(F.zip_with("by_month", totals, lambda own, every: F.when(every > 0, own / every)), lambda x: x.isNotNull())
    expected = F.greatest(_middle(shares) * F.get(totals, F.lit(0)), F.lit(0.0))

    received = bought.filter(before).groupBy("product_id").agg(F.sum("quantity").alias("received"))
    balance = F.coalesce("received", F.lit(0)) - F.col("sold")
    found = checkpointed(
        products.join(received, "product_id", "left").select(
            "product_id", balance.alias("balance"), expected.alias("expected_units"), F.get("by_month", F.lit(0)).alias("last_month"), "next_month"
        )
    )
    to_order = F.greatest(F.ceil(F.col("expected_units") - F.col("balance")), F.lit(0)).cast("bigint")
    off = lambda guess: F.coalesce(F.sum(F.abs(F.col(guess) - F.col("next_month"))), F.lit(0)).cast("double")
    return (
        found.select("product_id", "balance", "expected_units", to_order.alias("to_order")),
        found.agg(off("expected_units").alias("error"), off("last_month").alias("naive")),
    )


def _client_features(orders: DataFrame, now: Column) -> DataFrame:
    """How many orders each client had before ``now``, and for how long it has been silent."""
    silent = F.timestamp_diff("SECOND", F.max("at"), now) / 86400.0
    found = orders.filter(F.col("at") < now).groupBy("client_id").agg(F.log1p(F.count("*")).alias("orders"), F.log1p(silent).alias("silent"))
    return VectorAssembler(inputCols=["orders", "silent"], outputCol="features").transform(found).select("client_id", "features")


def _with_return(clients: DataFrame, later: DataFrame) -> DataFrame:
    """Clients with ``returned``: whether they are among the ``later`` orders."""
    return clients.join(later.select("client_id").distinct().withColumn("returned", F.lit(True)), "client_id", "left").fillna(False, "returned")


def client_return_forecast(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The chance that each client orders again within a month, one month before the end of the data.

    A logistic regression learns from the month before that, of which it knows who returned. Returns ``client_id``,
    ``probability`` and ``returned``. The back-test has one row: ``ordered_pairs``, the share of pairs of a client
    who returned and one who didn't in which the former has the higher chance (null without such pairs), the
    ``mean_probability``, and the ``returned_share``.
    """
    orders = checkpointed(_timed(orders, "client_id"))
    cutoff = orders.agg(minus_months(F.max("at"), 1)).scalar()
    start = minus_months(cutoff, 1)
    month = orders.filter((F.col("at") >= start) & (F.col("at") < cutoff))
    examples = checkpointed(_with_return(_client_features(orders, start), month).withColumn("label", F.col("returned").cast("double")))
    clients = _client_features(orders, cutoff)
    share = examples.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):  # nothing to tell apart
        scored = clients.withColumn("probability", F.lit(0.5 if share is None else share))
    else:
        model = LogisticRegression(regParam=1e-3).fit(examples)
        scored = model.transform(clients).withColumn("probability", vector_to_array("probability")[1])
    found = checkpointed(_with_return(scored.select("client_id", "probability"), orders.filter(F.col("at") >= cutoff)))
    returned = F.col("returned").cast("double")
    test = found.agg(F.avg("probability").alias("mean_probability"), F.avg(returned).alias("returned_share"))
    pairs = None
    if found.select("returned").distinct().count() == 2:
        judge = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
        pairs = judge.evaluate(found.withColumn("label", returned))
    return found, test.select(F.lit(pairs).cast("double").alias("ordered_pairs"), "*")
