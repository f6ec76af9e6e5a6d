"""Client orders for people outside the company: no names and no real client ids."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse_local_datetime
from orderlens.operators.relational import normalized_text
from orderlens.plans.integrity import registry_latest_version

#: Clients that must share a country and registration year for these to be released.
LEAST_ALIKE = 5


def _client_keys(clients: DataFrame, secret: bytes) -> DataFrame:
    """Distinct clients with a keyed hash of their id as ``client_key``.

    The secret stays inside the Python function: a literal would show in query plans and event logs.
    """

    @F.arrow_udf("string")
    def keyed(ids: pa.Array) -> pa.Array:
        return pa.array([hmac.new(secret, str(i).encode(), "sha256").hexdigest() for i in ids.to_pylist()], pa.string())

    return clients.withColumn("client_key", keyed("client_id"))


def shareable_orders(orders: DataFrame, log: DataFrame, secret: bytes, least_alike: int = LEAST_ALIKE) -> DataFrame:
    """Every order with a ``client_key`` in place of its client, and the client's country and registration year.

    Equal clients have equal keys, so results per client can be computed. Without ``secret``, a key can't be
    worked out from an id. Country and year come from the client's latest record. Both are null for unknown
    clients, and where fewer than ``least_alike`` clients with orders share them.
    """
    day = F.col("registration_date")
    year = F.when(day.rlike(r"^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"), F.substring(day, 1, 4).cast("int"))
    details = registry_latest_version(log).select(
        F.col("id").alias("client_id"), normalized_text(F.col("country")).alias("country"), year.alias("registration_year")
    )
    clients = orders.select("client_id").filter("client_id is not null").distinct().join(details, "client_id", "left")
    common = clients.groupBy("country", "registration_year").agg(F.count("*").alias("alike")).filter(F.col("alike") >= least_alike)
    common = common.select(F.col("country").alias("shown_country"), F.col("registration_year").alias("shown_year"))
    shown = clients["country"].eqNullSafe(common["shown_country"]) & clients["registration_year"].eqNullSafe(common["shown_year"])
    clients = _client_keys(clients.join(common, shown, "left").select("client_id", "shown_country", "shown_year"), secret)

    # Orders without a client match nothing; a second join column spreads them over all tasks.
    keyed = clients.withColumnRenamed("client_id", "known").withColumn("no_spread", F.lit(0).cast("bigint"))
    spread = F.when(F.col("client_id").isNull(), F.xxhash64("id", "timestamp")).otherwise(F.lit(0).cast("bigint"))
    return orders.join(keyed, (F.col("client_id") == F.col("known")) & (spread == F.col("no_spread")), "left").select(
        "client_key",
        F.col("shown_country").alias("country"),
        F.col("shown_year").alias("registration_year"),
        F.to_date(parse_local_datetime("timestamp")).alias("order_date"),
        "product_id",
        "quantity",
        "total",
    )
