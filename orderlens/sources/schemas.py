"""Declared schemas of the retail feeds.

Declaring a schema skips inference (a full extra scan over gzip text) and makes a job fail
fast, or read nulls, instead of silently changing column types between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLIENT_ORDERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

STOCK_ORDERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

CLIENT_REGISTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("registration_date", T.StringType()),
    ]
)

ADDRESS = T.StructType(
    [
        T.StructField("streetAddress", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postalCode", T.LongType()),
    ]
)

PHONE_NUMBER = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("number", T.StringType())]
)

IMAGE_METADATA = T.StructType(
    [
        T.StructField("magic", T.StringType()),
        T.StructField("width", T.LongType()),
        T.StructField("height", T.LongType()),
        T.StructField("max_value", T.LongType()),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("isAlive", T.BooleanType()),
        T.StructField("age", T.LongType()),
        T.StructField("address", ADDRESS),
        T.StructField("phoneNumbers", T.ArrayType(PHONE_NUMBER)),
        T.StructField("image", T.StructType([T.StructField("data", T.StringType())])),
    ]
)

# Orders after validation: the text time is replaced by the parsed one plus the first problem.
VALIDATED_ORDERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("problem", T.StringType()),
    ]
)

BY_TABLE = {
    "client_orders": CLIENT_ORDERS,
    "stock_orders": STOCK_ORDERS,
    "client_registry": CLIENT_REGISTRY,
    "profiles": PROFILES,
}
