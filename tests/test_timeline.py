"""Running values in slices of time: versions in force, stock spells, sold-out lots and large baskets."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlens.operators.timeline import as_of, running_total
from orderlens.plans import baskets, integrity, stock

ORDERS = "id string, client_id bigint, product_id bigint, quantity bigint, total double, timestamp string"
STOCK = "id string, product_id bigint, quantity bigint, timestamp string"
LOG = "ingest_seq bigint, received_at string, id bigint, name string, gender string, country string, registration_date string"


def order(client, time, product=1, quantity=1):
    return (f"ORD-{time}", client, product, quantity, 1.0, time)


def test_version_in_force(spark):
    log = [
        (5, "2018-01-02T10:00:00", 1, "n", "F", "Spain", None), (9, "2018-01-02T10:00:00", 1, "n", None, "Italy", None),
        (7, "2018-03-01T00:00:00", 1, "n", "F", "France", None),  # arrived later, but is an older record
        (12, "2018-06-01T00:00:00", 1, "n", "F", "Greece", None),
    ]
    orders = [
        order(1, "2018-01-02T09:59:59.999"), order(1, "2018-01-02T10:00:00"), order(1, "2018-05-31T23:59:59"), order(1, "2018-06-01T00:00:00"),
        order(2, "2018-07-01T00:00:00"), order(None, "2018-07-01T00:00:00"), order(1, "unknown"), order(1, None),
    ]
    got = integrity.orders_with_client_as_of(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(log, LOG)).collect()
    assert Counter((r.client_id, r.timestamp, r.ingest_seq, r.client_gender, r.client_country) for r in got) == Counter([
        (1, "2018-01-02T09:59:59.999", None, None, None), (1, "2018-01-02T10:00:00", 9, None, "Italy"),
        (1, "2018-05-31T23:59:59", 9, None, "Italy"), (1, "2018-06-01T00:00:00", 12, "F", "Greece"),
        (2, "2018-07-01T00:00:00", None, None, None), (None, "2018-07-01T00:00:00", None, None, None),
        (1, "unknown", None, None, None), (1, None, None, None, None),
    ])


@pytest.fixture()
def as_planned(spark):
    """Partitions as the plan deals them, not merged for being small."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_busy_key_is_spread_over_tasks(spark, as_planned):
    at = F.timestamp_seconds(F.col("id") * 4000).cast("timestamp_ntz").alias("at")
    rows = spark.range(20_000).select(F.lit(1).alias("key"), at, F.lit(1).alias("one"), "id")
    versions = rows.select("key", "at", F.col("id").alias("version"))
    for result, column in ((as_of(rows, versions, "key", "at"), "version"), (running_total(rows, "key", "at", "one"), "total")):
        assert result.filter(F.col(column) != F.col("id") + int(column == "total")).count() == 0
        largest = result.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < 5000


def test_as_of_keeps_columns_of_any_name(spark):
    facts = spark.createDataFrame([(1, 3, "a", 0), (None, 3, "b", 0)], "key int, at int, `version` string, `_slice` int").withColumnRenamed("version", "_key")
    versions = spark.createDataFrame([(1, 3, 8), (1, 4, 9), (1, 1, 7)], "key int, at int, version int")
    got = as_of(facts, versions, "key", "at", slice_of=lambda at: at % 1)
    assert got.columns == ["key", "at", "_key", "_slice", "version"]
    assert sorted(r.version or 0 for r in got.collect()) == [0, 8]


def test_spells_over_midnight_and_within_a_day(spark):
    stocked = [("S1", 1, 5, "2018-01-01T08:00:00"), ("S2", 1, 4, "2018-01-05T12:00:00"), ("S3", 1, 3, "2018-01-05T14:00:00"), ("S4", 2, 1, "2018-01-01T00:00:00")]
    sold = [
        order(1, "2018-01-01T23:00:00", quantity=6), order(1, "2018-01-03T01:00:00", quantity=2), order(1, "2018-01-05T13:00:00", quantity=2),
        order(1, "2018-01-09T00:00:00", quantity=3), order(1, "2018-01-01T00:00:00", product=2), order(1, "2018-01-05T12:00:00", quantity=0),
    ]
    got = stock.product_stockout_spells(spark.createDataFrame(stocked, STOCK), spark.createDataFrame(sold, ORDERS))
    time = dt.datetime
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [
        (1, time(2018, 1, 1, 23), time(2018, 1, 5, 12), -3), (1, time(2018, 1, 5, 13), time(2018, 1, 5, 14), -1), (1, time(2018, 1, 9), None, -1),
    ]


def test_lots_sell_out_in_order_of_arrival(spark, monkeypatch):
    monkeypatch.setattr(stock, "UNITS_IN_A_SLICE", 3)
    stocked = [("B", 1, 5, "2018-01-01T00:00:00"), ("A", 1, 2, "2018-01-01T00:00:00"), ("C", 1, 4, "2018-02-01T00:00:00"), ("D", 1, 50, "2018-03-01T00:00:00")]
    sold = [order(1, "2018-01-02T00:00:00", quantity=3), order(1, "2018-01-04T00:00:00", quantity=8)]
    got = stock.stock_lot_sellout(spark.createDataFrame(stocked, STOCK), spark.createDataFrame(sold, ORDERS)).collect()
    day = lambda m, d: dt.datetime(2018, m, d)
    assert {r.stock_id: r.sold_out_at for r in got} == {"A": day(1, 2), "B": day(1, 4), "C": day(2, 1), "D": None}


@pytest.mark.parametrize("part", [3, 1000])
def test_pairs_of_large_baskets(spark, part):
    rng = random.Random(part)
    bought = [(client, rng.randrange(40)) for client in (1, 2, 3) for _ in range(client * 12)]
    rows = [order(client, "2018-01-01T10:00:00", product) for client, product in bought]
    want = Counter(pair for client in (1, 2, 3) for pair in combinations(sorted({p for c, p in bought if c == client}), 2))
    got = baskets.product_basket_affinity(spark.createDataFrame(rows, ORDERS), part).collect()
    assert {(r.product_a, r.product_b): r.baskets for r in got} == want
