"""Sketch-based reports against exact answers, with the stated error bounds."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from orderlens.functions import hour_label, parse_local_datetime
from orderlens.plans import estimates
from orderlens.sources import tables


def _check_distinct(est, exact):
    assert set(est) == set(exact)
    within5 = 0
    for key, ex in exact.items():
        e = est[key]
        if ex < 100:
            assert e == ex, (key, e, ex)
        assert abs(e - ex) <= 0.15 * ex
        within5 += abs(e - ex) <= 0.05 * ex
    assert within5 >= 0.95 * len(exact)


def test_distinct_clients_per_product(spark, data_root):
    orders = tables.client_orders(spark, str(data_root / "sf0.1"))
    est = {r.product_id: r.est_clients for r in estimates.approx_distinct_clients_per_product(orders).collect()}
    exact = {
        r.product_id: r.n
        for r in orders.groupBy("product_id").agg(F.count_distinct("client_id").alias("n")).collect()
    }
    _check_distinct(est, exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_active_clients(spark, request, folder):
    orders = tables.client_orders(spark, request.getfixturevalue(folder))
    est = {r.day: r.est_clients for r in estimates.approx_daily_active_clients(orders).collect()}
    day = F.to_date(parse_local_datetime("timestamp"))
    exact = {
        r.day: r.n
        for r in orders.where(day.isNotNull() & F.col("client_id").isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.count_distinct("client_id").alias("n"))
        .collect()
    }
    _check_distinct(est, exact)


def test_heavy_hitters(spark, data_root):
    orders = tables.client_orders(spark, str(data_root / "sf0.1"))
    n = orders.count()
    got = {r.product_id: r for r in estimates.approx_top_products(orders).collect()}
    exact = {r.product_id: r["count"] for r in orders.groupBy("product_id").count().collect()}
    for p, c in exact.items():
        if c >= 0.011 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, r in got.items():
        assert abs(r.est_rows - exact[p]) <= 0.001 * n
        assert abs(r.share - r.est_rows / n) < 1e-12


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_percentiles_by_hour(spark, request, folder):
    orders = tables.client_orders(spark, request.getfixturevalue(folder))
    got = {r.hour: r for r in estimates.approx_total_percentiles_by_hour(orders).collect()}
    pdf = orders.select(hour_label(parse_local_datetime("timestamp")).alias("hour"), "total").toPandas()
    for hour, grp in pdf.groupby("hour", dropna=False):
        values = sorted(v for v in grp["total"] if v == v)
        key = None if not isinstance(hour, str) else hour
        row = got[key]
        if not values:
            assert (row.p50, row.p90, row.p99) == (None, None, None)
            continue
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * len(values))
            reported = row[name]
            ranks = [i + 1 for i, v in enumerate(values) if v == reported]
            assert ranks, (hour, name)
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1


def test_sample_is_reproducible_and_unbiased(spark, data_root):
    orders = tables.client_orders(spark, str(data_root / "sf0.1"))
    n = orders.count()
    f = 0.001
    a = estimates.order_sample(orders, f, seed=7)
    b = estimates.order_sample(orders, f, seed=7)
    rows = sorted(map(str, a.collect()))
    assert rows == sorted(map(str, b.collect()))
    assert abs(len(rows) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    hot = orders.groupBy("product_id").count().orderBy(F.desc("count")).first()
    share = hot["count"] / n
    s_hot = a.where(F.col("product_id") == hot.product_id).count()
    k = len(rows)
    assert abs(s_hot / k - share) <= 4 * math.sqrt(share * (1 - share) / k)


def test_product_without_known_clients_has_zero(spark):
    from orderlens.sources import schemas

    # Made-up orders: product 1 has only orders without a client.
    rows = [("a", None, 1, 1, 1.0, None), ("b", None, 1, 1, 1.0, None), ("c", 5, 2, 1, 1.0, None)]
    df = spark.createDataFrame(rows, schemas.CLIENT_ORDERS)
    got = {r.product_id: r.est_clients for r in estimates.approx_distinct_clients_per_product(df).collect()}
    assert got == {1: 0, 2: 1}


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for most in (size, "20000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", most)
            samples.append(sorted(map(str, estimates.order_sample(tables.client_orders(spark, sf001), 0.01).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert samples[0] == samples[1] != []
