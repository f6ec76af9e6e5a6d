"""Product suggestions: what they may hold, and how well they foretell purchases."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens import catalog
from orderlens.functions import parse_local_datetime
from orderlens.sources import tables

ORDERS = "id string, client_id bigint, product_id bigint, quantity bigint, total double, timestamp string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ten_new_products_for_each_client(spark, request, out_dir, folder):
    folder = request.getfixturevalue(folder)
    result = catalog.client_product_suggestions(spark, folder, out_dir, "one").collect()
    timed = tables.client_orders(spark, folder).withColumn("at", parse_local_datetime("timestamp")).filter("client_id is not null and at is not null")
    cutoff = timed.agg(F.max("at") - F.expr("interval 1 month")).first()[0]
    before, after = defaultdict(set), defaultdict(set)
    for r in timed.select("client_id", "product_id", "at").collect():
        (before if r["at"] < cutoff else after)[r.client_id].add(r.product_id)
    products = set().union(*before.values())
    given = defaultdict(list)
    for r in sorted(result):
        given[r.client_id].append(r.product_id)
        assert r["rank"] == len(given[r.client_id])
    assert given.keys() == before.keys()
    for client, found in given.items():
        assert len(set(found)) == len(found) == min(10, len(products - before[client])) and not before[client] & set(found)
    report = spark.read.csv(f"{out_dir}/client_product_suggestions/one/back_test", header=True, inferSchema=True).first()
    assert report.hits == sum(p in after[c] for c, found in given.items() for p in found)
    assert report.baseline >= 100 and report.hits >= report.baseline / 2
