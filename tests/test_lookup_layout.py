"""Orders stored for look-ups by client and by product, also where one value fills the table."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.plans.lookup_layout import orders_two_key_layout
from orderlens.sources import tables


def check(spark, orders, path):
    """Compare the report with the files themselves, and both with what the layout promises."""
    report = {r.key_column: r for r in orders_two_key_layout(spark, orders, path).collect()}
    stored = spark.read.schema(orders.schema).parquet(path)
    assert Counter(map(str, stored.collect())) == Counter(map(str, orders.collect()))
    by_file = {}
    for r in stored.select("client_id", "product_id", F.col("_metadata.file_path").alias("file")).collect():
        by_file.setdefault(r.file, []).append(r)
    n = orders.count()
    assert len(by_file) <= 64 and all(len(rows) <= -(-n // 32) for rows in by_file.values())
    for key, r in report.items():
        held = [[row[key] for row in rows if row[key] is not None] for rows in by_file.values()]
        values = {v for file in held for v in file}
        open_files = sum(min(file) <= v <= max(file) for file in held if file for v in values)
        assert (r.files, r.rows, r.key_values) == (len(by_file), n, len(values))
        assert r.files_per_value == (pytest.approx(open_files / len(values)) if values else None)
        assert len(values) < 10 or r.files_per_value <= 16
    return report


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_orders(spark, request, out_dir, folder):
    check(spark, tables.client_orders(spark, request.getfixturevalue(folder)), f"{out_dir}/orders")


@pytest.mark.parametrize(
    "client, product",
    [("if(id < 9, id, 100)", "if(id % 300 = 0, id div 300, 5)"), ("null", "id % 10"), ("id % 10", "id % 11"), ("7", "7")],
)
def test_skewed_keys(spark, sf001, out_dir, client, product):
    orders = tables.client_orders(spark, sf001)
    made_up = spark.range(3000).selectExpr("id", f"cast({client} as bigint) as client_id", f"{product} as product_id")
    rows = made_up.select(*[F.col(c).cast(t).alias(c) if c in made_up.columns else F.lit(None).cast(t).alias(c) for c, t in orders.dtypes])
    check(spark, rows, f"{out_dir}/orders")


def test_no_orders(spark, sf001, out_dir):
    report = check(spark, tables.client_orders(spark, sf001).limit(0), f"{out_dir}/orders")
    assert {r.rows for r in report.values()} == {0}
