"""Streams over several files, processed in several batches with a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans import integrity, sales
from orderlens.sources import schemas, tables
from orderlens.streaming import io, reports


@pytest.fixture()
def feed(spark, odd, out_dir):
    """The odd client orders split into 4 Parquet files, the first two present at the start."""
    orders = tables.client_orders(spark, odd)
    parts = orders.withColumn("_p", F.pmod(F.xxhash64("id", "timestamp", "total"), F.lit(4)))
    src = f"{out_dir}/src"
    os.makedirs(src)
    staged = f"{out_dir}/staged"
    parts.repartition(4, "_p").write.partitionBy("_p").parquet(staged)
    names = []
    for p in range(4):
        d = f"{staged}/_p={p}"
        for n, f in enumerate(sorted(x for x in os.listdir(d) if x.endswith(".parquet"))):
            names.append((f"{d}/{f}", f"part-{p}-{n}.parquet"))
    return orders, src, names


def _release(names, src, upto):
    for path, name in names[:upto]:
        if os.path.exists(path):
            os.rename(path, f"{src}/{name}")


def _stream(spark, src):
    return io.table_stream(spark, src, schemas.CLIENT_ORDERS, "*.parquet", max_files_per_trigger=1)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_product_units_survive_restart(spark, feed, out_dir):
    orders, src, names = feed
    out, ck = f"{out_dir}/out", f"{out_dir}/ck"
    _release(names, src, 2)
    io.run_available(reports.product_units(_stream(spark, src), out, ck))
    _release(names, src, len(names))
    io.run_available(reports.product_units(_stream(spark, src), out, ck))
    # At least three batches ran (one file per trigger, across a restart)...
    assert len([c for c in os.listdir(f"{ck}/commits") if c.isdigit()]) >= 3
    # ...and each run keeps only its two newest published versions.
    assert 1 <= len(io.published_batches(spark, out)) <= 4
    got = io.read_latest(spark, out, "product_id bigint, orders_count bigint")
    assert _rows(got) == _rows(sales.product_units_ranking(orders))


def test_replayed_batch_is_not_counted_twice(spark, feed, out_dir):
    orders, src, names = feed
    out, ck = f"{out_dir}/out", f"{out_dir}/ck"
    _release(names, src, len(names))
    io.run_available(reports.product_units(_stream(spark, src), out, ck))
    # Forget that the last batch was committed: the restart must replay it.
    commits = sorted(os.listdir(f"{ck}/commits"), key=lambda x: int(x) if x.isdigit() else -1)
    last = [c for c in commits if c.isdigit()][-1]
    os.rename(f"{ck}/commits/{last}", f"{out_dir}/set-aside-{last}")
    if os.path.exists(f"{ck}/commits/.{last}.crc"):
        os.rename(f"{ck}/commits/.{last}.crc", f"{out_dir}/set-aside-{last}.crc")
    io.run_available(reports.product_units(_stream(spark, src), out, ck))
    got = io.read_latest(spark, out, "product_id bigint, orders_count bigint")
    assert _rows(got) == _rows(sales.product_units_ranking(orders))


def test_upsert_and_appends_after_restart(spark, feed, odd, out_dir):
    orders, src, names = feed
    registry = tables.client_registry(spark, odd)
    _release(names, src, 2)
    for attempt in range(2):
        io.run_available(reports.client_spend_upsert(spark, _stream(spark, src), f"{out_dir}/t", f"{out_dir}/ck1"))
        io.run_available(reports.invalid_client_orders(_stream(spark, src), registry, f"{out_dir}/inv", f"{out_dir}/ck2"))
        io.run_available(reports.distinct_orders(_stream(spark, src), f"{out_dir}/dist", f"{out_dir}/ck3"))
        io.run_available(reports.ingest_orders(_stream(spark, src), f"{out_dir}/ing", f"{out_dir}/ck4"))
        _release(names, src, len(names))
    table = io.read_keyed_table(
        spark,
        f"{out_dir}/t",
        "client_id bigint, orders bigint, units bigint, spend double, first_order timestamp_ntz, last_order timestamp_ntz",
    )
    assert _rows(table) == _rows(sales.client_spend_summary(orders))
    inv = spark.read.schema("invalid_client_id bigint, order_id string").parquet(f"{out_dir}/inv")
    assert _rows(inv) == _rows(integrity.invalid_client_orders(orders, registry))
    dist = spark.read.schema(schemas.CLIENT_ORDERS).parquet(f"{out_dir}/dist")
    assert dist.count() == orders.select("id").distinct().count() == dist.select("id").distinct().count()
    assert dist.subtract(orders).count() == 0
    clean = io.read_all_batches(spark, f"{out_dir}/ing/clean", schemas.VALIDATED_ORDERS)
    quarantine = io.read_all_batches(spark, f"{out_dir}/ing/quarantine", schemas.VALIDATED_ORDERS)
    assert clean.where("problem is not null").count() == 0
    assert _rows(clean.unionByName(quarantine)) == _rows(integrity.orders_validated(orders))


def test_two_stream_balance_and_hourly(spark, odd, out_dir):
    orders = tables.client_orders(spark, odd)
    stock = tables.stock_orders(spark, odd)
    orders_s = io.table_stream(spark, odd, schemas.CLIENT_ORDERS, "client_orders.parquet")
    stock_s = io.table_stream(spark, odd, schemas.STOCK_ORDERS, "stock_orders.parquet")
    io.run_available(reports.stock_balance(stock_s, orders_s, f"{out_dir}/b", f"{out_dir}/ck"))
    got = io.read_latest(spark, f"{out_dir}/b", "product_id bigint, total_bought bigint, total_sold bigint, is_valid boolean")
    assert _rows(got) == _rows(integrity.stock_reconciliation_full(stock, orders))
    io.run_available(reports.hourly_spending(orders_s, f"{out_dir}/h", f"{out_dir}/ckh"))
    hourly = io.read_latest(
        spark, f"{out_dir}/h", "hour string, average_spending double, min_spending double, max_spending double"
    )
    assert _rows(hourly) == _rows(sales.hourly_spending(orders))
    io.run_available(reports.top_products_by_weekday(orders_s, f"{out_dir}/w", f"{out_dir}/ckw"))
    top = io.read_latest(spark, f"{out_dir}/w", "product_id bigint, weekday string, total_items bigint")
    assert _rows(top) == _rows(sales.top_products_by_weekday_items(orders))


def test_replayed_upsert_batch_is_idempotent(spark, feed, out_dir):
    orders, src, names = feed
    table, ck = f"{out_dir}/t", f"{out_dir}/ck"
    _release(names, src, len(names))
    io.run_available(reports.client_spend_upsert(spark, _stream(spark, src), table, ck))
    last = max(int(c) for c in os.listdir(f"{ck}/commits") if c.isdigit())
    os.rename(f"{ck}/commits/{last}", f"{out_dir}/set-aside-{last}")
    if os.path.exists(f"{ck}/commits/.{last}.crc"):
        os.rename(f"{ck}/commits/.{last}.crc", f"{out_dir}/set-aside-{last}.crc")
    io.run_available(reports.client_spend_upsert(spark, _stream(spark, src), table, ck))
    got = io.read_keyed_table(
        spark,
        table,
        "client_id bigint, orders bigint, units bigint, spend double, first_order timestamp_ntz, last_order timestamp_ntz",
    )
    assert _rows(got) == _rows(sales.client_spend_summary(orders))


def test_upsert_survives_a_crash_while_it_merges(spark, feed, out_dir, monkeypatch):
    orders, src, names = feed
    _release(names, src, len(names))
    publish = io.mark_published

    def crash(session, folder):
        if "/merged/" in folder:
            raise OSError("made-up failure: written, but not published")
        publish(session, folder)

    run = lambda: io.run_available(
        reports.client_spend_upsert(spark, _stream(spark, src), f"{out_dir}/t", f"{out_dir}/ck", merge_every=2)
    )
    monkeypatch.setattr(io, "mark_published", crash)
    with pytest.raises(Exception, match="made-up failure"):
        run()
    monkeypatch.setattr(io, "mark_published", publish)
    run()
    assert io.published_batches(spark, f"{out_dir}/t/merged")
    got = io.read_keyed_table(
        spark,
        f"{out_dir}/t",
        "client_id bigint, orders bigint, units bigint, spend double, first_order timestamp_ntz, last_order timestamp_ntz",
    )
    assert _rows(got) == _rows(sales.client_spend_summary(orders))
