"""Layouts, partition profiles, file writers and readers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import layout as lay
from orderlens.plans import layouts, runs
from orderlens.sources import files, schemas, storage, tables


def test_empty_partitions_are_reported(spark):
    df = spark.range(3).repartition(6)
    for known in (None, 6):  # counted in Python, or in the JVM with zero fill
        sizes = lay.rows_per_partition(df, known).collect()
        assert len(sizes) == 6 and sum(r.partition_size for r in sizes) == 3
        assert sorted(r.partition_index for r in sizes) == list(range(6))


def test_partition_profile_invariants(spark, sf001):
    orders = tables.client_orders(spark, sf001)
    n = orders.count()
    prof = layouts.partition_size_profile(orders).collect()
    by_layout = {}
    for r in prof:
        by_layout.setdefault(r.layout, []).append(r)
    assert set(by_layout) == {"scan", "range_id", "round_robin_15", "range_client_15", "range_product_month_15"}
    for name, rows in by_layout.items():
        assert sum(r.partition_size for r in rows) == n
        assert sorted(r.partition_index for r in rows) == list(range(len(rows)))
        if name.endswith("_15"):
            assert len(rows) == 15


def test_range_checks(spark, odd):
    orders = tables.client_orders(spark, odd)
    n = orders.count()
    c = layouts.client_range_layout_check(orders).first()
    assert (c.partitions, c.total_rows, c.split_clients, c.overlapping_ranges) == (15, n, 0, 0)
    p = layouts.product_month_range_layout_check(orders).first()
    assert (p.partitions, p.total_rows, p.split_keys) == (15, n, 0)


def test_overlap_sweep_counts_pairs(spark):
    ranges = spark.createDataFrame([(0, 1, 5), (1, 5, 7), (2, 8, 9), (3, 2, 3), (4, None, None)], "partition int, lo int, hi int")
    # Pairs sharing a value: (0,1) touch at 5, (0,3) nest; 2 is apart; 4 is empty.
    assert spark.range(1).select(lay.count_overlapping_ranges(ranges)).first()[0] == 2


def test_export_file_counts(spark, sf001, out_dir):
    stock = tables.stock_orders(spark, sf001)
    n = stock.count()
    rows = {r.requested_files: r for r in layouts.stock_export_layout(spark, stock, out_dir, (1, 7)).collect()}
    for k in (1, 7):
        assert rows[k].total_rows == n
        assert 1 <= rows[k].files_with_rows <= k
        written = [f for f in os.listdir(f"{out_dir}/export_{k}") if f.endswith(".csv")]
        assert len(written) <= k


def test_jsonl_shards_and_first_shard(spark, odd, out_dir):
    orders = tables.client_orders(spark, odd)
    src = f"{out_dir}/parts"
    orders.withColumn("_shard", F.pmod("product_id", F.lit(4))).repartition("_shard").write.partitionBy(
        "_shard"
    ).option("compression", "gzip").json(src)
    feed = f"{out_dir}/feed"
    os.makedirs(feed)
    for shard in range(4):
        d = f"{src}/_shard={shard}"
        for n, name in enumerate(sorted(f for f in os.listdir(d) if f.endswith(".json.gz"))):
            os.rename(f"{d}/{name}", f"{feed}/part_{shard:05d}{'' if n == 0 else f'_{n}'}.jsonl.gz")
    everything = files.read_jsonl(spark, feed, schemas.CLIENT_ORDERS)
    assert sorted(map(tuple, everything.collect()), key=str) == sorted(map(tuple, orders.collect()), key=str)
    first = runs.first_shard_scan(spark, feed)
    want = orders.where(F.pmod("product_id", F.lit(4)) == 0)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_grouped_folders_keep_label(spark, odd, out_dir):
    orders = tables.client_orders(spark, odd)
    counts = {r.weekday: r.rows for r in runs.orders_weekday_folders(spark, orders, f"{out_dir}/w").collect()}
    assert sum(counts.values()) == orders.count()
    monday = spark.read.option("header", "true").csv(f"{out_dir}/w/by_weekday=Monday")
    assert {r.weekday for r in monday.select("weekday").distinct().collect()} == {"Monday"}


def test_versioned_write_refuses_existing_run(spark, odd, out_dir):
    stock = tables.stock_orders(spark, odd)
    rows = runs.versioned_run_write(spark, stock, out_dir, "run-1").orderBy("attempt").collect()
    assert [(r.attempt, r.outcome) for r in rows] == [(1, "written"), (2, "refused")]
    assert rows[0].rows == stock.count() and rows[1].rows == 0
    assert os.listdir(out_dir) == ["run-1"]
    with pytest.raises(storage.RunExistsError):
        storage.claim_run_folder(spark, f"{out_dir}/run-1")


def test_sinks_keep_runs_apart(spark, odd, out_dir):
    from pyspark.errors import AnalysisException

    stock = tables.stock_orders(spark, odd)
    first = files.write_csv(stock, f"{out_dir}/stock", run_id="a")
    second = files.write_json(stock, f"{out_dir}/stock", run_id="b")
    assert (first, second) == (f"{out_dir}/stock/a", f"{out_dir}/stock/b")
    with pytest.raises(AnalysisException):
        files.write_csv(stock, f"{out_dir}/stock", run_id="a")
    assert files.read_csv(spark, first, schema=schemas.STOCK_ORDERS, header=True).count() == stock.count()


def test_jsonl_read_with_inferred_schema(spark, odd, out_dir):
    stock = tables.stock_orders(spark, odd)
    files.write_json(stock, f"{out_dir}/feed", compression="gzip")
    # The writer names parts *.json.gz; feeds are named *.jsonl.gz.
    for name in os.listdir(f"{out_dir}/feed"):
        if name.endswith(".json.gz"):
            os.rename(f"{out_dir}/feed/{name}", f"{out_dir}/feed/{name[:-8]}.jsonl.gz")
    inferred = files.read_jsonl(spark, f"{out_dir}/feed")
    assert sorted(inferred.columns) == sorted(stock.columns)
    assert dict(inferred.dtypes)["timestamp"] == "string"
    back = inferred.select(*stock.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, stock.collect()))
