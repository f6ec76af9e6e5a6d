"""Repeatable loads and the merging of exports, also when they break off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens import catalog
from orderlens.plans import exports, loading
from orderlens.sources import files, tables, versions
from tests.helpers import SQL_DIR, assert_same_rows


def feeds(spark, folder):
    return tables.client_orders(spark, folder), tables.stock_orders(spark, folder), tables.read_table(spark, folder, "client_registry_log")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loading_again_changes_nothing(spark, request, out_dir, folder):
    folder = request.getfixturevalue(folder)
    sql = (SQL_DIR / "retail_tables_load.sql").read_text()
    orders, stock, log = feeds(spark, folder)
    half = F.xxhash64("id") % 2 == 0  # a first load that only got half of the rows
    loading.load_retail_tables(orders.filter(half), stock.filter(half), log.filter("ingest_seq % 3 = 0"), out_dir)
    for _ in range(2):
        assert_same_rows(loading.retail_tables_load(spark, orders, stock, log, out_dir), sql, folder)
    newest = spark.read.parquet(versions.current_version(spark, f"{out_dir}/clients")).agg(F.max("ingest_seq")).first()
    assert newest == log.agg(F.max("ingest_seq")).first()
    assert versions.current_version(spark, f"{out_dir}/clients").endswith("v000002")  # the last load had nothing new


def test_loaded_tables_are_typed_and_prune_by_month(spark, sf001, out_dir):
    loading.load_retail_tables(*feeds(spark, sf001), out_dir)
    orders = spark.read.parquet(f"{out_dir}/orders")
    assert dict(orders.dtypes)["placed_at"] == "timestamp_ntz" and dict(orders.dtypes)["month"] == "date"
    plan = orders.filter("month = date'2018-01-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    reasons = {r.reason for r in spark.read.parquet(f"{out_dir}/orders_rejected").select("reason").distinct().collect()}
    assert reasons <= {"bad_timestamp", "missing_client", "bad_quantity", "missing_total"} and len(reasons) > 2


def test_merged_export_keeps_every_value(spark, out_dir):
    rows = [("a", None, 'say "x"'), ("b", "", "two\nlines"), ("c", " padded ", "back\\slash, comma"), ("c", " padded ", "back\\slash, comma")] * 20
    df = spark.createDataFrame(rows, "id string, text string, other string")
    first = versions.new_version(spark, out_dir)
    files.write_csv(df, first, partitions=30)
    assert versions.current_version(spark, out_dir) is None  # nobody sees it yet
    versions.publish_version(spark, first)
    merged = exports.merge_export(spark, out_dir)
    assert versions.current_version(spark, out_dir) == merged != first
    got = exports._rows_as_text(spark, merged)
    assert sorted(map(str, got.collect())) == sorted(map(str, df.collect()))
    assert got.select("_metadata.file_path").distinct().count() == 1
    exports.merge_export(spark, out_dir)
    assert exports._rows_as_text(spark, versions.current_version(spark, out_dir)).count() == 80


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stock_export_before_and_after(spark, request, folder):
    folder = request.getfixturevalue(folder)
    before, after = catalog.export_compaction(spark, folder).collect()
    stock = tables.stock_orders(spark, folder)
    want = tuple(stock.agg(F.count("*"), F.count_distinct("id"), F.sum("quantity")).first())
    assert (before.state, after.state) == ("before", "after") and tuple(before)[2:] == tuple(after)[2:] == want
    assert after.files == 1 < before.files <= 800


def test_failed_merge_leaves_the_old_files_in_use(spark, out_dir, monkeypatch):
    first = versions.new_version(spark, out_dir)
    files.write_csv(spark.range(100), first, partitions=10)
    versions.publish_version(spark, first)
    write = files.write_csv
    monkeypatch.setattr(files, "write_csv", lambda df, path: write(df.filter("id != 7"), path))  # loses a row
    with pytest.raises(exports.MergeError):
        exports.merge_export(spark, out_dir)
    assert versions.current_version(spark, out_dir) == first
    monkeypatch.undo()
    assert exports.merge_export(spark, out_dir) != first
