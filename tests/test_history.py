"""The history of client details, loaded at once, in parts, and in slices; and column profiles of empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.plans.columns import column_profile
from orderlens.plans.history import add_to_history, detail_history
from orderlens.sources import tables
from orderlens.sources.versions import current_version
from tests.helpers import SQL_DIR, assert_same_rows

SQL = (SQL_DIR / "client_detail_history.sql").read_text()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("slice_size", [1, 7, 100])
def test_slices_change_nothing(spark, request, folder, slice_size):
    folder = request.getfixturevalue(folder)
    assert_same_rows(detail_history(tables.read_table(spark, folder, "client_registry_log"), slice_size), SQL, folder)


def test_deliveries_in_any_order(spark, sf001, out_dir):
    log = tables.read_table(spark, sf001, "client_registry_log")
    part = F.pmod(F.xxhash64("ingest_seq"), F.lit(3))
    for deliveries in ([2], [0, 2], [1]):  # the middle one overlaps the first
        add_to_history(log.filter(part.isin(deliveries)), out_dir)
    assert_same_rows(spark.read.parquet(current_version(spark, f"{out_dir}/history")), SQL, sf001)
    assert add_to_history(log.filter(part == 0), out_dir).endswith("v000003")  # nothing new, so no new state


def test_load_that_broke_off_is_made_good(spark, sf001, out_dir, monkeypatch):
    log = tables.read_table(spark, sf001, "client_registry_log")
    add_to_history(log.filter("id % 2 = 0"), out_dir)
    with monkeypatch.context() as broken:
        broken.setattr("orderlens.plans.history.new_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            add_to_history(log, out_dir)
    add_to_history(log.limit(0), out_dir)
    assert_same_rows(spark.read.parquet(current_version(spark, f"{out_dir}/history")), SQL, sf001)


def test_profile_of_odd_columns(spark):
    rows = [(0.0, " "), (-0.0, ""), (float("nan"), None), (float("nan"), "\t"), (float("nan"), "é")]
    table = spark.createDataFrame(rows, "`a.b` double, value string")
    assert [tuple(r) for r in column_profile(table).orderBy("column_name").collect()] == [
        ("a.b", 5, 0, None, 2, 3),
        ("value", 5, 1, 2, 4, 1),
    ]
    assert [tuple(r) for r in column_profile(table.limit(0)).orderBy("column_name").collect()] == [
        ("a.b", 0, 0, None, 0, 0),
        ("value", 0, 0, 0, 0, 0),
    ]
