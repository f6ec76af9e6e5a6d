"""Physical plans: top-k per group, no Python in the image enrichment, no cartesian products,
and pruned, filtered scans."""

from __future__ import annotations

import contextlib
import io

from orderlens.plans import integrity, matrices, sales
from orderlens.sources import tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    p = plan(sales.top_products_by_weekday_items(tables.client_orders(spark, sf001)))
    assert "WindowGroupLimit" in p


def test_global_top_k_has_no_full_sort(spark, sf001):
    p = plan(integrity.best_clients(tables.client_orders(spark, sf001), tables.client_registry(spark, sf001)))
    assert "TakeOrderedAndProject" in p
    assert "BroadcastHashJoin" in p


def test_matrix_product_multiplies_whole_rows(spark, sf001):
    p = plan(matrices.matrix_multiply_entries(tables.matrix_left(spark, sf001), tables.matrix_right(spark, sf001)))
    assert "MapInArrow" in p
    assert "Join" not in p and "CartesianProduct" not in p
    assert p.index("MapInArrow") > p.index("Exchange")  # only products are shuffled, added up per task


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(sales.product_units_ranking(tables.client_orders(spark, sf001)))
    read = [line for line in p.splitlines() if "ReadSchema" in line]
    assert read and all("timestamp" not in line and "client_id" not in line for line in read)


def test_filters_reach_the_scan(spark, sf001):
    p = plan(integrity.stock_reconciliation(tables.stock_orders(spark, sf001), tables.client_orders(spark, sf001)))
    assert "PushedFilters: [IsNotNull(product_id)]" in p


def test_calendar_totals_read_orders_once(spark, sf001):
    from orderlens.plans import runs

    p = plan(runs.calendar_totals(tables.client_orders(spark, sf001)))
    tree = p.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert "Expand" in tree
