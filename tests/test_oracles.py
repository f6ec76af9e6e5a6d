"""Every job with expected-result SQL matches DuckDB on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

import tempfile

from orderlens import catalog
from orderlens.plans import integrity, matrices, runs, sales
from orderlens.sources import tables
from tests.helpers import SQL_DIR, assert_same_rows


def _library_job(name):
    """The job computing what ``name.sql`` computes, as ``(spark, data_dir) -> DataFrame``."""
    direct = {
        "product_units_ranking": lambda s, d: sales.product_units_ranking(tables.client_orders(s, d)),
        "orders_validated": lambda s, d: integrity.orders_validated(tables.client_orders(s, d)),
        "first_shard_scan": None,  # needs sharded JSON Lines input; covered in test_layout_io
        "matrix_product": lambda s, d: matrices.matrix_product(
            tables.matrix_left(s, d), tables.matrix_right(s, d)
        ),
        "order_integrity_run": lambda s, d: runs.order_integrity_run(
            s,
            tables.client_orders(s, d),
            tables.stock_orders(s, d),
            tables.client_registry(s, d),
            tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/integrity",
        ),
    }
    if name in direct:
        return direct[name]
    return getattr(catalog, name)


SQL_NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    job = _library_job(name)
    if job is None:
        pytest.skip("input is built from the table in another test")
    data_dir = request.getfixturevalue(folder)
    df = job(spark, data_dir)
    assert_same_rows(df, (SQL_DIR / f"{name}.sql").read_text(), data_dir)
