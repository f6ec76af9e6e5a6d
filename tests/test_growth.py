"""Steps whose memory or work must not grow faster than the tables."""

from __future__ import annotations

import numpy as np
from orderlens.operators import layout
from orderlens.plans import runs, sales
from orderlens.plans.columns import column_profile
from orderlens.sources import files, schemas


def _orders(spark, n=200):
    rows = [(f"o{i}", i % 9, i % 5, 1, 1.0, f"2018-01-{i % 28 + 1:02d}T00:00:{i % 60:02d}") for i in range(n)]
    return spark.createDataFrame(rows, schemas.CLIENT_ORDERS)


def test_integrity_totals_have_no_group_for_each_order(spark):
    assert runs.integrity_totals(_orders(spark)).count() == 9 + 5


def test_more_orders_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 10)
    gaps = sales.client_order_gaps(_orders(spark))
    assert gaps.rdd.getNumPartitions() == 21 and gaps.count() == 9


def test_columns_are_profiled_one_at_a_time(spark):
    plan = column_profile(_orders(spark))._jdf.queryExecution().executedPlan().toString()
    assert "keys=[value" in plan and "keys=[at" not in plan
