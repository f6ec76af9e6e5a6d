"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "orderlens" / "plans" / "sql"
TABLES = ["client_orders", "stock_orders", "client_registry", "client_registry_log", "profiles", "matrix_left", "matrix_right"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(df, sql: str, data_dir: str):
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == cols
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(norm(v) for v in r) for r in expected)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert got == want, f"missing {missing} extra {extra}"
