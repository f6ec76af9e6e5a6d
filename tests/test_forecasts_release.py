"""Forecasts against their back-tests, and the release of orders against a plain version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlens import catalog
from orderlens.plans import forecasts
from orderlens.plans.release import shareable_orders
from orderlens.sources import tables


def order_time(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?", text or ""):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stock_order_proposals(spark, request, folder):
    folder = request.getfixturevalue(folder)
    orders, stock = tables.client_orders(spark, folder), tables.stock_orders(spark, folder)
    found, test = forecasts.stock_order_proposals(orders, stock)
    usable = lambda t: [(r.product_id, r.quantity, order_time(r.timestamp)) for r in t.collect()]
    sold, bought = ([r for r in usable(t) if None not in r] for t in (orders, stock))
    as_of = orders.select(F.expr("max(try_cast(timestamp as timestamp_ntz)) - interval 1 month")).first()[0]
    balance = defaultdict(int, {p: 0 for p, _, at in sold if at < as_of})
    known, later = set(balance), Counter()
    for p, n, at in sold:
        balance[p] -= n * (at < as_of)
        later[p] += n * (at >= as_of)
    for p, n, at in bought:
        balance[p] += n * (at < as_of)
    rows = found.collect()
    assert {r.product_id: r.balance for r in rows} == {p: balance[p] for p in known} and len(rows) == len(known)
    assert all(r.expected_units >= 0 and 0 <= r.to_order - (r.expected_units - r.balance) < 1 or r.to_order == 0 >= r.expected_units - r.balance for r in rows)
    error, naive = test.first()
    assert error == pytest.approx(sum(abs(r.expected_units - later[r.product_id]) for r in rows))
    assert 1000 < naive and error < 0.95 * naive


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_return_forecast_is_as_good_as_order_counts(spark, request, folder):
    orders = tables.client_orders(spark, request.getfixturevalue(folder))
    found, test = forecasts.client_return_forecast(orders)
    cutoff = orders.select(F.expr("max(try_cast(timestamp as timestamp_ntz)) - interval 1 month")).first()[0]
    timed = [(r.client_id, order_time(r.timestamp)) for r in orders.collect() if r.client_id is not None and order_time(r.timestamp)]
    counts, back = Counter(c for c, at in timed if at < cutoff), {c for c, at in timed if at >= cutoff}
    rows = found.collect()
    assert {r.client_id: r.returned for r in rows} == {c: c in back for c in counts} and len(rows) == len(counts)

    def ordered(score):
        yes, no = ([score(r) for r in rows if r.returned == side] for side in (True, False))
        return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))

    pairs, mean, share = test.first()
    assert pairs == pytest.approx(ordered(lambda r: r.probability)) and pairs > ordered(lambda r: counts[r.client_id]) - 0.03
    assert abs(mean - share) < 0.15


def test_clients_who_left_score_below_regular_ones(spark):
    weeks = spark.range(100).select((F.col("id") * 7).cast("int").alias("day"))  # made-up orders, one a week
    orders = (
        spark.range(200)
        .join(weeks, (F.col("id") < 100) | (F.col("day") < 250))
        .selectExpr("id as client_id", "date_format(date_add(date'2017-01-01', day), \"yyyy-MM-dd'T'12:00:00\") as timestamp")
    )
    found, test = forecasts.client_return_forecast(orders)
    chance = {r.client_id: r.probability for r in found.collect()}
    assert min(chance[i] for i in range(100)) > max(chance[i] for i in range(100, 200)) and test.first().ordered_pairs == 1
    assert forecasts.client_return_forecast(orders.limit(0))[0].count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shareable_orders(spark, request, folder):
    folder = request.getfixturevalue(folder)
    orders, log = tables.client_orders(spark, folder), tables.read_table(spark, folder, "client_registry_log")
    latest = {r.id: r for r in sorted(log.collect(), key=lambda r: r.ingest_seq)}

    def details(client):
        r = latest.get(client)
        year = re.match(r"(\d{4})(-\d\d-|/\d\d/)\d\d", r.registration_date or "") if r else None
        return r and r.country and r.country.strip().lower(), int(year[1]) if year else None

    rows = orders.collect()
    alike = Counter(details(c) for c in {r.client_id for r in rows} - {None})
    day = lambda text: at.date() if (at := order_time(text)) else None
    shown = lambda c: details(c) if c is not None and alike[details(c)] >= 5 else (None, None)
    want = Counter((*shown(r.client_id), day(r.timestamp), r.product_id, r.quantity, r.total) for r in rows)
    made_up = b"a secret made up for this test"
    shared = shareable_orders(orders, log, made_up)
    got = shared.collect()
    assert Counter(tuple(r)[1:] for r in got) == want and any(r.country for r in got)

    per_client = lambda keys: Counter(Counter(keys).values())
    assert per_client(r.client_key for r in got if r.client_key) == per_client(r.client_id for r in rows if r.client_id is not None)
    other = shareable_orders(orders, log, b"another one").select("client_key").distinct()
    assert not {r[0] for r in other.collect()} & {r.client_key for r in got} - {None}
    assert "made up" not in shared._jdf.queryExecution().toString()


def test_release_is_written_without_ids(spark, sf001):
    written = catalog.orders_shareable_release(spark, sf001)
    assert written.columns == ["client_key", "country", "registration_year", "order_date", "product_id", "quantity", "total"]
    assert written.count() == tables.client_orders(spark, sf001).count()
