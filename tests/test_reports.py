"""Report semantics on small order tables built by the tests (ids and amounts are made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.plans import integrity, sales
from orderlens.sources import schemas


def orders(spark, rows):
    return spark.createDataFrame(rows, schemas.CLIENT_ORDERS)


def registry(spark, ids):
    return spark.createDataFrame([(i, f"name {i}", "F", "Chile ", "2018-01-01") for i in ids], schemas.CLIENT_REGISTRY)


def test_weekday_ties_keep_lowest_product_ids(spark):
    # 11 products with equal units on one Monday.
    rows = [(f"o{p}", 1, p, 1, 1.0, "2018-03-05T07:00:00") for p in range(11, 0, -1)]
    top = sales.top_products_by_weekday_items(orders(spark, rows)).collect()
    assert sorted(r.product_id for r in top) == list(range(1, 11))
    assert {r.weekday for r in top} == {"Monday"}


def test_month_pools_years_and_drops_bad_times(spark):
    rows = [
        ("a", 1, 1, 1, 5.0, "2017-03-01T00:00:00"),
        ("b", 1, 1, 1, 5.0, "2018-03-09T00:00:00"),
        ("c", 1, 1, 1, 5.0, None),
        ("d", 1, 1, 1, 5.0, "2017-02-30T00:00:00"),
    ]
    df = orders(spark, rows)
    top = sales.top_clients_by_month_orders(df).collect()
    assert [(r.month, r.total_orders) for r in top] == [("March", 2)]
    hours = {r.hour: r for r in sales.hourly_spending(df).collect()}
    assert set(hours) == {"00", None}
    assert hours[None].average_spending == 5.0


def test_null_client_competes_and_ties_put_null_first(spark):
    rows = [("a", None, 1, 1, 5.0, "2018-03-01T00:00:00"), ("b", 7, 1, 1, 5.0, "2018-03-02T00:00:00")]
    top = sales.top_clients_by_month_spent(orders(spark, rows)).collect()
    assert [r.client_id for r in top] == [None, 7]


def test_discount_prices_and_zero_units(spark):
    rows = [
        ("a", 1, 1, 1, 10.05, "2018-08-31T10:11:12"),
        ("b", 1, 2, 2, 5.0, "2018-08-01T00:00:00"),
        ("c", 1, 2, -2, 5.0, "2018-08-01T00:00:00"),
        ("d", 1, 3, 9, 9.0, "2018-02-28T10:11:12"),  # exactly at the cutoff: kept
        ("e", 1, 4, 9, 9.0, "2018-02-28T10:11:11"),  # one second earlier: dropped
    ]
    out = {r.product_id: r for r in sales.best_seller_discounts(orders(spark, rows)).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].unit_product_price, out[1].new_unit_product_price) == (10.05, 9.04)
    assert out[2].total_items_sold == 0 and out[2].unit_product_price is None
    assert out[2].new_unit_product_price is None


def test_best_clients_rank_before_join(spark):
    rows = [
        ("a", 1, 1, 1, 10.0, "2018-01-01T00:00:00"),
        ("b", 2, 1, 1, 5.0, "2018-01-01T00:00:00"),
        ("c", 2, 1, 1, 5.0, "2018-01-01T00:00:00"),
        ("d", 3, 1, 1, 99.0, "2018-01-01T00:00:00"),  # top spender, not registered
    ]
    out = integrity.best_clients(orders(spark, rows), registry(spark, [1, 2]), k=3).collect()
    # Equal spend: the client with fewer transactions ranks first; client 3 has no registry row.
    assert [r.client_id for r in out] == [1, 2]
    assert out[0].name == "name 1" and out[0].country == "Chile "
    invalid = integrity.invalid_client_orders(orders(spark, rows), registry(spark, [1, 2])).collect()
    assert [(r.invalid_client_id, r.order_id) for r in invalid] == [(3, "d")]


def test_null_client_is_invalid_and_not_counted(spark):
    rows = [
        ("a", None, 1, 1, 1.0, "2018-01-01T00:00:00"),
        ("b", None, 1, 1, 1.0, "2018-01-01T00:00:00"),
        ("c", 5, 1, 1, 1.0, "2018-01-01T00:00:00"),
    ]
    df = orders(spark, rows)
    dist = {r.purchases_count: r.clients_count for r in sales.client_order_distribution(df).collect()}
    assert dist == {2: 0, 1: 1}
    invalid = integrity.invalid_client_orders(df, registry(spark, [5])).collect()
    assert sorted(r.order_id for r in invalid) == ["a", "b"]


def test_stock_reconciliation_sides(spark):
    stock = spark.createDataFrame(
        [("s1", 1, 5, None), ("s2", 2, None, None), ("s3", None, 9, None), ("s4", 4, 1, None)],
        schemas.STOCK_ORDERS,
    )
    sold = orders(spark, [("a", 1, 1, 5, 1.0, None), ("b", 1, 2, 1, 1.0, None), ("c", 1, 3, 2, 1.0, None)])
    inner = {r.product_id: r for r in integrity.stock_reconciliation(stock, sold).collect()}
    assert set(inner) == {1, 2}
    assert inner[1].is_valid is True  # bought equals sold
    assert inner[2].total_bought is None and inner[2].is_valid is None
    full = {r.product_id: r for r in integrity.stock_reconciliation_full(stock, sold).collect()}
    assert set(full) == {1, 2, 3, 4}
    assert (full[3].total_bought, full[3].total_sold, full[3].is_valid) == (0, 2, False)
    assert (full[4].total_bought, full[4].total_sold, full[4].is_valid) == (1, 0, True)


def test_validation_problem_order(spark):
    rows = [
        ("a", None, 1, 0, None, "bad"),
        ("b", None, 1, 0, None, "2018-01-01T00:00:00"),
        ("c", 1, 1, 0, None, "2018-01-01T00:00:00"),
        ("d", 1, 1, 2, None, "2018-01-01T00:00:00"),
        ("e", 1, 1, 2, 3.0, "2018-01-01T00:00:00"),
    ]
    got = [r.problem for r in integrity.orders_validated(orders(spark, rows)).orderBy("id").collect()]
    assert got == ["bad_timestamp", "missing_client", "bad_quantity", "missing_total", None]


def test_order_gaps_match_brute_force(spark, sf001):
    from orderlens.sources import tables

    df = tables.client_orders(spark, sf001)
    got = {r.client_id: r for r in sales.client_order_gaps(df).collect()}
    pdf = sales.with_order_ts(df).where("order_ts is not null and client_id is not null").select(
        "client_id", "order_ts"
    ).distinct().toPandas()
    checked = 0
    for client, grp in pdf.groupby("client_id"):
        times = grp["order_ts"].sort_values()
        gaps = times.diff().dropna().dt.total_seconds() / 86400
        if len(gaps) == 0:
            assert client not in got
            continue
        r = got[client]
        assert r.gaps == len(gaps)
        assert abs(r.mean_gap_days - gaps.mean()) < 1e-9
        assert abs(r.max_gap_days - gaps.max()) < 1e-9
        checked += 1
    assert checked == len(got)


def test_hot_product_share_law(spark, sf001):
    from orderlens.sources import tables

    rows = sales.hot_product_share(tables.client_orders(spark, sf001)).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 21))
    running = 0.0
    for r in rows:
        running += r.share
        assert abs(r.cumulative_share - running) < 1e-12


def test_rfm_scores_match_brute_force(spark, odd):
    from orderlens.sources import tables

    orders = tables.client_orders(spark, odd)
    scores = sales.client_rfm_scores(orders).toPandas().set_index("client_id")
    m = sales.client_rfm_measures(orders).toPandas().set_index("client_id")
    # Measures against pandas over the valid rows.
    pdf = sales.with_order_ts(orders).where("client_id is not null and order_ts is not null").toPandas()
    latest = pdf["order_ts"].max().normalize()
    grp = pdf.groupby("client_id")
    assert set(m.index) == set(grp.groups)
    for client, g in grp:
        assert m.loc[client, "frequency"] == len(g)
        assert abs(m.loc[client, "monetary"] - g["total"].fillna(0).sum()) < 1e-6
        assert m.loc[client, "recency_days"] == (latest - g["order_ts"].max().normalize()).days
    # Scores from the same thresholds, counted by hand.
    cuts = sales.client_rfm_measures(orders).agg(
        F.percentile_approx("recency_days", list(sales.RFM_QUANTILES), 10_000).alias("r"),
        F.percentile_approx("frequency", list(sales.RFM_QUANTILES), 10_000).alias("f"),
        F.percentile_approx("monetary", list(sales.RFM_QUANTILES), 10_000).alias("m"),
    ).first()
    for client, row in scores.iterrows():
        assert row.r_score == 5 - sum(row.recency_days > c for c in cuts.r)
        assert row.f_score == 1 + sum(row.frequency > c for c in cuts.f)
        assert row.m_score == 1 + sum(row.monetary > c for c in cuts.m)
        assert row.segment == f"{row.r_score}{row.f_score}{row.m_score}"
    assert scores[["r_score", "f_score", "m_score"]].isin([1, 2, 3, 4, 5]).all().all()


def test_repeat_purchase_window_boundaries(spark):
    rows = [
        ("a", 1, 10, 1, 1.0, "2018-01-20T12:00:00"),
        ("b", 1, 10, 1, 1.0, "2018-02-19T12:00:00"),  # exactly 30 days later: a repeat
        ("c", 2, 10, 1, 1.0, "2018-01-20T12:00:00"),
        ("d", 2, 10, 1, 1.0, "2018-02-19T12:00:01"),  # one second more: not a repeat
        ("e", 3, 10, 1, 1.0, "2018-03-01T00:00:00"),
        ("f", 3, 10, 1, 1.0, "2018-03-01T00:00:00"),  # the same time twice: not a repeat
        ("g", 4, 11, 1, 1.0, "2018-05-01T00:00:00"),
        ("h", 4, 11, 1, 1.0, "2018-05-02T00:00:00"),  # next day: a repeat
    ]
    out = {r.product_id: r for r in sales.product_repeat_purchase_rate(orders(spark, rows)).collect()}
    assert (out[10].buyers, out[10].repeat_buyers) == (3, 1)
    assert (out[11].buyers, out[11].repeat_buyers, out[11].repeat_rate) == (1, 1, 1.0)


def test_explicit_anchor_keeps_wall_clock_in_any_session_zone(spark):
    import datetime

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [
            ("a", 1, 1, 1, 1.0, "2017-09-11T02:30:00"),  # exactly six months before the anchor
            ("b", 1, 1, 1, 1.0, "2017-09-11T02:29:59"),
        ]
        # 02:30 on this day does not exist in New York; the anchor must not move to 03:30.
        anchor = datetime.datetime(2018, 3, 11, 2, 30)
        kept = sales.trailing_months(orders(spark, rows), 6, latest=anchor).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.id for r in kept] == ["a"]


def test_histogram_bucket_edges(spark):
    rows = [
        ("a", 1, 1, 1, 0.0, None),
        ("b", 1, 1, 1, 9.99, None),
        ("c", 1, 1, 1, 10.0, None),  # a bound belongs to the bucket it starts
        ("d", 1, 1, 1, 5000.0, None),
        ("e", 1, 1, 1, 1e9, None),  # the last bucket is open-ended
        ("f", 1, 1, 1, -0.01, None),
        ("g", 1, 1, 1, None, None),
    ]
    got = {(r.lower_bound, r.is_null): (r.order_rows, r.amount) for r in sales.order_total_histogram(orders(spark, rows)).collect()}
    assert got == {
        (0.0, False): (2, 9.99),
        (10.0, False): (1, 10.0),
        (5000.0, False): (2, 5000.0 + 1e9),
        (None, False): (1, -0.01),
        (None, True): (1, None),
    }


def test_country_key_trims_unicode_space_and_lowers(spark):
    # Made-up registry rows: the same client twice with differently written countries.
    reg = spark.createDataFrame(
        [(1, "x", "F", "\u00a0Chile ", "2018-01-01"), (1, "x", "F", "CHILE", "2018-01-01"), (2, "y", "M", "Éire\t", "2018-01-01")],
        schemas.CLIENT_REGISTRY,
    )
    rows = [("a", 1, 1, 1, 2.0, None), ("b", 2, 1, 1, 3.0, None), ("c", 9, 1, 1, 4.0, None)]
    got = {r.country: (r.order_rows, r.clients, r.revenue) for r in integrity.country_revenue(orders(spark, rows), reg).collect()}
    assert got == {"chile": (1, 1, 2.0), "éire": (1, 1, 3.0)}


def test_equal_spend_ranks_by_client_id_however_it_adds_up(spark):
    """0.1 + 0.2 + 0.3 ties with 0.6, although the doubles differ."""
    from orderlens.plans.sales import top_clients_by_month_spent

    rows = [(1, 0.6), (2, 0.1), (2, 0.2), (2, 0.3)]
    orders = spark.createDataFrame(
        [(f"ORD-{i}", c, 1, 1, t, "2018-03-05T07:08:09") for i, (c, t) in enumerate(rows)],
        "id string, client_id bigint, product_id bigint, quantity bigint, total double, timestamp string",
    )
    assert [r.client_id for r in top_clients_by_month_spent(orders, k=1).collect()] == [1]
