"""Approximate queries against exact answers computed by DuckDB, within their tolerances."""

import bisect
import math

from shoplens import jobs
from shoplens.operators.orders import CURRENT_ORDERS_SQL
from tests.oracle import duck

MONTHLY_ORDERS_SQL = (
    "WITH "
    + CURRENT_ORDERS_SQL
    + """
SELECT CAST(date_trunc('month', day) AS DATE) AS month, customer_id, total_amount
FROM orders WHERE day IS NOT NULL
"""
)


def _monthly(tables_dir):
    rows = duck(tables_dir).execute(MONTHLY_ORDERS_SQL).fetchall()
    by_month = {}
    for month, customer, total in rows:
        by_month.setdefault(month, []).append((customer, total))
    return by_month


def test_distinct_buyers_within_five_percent(spark, sf001):
    exact = {m: len({c for c, _ in v if c is not None}) for m, v in _monthly(sf001).items()}
    got = {r.month: r.estimated_customers for r in jobs.approx_distinct_buyers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_percentiles_are_order_totals_near_their_rank(spark, sf001):
    monthly = {m: sorted(t for _, t in v if t is not None) for m, v in _monthly(sf001).items()}
    monthly = {m: v for m, v in monthly.items() if v}
    got = {r.month: r for r in jobs.approx_order_value_percentiles(spark, sf001).collect()}
    assert set(got) == set(monthly)
    for month, totals in monthly.items():
        n = len(totals)
        assert got[month].n == n
        for p, value in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            target = math.ceil(p * n)
            first = bisect.bisect_left(totals, value) + 1
            last = bisect.bisect_right(totals, value)
            assert first <= last, (month, p, value)
            assert first <= target + 0.01 * n and last >= target - 0.01 * n, (month, p, value, first, last, target)


def test_top_products_meet_support_bounds(spark, sf001):
    con = duck(sf001)
    counts = dict(con.execute("SELECT product_id, count(*) FROM order_items GROUP BY product_id").fetchall())
    total = sum(counts.values())
    got = {r.product_id: r.estimated_lines for r in jobs.approx_top_products(spark, sf001).collect()}
    for product, f in counts.items():
        if f >= 0.01 * total:
            assert product in got
        if f < 0.009 * total:
            assert product not in got
    for product, est in got.items():
        assert abs(est - counts[product]) <= 0.001 * total
