"""RFM segments against a brute-force computation on the test tables."""

import bisect
import datetime as dt

from shoplens import jobs
from shoplens.operators.orders import CURRENT_ORDERS_SQL
from tests.oracle import duck

RFM_SQL = (
    "WITH "
    + CURRENT_ORDERS_SQL
    + """
SELECT customer_id, max(day) AS last_day, count(*) AS frequency, sum(total_amount) AS monetary
FROM orders WHERE customer_id IS NOT NULL AND day IS NOT NULL AND total_amount IS NOT NULL
GROUP BY customer_id
"""
)


def test_measures_match_and_scores_follow_quintiles(spark, sf001):
    exact = {c: (d, f, m) for c, d, f, m in duck(sf001).execute(RFM_SQL).fetchall()}
    as_of = max(d for d, _, _ in exact.values()) + dt.timedelta(days=1)
    got = {r.customer_id: r for r in jobs.customer_rfm_segments(spark, sf001).collect()}
    assert set(got) == set(exact)
    for c, (d, f, m) in exact.items():
        r = got[c]
        assert r.recency_days == (as_of - d).days and r.frequency == f and abs(r.monetary - m) < 1e-6

    n = len(exact)
    for measure, score, high_good in (("monetary", "m_score", True), ("recency_days", "r_score", False)):
        values = sorted(getattr(r, measure) for r in got.values())
        for r in got.values():
            v = getattr(r, measure)
            # the rank share of customers strictly below this value decides the quintile, within 1%
            share = bisect.bisect_left(values, v) / n
            q = 1 + sum(share >= b - 0.01 for b in (0.2, 0.4, 0.6, 0.8))
            lo = 1 + sum(share >= b + 0.01 for b in (0.2, 0.4, 0.6, 0.8))
            s = getattr(r, score) if high_good else 6 - getattr(r, score)
            assert lo <= s <= q, (measure, v, s, lo, q)
    assert {r.segment for r in got.values()} <= {"champions", "new", "loyal", "at_risk", "hibernating", "regular"}
