"""Buyers that traffic sources share, from daily sketches."""

from datetime import datetime

import pytest

from shoplens.plans import shared_buyers as sb
from shoplens.sources.tables import SCHEMAS

from .oracle import check_against_sql


def feed(spark, orders):
    """Made-up orders of ``(customer, day, source)``."""
    at = datetime(2024, 12, 31)
    return spark.createDataFrame([(i, c, day, 1.0, "placed", source, at) for i, (c, day, source) in enumerate(orders)], SCHEMAS["order_feed"])


def test_ranges_sources_and_guests(spark):
    orders = [(1, "2024-07-01", "Ads"), (1, "2024-12-31", "mail "), (2, "2024-08-01", "ads"), (2, "2024-06-30", "mail"), (None, "2024-08-01", "mail")]
    orders += [(3, "2024-08-01", None), (4, "junk", "mail"), (3, "2024-08-02", " "), (5, "2025-01-01", "web")]
    summaries = sb.daily_buyers(feed(spark, orders))
    assert {tuple(r) for r in sb.buyers_shared_by_sources(summaries).collect()} == {
        ("ads", "mail", 2, 1, 1), ("ads", "unknown", 2, 1, 0), ("mail", "unknown", 1, 1, 0)
    }
    assert [tuple(r) for r in sb.buyers_shared_by_sources(summaries, "2024-06-01", "2024-08-01").where("source_b = 'mail'").collect()] == [("ads", "mail", 2, 1, 1)]


def test_estimates_of_many_buyers(spark):
    orders = spark.range(200_000).selectExpr(
        "id order_id", "id div 2 customer_id", "'2024-08-01' order_date", "1D total_amount", "'placed' status",
        "if(id % 2 = 0, 'ads', if(id % 8 = 1, 'mail', 'web')) traffic_source", "timestamp_ntz'2024-08-01' updated_at",
    )
    got = {tuple(r[:2]): r[2:] for r in sb.buyers_shared_by_sources(sb.daily_buyers(orders)).collect()}
    assert got["ads", "mail"] == pytest.approx((100_000, 25_000, 25_000), abs=3_000)
    assert got["mail", "web"] == pytest.approx((25_000, 75_000, 0), abs=3_000)


def test_exact_while_buyers_are_few(spark, sf001):
    summaries = sb.daily_buyers(spark.read.parquet(f"{sf001}/order_feed.parquet"))
    assert check_against_sql(sb.buyers_shared_by_sources(summaries), sf001, sb.BUYERS_SHARED_BY_SOURCES_SQL)
