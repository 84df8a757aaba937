"""How many buyers the traffic sources have in common, for any date range, from stored daily summaries.

A summary is a theta sketch of the customers who ordered on one day through one source.  It holds up to 2^14 hashes
(128 KB), however many customers there are.  Sketches of several days merge into the one that all their orders
together would give, and two sources' sketches intersect.  So a question about any range reads the summaries of its days
and no orders.  Up to 2^14 buyers the counts are exact; beyond, their standard error is 0.8 % of the buyers of both
sources together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import norm_label, strip_sql
from ..operators.orders import CURRENT_ORDERS_SQL
from .revenue import dated_orders

HASHES_LOG2 = 14


def daily_buyers(feed: DataFrame) -> DataFrame:
    """``day, source, buyers``: a sketch of the customers per order day and traffic source; guests are left out."""
    orders = dated_orders(feed, "traffic_source").where(F.col("customer_id").isNotNull())
    source = F.coalesce(norm_label("traffic_source"), F.lit("unknown")).alias("source")
    return orders.groupBy("day", source).agg(F.theta_sketch_agg("customer_id", HASHES_LOG2).alias("buyers"))


def buyers_shared_by_sources(summaries: DataFrame, first_day: str = "2024-07-01", last_day: str = "2024-12-31") -> DataFrame:
    """``source_a, source_b, buyers_a, buyers_b, buyers_both`` for each two sources with buyers from the first day to the last.

    ``summaries`` are those of :func:`daily_buyers`.
    """
    in_range = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    sources = in_range.groupBy("source").agg(F.theta_union_agg("buyers", HASHES_LOG2).alias("buyers"))
    a, b = (sources.select(F.col("source").alias(f"source_{s}"), F.col("buyers").alias(s)) for s in "ab")
    # One row per source on either side, and every pair is wanted.
    return a.join(b, F.col("source_a") < F.col("source_b")).select(
        "source_a",
        "source_b",
        F.theta_sketch_estimate("a").alias("buyers_a"),
        F.theta_sketch_estimate("b").alias("buyers_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("buyers_both"),
    )


# Reference SQL (DuckDB): the exact counts.
BUYERS_SHARED_BY_SOURCES_SQL = f"""
WITH {CURRENT_ORDERS_SQL}, b AS (
  SELECT DISTINCT customer_id, coalesce(nullif(lower({strip_sql('traffic_source')}), ''), 'unknown') AS source
  FROM orders WHERE customer_id IS NOT NULL AND day BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'),
n AS (SELECT source, count(*) AS buyers FROM b GROUP BY source)
SELECT x.source AS source_a, y.source AS source_b, x.buyers AS buyers_a, y.buyers AS buyers_b,
  (SELECT count(*) FROM b p JOIN b q USING (customer_id) WHERE p.source = x.source AND q.source = y.source) AS buyers_both
FROM n x JOIN n y ON x.source < y.source
"""
