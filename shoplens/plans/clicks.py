"""Which campaign's ad led to each order: last-click attribution.

Clicks and orders of one customer meet in slices of time as long as the attribution window.
A click is placed in its own slice and the next, so an order finds every click that can
count within its own slice.  One ordered pass per (customer, slice) then carries the latest
click to each order.  A key account's clicks spread over as many slices as they cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.orders import CURRENT_ORDERS_SQL, current_orders


def _micros(c: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))


def campaign_click_attribution(clicks: DataFrame, campaigns: DataFrame, feed: DataFrame, window_days: int = 7) -> DataFrame:
    """Per campaign: its clicks, and the orders and revenue of customers who clicked it last.

    An order counts for the latest click of its customer at or before its first status
    change and at most ``window_days`` earlier.
    """
    window = window_days * 86_400_000_000
    known = clicks.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
    first = feed.groupBy("order_id").agg(F.min("updated_at").alias("ordered_at"))
    orders = current_orders(feed, ["customer_id", "total_amount"]).join(first, "order_id").where("customer_id is not null")
    clicked = known.where("customer_id is not null").select("customer_id", _micros("clicked_at").alias("at"), "click_id", "campaign_id")
    own = F.floor(F.col("at") / window)
    events = clicked.withColumn("slice", F.explode(F.array(own, own + 1))).withColumn("total", F.lit(None).cast("double"))
    ordered = orders.select(
        "customer_id", _micros("ordered_at").alias("at"), F.lit(None).cast("long").alias("click_id"),
        F.lit(None).cast("string").alias("campaign_id"), F.col("total_amount").alias("total"),
    ).withColumn("slice", own)
    events = events.withColumn("is_order", F.lit(False)).unionByName(ordered.withColumn("is_order", F.lit(True)))
    before = Window.partitionBy("customer_id", "slice").orderBy("at", "is_order", "click_id").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(~F.col("is_order"), F.struct("at", "campaign_id")), ignorenulls=True).over(before)
    won = events.withColumn("latest", latest).where(F.col("is_order") & (F.col("at") - F.col("latest.at") <= window))
    earned = won.groupBy(F.col("latest.campaign_id").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )
    counts = known.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("clicks"))
    revenue = F.coalesce("revenue", F.lit(0.0))
    return (
        campaigns.select("campaign_id", "spend")
        .join(counts, "campaign_id", "left")
        .join(earned.withColumnRenamed("revenue", "earned"), "campaign_id", "left")
        .withColumn("revenue", F.coalesce("earned", F.lit(0.0)))
        .select(
            "campaign_id", F.coalesce("clicks", F.lit(0)).alias("clicks"), F.coalesce("orders", F.lit(0)).alias("orders"),
            revenue.alias("revenue"), F.when(F.col("spend") != 0, revenue / F.col("spend")).alias("roas"),
        )
    )


# Reference SQL (DuckDB): every order's clicks in the window, ranked.
CAMPAIGN_CLICK_ATTRIBUTION_SQL = "WITH " + CURRENT_ORDERS_SQL + """
, known AS (SELECT * FROM campaign_clicks WHERE campaign_id IN (SELECT campaign_id FROM marketing_campaigns)),
placed AS (SELECT order_id, min(updated_at) AS at FROM order_feed GROUP BY order_id),
ranked AS (
  SELECT o.order_id, o.total_amount, k.campaign_id,
    row_number() OVER (PARTITION BY o.order_id ORDER BY k.clicked_at DESC, k.click_id DESC) AS rn
  FROM orders o JOIN placed p USING (order_id) JOIN known k ON k.customer_id = o.customer_id
    AND k.clicked_at <= p.at AND k.clicked_at >= p.at - INTERVAL 7 DAY)
SELECT c.campaign_id, (SELECT count(*) FROM known k WHERE k.campaign_id = c.campaign_id) AS clicks,
  count(r.order_id) AS orders, coalesce(sum(r.total_amount), 0) AS revenue,
  CASE WHEN c.spend <> 0 THEN coalesce(sum(r.total_amount), 0) / c.spend END AS roas
FROM marketing_campaigns c LEFT JOIN ranked r ON r.campaign_id = c.campaign_id AND r.rn = 1
GROUP BY c.campaign_id, c.spend
"""
