"""Ad campaign performance: KPIs, channel rollups and orders won during each campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import rounded_ratio
from ..functions.text import norm_label, strip_sql
from ..operators.orders import CURRENT_ORDERS_SQL, orders_with_day


def kpi_columns(clicks="clicks", impressions="impressions", conversions="conversions", revenue="revenue",
                spend="spend") -> dict:
    """ctr and conversion_rate in percent, roas and cpa, each rounded half up to 2 places."""
    return {
        "ctr": rounded_ratio(clicks, impressions, factor=100),
        "conversion_rate": rounded_ratio(conversions, clicks, factor=100),
        "roas": rounded_ratio(revenue, spend),
        "cpa": rounded_ratio(spend, conversions),
    }


def campaign_kpis(campaigns: DataFrame) -> DataFrame:
    """Per campaign, KPIs from the stored figures (corrupt ones included)."""
    return campaigns.select("campaign_id", *[e.alias(n) for n, e in kpi_columns().items()])


def campaign_kpis_by_channel(campaigns: DataFrame) -> DataFrame:
    """Totals and KPIs per (channel, campaign type), per channel, and overall.

    One ``rollup`` pass; ``grouping_id`` tells a subtotal's NULL from a NULL
    campaign type in the data.
    """
    c = campaigns.withColumn("channel", norm_label("channel"))
    sums = c.rollup("channel", "campaign_type").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("budget").cast("long").alias("budget"),
        F.sum("spend").alias("spend"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("conversions").cast("long").alias("conversions"),
        F.sum("revenue").alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, "type").when(F.col("gid") == 1, "channel").otherwise("all")
    return sums.select(
        level.alias("level"),
        "channel",
        "campaign_type",
        "campaigns",
        "budget",
        "spend",
        "impressions",
        "clicks",
        "conversions",
        "revenue",
        *[e.alias(n) for n, e in kpi_columns().items()],
    )


def campaign_window_orders(campaigns: DataFrame, feed: DataFrame) -> DataFrame:
    """Per campaign: orders (and revenue) from its channel dated within its run.

    A range join of orders and campaigns on channel alone would pair every order
    with every campaign of its channel.  Instead orders are first summed per
    (channel, day) with map-side aggregation, campaigns are expanded to one row per
    day they run, and the two meet on an equi-join of (channel, day).
    """
    daily = (
        orders_with_day(feed, "traffic_source")
        .where(F.col("day").isNotNull())
        .withColumn("channel", norm_label("traffic_source"))
        .where(F.col("channel").isNotNull())
        .groupBy("channel", "day")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    days = (
        campaigns.where(F.col("end_date") >= F.col("start_date"))
        .select(
            "campaign_id",
            norm_label("channel").alias("channel"),
            F.explode(F.sequence("start_date", "end_date")).alias("day"),
        )
    )
    per_campaign = (
        days.join(daily, ["channel", "day"])
        .groupBy("campaign_id")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    return (
        campaigns.select("campaign_id")
        .join(per_campaign, "campaign_id", "left")
        .select(
            "campaign_id",
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        )
    )


# Reference SQL (DuckDB) for the campaign questions.
def _ratio_sql(num: str, den: str, factor: int = 1) -> str:
    n = f"CAST({num} AS DECIMAL(30, 8))" + (f" * {factor}" if factor != 1 else "")
    return f"CAST(CASE WHEN {den} <> 0 THEN round({n} / CAST({den} AS DECIMAL(30, 8)), 2) END AS DOUBLE)"


_KPI_SQL = (
    f"{_ratio_sql('clicks', 'impressions', 100)} AS ctr, "
    f"{_ratio_sql('conversions', 'clicks', 100)} AS conversion_rate, "
    f"{_ratio_sql('revenue', 'spend')} AS roas, {_ratio_sql('spend', 'conversions')} AS cpa"
)

CAMPAIGN_KPIS_SQL = f"SELECT campaign_id, {_KPI_SQL} FROM marketing_campaigns"

CAMPAIGN_KPIS_BY_CHANNEL_SQL = f"""
WITH c AS (
  SELECT * REPLACE (CASE WHEN lower({strip_sql('channel')}) <> '' THEN lower({strip_sql('channel')}) END AS channel)
  FROM marketing_campaigns),
g AS (
  SELECT CASE grouping(channel, campaign_type) WHEN 0 THEN 'type' WHEN 1 THEN 'channel' ELSE 'all' END AS level,
    channel, campaign_type, count(*) AS campaigns, sum(budget)::BIGINT AS budget, sum(spend) AS spend,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(conversions)::BIGINT AS conversions, sum(revenue) AS revenue
  FROM c GROUP BY ROLLUP (channel, campaign_type))
SELECT *, {_KPI_SQL} FROM g
"""

CAMPAIGN_WINDOW_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT c.campaign_id, count(o.order_id) AS orders, coalesce(sum(o.total_amount), 0) AS revenue
FROM marketing_campaigns c
LEFT JOIN orders o
  ON o.day BETWEEN c.start_date AND c.end_date
 AND lower({strip_sql('o.traffic_source')}) = lower({strip_sql('c.channel')})
GROUP BY c.campaign_id
"""
