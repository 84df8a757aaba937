"""Revenue over time: trends, period changes, attribution, cohorts and order mixes.

All questions start from current orders (one row per order, latest status) with
a valid order day.  Per-customer logic first aggregates orders to one row per
(customer, month), so the key account with far more orders than anyone else
adds at most one row per month to any per-customer window.  Windows without a
partition only run over per-period aggregates, whose size is the number of
calendar periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import percent
from ..functions.text import norm_label, strip_sql
from ..operators.orders import CURRENT_ORDERS_SQL, month_start, orders_with_day, period_start


def dated_orders(feed: DataFrame, *extra: str) -> DataFrame:
    """Current orders whose order day is a valid date (customer, total, day and ``extra`` columns)."""
    return orders_with_day(feed, *extra).where(F.col("day").isNotNull())


def revenue_trend(feed: DataFrame, grain: str = "month") -> DataFrame:
    """Per calendar period with an order: revenue, order count and mean order value."""
    return (
        dated_orders(feed)
        .groupBy(period_start("day", grain).alias("period"))
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.avg("total_amount").alias("avg_order_value"),
        )
    )


_STEP = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}


def revenue_change(feed: DataFrame, grain: str = "month", threshold: float = 10.0) -> DataFrame:
    """Every period from the first to the last with an order (empty ones at 0) and its change."""
    trend = revenue_trend(feed, grain).select("period", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    bounds = trend.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {_STEP[grain]}"))).alias("period")
    )
    filled = calendar.join(trend, "period", "left").select(
        "period", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    prev = F.lag("revenue").over(Window.orderBy("period"))
    out = filled.withColumn("prev", prev).withColumn("change", F.col("revenue") - F.col("prev"))
    pct = F.when(F.col("prev") != 0, percent("change", "prev"))
    out = out.withColumn("pct_change", pct)
    flag = (
        F.when(F.col("pct_change") <= -threshold, "drop")
        .when(F.col("pct_change") >= threshold, "spike")
        .otherwise("none")
    )
    return out.select("period", "revenue", "change", "pct_change", flag.alias("flag"))


def compare_months(rows: DataFrame, label: str, before: str, after: str) -> DataFrame:
    """Per ``label`` value: amounts in two months, their change and its share of the total change.

    ``rows`` carry (``label``, month, amount).  The share is a window over the
    per-label aggregate, whose size is the number of labels.
    """
    b, a = F.lit(before).cast("date"), F.lit(after).cast("date")
    per = (
        rows.where(F.col("month").isin(b, a))
        .groupBy(label)
        .agg(
            F.coalesce(F.sum(F.when(F.col("month") == b, F.col("amount"))), F.lit(0.0)).alias("revenue_before"),
            F.coalesce(F.sum(F.when(F.col("month") == a, F.col("amount"))), F.lit(0.0)).alias("revenue_after"),
        )
        .withColumn("change", F.col("revenue_after") - F.col("revenue_before"))
    )
    total = F.sum("change").over(Window.partitionBy(F.lit(1)))
    return per.withColumn("share", F.when(total != 0, F.col("change") / total))


def month_param(m: str) -> str:
    """'2024-09' or '2024-09-01' as the month's first day."""
    return m if len(m) == 10 else f"{m}-01"


def revenue_attribution(feed: DataFrame, before: str = "2024-09", after: str = "2024-10") -> DataFrame:
    """Each traffic source's contribution to the revenue change between two months."""
    rows = dated_orders(feed, "traffic_source").select(
        F.when(norm_label("traffic_source").isNull(), F.lit("unknown"))
        .otherwise(norm_label("traffic_source"))
        .alias("value"),
        month_start("day").alias("month"),
        F.col("total_amount").alias("amount"),
    )
    return compare_months(rows, "value", month_param(before), month_param(after)).select(
        "value", "revenue_before", "revenue_after", "change", "share"
    )


def order_value_histogram(feed: DataFrame, lo: float = 0.0, hi: float = 50000.0, bins: int = 20) -> DataFrame:
    """Orders per equal-width bucket of their total; 0 and bins+1 hold totals outside [lo, hi)."""
    width = (hi - lo) / bins
    t = F.col("total_amount")
    bucket = (
        F.when(t < lo, F.lit(0))
        .when(t >= hi, F.lit(bins + 1))
        .otherwise(F.floor((t - F.lit(lo)) / F.lit(width)).cast("long") + 1)
    )
    counts = (
        orders_with_day(feed)
        .where(t.isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    axis = counts.sparkSession.range(1, bins + 1).select(F.col("id").alias("bucket"))
    all_buckets = axis.join(counts, "bucket", "full").where(
        F.col("bucket").between(1, bins) | (F.col("orders") > 0)
    )
    b = F.col("bucket")
    lower = F.when(b >= 1, F.lit(lo) + (b - 1) * F.lit(width))
    upper = F.when(b <= bins, F.lit(lo) + b * F.lit(width))
    return all_buckets.select(
        b.cast("long").alias("bucket"),
        lower.cast("double").alias("lower"),
        upper.cast("double").alias("upper"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
    )


def customer_months(feed: DataFrame) -> DataFrame:
    """One row per (customer_id, month) with orders and revenue; guests keep a NULL customer."""
    return (
        dated_orders(feed)
        .groupBy("customer_id", month_start("day").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )


def cohort_retention(feed: DataFrame) -> DataFrame:
    """Active customers, retention and revenue per (first-order month, months since)."""
    cm = customer_months(feed).where(F.col("customer_id").isNotNull())
    cm = cm.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cm = cm.withColumn("age", F.months_between("month", "cohort").cast("long"))
    grid = cm.groupBy("cohort", "age").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    size = F.max(F.when(F.col("age") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return grid.withColumn("cohort_size", size).select(
        "cohort",
        "age",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def new_vs_returning_revenue(feed: DataFrame) -> DataFrame:
    """Monthly orders, customers and revenue of new customers, returning customers and guests."""
    cm = customer_months(feed)
    first = F.min("month").over(Window.partitionBy("customer_id"))
    kind = (
        F.when(F.col("customer_id").isNull(), "guest")
        .when(F.col("month") == F.col("first"), "new")
        .otherwise("returning")
    )
    tagged = cm.withColumn("first", first).withColumn("kind", kind)
    return tagged.groupBy("month", "kind").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.count("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"),
    )


def monthly_active_customers(feed: DataFrame) -> DataFrame:
    """Per month: distinct ordering customers, orders (guests included) and revenue."""
    return (
        dated_orders(feed)
        .groupBy(month_start("day").alias("month"))
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def order_status_funnel(feed: DataFrame) -> DataFrame:
    """Per (month, current status): orders, revenue and share of the month's orders."""
    per = (
        dated_orders(feed, "status")
        .groupBy(month_start("day").alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("orders") / month_total)


def approx_distinct_buyers(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct ordering customers."""
    return (
        dated_orders(feed)
        .groupBy(month_start("day").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("estimated_customers"))
    )


def approx_order_value_percentiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: order count and approximate 50th, 90th and 99th percentile of totals."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        dated_orders(feed)
        .where(F.col("total_amount").isNotNull())
        .groupBy(month_start("day").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def repeat_purchase_intervals(feed: DataFrame) -> DataFrame:
    """Per first-order month: customers, repeat customers, gaps between orders, mean and longest gap.

    Orders are first reduced to one row per (customer, day) with the number of
    orders that day, so the per-customer window holds at most one row per
    calendar day however many orders a key account places.  Orders on the same
    day are gaps of 0 days; the gaps of a customer add up to the days between
    its first and last order.
    """
    days = (
        dated_orders(feed)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    per_customer = gaps.groupBy("customer_id").agg(
        month_start(F.min("day")).alias("cohort"),
        F.sum("n").alias("orders"),
        F.datediff(F.max("day"), F.min("day")).alias("span"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest"),
    )
    per_cohort = per_customer.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        (F.sum("orders") - F.count(F.lit(1))).alias("intervals"),
        F.sum("span").alias("span_days"),
        F.max(F.when(F.col("orders") > 1, F.col("longest"))).cast("long").alias("max_days"),
    )
    return per_cohort.select(
        "cohort",
        "customers",
        "repeat_customers",
        F.col("intervals").cast("long").alias("intervals"),
        F.when(F.col("intervals") > 0, F.col("span_days") / F.col("intervals")).alias("avg_days"),
        "max_days",
    )


# Reference SQL (DuckDB) for the revenue questions.
_W = "WITH " + CURRENT_ORDERS_SQL + ", dated AS (SELECT * FROM orders WHERE day IS NOT NULL)\n"

REVENUE_TREND_SQL = _W + """
SELECT CAST(date_trunc('month', day) AS DATE) AS period, sum(total_amount) AS revenue, count(*) AS orders,
  avg(total_amount) AS avg_order_value
FROM dated GROUP BY 1
"""

REVENUE_CHANGE_SQL = _W + """
, per AS (SELECT CAST(date_trunc('month', day) AS DATE) AS period, coalesce(sum(total_amount), 0) AS revenue
          FROM dated GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
        FROM per),
f AS (SELECT cal.period, coalesce(per.revenue, 0) AS revenue FROM cal LEFT JOIN per USING (period)),
l AS (SELECT *, lag(revenue) OVER (ORDER BY period) AS prev FROM f),
p AS (SELECT period, revenue, revenue - prev AS change,
        CASE WHEN prev <> 0 THEN CAST(round(CAST(100 * (revenue - prev) AS DECIMAL(30, 8))
                                            / CAST(prev AS DECIMAL(30, 8)), 2) AS DOUBLE) END AS pct_change
      FROM l)
SELECT *, CASE WHEN pct_change <= -10 THEN 'drop' WHEN pct_change >= 10 THEN 'spike' ELSE 'none' END AS flag
FROM p
"""

REVENUE_ATTRIBUTION_SQL = _W + f"""
, t AS (
  SELECT CASE WHEN traffic_source IS NULL OR {strip_sql('traffic_source')} = '' THEN 'unknown'
              ELSE lower({strip_sql('traffic_source')}) END AS value,
    CAST(date_trunc('month', day) AS DATE) AS month, total_amount
  FROM dated),
v AS (
  SELECT value,
    coalesce(sum(total_amount) FILTER (WHERE month = DATE '2024-09-01'), 0) AS revenue_before,
    coalesce(sum(total_amount) FILTER (WHERE month = DATE '2024-10-01'), 0) AS revenue_after
  FROM t WHERE month IN (DATE '2024-09-01', DATE '2024-10-01') GROUP BY value)
SELECT *, revenue_after - revenue_before AS change,
  CASE WHEN sum(revenue_after - revenue_before) OVER () <> 0
       THEN (revenue_after - revenue_before) / sum(revenue_after - revenue_before) OVER () END AS share
FROM v
"""

ORDER_VALUE_HISTOGRAM_SQL = _W + """
, b AS (
  SELECT CASE WHEN total_amount < 0 THEN 0 WHEN total_amount >= 50000 THEN 21
              ELSE CAST(floor(total_amount / 2500) AS BIGINT) + 1 END AS bucket
  FROM orders WHERE total_amount IS NOT NULL),
c AS (SELECT bucket, count(*) AS n FROM b GROUP BY bucket),
axis AS (SELECT range AS bucket FROM range(1, 21))
SELECT bucket, CASE WHEN bucket >= 1 THEN (bucket - 1) * 2500.0 END AS lower,
  CASE WHEN bucket <= 20 THEN bucket * 2500.0 END AS upper, coalesce(n, 0) AS orders
FROM axis FULL JOIN c USING (bucket)
WHERE bucket BETWEEN 1 AND 20 OR n > 0
"""

COHORT_RETENTION_SQL = _W + """
, m AS (SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, total_amount
        FROM dated WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
a AS (SELECT f.cohort, date_diff('month', f.cohort, m.month) AS age, m.customer_id, m.total_amount
      FROM m JOIN f USING (customer_id)),
g AS (SELECT cohort, age, count(DISTINCT customer_id) AS active_customers, sum(total_amount) AS revenue
      FROM a GROUP BY cohort, age),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT g.cohort, g.age, g.active_customers, s.cohort_size, g.active_customers / s.cohort_size AS retention,
  g.revenue
FROM g JOIN s USING (cohort)
"""

NEW_VS_RETURNING_REVENUE_SQL = _W + """
, m AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM dated),
f AS (SELECT customer_id, min(month) AS first FROM m WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT month, CASE WHEN m.customer_id IS NULL THEN 'guest' WHEN month = f.first THEN 'new' ELSE 'returning' END
  AS kind, count(*) AS orders, count(DISTINCT m.customer_id) AS customers, sum(total_amount) AS revenue
FROM m LEFT JOIN f USING (customer_id)
GROUP BY 1, 2
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _W + """
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT customer_id) AS active_customers,
  count(*) AS orders, sum(total_amount) AS revenue
FROM dated GROUP BY 1
"""

ORDER_STATUS_FUNNEL_SQL = _W + """
SELECT month, status, orders, revenue, orders / sum(orders) OVER (PARTITION BY month) AS share FROM (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, status, count(*) AS orders,
    sum(total_amount) AS revenue
  FROM dated GROUP BY 1, 2)
"""

REPEAT_PURCHASE_INTERVALS_SQL = _W + """
, o AS (SELECT customer_id, day FROM dated WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, day, datediff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap
      FROM o),
c AS (SELECT customer_id, CAST(date_trunc('month', min(day)) AS DATE) AS cohort, count(*) AS orders,
        datediff('day', min(day), max(day)) AS span, coalesce(max(gap), 0) AS longest
      FROM g GROUP BY customer_id)
SELECT cohort, count(*) AS customers, count(*) FILTER (WHERE orders > 1) AS repeat_customers,
  sum(orders) - count(*) AS intervals,
  CASE WHEN sum(orders) - count(*) > 0 THEN sum(span) / (sum(orders) - count(*)) END AS avg_days,
  max(longest) FILTER (WHERE orders > 1) AS max_days
FROM c GROUP BY cohort
"""
