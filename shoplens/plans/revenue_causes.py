"""Find the part of the business that explains a revenue drop between two months.

A slice fixes the traffic source, the product category or the customer's country, or two or all three of
them.  If a slice had moved like everything outside it, it would have earned an expected amount; what it lost
against that, squared and relative to it, is its score.  That favours slices that are both large and hit hard,
so the smallest combination that holds the whole loss comes before the larger ones around it.

Lines are added up per customer, source, category and month before customers are looked up, so the key account and the
guests are a few rows each by then.  The slices are a cube over the sums per combination, which doesn't grow with the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm_label, strip_sql
from ..operators.lines import categorized_lines
from ..operators.orders import CURRENT_ORDERS_SQL, current_orders, month_start
from .catalog import _LINES_SQL
from .revenue import month_param

DIMENSIONS = ["source", "category", "country"]
# Sums are exact, so that slices that hold the same lines have the same score.
MONEY = "decimal(28,8)"


def slice_scores(sums: DataFrame, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """Every slice that lost revenue, from ``revenue_before`` and ``revenue_after`` per combination of ``dimensions``."""
    money = {f"revenue_{p}": F.sum(F.col(f"revenue_{p}").cast(MONEY)) for p in ("before", "after")}
    levels = [F.grouping(d).alias(f"any_{d}") for d in dimensions]
    slices = sums.cube(*dimensions).agg(*[c.alias(n) for n, c in money.items()], *levels)
    slices = slices.withColumn("fixed", F.lit(len(dimensions)) - sum(F.col(f"any_{d}") for d in dimensions)).where("fixed > 0")
    total = sums.agg(money["revenue_before"].alias("total_before"), money["revenue_after"].alias("total_after"))
    joined = slices.crossJoin(F.broadcast(total))  # a single row
    outside = {p: F.col(f"total_{p}") - F.col(f"revenue_{p}") for p in ("before", "after")}
    joined = joined.where((F.col("revenue_before") > 0) & (outside["before"] > 0) & (outside["after"] > 0))
    ratio = outside["after"].cast("double") / outside["before"].cast("double")
    joined = joined.withColumn("expected_after", F.col("revenue_before").cast("double") * ratio)
    joined = joined.withColumn("lost", F.col("expected_after") - F.col("revenue_after").cast("double")).where("lost > 0")
    return joined.withColumn("score", F.round(F.col("lost") * F.col("lost") / F.col("expected_after"), 2))


def revenue_drop_causes(
    items: DataFrame, feed: DataFrame, products: DataFrame, categories: DataFrame, customers: DataFrame,
    before: str = "2024-09", after: str = "2024-10", k: int = 10,
) -> DataFrame:
    """``rank, source, category, country`` and figures of the ``k`` slices with the highest score; free columns are NULL."""
    b, a = (F.lit(month_param(m)).cast("date") for m in (before, after))
    orders = current_orders(feed, ["customer_id", "traffic_source", "day"]).where(month_start("day").isin(b, a))
    orders = orders.select("order_id", F.col("customer_id").alias("buyer"), norm_label("traffic_source", "unknown").alias("source"), month_start("day").alias("month"))
    lines = categorized_lines(items, products, categories, orders)
    per_buyer = lines.groupBy("buyer", "source", "category").agg(
        *[F.sum(F.when(F.col("month") == m, F.col("revenue")).otherwise(0.0)).alias(n) for n, m in (("revenue_before", b), ("revenue_after", a))]
    )
    countries = customers.select(F.col("customer_id").alias("buyer"), "country")
    sums = per_buyer.join(countries, "buyer", "left").groupBy("source", "category", norm_label("country", "unknown").alias("country")).agg(
        F.sum("revenue_before").alias("revenue_before"), F.sum("revenue_after").alias("revenue_after")
    )
    order = [F.col("score").desc(), F.col("fixed"), *[F.col(d).asc_nulls_first() for d in DIMENSIONS]]
    best = slice_scores(sums).orderBy(*order).limit(k)
    figures = [F.col(c).cast("double").alias(c) for c in ("revenue_before", "revenue_after", "expected_after", "lost", "score")]
    rank = F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank")
    return best.select(rank, *DIMENSIONS, *figures)


def _label_sql(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR {strip_sql(column)} = '' THEN 'unknown' ELSE lower({strip_sql(column)}) END"


# Reference SQL (DuckDB).
REVENUE_DROP_CAUSES_SQL = "WITH " + CURRENT_ORDERS_SQL + ", " + _LINES_SQL + f"""
, l AS (
  SELECT {_label_sql('o.traffic_source')} AS source, category, {_label_sql('c.country')} AS country,
    strftime(o.day, '%Y-%m') AS month, revenue::DECIMAL(28,8) AS revenue
  FROM priced p JOIN orders o USING (order_id) LEFT JOIN customers c ON c.customer_id = o.customer_id
  WHERE strftime(o.day, '%Y-%m') IN ('2024-09', '2024-10')),
s AS (
  SELECT source, category, country, 3 - grouping(source) - grouping(category) - grouping(country) AS fixed,
    coalesce(sum(revenue) FILTER (WHERE month = '2024-09'), 0)::DOUBLE AS b,
    coalesce(sum(revenue) FILTER (WHERE month = '2024-10'), 0)::DOUBLE AS a
  FROM l GROUP BY CUBE (source, category, country)),
e AS (
  SELECT s.*, s.b * (t.a - s.a) / (t.b - s.b) AS expected
  FROM s, (SELECT a, b FROM s WHERE fixed = 0) t
  WHERE fixed > 0 AND s.b > 0 AND t.b - s.b > 0.000001 AND t.a - s.a > 0.000001),
r AS (SELECT *, round((expected - a) * (expected - a) / expected, 2) AS score FROM e WHERE expected > a)
SELECT row_number() OVER (ORDER BY score DESC, fixed, source NULLS FIRST, category NULLS FIRST, country NULLS FIRST) AS rank,
  source, category, country, b AS revenue_before, a AS revenue_after, expected AS expected_after, expected - a AS lost, score
FROM r ORDER BY rank LIMIT 10
"""
