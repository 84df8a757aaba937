"""The shop's sales table for dashboards, with unusable order lines set aside.

One row per order line, with the day, status and source of its order, the person who bought, the product's
category, revenue and margin.  Lines that can't be used go to a table of their own with the first reason that applies.
Sales, rejected lines and the report are published together, and only if every line read is in exactly one of them.

Orders get their buyer's person before lines join them, so the key account is met once per order instead of once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_sql, strip_ws
from ..operators.lines import UNKNOWN_CATEGORY, distinct_lines, line_revenue, product_categories
from ..operators.orders import CURRENT_ORDERS_SQL, current_orders
from ..session import written
from ..sources.versions import PublishedTables
from .identity import CUSTOMER_IDENTITY_RESOLUTION_SQL, resolve_customer_identities

LINE_COLUMNS = ["order_id", "line_no", "customer_id", "product_id", "quantity", "unit_price", "discount"]
FACT_COLUMNS = [
    "order_id", "line_no", "day", "status", "traffic_source", "person_id", "product_id", "category", "quantity", "revenue", "margin",
]
# Why a line is set aside, in the order in which the reasons apply.
REASONS = ["no_order", "bad_date", "unknown_product", "bad_quantity"]


def checked_lines(items: DataFrame, feed: DataFrame, products: DataFrame, categories: DataFrame, people: DataFrame) -> DataFrame:
    """Each distinct line once, with the sales columns and ``reason``, NULL for a usable line.

    ``people`` has ``customer_id, person_id``.  The line's own product id is kept as ``line_product``.
    """
    orders = current_orders(feed, ["customer_id", "day", "status", "traffic_source"])
    # Stored, so that Spark can split the key account's part of the join below.
    orders = written(orders.withColumnRenamed("customer_id", "buyer"), "orders")
    people = people.select(F.col("customer_id").alias("buyer"), "person_id")
    orders = orders.join(people, "buyer", "left").drop("buyer").withColumn("has_order", F.lit(True))
    catalogue = product_categories(products, categories)
    lines = distinct_lines(items.select(*LINE_COLUMNS)).withColumnRenamed("product_id", "line_product")
    lines = lines.join(orders, "order_id", "left")
    lines = lines.join(catalogue, F.upper(strip_ws("line_product")) == F.col("product_id"), "left")
    failed = [F.col("has_order").isNull(), F.col("day").isNull(), F.col("product_id").isNull(), F.col("quantity") < 1]
    revenue = line_revenue()
    return lines.withColumns({
        "category": F.coalesce("category", F.lit(UNKNOWN_CATEGORY)),
        "revenue": revenue,
        "margin": revenue - F.col("quantity") * F.col("cost"),
        "reason": F.coalesce(*[F.when(f, F.lit(r)) for f, r in zip(failed, REASONS, strict=True)]),
    })


def publish_sales(
    tables: PublishedTables, items: DataFrame, feed: DataFrame, products: DataFrame, categories: DataFrame, customers: DataFrame
) -> None:
    """Publish ``sales``, ``rejected`` and ``report`` (``result, lines``) as one new version.

    Raises ``ValueError`` and leaves the old tables in place if lines got lost or doubled.  A second run replaces all three.
    """
    people = resolve_customer_identities(customers).select("customer_id", F.col("cluster_id").alias("person_id"))
    lines = written(checked_lines(items, feed, products, categories, written(people, "people")), "sales-lines")
    own = [F.col("line_product").alias("product_id") if c == "product_id" else F.col(c) for c in LINE_COLUMNS]
    read = distinct_lines(items.select(*LINE_COLUMNS)).agg(F.lit("read").alias("result"), F.count(F.lit(1)).alias("lines"))
    results = lines.groupBy(F.coalesce("reason", F.lit("accepted")).alias("result")).agg(F.count(F.lit(1)).alias("lines"))
    names = tables.spark.createDataFrame([(r,) for r in ["accepted", *REASONS]], "result string")
    report = names.join(results, "result", "left").select("result", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))

    def check(new: dict[str, DataFrame]) -> None:
        counted = {r["result"]: r["lines"] for r in new["report"].collect()}
        stored = new["sales"].count() + new["rejected"].count()
        if not counted["read"] == stored == sum(n for result, n in counted.items() if result != "read"):
            raise ValueError(f"{counted['read']} order lines were read, but {stored} were sorted into sales and rejected lines")

    tables.publish(
        {
            "sales": lines.where("reason is null").select(*FACT_COLUMNS),
            "rejected": lines.where("reason is not null").select(*own, "reason"),
            "report": read.unionByName(report),
        },
        check,
    )


# Reference SQL (DuckDB).
SALES_FACT_TABLE_SQL = "WITH " + CURRENT_ORDERS_SQL + f"""
, people AS ({CUSTOMER_IDENTITY_RESOLUTION_SQL}),
lines AS (SELECT DISTINCT * FROM order_items)
SELECT l.order_id, l.line_no, o.day, o.status, o.traffic_source, w.cluster_id AS person_id, p.product_id,
  coalesce(c.name, 'unknown') AS category, l.quantity,
  l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) AS revenue,
  l.quantity * l.unit_price * (1 - coalesce(l.discount, 0)) - l.quantity * p.cost AS margin
FROM lines l
JOIN orders o ON o.order_id = l.order_id AND o.day IS NOT NULL
JOIN products p ON p.product_id = upper({strip_sql('l.product_id')})
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN people w ON w.customer_id = o.customer_id
WHERE l.quantity >= 1
"""
