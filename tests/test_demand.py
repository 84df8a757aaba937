"""Demand forecasts from made-up sales, and their error on the supplied tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from shoplens.plans import demand as dm
from shoplens.sources.tables import SCHEMAS, read_table

CUT = date(2024, 12, 1)


def sales(spark, rows):
    """Order lines and their orders from ``(days before the cut-off, days until known, product, quantity)``."""
    items, feed = [], []
    for i, (age, delay, product, quantity) in enumerate(rows):
        day = CUT - timedelta(age)
        known = datetime(day.year, day.month, day.day) + timedelta(delay)
        feed.append((i, 1, day.isoformat(), 1.0, "placed", "ads", known))
        items.append((i, 1, 1, product, quantity, 1.0, 0.0))
    return spark.createDataFrame(items, SCHEMAS["order_items"]), spark.createDataFrame(feed, SCHEMAS["order_feed"])


def test_sums_per_period_use_known_orders_and_distinct_lines(spark):
    items, feed = sales(spark, [(1, 0, "A", 3), (28, 0, "A", 50), (29, 10, "A", 2), (5, 9, "A", 70), (0, 0, "A", 90), (3, 0, "A", -4)])
    found = sorted(map(tuple, dm.period_sales(items.union(items), feed, CUT).collect()))
    # The fourth order became known after the cut-off, and the fifth was placed on it.
    assert found == [("A", 0, 0, 53, 13), ("A", 1, 0, 2, 2)]


def test_steady_sales_are_repeated_and_unsold_products_get_zero(spark):
    rows = [(28 * n + 5, 0, p, q) for n in range(20) for p, q in (("A", 4), ("B", 9))]
    products = spark.createDataFrame([("A",), ("B",), ("C",)], "product_id string")
    found = {r.product_id: r.expected_units for r in dm.forecast_demand(*sales(spark, rows), products, CUT).collect()}
    assert found == {"A": 4.0, "B": 9.0, "C": 0.0}
    empty = dm.forecast_demand(*(t.limit(0) for t in sales(spark, rows)), products, CUT).collect()
    assert [r.expected_units for r in empty] == [0.0, 0.0, 0.0]


def test_forecasts_beat_repeating_the_last_period_and_ignore_later_rows(spark, data_root):
    items, feed, products = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("order_items", "order_feed", "products"))
    expected = dm.forecast_demand(items, feed, products).cache()
    later = dm.period_sales(items, feed, CUT + timedelta(28)).where("sold = 0").groupBy("product_id").agg(F.sum("units").alias("real"))
    last = dm.period_sales(items, feed).where("sold = 0").groupBy("product_id").agg(F.sum("units").alias("last"))
    compared = expected.join(later, "product_id", "left").join(last, "product_id", "left").fillna(0)
    error, repeated = compared.agg(F.sum(F.abs(F.col("expected_units") - F.col("real"))), F.sum(F.abs(F.col("last") - F.col("real")))).first()
    assert error < 0.95 * repeated

    known = feed.where("updated_at < timestamp_ntz'2024-12-01'")
    same = dm.forecast_demand(items, known, products).withColumnRenamed("expected_units", "other").join(expected, "product_id")
    assert same.where("abs(other - expected_units) > 1e-9").isEmpty() and same.count() == products.count()
