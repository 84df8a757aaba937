"""Catalogue, campaign and reference checks on small made-up rows."""

import datetime as dt

from shoplens.plans import validation as va
from shoplens.sources.tables import SCHEMAS

D = dt.date(2024, 1, 1)


def test_product_rules_each_checked(spark):
    cats = spark.createDataFrame([("CG01", "Sound", 0.3)], SCHEMAS["categories"])
    prods = spark.createDataFrame(
        [
            ("SKU-1", "Speaker", "CG01", 100, 40),
            ("SKU-2", " Cable", "cg01", 10, None),
            ("SKU-3", "Dock ", None, 50, 60),
            ("SKU-4", "Lamp", "CG99", 20, 20),
        ],
        SCHEMAS["products"],
    )
    got = sorted(tuple(r) for r in va.validate_products(prods, cats).collect())
    assert got == [
        ("SKU-2", "cost_missing"),
        ("SKU-2", "name_padded"),
        ("SKU-2", "unknown_category"),
        ("SKU-3", "cost_above_price"),
        ("SKU-3", "name_padded"),
        ("SKU-3", "unknown_category"),
        ("SKU-4", "unknown_category"),
    ]


def test_campaign_rules_and_null_comparisons(spark):
    rows = [
        ("C1", "n", "Email", "t", D, D, 100, 150.0, -5, 10, 20, 1.0),
        ("C2", "n", "Email", "t", D, None, 100, None, 10, 5, 1, 1.0),
        ("C3", "n", "Email", "t", D, dt.date(2023, 12, 31), 100, 50.0, 10, 5, 1, 1.0),
    ]
    camps = spark.createDataFrame(rows, SCHEMAS["marketing_campaigns"])
    got = sorted(tuple(r) for r in va.campaign_anomalies(camps).collect())
    assert got == [
        ("C1", "clicks_above_impressions"),
        ("C1", "conversions_above_clicks"),
        ("C1", "negative_impressions"),
        ("C1", "spend_above_budget"),
        ("C2", "end_missing"),
        ("C2", "spend_missing"),
        ("C3", "end_before_start"),
    ]


def test_dangling_references_are_counted_with_repeats(spark):
    t = dt.datetime(2024, 1, 1)
    items = spark.createDataFrame(
        [(1, 1, 7, "SKU-1", 1, 1.0, None), (1, 1, 7, "SKU-1", 1, 1.0, None), (9, 1, None, "sku-1", 1, 1.0, None),
         (9, 2, 8, "SKU-1 ", 1, 1.0, 0.1)],
        SCHEMAS["order_items"],
    )
    feed = spark.createDataFrame([(1, 7, "2024-01-01", 1.0, "placed", None, t)], SCHEMAS["order_feed"])
    customers = spark.createDataFrame(
        [(7, "A", "B", None, None, None, 30, "India", "Pune", None, None, None, 0, 0.0, 0.0, None, True)],
        SCHEMAS["customers"],
    )
    products = spark.createDataFrame([("SKU-1", "Cable", "CG02", 1, 1)], SCHEMAS["products"])
    cats = spark.createDataFrame([("CG01", "Sound", 0.3)], SCHEMAS["categories"])
    got = {r.check: (r.rows, r.distinct_keys) for r in va.referential_integrity(items, feed, customers, products, cats).collect()}
    assert got == {
        "item_order": (2, 1),
        "item_product": (2, 2),
        "item_customer": (1, 1),
        "order_customer": (0, 0),
        "product_category": (1, 1),
    }
