"""The sales table, its rejected lines, and publishing several tables as one."""

from datetime import date, datetime

import pytest

from shoplens.plans import sales_facts as sf
from shoplens.sources.tables import SCHEMAS
from shoplens.sources.versions import PublishedTables

AT = datetime(2024, 5, 1)


def table(spark, name, rows):
    width = len(SCHEMAS[name].split(", "))
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], SCHEMAS[name])


# A made-up shop; customers 5 and 6 are one person.
def shop(spark):
    return (
        table(spark, "order_items", [
            (1, 1, 6, " sku-1", 2, 10.0, 0.5), (1, 1, 6, " sku-1", 2, 10.0, 0.5), (1, 2, 6, "SKU-2", 1, 3.0, None), (1, 3, 6, "SKU-9", 0, 3.0, None),
            (1, 4, 6, "SKU-1", 0, 3.0, None), (2, 1, None, "SKU-9", 1, 1.0, 0.0), (3, 1, None, "SKU-9", 1, 1.0, 0.0), (4, 1, None, "SKU-2", 1, 1.0, 0.0),
        ]),
        table(spark, "order_feed", [
            (1, 6, "2024-05-01", 9.0, "placed", "ads", AT), (1, 6, "2024-05-01", 9.0, "shipped", "ads", AT),
            (2, None, "TBD", 1.0, "placed", None, AT), (4, None, "2024-05-02", 1.0, "placed", None, AT),
        ]),
        table(spark, "products", [("SKU-1", "Lamp", "C1", 10, 4), ("SKU-2", "Pen", "C9", 3, None)]),
        table(spark, "categories", [("C1", "Light", 0.1)]),
        table(spark, "customers", [(5, "A", "B", "a@b.c", None), (6, "A", "B", "A@b.c ", None)]),
    )


def test_every_line_is_sold_or_rejected_once(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path / "sales"))
    for _ in range(2):  # a second run replaces the first
        sf.publish_sales(tables, *shop(spark))
        assert sorted(map(tuple, tables.read("sales").collect())) == [
            (1, 1, date(2024, 5, 1), "shipped", "ads", 5, "SKU-1", "Light", 2, 10.0, 2.0),
            (1, 2, date(2024, 5, 1), "shipped", "ads", 5, "SKU-2", "unknown", 1, 3.0, None),
            (4, 1, date(2024, 5, 2), "placed", None, None, "SKU-2", "unknown", 1, 1.0, None),
        ]
        rejected = sorted((r.order_id, r.line_no, r.product_id, r.reason) for r in tables.read("rejected").collect())
        assert rejected == [(1, 3, "SKU-9", "unknown_product"), (1, 4, "SKU-1", "bad_quantity"), (2, 1, "SKU-9", "bad_date"), (3, 1, "SKU-9", "no_order")]
        report = {r.result: r.lines for r in tables.read("report").collect()}
        assert report == {"read": 7, "accepted": 3, "no_order": 1, "bad_date": 1, "unknown_product": 1, "bad_quantity": 1}


def test_doubled_lines_are_never_published(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path / "sales"))
    sf.publish_sales(tables, *shop(spark))
    items, feed, products, categories, customers = shop(spark)
    with pytest.raises(ValueError, match="7 order lines were read, but 11"):  # repeated catalogue rows double the four lines of known products
        sf.publish_sales(tables, items, feed, products.union(products), categories, customers)
    assert tables.read("sales").count() == 3


def test_failures_leave_the_old_tables(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path / "pair"))
    with pytest.raises(FileNotFoundError):
        tables.read("a")
    tables.publish({"a": spark.range(2), "b": spark.range(3)}, lambda new: None)
    broken = spark.range(5).selectExpr("raise_error('made up') AS id")
    with pytest.raises(Exception, match="made up"):
        tables.publish({"a": spark.range(7), "b": broken}, lambda new: None)
    assert (tables.read("a").count(), tables.read("b").count()) == (2, 3)
    tables.publish({"a": spark.range(7)}, lambda new: None)
    assert tables.read("a").count() == 7
