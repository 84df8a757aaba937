"""Erasing customers from published tables; all people and orders are made up."""

from datetime import datetime

import pytest

from shoplens.plans import erasure as er
from shoplens.sources.tables import SCHEMAS
from shoplens.sources.versions import PublishedTables

AT = datetime(2024, 5, 1)


def table(spark, name, rows):
    """Rows given as dicts; all other columns are null."""
    columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


def shop(spark):
    order = {"order_id": 1, "customer_id": 100, "total_amount": 5.0, "status": "placed", "updated_at": AT}
    return {
        "customers": table(spark, "customers", [
            {"customer_id": 100, "email": "ann@example.com"},
            {"customer_id": 7, "email": " ANN@example.com", "phone": "98765 43210"},  # the same person
            {"customer_id": 8, "email": "bob@example.com", "phone": "12"},
            {"customer_id": 9},
        ]),
        "leads": table(spark, "leads", [
            {"line_no": 1, "email_address": "Ann@Example.com "}, {"line_no": 2, "phone_number": "+91 9876543210"},
            {"line_no": 3, "email_address": "bob@example.com"}, {"line_no": 4}, {"line_no": 4},
        ]),
        "order_feed": table(spark, "order_feed", [order, order, order | {"order_id": 2, "customer_id": None}, order | {"order_id": 3, "customer_id": 8}]),
        "order_items": table(spark, "order_items", [{"order_id": 1, "customer_id": 7, "quantity": 2}, {"order_id": 4, "customer_id": 200}]),
        "campaign_clicks": table(spark, "campaign_clicks", [{"click_id": 1, "customer_id": 8}]),
    }


def counts(report):
    return {r.table: (r.removed, r.anonymized, r.remaining) for r in report.collect()}


def test_all_records_of_a_person_go_and_sales_stay(spark, tmp_path):
    published = PublishedTables(spark, str(tmp_path / "shop"))
    tables = shop(spark)
    asked = spark.createDataFrame([(100,), (200,), (100,), (None,)], "customer_id bigint")  # 200 has no customer record
    assert counts(er.erase_customers(published, tables, asked)) == {
        "customers": (2, 0, 2), "leads": (2, 0, 3), "order_feed": (0, 2, 4), "order_items": (0, 2, 2), "campaign_clicks": (0, 0, 1),
    }
    new = {name: published.read(name) for name in tables}
    assert all(new[n].columns == tables[n].columns for n in tables)
    assert sorted(r.customer_id for r in new["customers"].collect()) == [8, 9]
    assert sorted(r.line_no for r in new["leads"].collect()) == [3, 4, 4]
    assert sorted((r.order_id, r.customer_id, r.total_amount) for r in new["order_feed"].collect() if r.customer_id) == [(3, 8, 5.0)]

    again = counts(er.erase_customers(published, new, asked))
    assert all((removed, anonymized) == (0, 0) for removed, anonymized, _ in again.values())


def test_nothing_is_published_while_a_table_holds_an_erased_id(spark, tmp_path, monkeypatch):
    published = PublishedTables(spark, str(tmp_path / "shop"))
    monkeypatch.setattr(er, "without_customers", lambda tables, erased: tables)
    with pytest.raises(ValueError, match="customers still holds the id"):
        er.erase_customers(published, shop(spark), spark.createDataFrame([(100,)], "customer_id bigint"))
    with pytest.raises(FileNotFoundError):
        published.read("customers")


def test_default_requests_come_from_every_table(spark):
    assert sorted(r[0] for r in er.ids_divisible_by(shop(spark)).collect()) == [100, 200]
