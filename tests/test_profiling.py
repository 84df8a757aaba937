"""Profiles on small made-up customer rows."""

from shoplens.plans import profiling as pf
from shoplens.sources.tables import SCHEMAS


def cust(cid, email="a@x.com", age=30, orders=0, spent=0.0, avg=0.0, phone=None, last=None, city="Pune"):
    return (cid, "Asha", "Rao", email, phone, "F", age, "India", city, "2023-01-01", "web", "New",
            orders, spent, avg, last, True)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["customers"])


def test_missing_counts_and_half_up_percent(spark):
    rows = [cust(i, email=None if i < 1 else ("" if i < 2 else "x@y.z")) for i in range(8)]
    got = {r.column: (r.missing, r.pct) for r in pf.profile_missing(frame(spark, rows)).collect()}
    assert got["email"] == (2, 25.0)
    assert got["phone"] == (8, 100.0)
    rows = [cust(i, email=None if i == 0 else "x@y.z") for i in range(8)]
    assert {r.column: r.pct for r in pf.profile_missing(frame(spark, rows)).collect()}["email"] == 12.5


def test_skew_labels_and_constant_column(spark):
    rows = [cust(i, spent=float(v)) for i, v in enumerate([0, 0, 0, 0, 0, 0, 1, 100])]
    got = {r.column: (r.direction, r.strength, r.skewness) for r in pf.profile_skew(frame(spark, rows)).collect()}
    assert got["total_spent"][:2] == ("right", "strong")
    assert got["age"] == ("none", "weak", None)


def test_extremes_with_fewer_values_than_k(spark):
    rows = [cust(1, age=20), cust(2, age=20), cust(3, age=99)]
    got = [(r.end, r.rank, r.value, r.rows) for r in pf.profile_extremes(frame(spark, rows)).collect() if r.column == "age"]
    assert sorted(got) == [("high", 1, 99.0, 1), ("high", 2, 20.0, 2), ("low", 1, 20.0, 2), ("low", 2, 99.0, 1)]


def test_text_hygiene_counts_padding_and_case_variants(spark):
    rows = [cust(1, city=" Pune"), cust(2, city="pune"), cust(3, city="PUNE"), cust(4, city=None), cust(5, city="Goa")]
    got = {r.column: (r.padded, r.case_variants) for r in pf.text_hygiene_counts(frame(spark, rows)).collect()}
    assert got["city"] == (1, 1)
    assert got["gender"] == (0, 0)


def test_phone_formats_first_match_wins(spark):
    phones = [None, "  ", "98765 x12", "(987) 654-3210 x1", " +91 98765", "09876543210"]
    got = {r.format: r.rows for r in pf.phone_format_counts(frame(spark, [cust(i, phone=p) for i, p in enumerate(phones)])).collect()}
    assert got == {"missing": 2, "extension": 2, "parentheses": 0, "international": 1, "local": 1}


def test_consistency_rules_both_ways(spark):
    rows = [cust(1, orders=0, spent=5.0), cust(2, orders=0, avg=3.0, spent=0.0, last="2024-01-01"),
            cust(3, orders=2, spent=0.0, last=""), cust(4, orders=1, spent=9.0, last="2024-02-02")]
    got = {r.rule: r.rows for r in pf.consistency_breaches(frame(spark, rows)).collect()}
    assert got == {"no_orders_but_spent": 1, "no_orders_but_average": 1, "no_orders_but_last_date": 1,
                   "spent_nothing_but_orders": 1, "orders_but_no_last_date": 1}
