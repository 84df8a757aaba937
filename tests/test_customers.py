"""Customer deduplication and normalization on small made-up rows."""

from shoplens.plans import customers as cu
from shoplens.plans.identity import resolve_customer_identities
from shoplens.sources.tables import SCHEMAS


def cust(cid, email, orders, phone=None, gender="F", age=30):
    return (cid, "Asha", "Rao", email, phone, gender, age, "India", "Pune", "2023-01-01", "web", "New",
            orders, 10.0 * (orders or 0), 10.0, None, True)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["customers"])


def test_keeps_most_orders_per_lowercased_email(spark):
    rows = [
        cust(1001, "asha@example.com", 5),
        cust(1002, "ravi@example.com", 3),
        cust(1003, "ASHA@EXAMPLE.COM", 6),
        cust(1004, "Ravi@Example.com", 7),
        cust(1005, "meera@example.com", 2),
    ]
    out = cu.dedup_customers_by_email(frame(spark, rows)).collect()
    assert sorted((r.customer_id, r.email, r.position) for r in out) == [
        (1003, "ASHA@EXAMPLE.COM", 1),
        (1004, "Ravi@Example.com", 2),
        (1005, "meera@example.com", 3),
    ]


def test_ties_null_orders_and_null_emails(spark):
    rows = [
        cust(1, "a@x.com", 4),
        cust(2, "A@x.com", 4),
        cust(3, "b@x.com", None),
        cust(4, "b@x.com", 0),
        cust(5, None, 1),
        cust(6, None, 9),
    ]
    out = sorted(r.customer_id for r in cu.dedup_customers_by_email(frame(spark, rows)).collect())
    assert out == [1, 4, 6]


def test_unchanged_when_nothing_repeats_and_empty_in_empty_out(spark):
    rows = [cust(1, "a@x.com", 1), cust(2, "b@x.com", 2)]
    assert cu.dedup_customers_by_email(frame(spark, rows)).count() == 2
    assert cu.dedup_customers_by_email(frame(spark, [])).count() == 0
    assert cu.dedup_customers_by_email(frame(spark, rows[:1])).collect()[0].position == 1


def test_clean_table_normalizes_and_fills_gender_last(spark):
    rows = [cust(1, " Asha@Example.COM ", 2, phone="(987) 654-3210", gender=None, age=999)]
    r = cu.clean_customers_table(frame(spark, rows)).collect()[0]
    assert (r.email, r.email_valid, r.phone, r.gender, r.age) == ("asha@example.com", True, "+919876543210",
                                                                  "Unknown", None)
    assert str(r.signup_date) == "2023-01-01"


def test_identity_links_are_transitive(spark):
    rows = [
        cust(1, "a@x.com", 1, phone="111"),
        cust(2, " A@X.com", 1, phone="9876543210"),
        cust(3, "c@x.com", 1, phone="+91 98765 43210"),
        cust(4, "d@x.com", 1, phone="9999999999"),
        cust(5, "", 1, phone=None),
        cust(6, "", 1, phone=None),
    ]
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in resolve_customer_identities(frame(spark, rows)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_remove_duplicates_restores_input_order(spark):
    rows = [cust(5, "a@x.com", 1), cust(2, "b@x.com", 1), cust(9, "A@X.com", 3), cust(1, "c@x.com", 0)]
    out = cu.remove_duplicates(frame(spark, rows).repartition(3))
    assert [r.customer_id for r in out.collect()] == [1, 2, 9]
    assert out.columns == frame(spark, rows).columns
