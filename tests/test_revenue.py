"""Revenue questions on small made-up order feeds."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.plans import revenue as rv
from shoplens.plans.campaigns import campaign_window_orders
from shoplens.sources.tables import SCHEMAS

T = dt.datetime(2024, 1, 1)


def feed(spark, rows):
    full = [(oid, cid, day, total, status, src, T + dt.timedelta(hours=i)) for i, (oid, cid, day, total, status, src)
            in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["order_feed"])


def test_empty_month_counts_as_zero(spark):
    df = feed(spark, [(1, 1, "2024-01-05", 100.0, "placed", "Email"), (2, 1, "2024-03-02", 150.0, "placed", "Email")])
    rows = rv.revenue_change(df).orderBy("period").collect()
    assert [(str(r.period), r.revenue, r.pct_change, r.flag) for r in rows] == [
        ("2024-01-01", 100.0, None, "none"),
        ("2024-02-01", 0.0, -100.0, "drop"),
        ("2024-03-01", 150.0, None, "none"),
    ]


def test_weeks_start_on_monday(spark):
    df = feed(spark, [(1, 1, "2024-01-07", 10.0, "placed", None), (2, 1, "2024-01-08", 5.0, "placed", None)])
    rows = rv.revenue_trend(df, "week").orderBy("period").collect()
    assert [str(r.period) for r in rows] == ["2024-01-01", "2024-01-08"]


def test_attribution_contributions_sum_to_total(spark):
    rows = [
        (1, 1, "2024-09-03", 100.0, "placed", "Email"),
        (2, 2, "2024-09-04", 50.0, "placed", " email "),
        (3, 3, "2024-10-04", 30.0, "placed", "Direct"),
        (4, None, "2024-10-09", 20.0, "placed", None),
        (5, 5, "2024-11-09", 999.0, "placed", "Direct"),
    ]
    out = {r.value: r for r in rv.revenue_attribution(feed(spark, rows)).collect()}
    assert set(out) == {"email", "direct", "unknown"}
    assert abs(sum(r.change for r in out.values()) - (50.0 - 150.0)) < 1e-9
    assert abs(sum(r.share for r in out.values()) - 1.0) < 1e-9


def test_cohorts_and_new_vs_returning(spark):
    rows = [
        (1, 1, "2024-01-05", 10.0, "placed", None),
        (2, 1, "2024-02-05", 20.0, "placed", None),
        (3, 2, "2024-02-06", 30.0, "placed", None),
        (4, None, "2024-02-07", 40.0, "placed", None),
    ]
    df = feed(spark, rows)
    cohorts = {(str(r.cohort), r.age): (r.active_customers, r.cohort_size, r.retention)
               for r in rv.cohort_retention(df).collect()}
    assert cohorts == {("2024-01-01", 0): (1, 1, 1.0), ("2024-01-01", 1): (1, 1, 1.0), ("2024-02-01", 0): (1, 1, 1.0)}
    kinds = {(str(r.month), r.kind): (r.orders, r.customers) for r in rv.new_vs_returning_revenue(df).collect()}
    assert kinds == {("2024-01-01", "new"): (1, 1), ("2024-02-01", "returning"): (1, 1),
                     ("2024-02-01", "new"): (1, 1), ("2024-02-01", "guest"): (1, 0)}


def test_histogram_bounds(spark):
    rows = [(1, 1, None, -5.0, "placed", None), (2, 1, None, 0.0, "placed", None),
            (3, 1, None, 50000.0, "placed", None), (4, 1, None, 2499.99, "placed", None)]
    out = {r.bucket: r for r in rv.order_value_histogram(feed(spark, rows)).collect()}
    assert sorted(out) == list(range(0, 22))
    assert (out[0].lower, out[0].upper, out[0].orders) == (None, 0.0, 1)
    assert (out[1].orders, out[21].lower, out[21].upper, out[21].orders) == (2, 50000.0, None, 1)


def test_campaign_window_needs_channel_and_dates(spark):
    orders = feed(spark, [(1, 1, "2024-05-02", 10.0, "placed", " Email"), (2, 1, "2024-05-09", 5.0, "placed", "email"),
                          (3, 1, "2024-05-02", 7.0, "placed", "Direct")])
    camps = spark.createDataFrame(
        [("C1", "n", "EMAIL ", "t", dt.date(2024, 5, 1), dt.date(2024, 5, 3), 1, 1.0, 1, 1, 1, 1.0),
         ("C2", "n", "Email", "t", dt.date(2024, 5, 1), None, 1, 1.0, 1, 1, 1, 1.0),
         ("C3", "n", "email", "t", dt.date(2024, 5, 1), dt.date(2024, 5, 31), 1, 1.0, 1, 1, 1, 1.0)],
        SCHEMAS["marketing_campaigns"])
    got = {r.campaign_id: (r.orders, r.revenue) for r in campaign_window_orders(camps, orders).collect()}
    assert got == {"C1": (1, 10.0), "C2": (0, 0.0), "C3": (2, 15.0)}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from shoplens.sources.tables import read_table

    base = read_table(spark, sf001, "order_feed")

    def rounded(df):
        return sorted((r.month, r.active_customers, r.orders, round(r.revenue, 4)) for r in df.collect())

    a = rounded(rv.monthly_active_customers(base))
    b = rounded(rv.monthly_active_customers(base.repartition(7, F.rand(3))))
    assert a == b


def test_channel_rollup_keeps_null_type_apart_from_subtotal(spark):
    from shoplens.plans.campaigns import campaign_kpis_by_channel

    rows = [
        ("C1", "n", " Email", "promo", dt.date(2024, 1, 1), None, 100, 50.0, 1000, 10, 2, 200.0),
        ("C2", "n", "email", None, dt.date(2024, 1, 1), None, 100, 50.0, 0, 10, 0, 0.0),
        ("C3", "n", "TikTok", "brand", dt.date(2024, 1, 1), None, 10, 5.0, 100, 1, 1, 7.0),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["marketing_campaigns"])
    got = {(r.level, r.channel, r.campaign_type): (r.campaigns, r.ctr, r.roas, r.cpa)
           for r in campaign_kpis_by_channel(df).collect()}
    assert got[("type", "email", None)] == (1, None, 0.0, None)
    assert got[("type", "email", "promo")] == (1, 1.0, 4.0, 25.0)
    assert got[("channel", "email", None)] == (2, 2.0, 2.0, 50.0)
    assert got[("all", None, None)] == (3, 1.91, 1.97, 35.0)
    assert len(got) == 6


def test_quarter_and_year_grains(spark):
    df = feed(spark, [(1, 1, "2024-02-29", 10.0, "placed", None), (2, 1, "2024-05-01", 5.0, "placed", None),
                      (3, 1, "2023-12-31", 1.0, "placed", None)])
    quarters = [str(r.period) for r in rv.revenue_trend(df, "quarter").orderBy("period").collect()]
    years = [(str(r.period), r.orders) for r in rv.revenue_trend(df, "year").orderBy("period").collect()]
    assert quarters == ["2023-10-01", "2024-01-01", "2024-04-01"]
    assert years == [("2023-01-01", 1), ("2024-01-01", 2)]
    change = [(str(r.period), r.revenue) for r in rv.revenue_change(df, "quarter").orderBy("period").collect()]
    assert change == [("2023-10-01", 1.0), ("2024-01-01", 10.0), ("2024-04-01", 5.0)]
