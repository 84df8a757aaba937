"""File-to-file jobs in fresh temporary folders (all rows made up)."""

import datetime as dt

import pytest

from shoplens.plans import pipelines as pl
from shoplens.sources.tables import SCHEMAS
from tests.test_leads import lead

T = dt.datetime(2024, 1, 1)


def test_clean_leads_file_writes_csv_and_reports(spark, tmp_path):
    rows = [lead(0, name=' Asha, "A" Rao '), lead(1, age="999"), lead(2, email="dup@x.com"),
            lead(3, email="dup@x.com"), lead(4, location=None)]
    rows[0]["notes"] = "call back\nnext week"
    src = str(tmp_path / "leads.parquet")
    spark.createDataFrame(rows, SCHEMAS["leads"]).write.parquet(src)
    out = str(tmp_path / "clean")
    report = pl.clean_leads_file(spark, src, out)
    assert report == {"rows_before": 5, "rows_after": 3}
    back = {r.line_no: r for r in pl.read_clean_leads(spark, out).collect()}
    assert sorted(back) == [0, 2, 4]
    assert back[0].full_name == 'Asha, "A" Rao' and back[0].notes == "call back\nnext week"
    assert back[4].location is None and back[0].age == 30.0
    # Running again replaces the earlier output.
    assert pl.clean_leads_file(spark, src, out)["rows_after"] == 3
    assert pl.read_clean_leads(spark, out).count() == 3


def test_clean_leads_file_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        pl.clean_leads_file(spark, str(tmp_path / "nowhere.csv"), str(tmp_path / "out"))


def test_quarantine_counts_every_row_once(spark, tmp_path):
    rows = [
        (1, 1, "2024-01-05", 10.0, "placed", "Email", T),
        (2, 1, None, 10.0, "placed", "Email", T),
        (3, 1, "  ", 10.0, "placed", "Email", T),
        (4, 1, "2024-02-30", 10.0, "placed", "Email", T),
        (5, 1, "2024-01-05", None, "placed", "Email", T),
        (6, 1, "2024-01-05", -3.0, "placed", "Email", T),
        (6, 1, "2024-01-05", -3.0, "placed", "Email", T),
    ]
    feed = spark.createDataFrame(rows, SCHEMAS["order_feed"])
    counts = pl.quarantine_order_feed(feed, str(tmp_path / "orders"), str(tmp_path / "quarantine"))
    assert counts == {"missing_date": 2, "bad_date": 1, "missing_total": 1, "negative_total": 2, "loaded": 1}
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 6


def test_clean_customer_table_reports_gender_before_filling(spark, tmp_path):
    from tests.test_customers import cust

    rows = [cust(1, "a@x.com", 1, gender=None), cust(2, "b@x.com", 1, gender="female"), cust(3, "c@x.com", 1)]
    report = pl.write_clean_customers(spark.createDataFrame(rows, SCHEMAS["customers"]), str(tmp_path / "c"))
    assert report == {"rows": 3, "gender_rule_failures": 1}
    genders = sorted(r.gender for r in spark.read.parquet(str(tmp_path / "c")).collect())
    assert genders == ["F", "Unknown", "female"]


def test_plain_lead_csv_keeps_the_first_row_per_email_in_file_order(spark, tmp_path):
    folder = tmp_path / "leads.csv"
    folder.mkdir()
    (folder / "1.csv").write_text("full_name,email_address,shoe_size\nZoe,same@x.com,41\nAmy,same@x.com,38\n")
    (folder / "2.csv").write_text("email_address,full_name,shoe_size\nsame@x.com,Abe,44\nnew@x.com, Bo ,40\n,  ,1\n")
    out = str(tmp_path / "clean")
    assert pl.clean_leads_file(spark, str(folder), out) == {"rows_before": 5, "rows_after": 2}
    back = pl.read_clean_leads(spark, out, "full_name string, email_address string, shoe_size string")
    assert sorted(map(tuple, back.collect())) == [("Bo", "new@x.com", "40"), ("Zoe", "same@x.com", "41")]
