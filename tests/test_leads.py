"""Lead cleaning on small hand-built rows (all names, emails and phones are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans import leads as ld
from shoplens.plans.validation import LeadValidationError, check_lead_columns, lead_rule_counts, validate_leads
from shoplens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


AUTO = object()


def lead(i, name="Asha Rao", email=AUTO, age="30", date="2023-05-07", location="Pune", **kw):
    row = {
        "source_file": kw.get("source_file", "inbound/a.csv"),
        "line_no": i,
        "received_at": kw.get("received_at", T0),
        "full_name": name,
        "email_address": f"user{i}@example.com" if email is AUTO else email,
        "age": age,
        "gender": kw.get("gender", "F"),
        "phone_number": "9000000000",
        "location": location,
        "country": "India",
        "date_joined": date,
        "lead_source": kw.get("lead_source", "web"),
        "utm_campaign": None,
        "utm_medium": None,
        "notes": None,
        "is_subscribed": "True",
    }
    return row


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["leads"])


@pytest.fixture(scope="module")
def twelve(spark):
    rows = [
        lead(0, name="  Asha Rao  "),
        lead(1, age="-1"),
        lead(2, name=""),
        lead(3, age="999"),
        lead(4, email=""),
        lead(5, email="shared@example.com", location="  Goa "),
        lead(6),
        lead(7, age="150"),
        lead(8, date="invalid-date"),
        lead(9, email="shared@example.com"),
        lead(10),
        lead(11, email="no-at-sign.example.com"),
    ]
    return frame(spark, rows)


def test_twelve_rows_keep_five(twelve):
    out = ld.clean_leads(twelve)
    assert sorted(r.line_no for r in out.collect()) == [0, 4, 5, 6, 10]


def test_strip_and_age_type(twelve):
    rows = {r.line_no: r for r in ld.clean_leads(twelve).collect()}
    assert rows[0].full_name == "Asha Rao"
    assert rows[5].location == "Goa"
    assert rows[0].age == 30.0
    # the empty email is missing, so it becomes NULL and the row stays
    assert rows[4].email_address is None


def test_report_counts(twelve):
    r = ld.cleaning_report(twelve).collect()[0]
    assert (r.rows_before, r.rows_after) == (12, 5)


def test_observed_counts_match_report(twelve, spark, tmp_path):
    cleaned, before, after = ld.observed_clean_leads(twelve)
    cleaned.write.parquet(str(tmp_path / "out"))
    assert (before.get["rows"], after.get["rows"]) == (12, 5)


def test_cleaning_is_idempotent(twelve):
    once = ld.clean_leads(twelve)
    again = ld.clean_leads(once.withColumn("received_at", F.lit(T0)).withColumn("age", F.col("age").cast("string")))
    assert sorted(r.line_no for r in again.collect()) == sorted(r.line_no for r in once.collect())


def test_age_edges(spark):
    ages = ["0", "120", "121", "28.5", "28d", "unknown", "NaN", "", None, "-0.5"]
    df = frame(spark, [lead(i, age=a) for i, a in enumerate(ages)])
    kept = {r.line_no: r.age for r in ld.filter_age_range(df).collect()}
    assert kept == {0: 0.0, 1: 120.0, 3: 28.5, 4: None, 5: None, 6: None, 7: None, 8: None}


def test_unicode_padding_and_blank_names(spark):
    names = ["\tRavi ", " \t ", "N/A", None, "  x  "]
    df = frame(spark, [lead(i, name=n) for i, n in enumerate(names)])
    kept = ld.strip_whitespace(ld.drop_blank_names(df)).collect()
    assert sorted((r.line_no, r.full_name) for r in kept) == [(0, "Ravi"), (4, "x")]


def test_null_location_stays_null(spark):
    df = frame(spark, [lead(0, location=None)])
    assert ld.strip_whitespace(df).collect()[0].location is None


def test_email_rule_keeps_missing_and_blank(spark):
    emails = ["a@b.c", "   ", "nope", "NULL", "x y"]
    df = frame(spark, [lead(i, email=e) for i, e in enumerate(emails)])
    kept = sorted(r.line_no for r in ld.filter_valid_email(df).collect())
    assert kept == [0, 1, 3]


def test_first_row_with_bad_date_removes_valid_twin(spark):
    rows = [lead(0, email="twin@example.com", date="2023-02-30"), lead(1, email="twin@example.com")]
    assert ld.clean_leads(frame(spark, rows)).count() == 0


def test_dedup_is_case_sensitive_and_by_input_order(spark):
    rows = [
        lead(2, email="A@x.com", received_at=T0),
        lead(1, email="a@x.com", received_at=T0),
        lead(0, email="a@x.com", received_at=T0 + dt.timedelta(hours=1)),
        lead(3, email=None),
        lead(4, email="n/a"),
    ]
    out = ld.dedup_keep_first(frame(spark, rows))
    assert sorted(r.line_no for r in out.collect()) == [1, 2, 3]


def test_exact_repeats_are_dropped(spark):
    rows = [lead(0), lead(0), lead(1, email=None), lead(1, email=None)]
    assert ld.dedup_keep_first(frame(spark, rows)).count() == 2


def test_dates_accept_unpadded_and_reject_others(spark):
    dates = ["2023-5-7", "2023-05-07", "2023-02-30", "07/05/2023", "2023-05-07 10:00", " 2023-05-07", None]
    df = frame(spark, [lead(i, date=d) for i, d in enumerate(dates)])
    assert sorted(r.line_no for r in ld.filter_valid_join_date(df).collect()) == [0, 1]


def test_absent_columns_skip_their_steps(spark):
    df = frame(spark, [lead(0, age="999"), lead(1)]).drop("age", "email_address", "date_joined")
    assert ld.clean_leads(df).count() == 2


def test_full_name_is_required(spark):
    with pytest.raises(ValueError):
        ld.clean_leads(frame(spark, [lead(0)]).drop("full_name"))


def test_quality_counts_add_up(twelve, spark):
    doubled = twelve.unionByName(twelve.where("line_no IN (0, 8)"))
    r = ld.lead_quality_by_source(doubled).collect()
    assert len(r) == 1
    r = r[0]
    assert r.leads == 14
    assert (r.blank_name, r.bad_age, r.bad_email, r.duplicate_email, r.bad_date, r.kept) == (1, 3, 1, 3, 1, 5)
    assert r.blank_name + r.bad_age + r.bad_email + r.duplicate_email + r.bad_date + r.kept == r.leads


def test_validation_counts_every_rule(spark):
    rows = [
        lead(0, email="not-valid-email", age="-1", gender="Unknown", date="invalid-date"),
        lead(1, age="999", date="2023-02-30"),
        lead(2, location=None, age="28.5"),
    ]
    counts = {(r.column, r.rule): r.failures for r in lead_rule_counts(frame(spark, rows)).collect()}
    assert counts[("email_address", "contains_at")] == 1
    assert counts[("age", "in_range")] == 2
    assert counts[("age", "whole")] == 1
    assert counts[("gender", "in_set")] == 1
    assert counts[("date_joined", "date_shape")] == 1
    assert counts[("location", "not_null")] == 1
    assert counts[("full_name", "present")] == 0


def test_email_rule_skips_missing_emails_only(spark):
    rows = [lead(i, email=e) for i, e in enumerate([None, "", "NA", " ", "no at sign", "a@b"])]
    counts = {(r.column, r.rule): r.failures for r in lead_rule_counts(frame(spark, rows)).collect()}
    assert counts[("email_address", "contains_at")] == 2


def test_validation_raises_with_all_rules(spark):
    rows = [lead(0, email="bad", gender="Unknown")]
    with pytest.raises(LeadValidationError) as err:
        validate_leads(frame(spark, rows))
    assert "contains_at" in str(err.value) and "in_set" in str(err.value)


def test_valid_row_with_optional_columns_missing_passes(spark):
    row = lead(0, name=None)
    row["phone_number"] = None
    df = frame(spark, [row])
    assert validate_leads(df) is df


def test_missing_column_is_reported(spark):
    df = frame(spark, [lead(0)]).drop("country")
    counts = {(r.column, r.rule): r.failures for r in lead_rule_counts(df).collect()}
    assert counts[("country", "present")] == 1


def test_column_check_accepts_whole_numeric_age(spark):
    df = ld.coerce_age(frame(spark, [lead(0), lead(1, age="41")]))
    checks = {r.column: (r.present, r.type_ok) for r in check_lead_columns(df).collect()}
    assert checks["age"] == (True, True)
    raw = {r.column: r.type_ok for r in check_lead_columns(frame(spark, [lead(0)])).collect()}
    assert raw["age"] is False and raw["notes"] is True


def test_cleaning_its_own_output_keeps_every_row(spark, sf001):
    from shoplens.sources.tables import read_table

    once = ld.clean_leads(read_table(spark, sf001, "leads"))
    again = ld.clean_leads(once.withColumn("received_at", F.lit(T0)))
    assert again.count() == once.count() > 0
