"""Column expressions: parsing, phones, emails, rounding and white space (all values made up)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions import (
    decimal_value,
    email_valid,
    iso_date,
    iso_date_prefix,
    normalize_email,
    parse_date,
    parse_date_any,
    standard_phone,
    strip_ws,
    ymd_date,
)
from shoplens.functions.metrics import percent, rounded_ratio


def one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def test_iso_date_is_strict(spark):
    vals = ["2023-05-07", "2023-5-7", "2023-02-30", "2023-05-07 ", "2023-05-07 10:00", "07/05/2023", "TBD", None]
    out = one_col(spark, vals, iso_date)
    assert out == [dt.date(2023, 5, 7)] + [None] * 7


def test_ymd_date_accepts_unpadded(spark):
    assert one_col(spark, ["2023-5-7", "2024-2-29", "2023-2-29"], ymd_date) == [
        dt.date(2023, 5, 7),
        dt.date(2024, 2, 29),
        None,
    ]


def test_signup_formats_first_match_wins(spark):
    vals = ["2023-5-7", "07/05/2023", "2023/05/07", "05/13/2023", "2023-05-07 00:00:00", ""]
    assert one_col(spark, vals, parse_date_any) == [dt.date(2023, 5, 7)] * 3 + [None] * 3


def test_date_format_counts_can_overlap(spark):
    assert one_col(spark, ["03/04/2023"], lambda c: parse_date(c, "MM/DD/YYYY")) == [dt.date(2023, 3, 4)]
    assert one_col(spark, ["03/04/2023"], lambda c: parse_date(c, "DD/MM/YYYY")) == [dt.date(2023, 4, 3)]


def test_signup_prefix_allows_time(spark):
    vals = ["2022-01-01 10:00", "2022-01-01", "2022-01-01T10:00", "2022-13-01"]
    assert one_col(spark, vals, iso_date_prefix) == [dt.date(2022, 1, 1)] * 2 + [None] * 2


def test_decimal_value(spark):
    vals = ["28", "-1", "28.5", "+3", "28d", "NaN", "unknown", "", " 28", None]
    assert one_col(spark, vals, decimal_value) == [28.0, -1.0, 28.5, 3.0, None, None, None, None, None, None]


def test_standard_phone_formats(spark):
    vals = [
        "9876543210",
        "+91 98765 43210",
        "(987) 654-3210",
        "9876543210 x12",
        "09876543210",
        "919876543210",
        "12345",
        "   ",
        None,
    ]
    out = one_col(spark, vals, standard_phone)
    assert out == ["+919876543210"] * 6 + [None] * 3


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+()- xX", max_size=18), min_size=1, max_size=8))
def test_standard_phone_is_idempotent(spark, values):
    once = one_col(spark, values, standard_phone)
    twice = one_col(spark, once, standard_phone)
    assert once == twice


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" \t 　ab\n", max_size=8), min_size=1, max_size=8))
def test_strip_is_idempotent_and_matches_python(spark, values):
    once = one_col(spark, values, strip_ws)
    assert once == [v.strip() for v in values]
    assert one_col(spark, once, strip_ws) == once


def test_email_normalization_and_validity(spark):
    vals = [" Asha.Rao@Example.COM\t", "asha@example", "a b@example.com", "@example.com", "a@@b.com", "", None, "x@y.co"]
    norm = one_col(spark, vals, normalize_email)
    assert norm[0] == "asha.rao@example.com"
    valid = one_col(spark, norm, email_valid)
    assert valid == [True, False, False, False, False, None, None, True]


def test_rounding_is_half_up_from_exact_quotient(spark):
    df = spark.createDataFrame([(1005, 1000), (1, 8), (-1, 8), (5, 0), (None, 3)], "a long, b long")
    out = [r[0] for r in df.select(rounded_ratio("a", "b")).collect()]
    assert out == [1.01, 0.13, -0.13, None, None]
    pct = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert pct[:3] == [100.5, 12.5, -12.5]


def test_scale_settings_grow_with_input():
    from shoplens.session import scale_settings

    small, large = scale_settings(10 << 20, cores=8), scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.enabled"] == "true"
