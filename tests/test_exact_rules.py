"""Rounding and text rules at their edges (all values made up)."""

import pytest

from shoplens.functions.contact import decimal_value, standard_phone
from shoplens.functions.dates import iso_date_prefix, parse_date
from shoplens.functions.metrics import percent, rounded_ratio


@pytest.mark.parametrize(
    "part, whole, expected",
    [(1, 20001, 0.0), (1, 20000, 0.01), (1, 3, 33.33), (2, 3, 66.67), (-1, 20000, -0.01), (0, 5, 0.0), (5, 0, None), (None, 5, None)],
)
def test_percent_rounds_once_from_the_exact_quotient(spark, part, whole, expected):
    row = spark.createDataFrame([(part, whole)], "a long, b long").select(percent("a", "b")).first()
    assert row[0] == expected


def test_large_sums_keep_their_cents(spark):
    row = spark.createDataFrame([(123456789012.35, 1.0)], "a double, b double").select(rounded_ratio("a", "b")).first()
    assert row[0] == 123456789012.35


def test_a_final_line_break_is_not_ignored(spark):
    df = spark.createDataFrame([("28\n", "2023-05-07\n", "9876543210 x12\n34", "2023-05-07 10:00\nlate")], "a string, d string, p string, t string")
    row = df.select(decimal_value("a"), parse_date("d", "YYYY-MM-DD"), standard_phone("p"), iso_date_prefix("t").cast("string"), iso_date_prefix("d")).first()
    assert list(row) == [None, None, "+919876543210", "2023-05-07", None]


def test_work_folder_must_be_shared_on_a_cluster(spark):
    from shoplens.session import unshared_folder

    with pytest.raises(ValueError, match="shared"):
        unshared_folder("spark://host:7077")
    with pytest.raises(ValueError, match="shared"):
        unshared_folder("local-cluster[2,1,1024]")
    assert unshared_folder("local[4]")
