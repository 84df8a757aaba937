"""Strict date parsing of text columns.

Every parser checks the digit layout with an anchored regex first and only then
asks Spark to build the date, so padding, time suffixes and other layouts never
parse, and impossible dates (2023-02-30) come back NULL instead of failing the
job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Candidate layouts for dates held as text: layout name, anchored shape regex and
# the Spark datetime pattern that builds the date.
DATE_FORMATS = {
    "YYYY-MM-DD": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    "YYYY-M-D": (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    "DD/MM/YYYY": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),
    "MM/DD/YYYY": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    "YYYY/MM/DD": (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
}

# Order used to read customer date columns: the first layout that parses wins.
SIGNUP_DATE_FORMATS = ["YYYY-M-D", "DD/MM/YYYY", "YYYY/MM/DD"]


def parse_date(c: str | Column, fmt: str) -> Column:
    """DATE when the whole text is a real calendar date in layout ``fmt``, else NULL."""
    shape, pattern = DATE_FORMATS[fmt]
    c = col_(c)
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def parse_date_any(c: str | Column, formats: list[str] = SIGNUP_DATE_FORMATS) -> Column:
    """DATE under the first layout of ``formats`` that parses, else NULL."""
    return F.coalesce(*[parse_date(c, f) for f in formats])


def iso_date(c: str | Column) -> Column:
    """DATE when the text is exactly a valid YYYY-MM-DD date, else NULL."""
    return parse_date(c, "YYYY-MM-DD")


def ymd_date(c: str | Column) -> Column:
    """DATE when the text is a real year-month-day date with 1 or 2 digit month and day."""
    return parse_date(c, "YYYY-M-D")


def iso_date_prefix(c: str | Column) -> Column:
    """DATE of a text that starts with a valid YYYY-MM-DD date, optionally followed by a space and more."""
    c = col_(c)
    head = F.substring(c, 1, 10)
    return F.when(c.rlike(r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?\z"), F.try_to_date(head, "yyyy-MM-dd"))
