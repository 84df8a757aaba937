"""Numbers, phone numbers and email addresses held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS_CLASS, col_, strip_ws

# An optionally signed decimal number and nothing else: 28, -1, 28.5.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def decimal_value(c: str | Column) -> Column:
    """DOUBLE value of text that is exactly a signed decimal number, else NULL."""
    c = col_(c)
    return F.when(c.rlike(DECIMAL_RE), c.try_cast("double"))


def standard_phone(c: str | Column, country_code: str = "91") -> Column:
    """``+<code><10 digits>`` or NULL.

    Drops an extension (an ``x`` and all after it), keeps the ASCII digits, then
    drops a leading country code from 12 digits or a trunk ``0`` from 11.  Applying
    it to its own output gives the same value.
    """
    c = col_(c)
    digits = F.regexp_replace(F.regexp_replace(c, "(?s)[xX].*", ""), "[^0-9]", "")
    n = F.length(digits)
    cc_len = len(country_code)
    national = (
        F.when((n == 10 + cc_len) & digits.startswith(country_code), F.substring(digits, cc_len + 1, 10))
        .when((n == 11) & digits.startswith("0"), F.substring(digits, 2, 10))
        .otherwise(digits)
    )
    return F.when(F.length(national) == 10, F.concat(F.lit("+" + country_code), national))


def normalize_email(c: str | Column) -> Column:
    """Email trimmed of Unicode white space and lower-cased; NULL stays NULL."""
    return F.lower(strip_ws(c))


# One '@' with something before it, no white space, and at least two non-empty
# dot-separated labels after it.
_EMAIL_RE = r"^[^@]+@[^@.]+(\.[^@.]+)+\z"


def email_valid(normalized: str | Column) -> Column:
    """NULL for a NULL or empty normalized email, else whether it looks like an address."""
    e = col_(normalized)
    return F.when(e.isNotNull() & (e != ""), e.rlike(_EMAIL_RE) & ~e.rlike(WS_CLASS))
