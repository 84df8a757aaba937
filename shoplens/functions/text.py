"""Text predicates shared by cleaning, validation and profiling.

Landed files mark missing values with a handful of spreadsheet tokens rather than
an empty field, and pad values with any kind of Unicode white space (tab,
no-break space, ideographic space).  Spark's ``trim`` only removes the ASCII
space, so these helpers trim with an explicit character set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts: the Unicode white space set
# used for stripping and blank tests (29 characters, all below U+3001).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Texts that CSV readers treat as a missing value, besides the empty field.
NA_TOKENS = [
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A Java regex character class matching one white space character of WHITESPACE.
WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """NULL, empty, or exactly one of the missing-value tokens.  Never NULL itself."""
    c = col_(c)
    return c.isNull() | (c == "") | c.isin(NA_TOKENS)


def null_if_missing(c: str | Column) -> Column:
    """The value, or NULL when it is a missing-value marker."""
    c = col_(c)
    return F.when(~is_missing(c), c)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """Non-NULL text made only of white space (the empty text included)."""
    return strip_ws(c) == ""


def has_text(c: str | Column) -> Column:
    """Not missing and holding at least one character that is not white space.  Never NULL."""
    c = col_(c)
    return ~is_missing(c) & F.coalesce(~is_blank(c), F.lit(False))


def is_padded(c: str | Column) -> Column:
    """Non-NULL text that starts or ends with white space."""
    c = col_(c)
    return c != strip_ws(c)


def norm_label(c: str | Column, missing: str | None = None) -> Column:
    """Trimmed, lower-cased label; blank or NULL becomes ``missing``."""
    v = F.lower(strip_ws(c))
    if missing is None:
        return F.when(v != "", v)
    return F.when(v.isNull() | (v == ""), F.lit(missing)).otherwise(v)


# Reference SQL (DuckDB) fragments for the same text rules, used by the reference
# queries that test the Spark plans.
WS_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
NA_SQL = "(" + ", ".join(f"'{t}'" for t in NA_TOKENS) + ")"


def missing_sql(x: str) -> str:
    """SQL predicate: ``x`` is NULL, empty or a missing-value token."""
    return f"({x} IS NULL OR {x} = '' OR {x} IN {NA_SQL})"


def strip_sql(x: str) -> str:
    """SQL expression: ``x`` without leading and trailing Unicode white space."""
    return f"trim({x}, {WS_SQL})"
