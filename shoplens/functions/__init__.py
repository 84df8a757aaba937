"""Column expressions shared by every operator."""

from .contact import decimal_value, email_valid, normalize_email, standard_phone
from .dates import DATE_FORMATS, iso_date, iso_date_prefix, parse_date, parse_date_any, ymd_date
from .text import (
    NA_TOKENS,
    WHITESPACE,
    has_text,
    is_blank,
    is_missing,
    is_padded,
    norm_label,
    null_if_missing,
    strip_ws,
)

__all__ = [
    "DATE_FORMATS",
    "NA_TOKENS",
    "WHITESPACE",
    "decimal_value",
    "email_valid",
    "has_text",
    "is_blank",
    "is_missing",
    "is_padded",
    "iso_date",
    "iso_date_prefix",
    "norm_label",
    "normalize_email",
    "null_if_missing",
    "parse_date",
    "parse_date_any",
    "standard_phone",
    "strip_ws",
    "ymd_date",
]
