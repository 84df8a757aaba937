"""Ratios rounded half up from the exact quotient."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Wide enough for money sums, and narrow enough that no product below loses digits.
_DEC = "decimal(24,8)"


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 2, factor: int = 1) -> Column:
    """``round_half_up(factor * num / den, scale)`` as DOUBLE; NULL for a 0 or NULL denominator.

    Rounds once: the quotient in units of the last kept place is an integer division of
    exact decimals, with half a unit added first.  Halves round away from zero.
    """
    n, d = col_(num).cast(_DEC), col_(den).cast(_DEC)
    units = F.lit(2 * factor * 10**scale).cast("decimal(8,0)")
    halves = F.abs(n) * units + F.abs(d)
    whole = F.abs(d) * F.lit(2).cast("decimal(1,0)")
    count = ((halves - halves % whole) / whole).cast("double")
    sign = F.signum(n.cast("double")) * F.signum(d.cast("double"))
    return F.when(d != 0, sign * count / F.lit(float(10**scale)) + F.lit(0.0))


def percent(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half up to ``scale`` places."""
    return rounded_ratio(part, whole, scale, factor=100)
