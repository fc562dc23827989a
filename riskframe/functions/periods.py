"""Arithmetic on ``yyyyMM`` integer periods and on ``DD-MON-YY`` cover dates.

A period is an integer such as ``201803``. ``period_index`` maps it to a month count
(``12 * year + month``) so that differences and shifts are plain integer arithmetic.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col, int_div

# Upper-case English month abbreviations, January to December, as written in cover dates.
ENGLISH_MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def period_year(p: str | Column) -> Column:
    """Year of a period: ``p div 100``."""
    return int_div(col(p), 100)


def period_month(p: str | Column) -> Column:
    """Month of a period: ``p mod 100``."""
    p = col(p)
    return (p - int_div(p, 100) * 100).cast("int")


def period_index(p: str | Column) -> Column:
    """Months since year 0: ``12 * (p div 100) + p mod 100``."""
    return period_year(p) * 12 + period_month(p)


def period_from_index(i: str | Column) -> Column:
    """Inverse of :func:`period_index`."""
    i = col(i)
    year = int_div(i - 1, 12)
    month = i - 1 - year * 12 + 1
    return (year * 100 + month).cast("int")


def period_add(p: str | Column, months: int | Column) -> Column:
    """Shift a period by whole months (negative moves back)."""
    m = months if isinstance(months, Column) else F.lit(months)
    return period_from_index(period_index(p) + m)


def period_gap(a: str | Column, b: str | Column) -> Column:
    """Months strictly between two periods; symmetric; null if either is null."""
    a, b = col(a), col(b)
    gap = F.greatest(F.abs(period_index(a) - period_index(b)) - 1, F.lit(0))
    return F.when(a.isNotNull() & b.isNotNull(), gap.cast("int"))


def cover_date_period(text: str | Column) -> Column:
    """``DD-MON-YY`` to a period.

    Characters 4-6 must be an upper-case English month abbreviation and characters 8-9 two
    digits read as the year after 2000; the day is ignored. Anything else gives null.
    """
    t = col(text)
    month = F.array_position(F.array(*[F.lit(m) for m in ENGLISH_MONTHS]), F.substring(t, 4, 3))
    yy = F.substring(t, 8, 2)
    ok = (month > 0) & yy.rlike("^[0-9]{2}$")
    return F.when(ok, ((F.lit(2000) + yy.cast("int")) * 100 + month).cast("int"))
