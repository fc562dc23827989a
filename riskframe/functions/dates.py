"""Parsing of report-date text and differences between dates.

Every parser is total: text that does not match its layout, or names an impossible
date such as ``31/02/2018``, gives null instead of failing the job.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col

DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
YEAR_MONTH = r"^[0-9]{6}$"


def parse_date(text: str | Column) -> Column:
    """Strict day/month/four-digit-year date (``1/2/2018`` is 1 February 2018)."""
    t = col(text)
    return F.when(t.rlike(DAY_MONTH_YEAR), F.try_to_date(t, "d/M/yyyy"))


def parse_datetime(text: str | Column) -> Column:
    """Midnight ``timestamp_ntz`` of a date written day first, ISO, or as ``yyyyMM``.

    The layout is chosen per row; six digits mean the first day of that month.
    """
    t = col(text)
    d = F.coalesce(
        F.when(t.rlike(DAY_MONTH_YEAR), F.try_to_date(t, "d/M/yyyy")),
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-M-d")),
        F.when(t.rlike(YEAR_MONTH), F.try_to_date(t, "yyyyMM")),
    )
    return d.cast("timestamp_ntz")


def date_to_period(d: str | Column) -> Column:
    """``yyyyMM`` integer of a date."""
    d = col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def months_diff_30day(a: str | Column, b: str | Column) -> Column:
    """Complete days of the absolute difference between two instants, div 30."""
    a = col(a).cast("timestamp_ntz")
    b = col(b).cast("timestamp_ntz")
    micros = F.abs(F.timestamp_diff("MICROSECOND", a, b))
    days = F.floor(micros / F.lit(86_400_000_000))
    return F.floor(days / 30).cast("int")


def months_diff_calendar(a: str | Column, b: str | Column) -> Column:
    """Absolute difference in calendar months, ignoring days."""
    a, b = col(a), col(b)
    return F.abs((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
