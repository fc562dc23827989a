from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def int_div(c: Column, n: int) -> Column:
    """Floor division of an integral column by a positive constant, as int."""
    return F.floor(c / F.lit(n)).cast("int")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null so that comparisons follow missing-value rules."""
    c = col(c)
    return F.when(~F.isnan(c), c)
