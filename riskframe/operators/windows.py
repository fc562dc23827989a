"""Rolling, expanding and trailing aggregates along ordered groups, and gap filling.

Frames count rows, not months. Every window is partitioned by the group keys, so the
work spreads over tasks by group; running frames are evaluated in one pass per group.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "mean": F.avg}


def _valid(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    how: str,
    window: int,
    min_periods: int,
    suffix: str,
) -> DataFrame:
    """Append ``<col><suffix>``: ``how`` ('sum' or 'mean') of the non-null values in the frame.

    ``window > 0`` is the last ``window`` rows including the current one; ``window = 0``
    runs from the group's first row. The result is null unless the frame holds at least
    ``min_periods`` non-null values, and null for rows with a null key. Those belong to no
    group, so they are dealt out by their order columns instead of piling up in one task.
    """
    if how not in _AGGS:
        raise ValueError(f"unknown aggregate {how!r}; use one of {sorted(_AGGS)}")
    if window < 0 or min_periods < 0:
        raise ValueError("window and min_periods must be non-negative")
    valid = _valid(keys)
    w = Window.partitionBy(*keys, F.when(~valid, F.xxhash64(*order_by))).orderBy(*order_by)
    frame = w.rowsBetween(Window.unboundedPreceding if window == 0 else 1 - window, Window.currentRow)
    new = []
    for c in columns:
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        agg = _AGGS[how](x).over(frame)
        new.append(F.when(valid & (F.count(x).over(frame) >= min_periods), agg).alias(f"{c}{suffix}"))
    return df.select("*", *new)


def group_fill(df: DataFrame, group: str, order_by: Sequence[tuple[str, str]], columns: Sequence[str]) -> DataFrame:
    """Fill nulls from the nearest later non-null value of the group, else the nearest earlier.

    Both directions are running frames (the later one over the reversed order), so each is
    one linear pass; an unbounded-following frame would be quadratic. Rows with a null
    group are left as they are. ``order_by`` lists ``(column, ordering)`` pairs such as
    ``("periodo", "asc_nulls_first")``.
    """
    fwd_order = [getattr(F.col(n), how)() for n, how in order_by]
    fwd = Window.partitionBy(group).orderBy(*fwd_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rev_order = [_reverse(o) for o in order_by]
    bwd = Window.partitionBy(group).orderBy(*rev_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exprs = []
    for c in df.columns:
        if c in columns:
            filled = F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(bwd), F.last(c, ignorenulls=True).over(fwd))
            exprs.append(F.when(F.col(group).isNull(), F.col(c)).otherwise(filled).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def _reverse(o):
    """Reverse an ordering given as (name, 'asc_nulls_first'|...) tuple."""
    name, how = o
    flip = {
        "asc_nulls_first": "desc_nulls_last",
        "asc_nulls_last": "desc_nulls_first",
        "desc_nulls_first": "asc_nulls_last",
        "desc_nulls_last": "asc_nulls_first",
    }
    return getattr(F.col(name), flip[how])()
