"""Running totals over sorted distinct values, without sending a group to one task.

Ranks, ROC points and exact quantiles need, for every distinct value, the total weight
of the smaller values of its group. A window over the whole group would put every
distinct value of a column (or every score of a model) into one task. Instead each value
is placed in a *cell*: a range of values given by an expression that is monotone in the
value (leading bits of a number, leading characters of a text). Totals per cell are small
and their running sums give each cell's offset; the running sum inside a cell is a
window over that cell only. Both pieces are exact.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numeric_cell(v: str | Column, mantissa_bits: int = 8) -> Column:
    """Monotone cell of a double: its binary exponent and leading mantissa bits.

    Cells are log-scale ranges, so skewed and wide-ranged columns still spread out.
    The sub-cell is computed from the exact quotient ``|v| / 2**e``, which corrects any
    rounding of ``log2`` and keeps the mapping monotone. NaN gives null.
    """
    v = F.col(v) if isinstance(v, str) else v
    v = v.cast("double")
    a = F.abs(v)
    e = F.floor(F.log2(a))
    m = a / F.pow(F.lit(2.0), e)
    scale = 1 << mantissa_bits
    k = (e + 1100) * scale + F.floor((m - 1) * scale)
    inf_cell = F.lit(2400 * scale)
    return (
        F.when(F.isnan(v), F.lit(None))
        .when(v == float("inf"), inf_cell)
        .when(v == float("-inf"), -inf_cell)
        .when(v > 0, k)
        .when(v < 0, -k - 1)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def text_cell(v: str | Column, n_chars: int = 2) -> Column:
    """Monotone cell of a text: its first ``n_chars`` characters."""
    v = F.col(v) if isinstance(v, str) else v
    return F.substring(v, 1, n_chars)


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    weights: Sequence[str],
    cell: Column,
) -> DataFrame:
    """Append ``<w>_before`` = total of ``w`` over rows of the group with a smaller ``order_col``.

    ``df`` must hold one row per ``(groups, order_col)``; ``cell`` must be monotone in
    ``order_col``.
    """
    d = df.withColumn("_cell", cell)
    cell_totals = d.groupBy(*groups, "_cell").agg(*[F.sum(w).alias(w) for w in weights])
    wc = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = cell_totals.select(
        *groups, "_cell", *[(F.sum(w).over(wc) - F.col(w)).alias(f"_off_{w}") for w in weights]
    )
    wi = Window.partitionBy(*groups, "_cell").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = d.select("*", *[(F.sum(w).over(wi) - F.col(w)).alias(f"_in_{w}") for w in weights])
    joined = within.join(offsets, [*groups, "_cell"], "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_off_{w}") + F.col(f"_in_{w}")).alias(f"{w}_before") for w in weights],
    )


def cell_running_totals(df: DataFrame, groups: Sequence[str], weights: Sequence[str], cell: Column) -> DataFrame:
    """Totals of ``weights`` per ``(groups, cell)`` with ``<w>_before`` over earlier cells."""
    cell_totals = df.withColumn("_cell", cell).groupBy(*groups, "_cell").agg(*[F.sum(w).alias(w) for w in weights])
    wc = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cell_totals.select(
        *groups, "_cell", *weights, *[(F.sum(w).over(wc) - F.col(w)).alias(f"{w}_before") for w in weights]
    )


def equal_groups(df: DataFrame, order_col: str, tie_col: str, n: int) -> DataFrame:
    """Append ``group`` = 1..n: rows in the order of ``order_col``, then ``tie_col``, cut into ``n`` parts.

    Sizes differ by one at most, larger groups first; fewer than ``n`` rows give one group each.
    ``order_col`` must not be null and ``tie_col`` must be a unique number. Places come from running
    totals over distinct values, so that no task sorts all rows, nor all rows with one value.
    """
    one = df.withColumn("_one", F.lit(1))
    values = one.groupBy(order_col).agg(F.sum("_one").alias("_n"))
    before = running_totals(values, [], order_col, ["_n"], numeric_cell(order_col)).select(order_col, "_n_before")
    place = F.col("_n_before") + F.col("_one_before")
    size = df.select(F.count(F.lit(1))).scalar()
    small, larger = F.floor(size / n), size % n  # larger groups hold one row more
    edge = larger * (small + 1)
    group = F.when(place < edge, F.floor(place / (small + 1))).otherwise(larger + F.floor((place - edge) / F.greatest(small, F.lit(1))))
    ranked = running_totals(one, [order_col], tie_col, ["_one"], numeric_cell(tie_col)).join(before, order_col)
    return ranked.select(*df.columns, (group + 1).cast("int").alias("group"))
