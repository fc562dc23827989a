"""Claims history of a vehicle: lags, renewal count, totals, means, recency, targets."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lag_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
    n_lags: int = 7,
    first_lag: int = 1,
    mask_null_keys: bool = True,
    spread_by: Sequence[str] = (),
) -> list[Column]:
    """``<m>_<k>`` for k = 1..n_lags holding the value ``k - 1 + first_lag`` rows earlier.

    With ``first_lag=1`` ``_1`` is the previous row; with ``first_lag=0`` ``_1`` is the row
    itself (the current period counts as history). Rows with a null key get null lags.
    All lags share one window, so Spark plans one shuffle and one sort for all of them.
    ``spread_by`` names columns that split the rows with a null key over more tasks and have
    one value within every other group.
    """
    w = Window.partitionBy(*keys, *spread_by).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    valid = None
    if mask_null_keys:
        for k in keys:
            cond = F.col(k).isNotNull()
            valid = cond if valid is None else valid & cond
    out = []
    for m in measures:
        for k in range(1, n_lags + 1):
            off = k - 1 + first_lag
            e = F.col(m) if off == 0 else F.lag(m, off).over(w)
            if valid is not None:
                e = F.when(valid, e)
            out.append(e.alias(f"{m}_{k}"))
    return out


def history_summary(count_col: str, amount_col: str, n_lags: int = 7) -> list[Column]:
    """Renewals (non-null count lags), totals of non-null lags (0 if none), and means.

    Means divide the totals by the renewals and are null when there are none.
    """
    counts = [F.col(f"{count_col}_{k}") for k in range(1, n_lags + 1)]
    amounts = [F.col(f"{amount_col}_{k}") for k in range(1, n_lags + 1)]
    renewals = sum((c.isNotNull().cast("int") for c in counts), F.lit(0)).cast("int")
    n_total = sum((F.coalesce(c.cast("bigint"), F.lit(0).cast("bigint")) for c in counts), F.lit(0).cast("bigint"))
    a_total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in amounts), F.lit(0.0))
    return [
        renewals.alias("nro_renovaciones"),
        n_total.alias(f"{count_col}_total"),
        F.when(renewals > 0, n_total / renewals).alias(f"{count_col}_promedio"),
        a_total.alias(f"{amount_col}_total"),
        F.when(renewals > 0, a_total / renewals).alias(f"{amount_col}_promedio"),
    ]


def claim_recency(count_col: str, n_lags: int = 7) -> Column:
    """First ``k`` with count lag ``k >= 1`` and every nearer lag exactly 0; else 0."""
    e = F.lit(0)
    for k in range(n_lags, 0, -1):
        cond = F.col(f"{count_col}_{k}") >= 1
        for j in range(1, k):
            cond = cond & (F.col(f"{count_col}_{j}") == 0)
        e = F.when(F.coalesce(cond, F.lit(False)), F.lit(k)).otherwise(e)
    return e.cast("int")


def claim_targets(count_col: str, amount_col: str, large: float = 4000.0) -> list[Column]:
    """``target1`` amount above ``large``; ``target2`` any claim; ``target3`` the amount."""
    amount = F.when(~F.isnan(F.col(amount_col)), F.col(amount_col))
    return [
        F.when(amount > F.lit(large), 1).otherwise(0).alias("target1"),
        F.when(F.col(count_col) > 0, 1).otherwise(0).alias("target2"),
        F.col(amount_col).alias("target3"),
    ]
