"""Model evaluation on scored rows: cut-offs, threshold tables, ROC, AUC, RMSE, splits.

Every metric is computed from counts per distinct score (or per score cell), so the work
is one aggregate over the scored rows plus small follow-up steps; no per-threshold scan
and no collection of scores.
"""
from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import period_index
from .ranking import cell_running_totals, numeric_cell, running_totals


def apply_threshold(score: str | Column, threshold: float) -> Column:
    """1 if ``score >= threshold``, else 0 (also for a missing score)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= F.lit(threshold), 1).otherwise(0).cast("int")


def threshold_grid(step: float = 0.05) -> list[float]:
    """Cut-offs ``0, step, ...`` below 1, rounded to exact decimals."""
    n = int(round(1 / step))
    return [round(i * step, 10) for i in range(n)]


def threshold_metrics(
    df: DataFrame, groups: Sequence[str], label: str, score: str, thresholds: Sequence[float]
) -> DataFrame:
    """Predicted positives, recall, accuracy and precision per group and threshold.

    Each row's score is reduced to the number of thresholds it reaches; counts per
    (group, that number, label) are then summed for every threshold. A zero denominator
    gives 0.
    """
    th = F.array(*[F.lit(float(t)) for t in thresholds])
    reached = F.size(F.filter(th, lambda t: F.col(score) >= t))
    counts = df.groupBy(*groups, reached.alias("_b"), F.col(label).alias("_y")).agg(F.count(F.lit(1)).alias("_c"))
    per_t = counts.select(
        *groups, "_b", "_y", "_c", F.posexplode(th).alias("_j", "threshold")
    ).withColumn("_pred", F.col("_b") > F.col("_j"))
    c = F.col("_c")
    agg = per_t.groupBy(*groups, "threshold").agg(
        F.sum(F.when(F.col("_pred"), c).otherwise(0)).alias("n_predicted"),
        F.sum(F.when(F.col("_pred") & (F.col("_y") == 1), c).otherwise(0)).alias("_tp"),
        F.sum(F.when(~F.col("_pred") & (F.col("_y") == 0), c).otherwise(0)).alias("_tn"),
        F.sum(F.when(F.col("_y") == 1, c).otherwise(0)).alias("_pos"),
        F.sum(c).alias("_n"),
    )
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return agg.select(
        *groups, "threshold", F.col("n_predicted").cast("bigint").alias("n_predicted"),
        ratio("_tp", "_pos").alias("recall"),
        F.when(F.col("_n") > 0, (F.col("_tp") + F.col("_tn")) / F.col("_n")).otherwise(F.lit(0.0)).alias("accuracy"),
        ratio("_tp", "n_predicted").alias("precision"),
    )


def _score_counts(df: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    s = F.col(score).cast("double")
    return df.where(F.col(label).isNotNull() & s.isNotNull()).groupBy(*groups, s.alias("_s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("_neg"),
    )


def roc_curve(df: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """One ROC point per distinct score ``s`` (rates of rows scoring ``>= s``) plus the origin."""
    counts = _score_counts(df, groups, label, score)
    ranked = running_totals(counts, groups, "_s", ["_pos", "_neg"], numeric_cell("_s"))
    totals = counts.groupBy(*groups).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    r = ranked.join(totals, list(groups))
    rate = lambda tot, before: F.when(F.col(tot) > 0, (F.col(tot) - F.col(before)) / F.col(tot))
    points = r.select(*groups, F.col("_s").alias("threshold"), rate("_N", "_neg_before").alias("fpr"), rate("_P", "_pos_before").alias("tpr"))
    origin = totals.select(
        *groups, F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return points.unionByName(origin)


def auc_table(df: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """Exact AUC (ties count half), Gini, and class counts per group.

    ``AUC = sum_s pos(s) * (neg_below(s) + neg(s) / 2) / (P * N)``; null if a class is missing.
    """
    counts = _score_counts(df, groups, label, score)
    ranked = running_totals(counts, groups, "_s", ["_neg"], numeric_cell("_s"))
    agg = ranked.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_wins"),
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*groups, auc.alias("auc"), (auc * 2 - 1).alias("gini"),
                      F.col("n_pos").cast("bigint").alias("n_pos"), F.col("n_neg").cast("bigint").alias("n_neg"))


def approx_auc_table(df: DataFrame, groups: Sequence[str], label: str, score: str, depth: int = 10) -> DataFrame:
    """AUC from counts per score cell (pairs inside one cell count half).

    The cells lie between ``2**depth - 1`` approximate quantiles of the group's scores, and a
    quantile's own value is a cell of its own, so ties stay exact. Every cell thus holds about
    ``2**-depth`` of the rows, however closely the scores are spaced. The error is at most half
    the larger class's greatest share in one cell.
    """
    s = F.col(score).cast("double")
    rows = df.where(F.col(label).isin(0, 1) & s.isNotNull()).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], s.alias("_s"), (F.col(label) == 1).cast("long").alias("_pos"))
    keys = [f"_g{i}" for i in range(len(groups))]
    n = 1 << depth
    cuts = rows.groupBy(*keys).agg(F.percentile_approx("_s", [i / n for i in range(1, n)], 20 * n).alias("_cuts"))
    cuts = cuts.select(*[F.col(k).alias(f"{k}_c") for k in keys], "_cuts")
    same = [F.col(k).eqNullSafe(F.col(f"{k}_c")) for k in keys] or [F.lit(True)]
    # Binary search: how many cuts lie below the score.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(depth))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step - 1) < F.col("_s"), at + step).otherwise(at))
    placed = rows.join(cuts, reduce(and_, same)).withColumn("_below", below)
    # Values between two cuts come before the upper cut's own value.
    cell = F.col("_below") * 2 + F.when(F.get("_cuts", F.col("_below")) == F.col("_s"), 1).otherwise(0)
    cells = cell_running_totals(placed.withColumn("_neg", 1 - F.col("_pos")), keys, ["_pos", "_neg"], cell)
    agg = cells.groupBy(*keys).agg(
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_wins"),
        F.sum("_pos").cast("bigint").alias("n_pos"), F.sum("_neg").cast("bigint").alias("n_neg"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*[F.col(k).alias(g) for k, g in zip(keys, groups)], auc.alias("auc_approx"), "n_pos", "n_neg")


def rmse(label: str | Column, prediction: str | Column) -> Column:
    """Aggregate: root mean squared error."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.sqrt(F.avg(F.pow(y.cast("double") - p.cast("double"), 2)))


def temporal_split_flags(
    df: DataFrame, period_col: str = "perini", start: int = 201401, holdout_months: int = 18,
    window_months: int = 2, n_windows: int = 3,
) -> DataFrame:
    """Training window and out-of-time test windows anchored on the training cut-off.

    ``cut = max(period) - holdout_months``. Training runs from ``start`` to ``cut``; test
    window ``i`` covers ``cut + (i-1)*window_months + 1`` to ``cut + i*window_months``;
    ``in_test_all`` is their union and ``in_recent`` runs from ``cut + 1`` to the maximum.
    The maximum is a scalar subquery, so no row moves to the driver.
    """
    idx = period_index(period_col)
    max_idx = df.select(F.max(period_index(period_col))).scalar()
    cut = max_idx - holdout_months
    p = F.col(period_col)
    flags = [(p >= start) & (idx <= cut)]
    names = ["in_train"]
    for i in range(1, n_windows + 1):
        flags.append((idx >= cut + ((i - 1) * window_months + 1)) & (idx <= cut + i * window_months))
        names.append(f"in_test{i}")
    flags.append((idx >= cut + 1) & (idx <= cut + n_windows * window_months))
    names.append("in_test_all")
    flags.append((idx >= cut + 1) & (idx <= max_idx))
    names.append("in_recent")
    return df.select("*", *[F.coalesce(f, F.lit(False)).alias(n) for f, n in zip(flags, names)])


def holdout_flag(row_id: str | Column, split: int | Column, test_share: float = 0.25, seed: int = 10) -> Column:
    """Test-set flag from a hash of the row identity and the split number.

    The same row and split always get the same flag, whatever the partitioning.
    """
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    sp = split if isinstance(split, Column) else F.lit(split)
    h = F.xxhash64(rid, sp, F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 30)).cast("double")) / float(1 << 30)
    return u < F.lit(test_share)


def repeated_holdout(df: DataFrame, row_id: str, n_splits: int = 5, test_share: float = 0.25) -> DataFrame:
    """``(row_id, split, is_test)`` for ``split = 1..n_splits``: independent holdouts."""
    splits = F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("split")
    out = df.select(row_id, splits)
    return out.select(row_id, F.col("split").cast("int").alias("split"), holdout_flag(row_id, F.col("split"), test_share).alias("is_test"))
