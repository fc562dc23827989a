"""How far the distribution of each feature has moved between two groups of rows."""
from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import numeric_cell, running_totals

# Features read at once. Spark reads and compiles narrow tables much better than those of over 100 columns.
FEATURES_AT_ONCE = 80


def distribution_drift(df: DataFrame, numbers: Sequence[str], categories: Sequence[str], old: Column, new: Column) -> DataFrame:
    """Null shares and drift of every feature between the rows where ``old`` and where ``new`` holds.

    Returns ``feature``, ``kind`` ('number' or 'category'), ``null_old``, ``null_new`` (null for a group
    without rows) and ``drift``, from 0 to 1, over values that are present: for numbers the largest
    difference between the two groups' shares of values up to any point, for categories half the sum of
    the differences between the shares of each code. It is null if either group has no value. NaN counts
    as missing. Only counts of distinct values are shuffled. ``df`` is read once for every 80 features, each
    time those columns only, so pass a written table.
    """
    kinds = [(c, "number") for c in numbers] + [(c, "category") for c in categories]
    value = lambda c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))
    parts = []
    for start in range(0, len(kinds), FEATURES_AT_ONCE):
        values = F.array(*[value(c) for c, _ in kinds[start : start + FEATURES_AT_ONCE]])
        part = df.where(old | new).select(old.cast("int").alias("old"), new.cast("int").alias("new"), F.posexplode(values).alias("place", "value"))
        parts.append(part.groupBy((F.col("place") + start).alias("id"), "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    counts = reduce(DataFrame.unionByName, parts).checkpoint()

    present = F.col("value").isNotNull()
    totals = counts.groupBy("id").agg(*[F.sum(g).alias(f"rows_{g}") for g in ("old", "new")], *[
        F.coalesce(F.sum(F.when(present, F.col(g))), F.lit(0)).alias(f"n_{g}") for g in ("old", "new")])
    apart = lambda a, b: F.abs(F.col(a) / F.nullif(F.col("n_old"), F.lit(0)) - F.col(b) / F.nullif(F.col("n_new"), F.lit(0)))
    ranked = running_totals(counts.where(present & (F.col("id") < len(numbers))), ["id"], "value", ["old", "new"], numeric_cell("value"))
    upto = ranked.select("id", (F.col("old_before") + F.col("old")).alias("old"), (F.col("new_before") + F.col("new")).alias("new"))
    moved = upto.join(totals, "id").groupBy("id").agg(F.max(apart("old", "new")).alias("drift")).unionByName(
        counts.where(present & (F.col("id") >= len(numbers))).join(totals, "id").groupBy("id").agg((F.sum(apart("old", "new")) / 2).alias("drift")))
    missing = lambda g: (1 - F.col(f"n_{g}") / F.nullif(F.col(f"rows_{g}"), F.lit(0))).alias(f"null_{g}")
    names = df.sparkSession.createDataFrame([(i, *k) for i, k in enumerate(kinds)], "id int, feature string, kind string")
    return names.join(totals, "id", "left").join(moved, "id", "left").select("feature", "kind", missing("old"), missing("new"), "drift")
