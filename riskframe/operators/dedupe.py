"""One row per key: keep-first, keep-latest, and max-score deduplication.

All are aggregates of a struct (``min``/``max`` of ``struct(order..., rest...)``), so
Spark combines partially before the shuffle and a key holding a large share of the rows
reduces to one row per task before it is moved.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    largest: bool = False,
    count_col: str | None = None,
) -> DataFrame:
    """The row with the smallest (or largest) ``order_by`` tuple per key.

    Null keys group together. In the comparison a null order value is the smallest.
    ``count_col`` adds the number of rows of the key. Column order is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    agg = [(F.max if largest else F.min)(packed).alias("_r")]
    if count_col:
        agg.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*agg)
    cols = [F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in df.columns]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """First row per key in ``order_by`` order (which must break ties)."""
    return keep_extreme(df, keys, order_by, largest=False)


def keep_first_ranked(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """First row per key with ``row_number``; null keys group together.

    Unlike the struct aggregate this lets Catalyst prune unused columns of wide rows, and
    on input already partitioned by a prefix of ``keys`` it adds no shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_max_score(df: DataFrame, key: str, score: str, order_by: Sequence[str]) -> DataFrame:
    """First row per key, with only ``score`` replaced by the key's maximum score.

    The row kept for null keys keeps its own score.
    """
    first = keep_first(df.withColumn("_key", F.col(key)).withColumnRenamed(score, "_own"), ["_key"], order_by)
    best = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(score).alias(score))
    return first.join(best, first["_key"] == best["_key"], "left").withColumn(
        score, F.when(F.col(key).isNull(), F.col("_own")).otherwise(F.col(score))
    ).select(*df.columns)
