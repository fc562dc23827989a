"""Column profiles: shape, top values, numeric descriptions, roles, levels, distincts.

Per-column statistics that need only a fold (counts, moments, extremes, sketches) come
from one wide aggregate over the table, which Spark runs as partial aggregates per task
and one tiny final merge. Statistics that need the sorted distinct values (exact distinct
counts, exact quantiles, levels) use an unpivoted ``(column, value)`` table, so all
columns share one scan and one shuffle.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .encoding import _long_values, fit_top_values
from .ranking import numeric_cell, running_totals


def spread(df: DataFrame) -> DataFrame:
    """Spread input that arrives in fewer partitions than the session has cores.

    The profiles unpivot every column, multiplying the rows by the number of columns
    before the first shuffle. A small table stored as one file with one row group is
    read by a single task, which would do all of that alone. Large inputs give many
    splits and are returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def numeric_columns(df: DataFrame) -> list[T.StructField]:
    return [
        f for f in df.schema.fields
        if isinstance(f.dataType, (T.IntegralType, T.FloatType, T.DoubleType))
    ]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, n_rows, n_columns, column_names)`` of one table."""
    names = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        names.alias("column_names"),
    )


def top_values(df: DataFrame, columns: Sequence[str] | None = None, n: int = 6) -> DataFrame:
    """The ``n`` most frequent non-null values of each text column, with their counts."""
    return fit_top_values(spread(df), columns if columns is not None else string_columns(df), n)


def _num(c: str):
    x = F.col(f"`{c}`").cast("double")
    return F.when(~F.isnan(x), x)


def _moments(df: DataFrame, fields: Sequence[T.StructField], approx: bool) -> DataFrame:
    """Per-column moments from one grouped aggregate over unpivoted values.

    A narrow aggregate grouped by column name keeps the plan small whatever the number
    of columns, and partial aggregation sends one buffer per column and task.
    """
    long = _long_values_num(df, [f.name for f in fields])
    v = F.col("value")
    aggs = [
        F.count(F.lit(1)).alias("_rows"), F.count(v).alias("count"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
    ]
    if approx:
        aggs += [F.percentile_approx(v, [0.25, 0.5, 0.75], 10000).alias("_q"), F.approx_count_distinct(v, 0.01).alias("n_distinct")]
    agg = long.groupBy("column_name").agg(*aggs)
    types = df.sparkSession.createDataFrame([(f.name, f.dataType.simpleString()) for f in fields], "column_name string, data_type string")
    out = F.broadcast(types).join(agg, "column_name", "left")
    cols = [
        "column_name", "data_type", (F.col("_rows") - F.col("count")).alias("n_null"), "count", "mean", "std", "min", "max",
    ]
    if approx:
        cols += [F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "n_distinct"]
    return out.select(*cols)


_DESCRIBE_COLUMNS = ["column_name", "data_type", "n_null", "n_distinct", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact description of numeric columns (NaN counts as null).

    ``n_null``, ``n_distinct``, ``count``, ``mean``, sample ``std``, ``min``, ``max`` and
    linearly interpolated quartiles ``q25``, ``q50``, ``q75``.

    Everything comes from one table of ``(column_name, value, cnt)``, null values
    included, so the table is scanned and unpivoted once and shuffled once; partial
    aggregation makes that shuffle as small as the distinct values. The sample variance
    is the second pass ``sum(cnt * (value - mean)^2)`` over the distinct values.
    """
    fields = [f for f in numeric_columns(df) if columns is None or f.name in columns]
    df = spread(df)
    counts = _long_values_num(df, [f.name for f in fields]).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("cnt"))
    v, c = F.col("value"), F.col("cnt")
    per_column = counts.groupBy("column_name").agg(
        F.sum(F.when(v.isNull(), c).otherwise(0)).alias("n_null"),
        F.sum(F.when(v.isNotNull(), c).otherwise(0)).alias("count"),
        F.count(v).alias("n_distinct"),
        F.sum(v * c).alias("_total"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ).select("*", (F.col("_total") / F.col("count")).alias("mean"))
    # Null values weigh 0 rather than being filtered out: every branch then reads the
    # very same aggregate, and its shuffle is computed once and reused.
    weighted = counts.select("column_name", "value", F.when(v.isNotNull(), c).otherwise(F.lit(0)).alias("w"))
    # NaN is already null and a null value falls in cell 0, so the cell is never null;
    # saying so keeps Spark from adding a null filter below the shared aggregate.
    cell = F.coalesce(numeric_cell("value"), F.lit(0).cast("bigint"))
    ranked = running_totals(weighted, ["column_name"], "value", ["w"], cell).join(
        per_column.select("column_name", F.col("count").alias("_n"), F.col("mean").alias("_mean")), "column_name")
    w = F.col("w")
    probs = [0.25, 0.5, 0.75]
    aggs = [F.sum(w * F.pow(v - F.col("_mean"), 2)).alias("_ss"), F.max("_n").alias("_n")]
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers = lambda j: (F.col("w_before") <= j) & (j < F.col("w_before") + w)
        aggs += [
            F.max(F.when(covers(lo), v)).alias(f"_lo{i}"),
            F.max(F.when(covers(hi), v)).alias(f"_hi{i}"),
            F.max(pos - lo).alias(f"_fr{i}"),
        ]
    spread_stats = ranked.groupBy("column_name").agg(*aggs).select(
        "column_name",
        F.when(F.col("_n") >= 2, F.sqrt(F.col("_ss") / (F.col("_n") - 1))).alias("std"),
        *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(f"q{int(round(p * 100))}")
          for i, p in enumerate(probs)],
    )
    types = df.sparkSession.createDataFrame([(f.name, f.dataType.simpleString()) for f in fields],
                                            "column_name string, data_type string")
    out = F.broadcast(types).join(per_column, "column_name", "left").join(spread_stats, "column_name", "left")
    zero = {"n_null", "n_distinct", "count"}
    return out.select(*[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) if k in zero else F.col(k)
                        for k in _DESCRIBE_COLUMNS])


def approx_describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """As :func:`describe_columns` in one pass: sketch quantiles and distinct counts.

    Quantiles come from ``percentile_approx`` (accuracy 10000: rank error below 1/10000 of
    the count) and distinct counts from HyperLogLog++ with 1% relative standard error.
    """
    fields = [f for f in numeric_columns(df) if columns is None or f.name in columns]
    return _moments(spread(df), fields, approx=True).select(*_DESCRIBE_COLUMNS)


def _long_values_num(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _num(c).alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of every column's non-null values.

    Values are unpivoted as text (numbers keep every distinct value: Spark writes the
    shortest text that reads back to the same number), so one narrow grouped aggregate
    serves all columns. NaN counts as missing.
    """
    df = spread(df)
    vals = []
    for f in df.schema.fields:
        x = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            x = F.when(~F.isnan(x), x)
        vals.append(F.struct(F.lit(f.name).alias("column_name"), x.cast("string").alias("value")))
    long = df.select(F.explode(F.array(*vals)).alias("_p")).select("_p.*")
    agg = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("n_distinct_approx"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
    return F.broadcast(names).join(agg, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n_distinct_approx"), F.lit(0)).alias("n_distinct_approx"))


def column_roles(
    df: DataFrame, excluded: Sequence[str] = (), ordinal: Sequence[str] = ()
) -> DataFrame:
    """Role of each column for modelling, from the schema alone.

    ``excluded`` if listed; ``ordinal`` for a listed text column; ``nominal`` for other
    text; ``numerical`` for integer and floating columns; ``other`` for the rest.
    """
    rows = []
    for f in df.schema.fields:
        if f.name in excluded:
            role = "excluded"
        elif isinstance(f.dataType, T.StringType):
            role = "ordinal" if f.name in ordinal else "nominal"
        elif isinstance(f.dataType, (T.IntegralType, T.FloatType, T.DoubleType, T.DecimalType)):
            role = "numerical"
        else:
            role = "other"
        rows.append((f.name, f.dataType.simpleString(), role))
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, role string")


def category_levels(df: DataFrame, columns: Sequence[str] | None = None, max_levels: int = 200) -> DataFrame:
    """Distinct non-null levels of text columns with fewer than ``max_levels`` of them.

    Returns ``(column_name, value, n_levels)``. The per-column level counts are one row
    per column and are joined back to the distinct pairs.
    """
    cols = columns if columns is not None else string_columns(df)
    levels = _long_values(spread(df), cols).where(F.col("value").isNotNull()).distinct()
    n = levels.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("n_levels")).where(
        F.col("n_levels") < max_levels
    )
    return levels.join(F.broadcast(n), "column_name").select("column_name", "value", "n_levels")
