"""Fitted encoders: sorted codes, rare-level collapse, top-value lumping, word counts.

Each encoder is split into a ``fit`` that returns a dictionary DataFrame and an apply
step. Fits look at all columns in one pass over an unpivoted ``(column, value)`` table.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import word_tokens
from .ranking import running_totals, text_cell


def _long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), as_text_null: str | None = None) -> DataFrame:
    """``(ids..., column_name, value)`` with values as text; null kept or named."""
    vals = [F.col(f"`{c}`").cast("string") for c in columns]
    if as_text_null is not None:
        vals = [F.coalesce(v, F.lit(as_text_null)) for v in vals]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in zip(columns, vals)])
    return df.select(*ids, F.explode(pairs).alias("_p")).select(*ids, "_p.column_name", "_p.value")


def fit_sorted_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Codes ``0..k-1`` for the distinct non-null values of each column, in code-point order.

    Returns ``(column_name, value, code)``. The code of a value is the number of smaller
    distinct values, computed with cell-split running totals.
    """
    levels = _long_values(df, columns).where(F.col("value").isNotNull()).distinct().withColumn("_one", F.lit(1))
    ranked = running_totals(levels, ["column_name"], "value", ["_one"], text_cell("value"))
    return ranked.select("column_name", "value", F.col("_one_before").cast("int").alias("code"))


def fit_rare_levels(
    df: DataFrame,
    columns: Sequence[str],
    min_count: int = 100,
    other: str = "otro",
    null_level: str = "nan",
) -> DataFrame:
    """Collapse levels seen in fewer than ``min_count`` rows to ``other``, then sort-code.

    Every value is taken as text and null is the level ``null_level`` (which can collapse
    too). Returns ``(column_name, level, code, n_rows)``.
    """
    counts = _long_values(df, columns, as_text_null=null_level).groupBy("column_name", "value").count()
    collapsed = counts.select(
        "column_name",
        F.when(F.col("count") >= min_count, F.col("value")).otherwise(F.lit(other)).alias("level"),
        "count",
    ).groupBy("column_name", "level").agg(F.sum("count").alias("n_rows")).withColumn("_one", F.lit(1))
    ranked = running_totals(collapsed, ["column_name"], "level", ["_one"], text_cell("level"))
    return ranked.select("column_name", "level", F.col("_one_before").cast("int").alias("code"), "n_rows")


def apply_level_codes(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    other: str = "otro",
    null_level: str = "nan",
    suffix: str = "_code",
    keep_source: bool = True,
    lookup_levels: int = 0,
) -> DataFrame:
    """Replace each value (as text, null as ``null_level``) by its level's code.

    A value absent from the dictionary takes the code of ``other``, or null if there is
    none. Columns with up to ``lookup_levels`` levels are looked up in place, which spares wide rows a join. Each
    other column is joined with the whole dictionary under a key that names the column, so
    Spark moves the dictionary once for all of them. Pass a dictionary read from a written table:
    Spark then knows its size and broadcasts it where it is small.
    """
    sizes = dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("level").alias("n_levels")).collect()
    joined = [r["column_name"] for r in sizes if r["column_name"] in columns and not r["n"] == r["n_levels"] <= lookup_levels]
    defaults, levels = {}, {c: {} for c in columns}
    for r in dictionary.where((F.col("level") == other) | ~F.col("column_name").isin(joined)).collect():
        if r["level"] == other:
            defaults[r["column_name"]] = r["code"]
        if r["column_name"] in levels:
            levels[r["column_name"]][r["level"]] = r["code"]
    value = {c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(null_level)) for c in columns}
    found = {c: F.try_element_at(F.create_map(*[F.lit(x) for pair in levels[c].items() for x in pair]), value[c])
             if levels[c] else F.lit(None) for c in columns if c not in joined}
    kept = [c for c in df.columns if keep_source or c not in columns]
    code = lambda c, e: F.coalesce(e, F.lit(defaults.get(c))).cast("int").alias(f"{c}{suffix}")
    if not joined:
        return df.select(*[F.col(f"`{c}`") for c in kept], *[code(c, found[c]) for c in columns])

    keys = [F.concat(F.lit(f"{c}="), value[c]).alias(f"_key{i}") for i, c in enumerate(joined)]
    # A wide row passes the joins as one value; as single columns, every join would copy each of them.
    row = F.struct(*[F.col(f"`{c}`") for c in kept], *[code(c, e) for c, e in found.items()])
    out = df.select(row.alias("_row"), *keys)
    for i in range(len(joined)):
        entries = dictionary.select(F.concat_ws("=", "column_name", "level").alias(f"_level{i}"), F.col("code").alias(f"_code{i}"))
        out = out.join(entries, F.col(f"_key{i}") == F.col(f"_level{i}"), "left").drop(f"_key{i}", f"_level{i}")
    return out.select(*[F.col(f"_row.`{c}`") for c in kept], *[
        code(c, F.col(f"_code{joined.index(c)}")) if c in joined else F.col(f"_row.`{c}{suffix}`") for c in columns])


def fit_top_values(df: DataFrame, columns: Sequence[str], n: int = 6) -> DataFrame:
    """The ``n`` most frequent non-null values per column (count desc, value asc).

    Returns ``(column_name, rank, value, n)``. The rank filter lets Spark keep only the
    top rows of each partition before the shuffle.
    """
    counts = _long_values(df, columns).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "column_name", "rank", "value", "n"
    )


def keep_top_values(
    df: DataFrame,
    columns: Sequence[str],
    n: int = 6,
    other: str = "OTRO",
    keep_na: bool = True,
    include: Sequence[str] = (),
    suffix: str = "_top",
) -> DataFrame:
    """Keep the ``n`` most frequent levels (plus ``include``); the rest become ``other``.

    Null stays null when ``keep_na``, else becomes ``other``. The kept levels are at most
    ``n + len(include)`` per column, so they are applied as literals.
    """
    top = fit_top_values(df, columns, n).collect()
    kept = {c: set(include) for c in columns}
    for r in top:
        kept[r["column_name"]].add(r["value"])
    new = []
    for c in columns:
        e = F.when(F.col(c).isin(sorted(kept[c])), F.col(c)).otherwise(F.lit(other))
        if keep_na:
            e = F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(e)
        new.append(e.alias(f"{c}{suffix}"))
    return df.select("*", *new)


def token_counts(df: DataFrame, id_col: str, text_columns: Sequence[str]) -> DataFrame:
    """``(id, text_column, token, n)``: occurrences of each word token per row and column."""
    long = _long_values(df, text_columns, ids=[id_col]).where(F.col("value").isNotNull())
    toks = long.select(id_col, F.col("column_name").alias("text_column"), F.explode(word_tokens("value")).alias("token"))
    return toks.groupBy(id_col, "text_column", "token").agg(F.count(F.lit(1)).cast("int").alias("n"))


def frequent_token_counts(df: DataFrame, id_col: str, text_columns: Sequence[str], min_rows: int = 1000) -> DataFrame:
    """Token counts restricted to each column's vocabulary: tokens in ``>= min_rows`` rows.

    Rows are identified by ``id_col``; a token counts once per row for the vocabulary.
    The vocabulary is an aggregate of the per-row counts and is joined back, so the
    per-row counts are computed once.
    """
    counts = token_counts(df, id_col, text_columns)
    vocab = counts.groupBy("text_column", "token").agg(F.count(F.lit(1)).alias("_rows")).where(
        F.col("_rows") >= min_rows
    ).select("text_column", "token")
    return counts.join(vocab, ["text_column", "token"], "left_semi").select(id_col, "text_column", "token", "n")
