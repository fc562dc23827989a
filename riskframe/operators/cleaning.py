"""Projections, filters and value fixes (cleaning of the policy extract)."""
from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions._util import nan_to_null
from ..functions.periods import cover_date_period, period_index

# Placeholder written in the policy-cancellation date when the policy was never cancelled.
NO_CANCELLATION = "15-JUL-01"


def clean_policies(
    policies: DataFrame,
    min_premium: float = 200.0,
    annual_only: bool = True,
) -> DataFrame:
    """Cover dates to periods, cover duration, annual and premium filter, claim renames.

    Adds ``perini``, ``perfin``, ``peranu_pol``, ``peranu_cert`` (periods of the four
    ``DD-MON-YY`` dates; the ``15-JUL-01`` placeholder means no cancellation) and
    ``duracion`` (months from start to the earlier cancellation when both exist, else 12).
    Keeps rows whose cover ends in the same month a year later and whose premium is
    above ``min_premium``; nulls fail both tests. The reserve becomes ``mto_siniestro``
    (null as 0) and the paid amount becomes ``mto_siniestro_pagado``. Each row is judged
    on its own, so the operator is safe on any batch of rows.
    """
    perini = cover_date_period("fecinicert")
    perfin = cover_date_period("fecfincert")
    fecanul = F.when(F.col("fecanul") != NO_CANCELLATION, F.col("fecanul"))
    peranu_pol = cover_date_period(fecanul)
    peranu_cert = cover_date_period("fecanucert")
    out = policies.select(
        *[c for c in policies.columns if c not in ("mto_siniestro", "mto_reserva")],
        perini.alias("perini"),
        perfin.alias("perfin"),
        peranu_pol.alias("peranu_pol"),
        peranu_cert.alias("peranu_cert"),
        F.coalesce(nan_to_null("mto_reserva"), F.lit(0.0)).alias("mto_siniestro"),
        F.col("mto_siniestro").alias("mto_siniestro_pagado"),
    )
    both = F.col("peranu_pol").isNotNull() & F.col("peranu_cert").isNotNull()
    duration = F.when(
        both, period_index(F.least("peranu_pol", "peranu_cert")) - period_index("perini")
    ).otherwise(F.lit(12))
    out = out.withColumn("duracion", duration.cast("int"))
    keep = nan_to_null("prima_emitida") > F.lit(min_premium)
    if annual_only:
        keep = keep & ((F.col("perfin") - F.col("perini")) == 100)
    return out.where(keep)


def replace_values(df: DataFrame, mapping: Mapping[str, Mapping]) -> DataFrame:
    """Per-column exact value mapping; unmapped values (and null) pass through."""
    exprs = []
    for c in df.columns:
        if c in mapping:
            e = F.col(c)
            for old, new in mapping[c].items():
                e = F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(e) if old is not None else \
                    F.when(F.col(c).isNull(), F.lit(new)).otherwise(e)
            exprs.append(e.alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def snapshot_deltas(
    df: DataFrame, stems: Sequence[str], base: int = 0, offsets: Sequence[int] = (6, 12, 24)
) -> DataFrame:
    """For each stem: nulls to 0, ``<stem>_d<k> = x_k - x_base``; drops the offset columns."""
    drop = {f"{s}_{k}" for s in stems for k in offsets}
    keep = [F.col(c) for c in df.columns if c not in drop and c not in {f"{s}_{base}" for s in stems}]
    new = []
    for s in stems:
        b = F.coalesce(F.col(f"{s}_{base}"), F.lit(0.0))
        new.append(b.alias(f"{s}_{base}"))
        for k in offsets:
            new.append((F.coalesce(F.col(f"{s}_{k}"), F.lit(0.0)) - b).alias(f"{s}_d{k}"))
    return df.select(*keep, *new)


def row_null_count(cols: Sequence[str]) -> Column:
    """Number of null values across ``cols`` in the row."""
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)).cast("int")


_INT_TYPES = [
    ("tinyint", -(2 ** 7), 2 ** 7 - 1),
    ("smallint", -(2 ** 15), 2 ** 15 - 1),
    ("int", -(2 ** 31), 2 ** 31 - 1),
]


def downcast_plan(df: DataFrame) -> DataFrame:
    """Narrowest storage type per numeric column, from one aggregate pass.

    Integers take the first of tinyint, smallint, int whose range strictly contains the
    column's min and max (else bigint). Floating columns become float only when every
    non-null value survives a round trip through 32-bit float. Columns without values
    keep their type. Returns ``(column_name, old_type, new_type)``.
    """
    ints = [f for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)]
    floats = [f for f in df.schema.fields if isinstance(f.dataType, T.FractionalType) and not isinstance(f.dataType, T.DecimalType)]
    aggs = []
    for f in ints:
        c = F.col(f"`{f.name}`")
        aggs += [F.min(c).cast("decimal(20,0)").alias(f"mn_{len(aggs)}"), F.max(c).cast("decimal(20,0)").alias(f"mx_{len(aggs)}")]
    for f in floats:
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"n_{len(aggs)}"), F.count_if(c.cast("float").cast("double") != c.cast("double")).alias(f"bad_{len(aggs)}")]
    if not aggs:
        return df.sparkSession.createDataFrame([], "column_name string, old_type string, new_type string")
    one = df.agg(*aggs)
    rows, i = [], 0
    for f in ints:
        mn, mx = F.col(one.columns[i]), F.col(one.columns[i + 1])
        i += 2
        choice = F.lit("bigint")
        for name, lo, hi in reversed(_INT_TYPES):
            choice = F.when((mn > F.lit(lo)) & (mx < F.lit(hi)), F.lit(name)).otherwise(choice)
        choice = F.when(mn.isNull(), F.lit(f.dataType.simpleString())).otherwise(choice)
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("old_type"), choice.alias("new_type")))
    for f in floats:
        n, bad = F.col(one.columns[i]), F.col(one.columns[i + 1])
        i += 2
        choice = F.when(n == 0, F.lit(f.dataType.simpleString())).when(bad == 0, F.lit("float")).otherwise(F.lit("double"))
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("old_type"), choice.alias("new_type")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
