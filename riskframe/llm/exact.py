"""Exact duplicates by a tree merge of sorted digest runs.

Every partition sorts its texts' digests into a run with one entry per digest: the smallest
document id and the number of copies. Groups of runs are then exchanged and merged, eight at a
time (three binomial rounds in one), until one run per digest range is left. Copies collapse at
every level, so a text that makes up a third of the corpus costs one entry per run.
"""
from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_IN = 8
LANES = FAN_IN**2
_LAST = (1 << 63) - 1  # stands for a null id, which sorts after all others


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space replaced by one space (null: empty)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge equal neighbours of a sorted run; the first entry has the smallest id."""
    held = None
    for frame in frames:
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        merged = frame.groupby(["lane", "digest", "length"], sort=False, as_index=False).agg(
            smallest=("smallest", "min"), copies=("copies", "sum")
        )
        held = merged.iloc[-1:]
        if len(merged) > 1:
            yield merged.iloc[:-1]
    if held is not None:
        yield held


def exact_groups(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their normalised forms have the same SHA-256 digest and length. The
    smallest id of a group stays (null ids last). Rows that repeat both id and text share one
    fate. The result has as many rows as ``documents``.
    """
    text = normalised(F.col("text"))
    digests = documents.select(
        "doc_id", F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), F.octet_length(text).cast("bigint").alias("length")
    ).checkpoint()
    runs = digests.select(
        (F.spark_partition_id() % LANES).alias("lane"), "digest", "length",
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("smallest"), F.lit(1).cast("bigint").alias("copies"),
    )
    order, schema = ["lane", "digest", "length", "smallest"], runs.schema
    runs = runs.sortWithinPartitions(*order).mapInPandas(_merge, schema)
    width = LANES
    while width > 1:
        width //= FAN_IN
        runs = (
            runs.withColumn("lane", (F.col("lane") % width).cast("int"))
            .repartition("lane", "digest").sortWithinPartitions(*order).mapInPandas(_merge, schema)
        )
    return with_groups(digests, runs.where("copies > 1"))


def with_groups(digests: DataFrame, groups: DataFrame, spread: int = 32) -> DataFrame:
    """Give every document its group. Copies of one text are dealt over ``spread`` tasks, so
    each group's single row is repeated that often; texts without a copy need no group."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(spread)).cast("int")
    groups = groups.select(
        F.col("digest").alias("g_digest"), F.col("length").alias("g_length"), "smallest", "copies",
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("g_part"),
    )
    joined = digests.withColumn("part", part).join(
        groups, (F.col("digest") == F.col("g_digest")) & (F.col("length") == F.col("g_length")) & (F.col("part") == F.col("g_part")), "left"
    )
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.nullif("smallest", F.lit(_LAST)))
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
