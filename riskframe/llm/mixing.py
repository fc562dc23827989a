"""Mixing sources to target weights by weighted fair queueing.

Each source offers its documents in a fixed random order, again from the start after the last
one, up to ``epochs`` times. A document's virtual finish time is the number of words its source
has offered by then, divided by the source's weight. Taking documents in order of finish time
until the budget is spent gives every source its share; a source that runs out leaves the rest
to the others.
"""
from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CELLS_BITS = 12  # every source's order is cut into this many bits' worth of pieces


def targets(sources: DataFrame, budget: float, epochs: int) -> DataFrame:
    """Add ``target`` to ``source``, ``weight``, ``source_size``: the budget shared by weight, no
    target above ``epochs`` times the source's size, the excess shared again among the others."""
    level, limit = 0.0, F.col("source_size") * epochs
    while True:
        open_ = F.col("weight") * level < limit
        row = sources.agg(
            F.sum(F.when(open_, F.col("weight"))).alias("weight"), F.sum(F.when(~open_, limit)).alias("spent")
        ).first()
        raised = (budget - (row["spent"] or 0)) / row["weight"] if row["weight"] else level
        if raised <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, limit.cast("double")))
        level = raised


def mix(documents: DataFrame, weights: DataFrame, share: float = 1.0, epochs: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (words); ``weights`` has ``source`` and
    a positive ``weight`` (null is a source of its own). The budget is ``share`` of all words.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of the source) and
    ``times`` (0 to ``epochs``). Equal input gives equal results. Documents without words are
    taken along with their neighbours and cost nothing.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    docs = documents.select("doc_id", "source", F.col("size").cast("bigint").alias("size"), order.alias("order"))
    docs = docs.withColumn("cell", F.shiftright("order", 64 - _CELLS_BITS)).checkpoint()
    cells = docs.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    sizes = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    sources = sizes.join(weights.withColumnRenamed("source", "w_source"), F.col("source").eqNullSafe(F.col("w_source"))).drop("w_source").checkpoint()
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    shares = targets(sources, budget, epochs)

    # Words offered before a document: whole earlier cells of its source, then those of its own cell.
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("source", "cell", F.coalesce(F.sum("cell_size").over(before), F.lit(0)).alias("offset"))
    offsets = offsets.join(shares.withColumnRenamed("source", "s_source"), F.col("source").eqNullSafe(F.col("s_source")))
    offsets = offsets.select(F.col("source").alias("o_source"), F.col("cell").alias("o_cell"), "offset", "source_size", "weight", "target")
    inside = Window.partitionBy("source", "cell").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        docs.withColumn("offered", F.sum("size").over(inside))
        .join(offsets, F.col("source").eqNullSafe(F.col("o_source")) & (F.col("cell") == F.col("o_cell")))
        .withColumn("finishes", F.transform(
            F.sequence(F.lit(0), F.lit(epochs - 1)),
            lambda e: F.struct(((F.col("offset") + F.col("offered") + e * F.col("source_size")) / F.col("weight")).alias("finish"), F.col("order").alias("order")),
        ))
        .select("doc_id", "source", "size", "source_size", "target", "finishes")
    )
    end = last_taken(queued.select("size", F.explode("finishes").alias("at")).select("at.finish", "at.order", "size"), budget)
    if end is None:
        times = F.lit(0)
    else:
        times = F.size(F.filter("finishes", lambda f: f <= F.struct(F.lit(end[0]).alias("finish"), F.lit(end[1]).alias("order"))))
    return queued.select("doc_id", "source", "size", "source_size", "target", times.alias("times"))


def last_taken(queue: DataFrame, budget: float) -> tuple[float, int] | None:
    """Sort the queue globally and find the last entry (``finish``, ``order``) within the budget."""
    ranged = (
        queue.repartitionByRange("finish", "order").sortWithinPartitions("finish", "order")
        .select("finish", "order", "size", F.spark_partition_id().alias("part")).checkpoint()
    )
    spent, last = 0, None
    for row in sorted(ranged.groupBy("part").agg(F.sum("size").alias("size"), F.max(F.struct("finish", "order")).alias("end")).collect()):
        if spent + row["size"] > budget:
            break
        spent, last = spent + row["size"], (row["end"]["finish"], row["end"]["order"])
    else:
        return last
    part, rest = row["part"], budget - spent

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = 0
        for frame in frames:
            total = used + frame["size"].cumsum()
            if (fit := frame[total <= rest]).size:
                yield fit.iloc[-1:][["finish", "order"]]
            used = int(total.iloc[-1]) if len(total) else used
            if used > rest:
                return

    found = ranged.where(F.col("part") == part).mapInPandas(cut, "finish double, order bigint").agg(F.max(F.struct("finish", "order")).alias("end")).first()
    return (found["end"]["finish"], found["end"]["order"]) if found["end"] else last
