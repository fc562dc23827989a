"""Groups of nodes that chains of links connect."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame) -> DataFrame:
    """``links`` (``a``, ``b``) -> ``node``, ``group``: one row per node, with one node naming its group.

    In every round each node moves into the neighbour, or itself, that comes first in a random order,
    and links then connect what the nodes moved into. A chain thus loses a fixed share of its nodes per
    round, however long it is, and a node with very many links absorbs them in a few rounds. The rounds
    are put together backwards, from the few nodes of the last one to all. Null ends link nothing; a link
    from a node to itself makes it a group of its own.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    nodes = links.select(F.col("a").alias("node")).unionAll(links.select("b")).distinct()
    left = links.where("a <> b").distinct().checkpoint()
    moves: list[DataFrame] = []
    while not left.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(F.lit(len(moves)), node).alias("order"), F.col(node).alias("node"))
        both = left.select("a", rank("b").alias("to")).unionAll(left.select(F.col("b").alias("a"), rank("a").alias("to")))
        first = both.groupBy("a").agg(F.min("to").alias("to"))
        move = first.select(F.col("a").alias("node"), F.least("to", rank("a")).getField("node").alias("into")).checkpoint()
        moves.append(move)
        start = move.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        end = move.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        left = left.join(start, "a").join(end, "b").where("new_a <> new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct().checkpoint()
    groups = None
    for move in reversed(moves):
        if groups is None:
            groups = move.withColumnRenamed("into", "group")
        else:
            later = groups.select(F.col("node").alias("into"), "group")
            groups = move.join(later, "into", "left").select("node", F.coalesce("group", "into").alias("group")).checkpoint()
    if groups is None:
        return nodes.select("node", F.col("node").alias("group"))
    return nodes.join(groups, "node", "left").select("node", F.coalesce("group", "node").alias("group"))
