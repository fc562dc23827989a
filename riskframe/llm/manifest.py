"""A Merkle tree over a dataset, with the proof of every row.

Rows are leaves of their group's tree, and the groups' roots are leaves of a tree above. Every 16
consecutive nodes become one. The leaves are dealt to tasks in blocks of consecutive ones. A task
does not fetch a proof for each leaf: it works out the smallest set of nodes outside its block that
all its proofs need together, fetches these once, derives the nodes they share, and then writes out
each leaf's own proof.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARITY_BITS = 4  # 16 nodes become one
BLOCK_LEVEL = 3  # tasks work on whole subtrees of this height: 4,096 leaves
BLOCK_BITS = ARITY_BITS * BLOCK_LEVEL
TOP = -1  # the tree above the groups' trees

Node = tuple[int, int, int]  # tree, level from the leaves, place in the level


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over the fields: each its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def _digest(joined: str) -> str:
    return hashlib.sha256(joined.encode()).hexdigest()


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Append ``place``: 0, 1, ... in the order of all rows (nulls first), sorted over many tasks."""
    row_id = F.monotonically_increasing_id()  # the partition, and 33 bits for the row in it
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("*", row_id.alias("_at")).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))  # one row per partition
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    placed = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    return placed.select(*rows.columns, (F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).alias("place"))


def missing_nodes(known: Iterable[int], width: int, level: int = 0) -> Iterator[tuple[int, int]]:
    """Level and place of the fewest nodes that lead, with the ``known`` ones of a level, to the root.

    ``width`` is the number of nodes in the level of the known ones.
    """
    known = set(known)
    while width > 1:
        runs = {i >> ARITY_BITS for i in known}
        for run in sorted(runs):
            first = run << ARITY_BITS
            yield from ((level, i) for i in range(first, min(first + (1 << ARITY_BITS), width)) if i not in known)
        known, width, level = runs, _above(width), level + 1


def _above(width: int) -> int:
    return -(-width >> ARITY_BITS)


class Proofs:
    """Proofs of some leaves from their digests and the nodes missing beside them."""

    def __init__(self, digests: dict[Node, str], widths: dict[int, int], places: dict[int, int]):
        """``widths``: number of leaves of each tree; ``places``: place of each group's root in the top tree."""
        self.digests, self.widths, self.places = digests, widths, places
        self.beside: dict[Node, tuple[list[str], list[str]]] = {}
        self.parents: dict[Node, Node] = {}
        self.proofs: dict[Node, list[str]] = {}
        self.folded: dict[tuple[Node, str], str] = {}
        leaves: dict[int, set[int]] = {}
        for tree, level, place in digests:
            if level == 0 and tree != TOP:
                leaves.setdefault(tree, set()).add(place)
        for tree, found in leaves.items():
            top = self._derive(tree, found)
            above = (TOP, 0, places[tree])
            digests[above], self.parents[top] = digests[top], above
        self.root = digests[self._derive(TOP, {places[t] for t in leaves})]

    def _derive(self, tree: int, known: set[int]) -> Node:
        """Compute all nodes above the known leaves of a tree; return its root."""
        level, width = 0, self.widths[tree]
        while width > 1:
            runs = {i >> ARITY_BITS for i in known}
            for run in runs:
                first, above = run << ARITY_BITS, (tree, level + 1, run)
                members = [self.digests[tree, level, i] for i in range(first, min(first + (1 << ARITY_BITS), width))]
                self.digests[above] = _digest("".join(members))
                for i in range(len(members)):
                    if first + i in known:
                        self.beside[tree, level, first + i] = members[:i], members[i + 1 :]
                        self.parents[tree, level, first + i] = above
            known, width, level = runs, _above(width), level + 1
        return tree, level, 0

    def proof(self, node: Node) -> list[str]:
        """Digests beside the path from a node to the root, from below, left to right."""
        if node not in self.proofs:
            left, right = self.beside.get(node, ([], []))
            self.proofs[node] = left + right + (self.proof(self.parents[node]) if node in self.parents else [])
        return self.proofs[node]

    def fold(self, node: Node, digest: str) -> str:
        """The root that follows if ``node`` had this digest."""
        if (node, digest) not in self.folded:
            found = digest
            if node in self.beside:
                left, right = self.beside[node]
                found = _digest("".join([*left, digest, *right]))
            self.folded[node, digest] = self.fold(self.parents[node], found) if node in self.parents else found
        return self.folded[node, digest]


def _levels(leaves: DataFrame, widest: int) -> list[DataFrame]:
    """All levels of some trees: ``tree``, ``index``, ``width`` (of the level), ``digest``."""
    levels = [leaves]
    while widest > 1:
        members = F.array_sort(F.collect_list(F.struct("index", "digest")))
        joined = F.array_join(F.transform(members, lambda m: m["digest"]), "")
        above = levels[-1].where("width > 1").groupBy(
            "tree", F.shiftright("index", ARITY_BITS).alias("index"),
            F.shiftright(F.col("width") + ((1 << ARITY_BITS) - 1), ARITY_BITS).alias("width"),
        ).agg(F.sha2(joined.cast("binary"), 256).alias("digest"))
        levels.append(above.checkpoint())
        widest = _above(widest)
    return levels


def prove_rows(rows: DataFrame) -> DataFrame:
    """Merkle root of all rows, and each row's proof.

    ``rows``: ``doc_id``, ``source`` (the group), ``leaf`` (hexadecimal digest) and ``claimed``, a digest
    to check in place of the leaf (null: the leaf itself). Returns ``doc_id``, ``leaf``, ``subroot`` of
    its group, ``root``, ``proof`` (array of digests from the leaf upwards, left to right) and
    ``folded_root``, the root that follows from ``claimed`` and the proof.

    Leaves ascend by ``doc_id`` in their group, null first, and repeated ids by digest. Groups ascend by
    name, null first. A node without neighbours up to the root has an empty proof. No rows give no rows.
    """
    id_type = rows.schema["doc_id"].dataType.simpleString()
    leaves = numbered(rows.select("doc_id", "source", "leaf", "claimed"), "source", "doc_id", "leaf")
    groups = numbered(leaves.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("width")), "tree").select(
        F.col("source").alias("_source"), "tree", "width", F.col("place").alias("top_place")).checkpoint()
    n_groups, widest = groups.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    index = F.col("place") - F.col("tree")
    leaves = leaves.join(groups, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "leaf", "claimed", "tree", "width", "top_place", index.alias("index"),
        F.shiftright(F.col("tree") + F.shiftleft(F.shiftright(index, BLOCK_BITS), BLOCK_BITS), BLOCK_BITS).alias("part"),
    ).checkpoint()

    levels = _levels(leaves.select("tree", "index", "width", F.col("leaf").alias("digest")), widest)
    roots = reduce(DataFrame.unionByName, [level.where("width = 1") for level in levels])
    tops = roots.join(groups.select("tree", "top_place"), "tree").select(
        F.lit(TOP).cast("bigint").alias("tree"), F.col("top_place").alias("index"), F.lit(n_groups).cast("bigint").alias("width"), "digest").checkpoint()
    named = [(n, level) for n, level in enumerate(levels) if n >= BLOCK_LEVEL] + list(enumerate(_levels(tops, n_groups)))
    nodes = reduce(DataFrame.unionByName, [level.select("tree", F.lit(n).alias("level"), "index", "digest") for n, level in named])

    def missing(part: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (tree, width), found in blocks.groupby(["tree", "width"]):
            level = 0
            while width > 1 and level < BLOCK_LEVEL:
                width, level = _above(width), level + 1
            out += [(part[0], tree, *node) for node in missing_nodes(found["block"], width, level)]
        out += [(part[0], TOP, *node) for node in missing_nodes(blocks["top_place"], n_groups)]
        return pd.DataFrame(out, columns=["part", "tree", "level", "index"])

    blocks = leaves.select("part", "tree", "width", "top_place", F.shiftright("index", BLOCK_BITS).alias("block")).distinct()
    wanted = blocks.groupBy("part").applyInPandas(missing, "part bigint, tree bigint, level int, index bigint")
    fetched = wanted.join(nodes, ["tree", "level", "index"]).select("part", "tree", "level", "index", "digest")

    def expand(block: pa.Table, beside: pa.Table) -> pa.Table:
        columns = block.drop_columns(["doc_id"]).to_pydict()
        places = [(tree, 0, i) for tree, i in zip(columns["tree"], columns["index"])]
        digests = dict(zip(zip(*[beside[c].to_pylist() for c in ("tree", "level", "index")]), beside["digest"].to_pylist()))
        digests.update(zip(places, columns["leaf"]))
        proofs = Proofs(digests, {**dict(zip(columns["tree"], columns["width"])), TOP: n_groups}, dict(zip(columns["tree"], columns["top_place"])))
        return pa.table({
            "doc_id": block["doc_id"], "leaf": block["leaf"],
            "subroot": [digests[TOP, 0, place] for place in columns["top_place"]],
            "root": [proofs.root] * len(places),
            "proof": pa.array([proofs.proof(p) for p in places], pa.list_(pa.string())),
            "folded_root": [proofs.fold(p, c or leaf) for p, c, leaf in zip(places, columns["claimed"], columns["leaf"])],
        })

    return leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(
        expand, f"doc_id {id_type}, leaf string, subroot string, root string, proof array<string>, folded_root string")
