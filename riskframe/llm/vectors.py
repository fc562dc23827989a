"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine bound is a distance bound. Pivots split the space into cells by the
nearest pivot. A vector also visits a neighbouring cell if the triangle inequality leaves room
for a partner there, in one direction per pair of cells. Cells are then joined independently,
in tiles of bounded size, so that a crowded cell is shared by many tasks.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import components, forest
from riskframe.llm.spread import part_of, parts_of

TILE_VALUES = 1 << 19  # components on each side of a tile


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(rows: pd.Series) -> np.ndarray:
    x = np.array(rows.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps the squares in range
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _connect(linked: np.ndarray, root: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Merge the components that ``linked`` joins; a few links that suffice for it are returned."""
    out: list[tuple[int, int]] = []
    while True:
        fresh = linked & (root[rows][:, None] != root[columns][None, :])
        down, across = fresh.any(axis=0), fresh.any(axis=1)
        if not down.any():
            return root, out
        a = np.concatenate((rows[fresh.argmax(axis=0)[down]], rows[across]))
        b = np.concatenate((columns[down], columns[fresh.argmax(axis=1)[across]]))
        merged, kept = forest(root[a], root[b], len(root))
        root = merged[root]
        out += zip(a[kept].tolist(), b[kept].tolist())


def _distinct(units: np.ndarray, apart: float = 1e-3) -> np.ndarray:
    """The unit vectors, in order, without those closer than ``apart`` to one kept before.

    Between nearly equal pivots, rounding would decide which cells a vector visits.
    """
    kept = np.empty_like(units)
    n = 0
    for v in units:
        if not n or (kept[:n] @ v).max() <= 1 - apart**2 / 2:
            kept[n] = v
            n += 1
    return kept[:n]


def near_vectors(vectors: DataFrame, cosine: float = 0.9, pivots: int | None = None) -> DataFrame:
    """``vectors`` (``vec_id``, ``embedding``) -> ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors link when their cosine, in double precision, is at least ``cosine`` (above 0).
    Vectors without a direction, and vectors of different lengths, do not link. Equal vectors are
    compared once and counted as often as they occur; rows that repeat an id count each. By
    default the number of pivots grows with the square root of the number of vectors.
    """
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    good = usable(F.col("embedding"))
    code = F.when(good, F.xxhash64("embedding"))
    check = F.hash("embedding")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), code.alias("code"), check.alias("check"))
    groups = (
        vectors.where(good & F.col("vec_id").isNotNull()).groupBy("embedding")
        .agg(F.min("vec_id").cast("bigint").alias("id"), F.count("*").alias("copies")).checkpoint()
    )
    number = pivots or int(np.clip(np.sqrt(groups.count()) / 30, 4, 4096))
    chosen = [r[0] for r in groups.orderBy(F.xxhash64("embedding"), "id").limit(number).select("embedding").collect()]
    centres = {}
    for size in {len(v) for v in chosen}:
        centres[size] = _distinct(_units(pd.Series([v for v in chosen if len(v) == size])))

    def cells(frame: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray, bool]]:
        """Dimensions, cell, row positions and whether the cell is these rows' own."""
        for size, part in frame.groupby(frame["embedding"].map(len)):
            at = part.index.to_numpy()
            if size not in centres:
                yield size, 0, at, True
                continue
            p, x = centres[size], _units(part["embedding"])
            square = 2 - 2 * (x @ p.T)
            home = square.argmin(axis=1)
            apart = np.sqrt(np.maximum(0, 2 - 2 * (p @ p.T)))
            for cell in range(len(p)):
                yield size, cell, at[home == cell], True
                with np.errstate(divide="ignore", invalid="ignore"):
                    gap = (square[:, cell] - square[np.arange(len(x)), home]) / (2 * apart[home, cell])
                goes = (home < cell) ^ ((home + cell) % 2 == 1)
                yield size, cell, at[(home != cell) & goes & ~(gap > reach)], False

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(s, c, own, len(at)) for s, c, at, own in cells(frame)], columns=["size", "cell", "own", "n"])

    totals = groups.select("embedding").mapInPandas(count, "size int, cell int, own boolean, n bigint").groupBy("size", "cell", "own").agg(F.sum("n"))
    blocks = {tuple(r[:3]): -(-r[3] * r[0] // TILE_VALUES) for r in totals.collect()}  # two rows per pivot

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, cell, at, own in cells(frame):
                if not len(at):
                    continue
                mine, visits = blocks[size, cell, True] if (size, cell, True) in blocks else 0, blocks.get((size, cell, False), 0)
                block = (frame["id"].to_numpy()[at] * 2654435761 >> 7) % (mine if own else visits)
                for b in np.unique(block):
                    part = frame.iloc[at[block == b]]
                    if own:  # left of later blocks and of all visitors, right of earlier blocks
                        tiles = [(b, o, 0) for o in [*range(b, mine), *range(mine, mine + visits)]] + [(o, b, 1) for o in range(b)]
                    else:
                        tiles = [(o, mine + b, 1) for o in range(mine)]
                    for left, right, side in tiles:
                        yield part.assign(tile=f"{size}/{cell}/{left}/{right}", side=side)

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["side", "id"], ignore_index=True)
        x, copies, ids = _units(frame["embedding"]), frame["copies"].to_numpy(), frame["id"].to_numpy()
        left = np.flatnonzero(frame["side"] == 0)
        right = np.flatnonzero(frame["side"] == 1)
        _, _, a, b = frame["tile"].iloc[0].split("/")
        same = a == b
        right = left if same else right
        links, root, pairs = np.zeros(len(x), dtype=np.int64), np.arange(len(x)), []
        for at in range(0, len(left), 512):
            rows = left[at : at + 512]
            linked = x[rows] @ x[right].T >= cosine
            if same:
                linked[np.arange(len(rows)), at + np.arange(len(rows))] = False
            if linked.any():
                links[rows] += linked @ copies[right]
                if not same:
                    links[right] += copies[rows] @ linked
                root, some = _connect(linked, root, rows, right)
                pairs += some
        hit = np.flatnonzero(links)
        out = pd.DataFrame({"id": ids[hit], "links": links[hit], "other": ids[hit]})
        extra = pd.DataFrame(np.array(pairs, dtype=np.int64).reshape(-1, 2), columns=["a", "b"])
        return pd.concat([out, pd.DataFrame({"id": ids[extra["a"]], "links": 0, "other": ids[extra["b"]]})])

    kind = vectors.schema["embedding"].dataType.simpleString()
    tiles = groups.mapInPandas(deal, f"embedding {kind}, id bigint, copies bigint, tile string, side int")
    found = tiles.groupBy("tile").applyInPandas(join, "id bigint, links bigint, other bigint").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = components(found.where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    result = (
        groups.join(links, "id", "left").join(labels, F.col("id") == F.col("node"), "left")
        .select(
            F.xxhash64("embedding").alias("r_code"), F.hash("embedding").alias("r_check"), parts_of("copies", "id").alias("r_part"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"),
        )
    )
    same = (F.col("code") == F.col("r_code")) & (F.col("check") == F.col("r_check")) & (part_of("vec_id") == F.col("r_part"))
    return rows.join(result, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
