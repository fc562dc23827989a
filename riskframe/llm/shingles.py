"""Near-duplicate texts: an exact Jaccard join of word shingles with signature trees.

1. Each set is cut into parts by ranges of its hashes. Two similar sets have several parts in
   common, so one of the fullest parts of each is the same. Chaining the sets that share such
   a part gives blocks; every link lies within a block. Sets that share single shingles only by
   chance stay apart, however many texts there are.
2. Each block's sets go into signature trees. A node holds the OR of its sets' bitmaps and the
   range of their sizes. Two trees are walked together, and a pair of nodes is dropped when the
   largest overlap its bitmaps allow is too small for its sizes. Remaining pairs of sets are
   compared exactly. Large blocks are cut into chunks, and pairs of chunks are separate tasks.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import components, local_stars
from riskframe.llm.spread import likely_rows, part_of, parts_of
from riskframe.llm.words import mix, pieces, split_words, text_bytes, text_codes, window_hashes

FREQUENT = 1 << 16  # shingles that are told apart as frequent at most
CHUNK = 1024
BATCH_BYTES = 8 << 20  # shingles that leave a task at once
HASHED_BYTES = 1 << 19  # text hashed at once, which takes about 50 times its size in memory
FAN_OUT = 8


def shingle_sets(column: pa.Array, k: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Row offset and sorted distinct shingle hashes of each text, piece by piece.

    A text with fewer than ``k`` words has its whole word sequence as its only shingle; one
    without words has none.
    """
    for begin, end in pieces(column, 4 << 20):
        part, sets = column.slice(begin, end - begin), []
        for first, last in pieces(part, HASHED_BYTES):
            words = split_words(*text_bytes(part.slice(first, last - first)), lower=True)
            codes, short = window_hashes(words.code, k), text_codes(words).astype(np.uint64)
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                sets.append(np.unique(codes[a : b - k + 1]) if b - a >= k else short[i : i + 1] if b > a else short[:0])
        yield begin, sets


def set_code(shingles: np.ndarray) -> int:
    """Hash of a whole set."""
    return int(mix(np.array([np.sum(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))], dtype=np.uint64)).astype(np.int64)[0])


def frequent_shingles(documents: DataFrame, k: int) -> np.ndarray:
    """Shingles found in many texts, sorted. Every piece of the corpus reports those it has at
    least four times, so the list is of use for ordering only."""

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for _, sets in shingle_sets(table.column(0), k):
                codes = np.sort(np.concatenate(sets))
                heads = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.zeros(0, np.int64)
                n = np.diff(np.concatenate((heads, [len(codes)])))
                often = n >= 4
                yield pa.RecordBatch.from_pydict({"code": pa.array(codes[heads[often]].astype(np.int64)), "n": pa.array(n[often])})

    top = documents.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r[0] for r in top.orderBy(F.desc("n"), "code").limit(FREQUENT).collect()], dtype=np.int64).astype(np.uint64))


def size_classes(ratio: float) -> np.ndarray:
    """Lower bounds of classes of set sizes; sets that may link are in the same class or in neighbouring ones."""
    step = max(1 / ratio, 1.1) * (1 + 1e-9)
    return step ** np.arange(2 + int(np.log(1 << 40) / np.log(step)))


def shared_parts(sets: list[np.ndarray], frequent: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of non-empty sets, and the set that each belongs to. Two similar sets share a token.

    Hashes are cut into ranges, so that a set falls into parts. Similar sets differ in at most
    ``d`` shingles, so all but ``d`` of their parts are equal. Parts are ordered by their number of
    shingles that are not frequent, and a set keeps its last ``d + 1``: the last part that two
    similar sets have in common is among them. Sets compare within the class of the smaller one,
    so each set has tokens for its own class and for the one below.
    """
    sizes, classes = np.array([len(s) for s in sets], dtype=np.int64), size_classes(ratio)
    shingles, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    spread, rare = mix(shingles), np.ones(len(shingles), dtype=np.int64)
    if len(frequent):
        rare -= frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
    own = np.searchsorted(classes, sizes, side="right") - 1
    tokens, owners = [], []
    for group, differing in (
        (own, sizes * (1 - ratio) / ratio),  # with larger sets
        (own - 1, (sizes + classes[own]) * (1 - ratio) / (1 + ratio)),  # with sets of the class below
    ):
        keep = np.floor(differing + 1e-9).astype(np.int64) + 1
        parts = np.ceil(1.5 * (1 - ratio) / ratio * classes[group + 1]).astype(np.uint64) + np.uint64(4)
        part = (shingles >> np.uint64(32)) * parts[row] >> np.uint64(32)
        heads = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (row[1:] != row[:-1]))))
        name = mix(group.astype(np.uint64) + np.uint64(1))
        owner = row[heads]
        token = mix(np.add.reduceat(spread, heads) + name[owner])
        few = np.minimum(np.add.reduceat(rare, heads), 15).astype(np.uint64)
        order = np.argsort(owner.astype(np.uint64) << np.uint64(42) | (np.uint64(15) - few) << np.uint64(38) | token >> np.uint64(26), kind="stable")
        filled = np.bincount(owner, minlength=len(sets))
        place = np.arange(len(owner)) - np.repeat(np.cumsum(filled) - filled, filled)
        chosen = order[place < keep[owner]]
        empty = np.flatnonzero(filled < keep)  # an empty part may be all that such sets have in common
        tokens += [token[chosen], name[empty]]
        owners += [owner[chosen], empty]
    return np.concatenate(tokens), np.concatenate(owners)


def _chains(token: np.ndarray, code: np.ndarray):
    """One entry for each token, and the links of its other sets to that entry's set."""
    order = np.lexsort((code, token))
    token, code = token[order], code[order]
    first = np.concatenate(([True], token[1:] != token[:-1]))
    head_of = code[first][np.cumsum(first) - 1]
    links = np.unique(np.stack((head_of, code), axis=1)[head_of != code], axis=0)
    return token[first], code[first], links


def candidate_links(documents: DataFrame, k: int, ratio: float, buckets: int) -> DataFrame:
    """Links ``a``, ``b`` between set codes whose components contain every similar pair.

    ``buckets`` is a power of two.
    """
    often = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, k))
    bits = np.uint64(buckets.bit_length() - 1)

    def prefixes(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for _, sets in shingle_sets(table.column(0), k):
                sets = [s for s in sets if len(s)]
                if not sets:
                    continue
                token, owner = shared_parts(sets, often.value, ratio)
                token, code, links = _chains(token, np.array([set_code(s) for s in sets], dtype=np.int64)[owner])
                # A bucket has a range of tokens; their lower halves tell them apart well enough.
                ends = np.searchsorted(token >> (np.uint64(64) - bits), np.arange(buckets + 1, dtype=np.uint64))
                parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
                columns = [[c[at].tobytes() for _, at in parts] for c in (token.astype(np.uint32), code)]
                # Links found here already pass through to the result under a negative bucket.
                columns = [[*c, x.tobytes()] for c, x in zip(columns, (links[:, 0], links[:, 1]))]
                numbers = pa.array([*[i for i, _ in parts], -1 - len(token) % buckets], pa.int32())
                yield pa.RecordBatch.from_arrays([numbers, *[pa.array(c, pa.binary()) for c in columns]], ["bucket", "token", "code"])

    def merge(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        current = None

        def out() -> Iterator[pa.RecordBatch]:
            if held:
                links = _chains(*[np.concatenate(c) for c in zip(*held)])[-1]
                held.clear()
                yield pa.RecordBatch.from_pydict({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})

        for table in tables:
            for bucket, token, code in zip(table.column(0).to_pylist(), table.column(1), table.column(2)):
                token, code = token.as_buffer(), np.frombuffer(code.as_buffer(), dtype=np.int64)
                if bucket < 0:
                    yield pa.RecordBatch.from_pydict({"a": pa.array(np.frombuffer(token, dtype=np.int64)), "b": pa.array(code)})
                    continue
                if bucket != current:
                    yield from out()
                    current = bucket
                held.append((np.frombuffer(token, dtype=np.uint32), code))
        yield from out()

    rows = documents.select("text").mapInArrow(prefixes, "bucket int, token binary, code binary")
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda tables: local_stars(merge(tables)), "a bigint, b bigint")


class SignatureTree:
    """Levels of nodes over sets; level 0 has the sets themselves, ordered by smallest shingle."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.order = sorted(range(len(sets)), key=lambda i: int(sets[i][0]))
        maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
        for row, i in enumerate(self.order):
            marks = np.zeros(bits, dtype=bool)
            marks[(sets[i] >> np.uint64(20)).astype(np.int64) & (bits - 1)] = True
            maps[row] = np.packbits(marks)
        maps = maps.view(np.uint64)
        sizes = np.array([len(sets[i]) for i in self.order], dtype=np.int64)
        spare = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)  # shingles that share a bit
        self.levels = [(maps, sizes, sizes, spare)]
        while len(maps) > FAN_OUT:
            heads = np.arange(0, len(maps), FAN_OUT)
            maps = np.bitwise_or.reduceat(maps, heads, axis=0)
            low, high = np.minimum.reduceat(self.levels[-1][1], heads), np.maximum.reduceat(self.levels[-1][2], heads)
            spare = np.maximum.reduceat(spare, heads)
            self.levels.append((maps, low, high, spare))


def possible_pairs(left: SignatureTree, right: SignatureTree, ratio: float) -> Iterator[tuple[int, int]]:
    """Walk two trees (or one with itself) together; pairs of sets that may be similar."""
    depth = min(len(left.levels), len(right.levels)) - 1
    shape = len(left.levels[depth][1]), len(right.levels[depth][1])
    stack = [(depth, *[i.ravel() for i in np.indices(shape)])]
    while stack:
        level, i, j = stack.pop()
        if left is right:
            i, j = i[i <= j], j[i <= j]
        if len(i) > 4096:
            stack += [(level, i[4096:], j[4096:])]
            i, j = i[:4096], j[:4096]
        (a, a_low, a_high, a_spare), (b, b_low, b_high, b_spare) = left.levels[level], right.levels[level]
        near = (a_high[i] >= b_low[j] * ratio - 1e-9) & (b_high[j] >= a_low[i] * ratio - 1e-9)
        i, j = i[near], j[near]
        overlap = np.bitwise_count(a[i] & b[j]).sum(axis=1, dtype=np.int64) + np.minimum(a_spare[i], b_spare[j])
        enough = overlap >= (a_low[i] + b_low[j]) * ratio / (1 + ratio) - 1e-9
        i, j = i[enough], j[enough]
        if level == 0:
            yield from ((left.order[x], right.order[y]) for x, y in zip(i.tolist(), j.tolist()) if left is not right or x < y)
        elif len(i):
            step = np.arange(FAN_OUT)
            i, j = (i[:, None, None] * FAN_OUT + step[:, None] + 0 * step), (j[:, None, None] * FAN_OUT + step + 0 * step[:, None])
            i, j = i.ravel(), j.ravel()
            inside = (i < len(left.levels[level - 1][1])) & (j < len(right.levels[level - 1][1]))
            stack.append((level - 1, i[inside], j[inside]))


def tile_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile: positions in left + right (or in left only)."""
    sets = left + (right or [])
    bits = 1 << int(np.clip(np.ceil(np.log2(8 * np.median([len(s) for s in sets]))), 9, 15))
    first = SignatureTree(left, bits)
    second, shift = (first, 0) if right is None else (SignatureTree(right, bits), len(left))
    root, out = list(range(len(sets))), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, j in possible_pairs(first, second, percent / 100):
        j += shift
        a, b = find(i), find(j)
        if a != b:
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                root[a] = b
                out.append((i, j))
    return out


def similar_texts(documents: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) -> ``doc_id``, ``n_shingles``, ``component_id``.

    Texts link when 100 * |A and B| >= ``percent`` * |A or B| for their sets of ``k``-word
    shingles (A-Z lower-cased, words between ASCII white space). ``component_id`` is the smallest
    ``doc_id`` reachable by links. Texts without words, null ones too, link with nothing, and so
    do rows without an id. Shingles are compared by 64-bit hashes.
    """
    ratio = percent / 100
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def measure(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for begin, sets in shingle_sets(table.column(1), k):
                yield pa.RecordBatch.from_arrays([
                    table.column(0).slice(begin, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_code(s) for s in sets], pa.int64()),
                ], ["doc_id", "n_shingles", "code"])

    measured = docs.mapInArrow(measure, "doc_id bigint, n_shingles bigint, code bigint").checkpoint()
    groups = (
        measured.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("code")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    total = measured.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 << int(np.clip(np.ceil(np.log2(max(1, total * (1 - ratio) / 100_000))), 3, 20))
    blocks = components(candidate_links(docs, k, ratio, buckets))
    chunks = F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks")
    sizes = blocks.groupBy("component").agg(chunks)
    members = (
        blocks.join(sizes, "component").join(groups, F.col("node") == F.col("code"))
        .select(F.col("id").alias("m_id"), "code", F.col("component").alias("block"), "chunks")
    )

    def tile_rows(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["block", "x", "y", "second", "id", "shingles"])

    def sets_of(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The set of each member, once for every pair of chunks that its own chunk is part of."""
        for table in tables:
            for begin, sets in shingle_sets(table.column(1), k):
                ids, codes, names, numbers = (table.column(c).slice(begin, len(sets)).to_pylist() for c in (0, 2, 3, 4))
                rows, size = [], 0
                for s, i, code, block, n in zip(sets, ids, codes, names, numbers):
                    if set_code(s) != code:
                        continue  # another text under the same id
                    own, packed = code % n, s.tobytes()
                    for o in range(n):
                        rows.append((block, min(own, o), max(own, o), own > o, i, packed))
                        size += len(packed)
                        if size >= BATCH_BYTES:
                            yield tile_rows(rows)
                            rows, size = [], 0
                if rows:
                    yield tile_rows(rows)

    def join(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, ([], []), ([], [])

        def out() -> Iterator[pa.RecordBatch]:
            names = ids[0] + ids[1]
            if len(names) > 1 and sets[0] and (key[1] == key[2] or sets[1]):
                links = tile_links(sets[0], None if key[1] == key[2] else sets[1], percent)
                yield pa.RecordBatch.from_pydict({"a": pa.array([names[i] for i, _ in links], pa.int64()), "b": pa.array([names[j] for _, j in links], pa.int64())})

        for table in tables:
            for block, x, y, second, i, shingles in zip(*[table.column(c).to_pylist() for c in range(6)]):
                if (block, x, y) != key:
                    yield from out()
                    key, ids, sets = (block, x, y), ([], []), ([], [])
                ids[second].append(i)
                sets[second].append(np.frombuffer(shingles, dtype=np.uint64))
        yield from out()

    # Most texts are in no block. They are left out before the join, which would shuffle them.
    tiles = likely_rows(docs, "doc_id", members.select("m_id")).join(members, F.col("doc_id") == F.col("m_id")).select("doc_id", "text", "code", "block", "chunks").mapInArrow(
        sets_of, "block bigint, x int, y int, second boolean, id bigint, shingles binary"
    )
    links = tiles.repartition("block", "x", "y").sortWithinPartitions("block", "x", "y", "second", "id").mapInArrow(
        lambda tables: local_stars(join(tables)), "a bigint, b bigint")
    found = groups.join(components(links), F.col("id") == F.col("node"), "left").select(
        F.col("code").alias("g_code"), parts_of("copies", "id").alias("g_part"), F.coalesce("component", "id").alias("component")
    )
    same = (F.col("code") == F.col("g_code")) & (part_of("doc_id") == F.col("g_part")) & (F.col("n_shingles") > 0)
    return measured.join(found, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
