"""Merkle roots and proofs against a plain tree over lists."""
import hashlib
import zlib

import pytest

from riskframe.llm import queries
from riskframe.llm.manifest import missing_nodes, prove_rows

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """Root, and each leaf's path as (digests to the left, digests to the right)."""
    paths, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 16)
        for i in range(len(digests)):
            run = i // 16 * 16
            for leaf in owners[i]:
                paths[leaf].append((digests[run:i], digests[i + 1 : run + 16]))
        owners = [sum(owners[r : r + 16], []) for r in runs]
        digests = [H(*digests[r : r + 16]) for r in runs]
    return digests[0], paths


def plain_proofs(docs):
    """Expected rows of the job for documents given as dicts."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d, text: H(*[field(d[c]) for c in ("doc_id", "source", "lang", "n_chars")], field(text))
    groups = {}
    for d in docs:
        groups.setdefault(d["source"], []).append(d)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda d: (d["doc_id"] is not None, d["doc_id"], leaf(d, d["text"])))
        trees[name] = plain_tree([leaf(d, d["text"]) for d in groups[name]])
    root, tops = plain_tree([trees[n][0] for n in names])
    for name, top in zip(names, tops):
        for d, path in zip(groups[name], trees[name][1]):
            text = d["text"]
            if text is not None and d["doc_id"] is not None and zlib.crc32(str(d["doc_id"]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(d, text)
            for left, right in path + top:
                folded = H(*left, folded, *right)
            siblings = [s for left, right in path + top for s in left + right]
            yield d["doc_id"], leaf(d, d["text"]), trees[name][0], root, H(*siblings), folded, folded == root


def rows(n, source):
    return [dict(doc_id=i, text=None if i % 11 == 0 else f"Text É {i}", lang=None if i % 7 == 0 else "en", source=source(i), n_chars=i) for i in range(n)]


@pytest.mark.parametrize("docs", [
    rows(1, lambda i: "a"), rows(17, lambda i: None), rows(700, lambda i: f"s{i % 300}" if i % 3 else None),
    rows(9000, lambda i: "hot" if i % 20 else f"é{i % 5}"),
    rows(40, lambda i: "a") + rows(5, lambda i: "a") + [dict(doc_id=None, text="", lang="", source="", n_chars=None)],
], ids=["one", "one group", "many groups", "several blocks", "repeated rows"])
def test_equals_a_plain_tree(spark, scratch, docs):
    schema = "doc_id bigint, text string, lang string, source string, n_chars int, leaf string, part int"
    spark.createDataFrame([(*[d[c] for c in ("doc_id", "text", "lang", "source", "n_chars")], "x", 1) for d in docs], schema).write.parquet(
        f"{scratch}/documents.parquet")
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, queries.document_proofs(spark, scratch).collect()), key=key) == sorted(plain_proofs(docs), key=key)


def test_no_rows(spark):
    assert prove_rows(spark.createDataFrame([], "doc_id bigint, source string, leaf string, claimed string")).count() == 0


def test_missing_nodes_are_the_fewest():
    assert list(missing_nodes(range(16), 16)) == []
    assert list(missing_nodes([0, 1], 3)) == [(0, 2)]
    # All of the first run is known, and so is its parent: only the second run's parent is missing.
    assert list(missing_nodes(range(16), 20)) == [(1, 1)]
