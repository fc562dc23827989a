"""Duplicate, passage and vector operators against brute force, on rows made up for the tests."""
import hashlib
import itertools
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import exact, passages, shingles, vectors
from riskframe.llm.components import components, lowest
from riskframe.llm.spread import likely_rows


def reachable(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(scope="module")
def rows():
    """Random texts with exact copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=rng.choice([1, 4, 5, 6, 40, 90, 200])) for _ in range(60)]
    texts = [" ".join(b) for b in base] + [" \t".join(b) for b in base[:9]] + [" ".join(b) for b in base[:9]]
    for b in base[10:40]:
        near = list(b)
        near[rng.randrange(len(near))] = "Other"
        texts.append(" ".join(near))
    shared = " ".join(rng.choices(words, k=50))
    texts += [f"{' '.join(rng.choices(words, k=60))} {shared} end{i}" for i in range(6)]
    texts += ["", None, "   ", "a " * 80, "a " * 36, "x" * 50_000]
    return [*enumerate(texts), (None, "no id"), (3, texts[3])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    frame = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id bigint, text string, keep_id string")
    return frame.repartition(5)


def test_exact_groups(documents, rows):
    form = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    groups = {}
    for i, t in rows:
        groups.setdefault(form(t), []).append(i)
    expected = []
    for i, t in rows:
        own = groups[form(t)]
        keep = min((x for x in own if x is not None), default=None)
        expected.append((i, keep, len(own), i == keep, form(t)))
    assert Counter(map(tuple, exact.exact_groups(documents).collect())) == Counter(expected)


def test_similar_texts(documents, rows):
    sets = []
    for _, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        (rows[a][0], rows[b][0]) for a, b in itertools.combinations(range(len(rows)), 2)
        if sets[a] and sets[b] and None not in (rows[a][0], rows[b][0]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    root = reachable([i for i, _ in rows if i is not None], links)
    expected = Counter((i, len(s), root.get(i)) for (i, _), s in zip(rows, sets))
    assert Counter(map(tuple, shingles.similar_texts(documents).collect())) == expected


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(3)
    for size in (1, 3, 4, 7, 20, 100, 300) * 20:
        for percent in (50, 75, 90):
            one = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
            removed = int(rng.integers(0, size - -(-size * percent // 100) + 1))
            added = int(rng.integers(0, (size - removed) * 100 // percent - size + 1))
            other = np.unique(np.concatenate((rng.permutation(one)[removed:], rng.integers(0, 1 << 64, added, dtype=np.uint64))))
            token, owner = shingles.shared_parts([one, other], one[::3], percent / 100)
            assert set(token[owner == 0]) & set(token[owner == 1])


def test_passages_shared_by_two_texts_do_not_chain_all_texts(spark):
    # Made up: each of 20 passages of a text is also in one other text, so no two texts are similar.
    rng = random.Random(8)
    places = [i for i in range(300) for _ in range(20)]
    rng.shuffle(places)
    texts = [[] for _ in range(300)]
    for number, pair in enumerate(zip(places[::2], places[1::2])):
        for i in pair:
            texts[i].append(" ".join(f"p{number}w{j}" for j in range(10)))
    rows = spark.createDataFrame([(i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(texts)], "doc_id bigint, text string")
    blocks = components(shingles.candidate_links(rows, 5, 0.75, 8)).groupBy("component").count()
    assert max([r["count"] for r in blocks.collect()], default=0) < 100


def test_chunks_of_a_large_block_are_joined(documents, rows, spark, monkeypatch):
    monkeypatch.setattr(shingles, "CHUNK", 2)
    test_similar_texts(documents, rows)


def test_remove_repeated(documents, rows):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    expected = Counter()
    for (i, _), w in zip(rows, texts):
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        expected[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert Counter(map(tuple, passages.remove_repeated(documents).collect())) == expected


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 12))
    x = np.concatenate((base, base[:40] + rng.normal(size=(40, 12)) * 0.25, base[:10], 3 * base[:5]))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] + [1.0] * 11), (903, [None] * 12), (904, []), (905, [1.0, 0.0]), (906, [2.0, 0.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    root = reachable(range(len(x)), list(zip(*[i.tolist() for i in np.nonzero(near)])))
    expected = {(i, int(near[i].sum()), root[i], root[i] == i) for i in range(len(x))}
    expected |= {(i, 0, i, True) for i in range(900, 905)} | {(905, 1, 905, True), (906, 1, 905, False)}
    assert set(map(tuple, vectors.near_vectors(frame, pivots=6).collect())) == expected


def test_scaled_copies_link_across_pivots(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 12))
    x = np.concatenate([base * scale for scale in (1, 3, 7, 1.1)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in vectors.near_vectors(frame, pivots=len(x)).collect()}
    assert found == dict(enumerate(near.sum(axis=1).tolist()))


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    for operator in (exact.exact_groups, shingles.similar_texts, passages.remove_repeated):
        assert operator(none).collect() == []
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []


def test_local_stars_keep_components(spark):
    from riskframe.llm.components import components, local_stars

    chains = [(i, i + 1) for i in range(0, 300) if i % 50] + [(7, 7), (900, 3)]
    links = spark.createDataFrame(chains, "a bigint, b bigint").repartition(3)
    for at_once in (10, 1000):
        stars = links.mapInArrow(lambda batches: local_stars(batches, at_once), "a bigint, b bigint")
        assert set(components(stars).collect()) == set(components(links).collect())


def test_nodes_are_repeated_only_for_parts_with_neighbours(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(0, 200, 2)] + [(1000, i) for i in range(500)], "a bigint, b bigint")
    found = [tuple(r) for r in lowest(pairs, 32).collect()]
    assert Counter(n for n, _, _ in found) == {**{i: 1 for i in range(0, 200, 2)}, 1000: 32}
    assert {(n, low) for n, low, _ in found} == {*((i, i) for i in range(0, 200, 2)), (1000, 0)}


def test_rows_without_a_match_are_left_out_before_the_join(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(-2000, 2000)] + [(None, "no id")], "id bigint, text string")
    kept = [r["id"] for r in likely_rows(rows, "id", spark.range(0, 3000, 10)).collect()]
    assert set(range(0, 2000, 10)) <= set(kept) and len(kept) < 210


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array(["some words of a text " * 50] * 4000)
    tracemalloc.start()
    assert sum(len(sets) for _, sets in shingles.shingle_sets(texts, 5)) == 4000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20
