"""Licence scan against a plain search, with long templates and long texts made up for the tests."""
import random
import re
import time

from riskframe.llm import licences


def _found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    return {r["doc_id"]: r for r in licences.scan_licences(docs, **options).collect()}


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["MIT", "License", "license", "apache", "General", "public", "the", "-", "\n", ",", "é"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(60)))) for i in range(200)]
    found = _found(spark, rows)
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        expected = [
            (at, label) for phrase, label in licences.PHRASES for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()]
        assert found[i]["n_words"] == len(words)
        assert sorted((s["start"], s["label"]) for s in found[i]["spans"] if s["exact"]) == sorted(expected)


def test_whole_licences_are_found_despite_edits(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(150)]
    licence, other = rng.choices(words, k=300), rng.choices(words, k=300)
    changed = licence.copy()
    for at in (40, 120, 200, 280):
        changed[at] = "changed"
    inserted = licence[:100] + ["one", "more"] + licence[100:]
    filler = rng.choices(words, k=500)
    rows = [(1, filler + licence), (2, filler + changed + filler), (3, inserted), (4, licence[:200]), (5, rng.sample(licence, 300)), (6, other + licence)]
    found = _found(spark, [(i, " ".join(t)) for i, t in rows], phrases=[(" ".join(other), "other")], notices=[(" ".join(licence), "ours")])
    spans = {i: [(s["label"], s["coverage"]) for s in r["spans"]] for i, r in found.items()}
    assert spans[1] == [("ours", 1.0)] and spans[2] == [("ours", 291 / 299)] and spans[3] == [("ours", 298 / 299)]
    assert spans[4] == spans[5] == [] and sorted(spans[6]) == [("other", 1.0), ("ours", 1.0)]


def test_time_grows_with_the_length_of_a_text(spark):
    def seconds(n):
        start = time.time()
        assert [s["start"] for s in _found(spark, [(1, "some words of the text " * (n // 5) + "mit license")])[1]["spans"]] == [n]
        return time.time() - start

    seconds(1000)
    assert seconds(400_000) < 10 * seconds(100_000)


def test_odd_tables(spark):
    assert _found(spark, []) == {}
    docs = spark.createDataFrame([(1, "mit license", 7, "x")] * 2 + [(None, "mit license", 7, "x")], "doc_id int, text string, run int, label string")
    rows = licences.scan_licences(docs).collect()
    assert len(rows) == 3 and all([s["label"] for s in r["spans"]] == ["mit"] for r in rows)
