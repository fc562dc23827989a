"""Classifiers, licence scan, mixing and archives on rows made up for the tests."""
import random

import pytest
from pyspark.sql import functions as F

from riskframe.llm import licences, mixing, quality, queries, toxicity, warc


@pytest.mark.parametrize("fit, score", [(toxicity.fit_toxicity, toxicity.toxicity_score), (quality.fit_quality, quality.quality_score)])
def test_classifiers_tell_unseen_texts_apart(spark, fit, score):
    rng = random.Random(1)
    text = lambda bad: " ".join(rng.choices(["river", "stone", "green", "walks", "under"], k=40) + ["zzgrumpf"] * (8 * bad))
    rows = [(text(i % 2), i % 2) for i in range(400)]
    model = fit(spark.createDataFrame(rows[:300], "text string, label int"))
    unseen = spark.createDataFrame([*rows[300:], (None, None), ("", None)], "text string, label int")
    found = unseen.select("label", score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in found)
    assert sum((r["s"] >= 0.5) == (r["label"] == 1) for r in found[:100]) >= 95


def test_one_rare_word_decides_in_long_noise(spark):
    rng = random.Random(2)
    noise = lambda: "".join(rng.choices("abcdefghij ", k=rng.choice([60, 600, 6000])))  # made up for the test
    rows = [(noise() + (" zzgrumpf " if i % 8 == 0 else " ") + noise(), int(i % 8 == 0)) for i in range(800)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:480], "text string, label int"))
    unseen = spark.createDataFrame(rows[480:], "text string, label int")
    found = unseen.select("label", (toxicity.toxicity_score(F.col("text"), model) >= 0.7).cast("int").alias("p")).collect()
    assert sum(r["p"] for r in found if r["label"]) >= 38 and sum(r["p"] for r in found if not r["label"]) <= 3


def test_licence_spans(spark):
    rows = [(1, "The MIT-License, and the mit license."), (2, None), (3, "mit the license"), (4, "GNU General  Public\nLicense")]
    found = {r["doc_id"]: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(s["start"], s["label"]) for s in found[1]["spans"]] == [(1, "mit"), (5, "mit")]
    assert (found[1]["n_words"], found[2]["n_words"], found[2]["spans"], found[3]["spans"]) == (7, 0, [], [])
    assert [s["label"] for s in found[4]["spans"] if s["exact"]] == ["gpl"]


def test_similar_notices_are_told_apart(spark):
    rows = [
        (1, "This page is licensed under CC BY-NC 4.0."), (2, "licensed under cc by-sa 4.0"), (3, "Licensed under CC BY 4.0"),
        (4, "licensed under cc by 4.0, images licensed under cc by-nc 4.0"), (5, "licensed under cc by-nc-sa 4.0"),
        (6, "all rights reserved licensed under the apache license version 2.0"),
    ]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r["doc_id"]: [s["label"] for s in r["spans"] if not s["exact"]] for r in found} == {
        1: ["cc-by-nc"], 2: ["cc-by-sa"], 3: ["cc-by"], 4: ["cc-by", "cc-by-nc"], 5: ["cc-by-nc", "cc-by-sa"],
        6: ["all-rights-reserved", "apache"]}


def test_mix_reaches_capped_targets(spark):
    rows = [(i, "a" if i < 100 else None if i < 2000 else "b", 10) for i in range(4000)]
    weights = spark.createDataFrame([("a", 5), ("b", 2), (None, 1)], "source string, weight int")
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id int, source string, size int"), weights)
    got = {r["source"]: r for r in mixed.groupBy("source").agg(F.max("target").alias("t"), F.sum(F.col("size") * F.col("times")).alias("n")).collect()}
    assert got["a"]["t"] == got["a"]["n"] == 3000
    assert got["b"]["t"] == pytest.approx(37000 * 2 / 3) and all(abs(r["t"] - r["n"]) <= 20 for r in got.values())


def test_archives_round_trip(spark, scratch):
    rows = [(1, "u", "x" * 500), (2, "u v", "x" * 500), (3, None, None), (4, "w", "é\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(warc.with_revisits(pages), f"{scratch}/archives")
    records = warc.read_archives(spark, f"{scratch}/archives")
    assert {(r["url"], r["date"], None if r["payload"] is None else bytes(r["payload"]).decode()) for r in records.collect()} == {
        (u, "2020-01-01T00:00:00Z", p) for u, p in [("u", "x" * 500), ("u%20v", None), ("", ""), ("w", "é\r\n\r\n")]}
    found = {r["page_id"]: r for r in queries.page_records(records).collect()}
    assert {i: (r["payload_bytes"], r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: (500, "response", None), 2: (500, "revisit", 1), 3: (0, "response", None), 4: (6, "response", None)}
    assert found[4]["payload_digest"] == warc.payload_digest("é\r\n\r\n".encode())


def test_a_damaged_record_is_refused():
    record = warc.make_record(1, "u", b"abc", None, False, "2020-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"abc"
    for bad in (record[:-1], record.replace(b"abc", b"abd"), record.replace(b"WARC/1.1", b"WARC/9")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)


def test_records_of_other_writers_are_read(spark, scratch):
    def record(kind, content_type, block, *more):  # made up for the test
        lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0a-1>", "WARC-Date: 2021-05-01T10:00:00Z", *more]
        return "\r\n".join([*lines, f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", block, "", ""]).encode()

    http = "application/http; msgtype=response"
    records = [
        record("warcinfo", "application/warc-fields", "software: x\r\n"),
        record("request", "application/http; msgtype=request", "GET / HTTP/1.1\r\nHost: a\r\n\r\n", "WARC-Target-URI: http://a/"),
        record("response", http, "HTTP/1.1 200 OK\r\nServer: b\r\n\r\n<p>", "WARC-Target-URI: http://a/"),
        record("metadata", "text/plain", "", "WARC-Concurrent-To: <a>", "WARC-Concurrent-To: <b>"),
    ]
    with open(f"{scratch}/a.warc.zst", "wb") as f:
        f.writelines(map(warc.zstandard.ZstdCompressor().compress, records))
    found = {r["record_type"]: r for r in warc.read_archives(spark, scratch).collect()}
    assert {k: (r["url"], r["http_head"], bytes(r["payload"])) for k, r in found.items()} == {
        "warcinfo": (None, None, b"software: x\r\n"), "request": ("http://a/", "GET / HTTP/1.1\r\nHost: a", b""),
        "response": ("http://a/", "HTTP/1.1 200 OK\r\nServer: b", b"<p>"), "metadata": (None, None, b"")}
    assert found["metadata"]["fields"]["warc-concurrent-to"] == "<a>, <b>"
    assert {r["record_id"] for r in found.values()} == {"<urn:uuid:0a-1>"}
