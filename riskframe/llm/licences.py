"""Licence notices found by diagonal voting over shared word pairs.

Templates (short licence phrases and longer standard sentences) and documents are cut into
rolling runs of ``k`` words, whose hashes are joined. Every match votes for the diagonal
"document position minus template position". Neighbouring diagonals of one template are
merged, which bridges an inserted or missing word. Each resulting span is then verified: only
document words that stand in the template's order count. Where notices overlap, the one that
explains most words stays, so an inserted "nc" is not taken for the notice without it. Everything
is DataFrame expressions; the templates are a fixed small table, so they are broadcast, and only
matches are shuffled.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that must stand word for word, and their labels.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

# Standard notice sentences, matched where most of their words stand in order.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by 4 0", "cc-by"),
    ("all rights reserved", "all-rights-reserved"),
]

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of digits, letters and characters beyond ASCII.

    The Kelvin sign, the one character whose lower case is an ASCII letter, is kept apart.
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("κ")))
    return F.filter(F.split(plain, _SEPARATORS), lambda w: w != "")


def runs(words: Column, k: int) -> Column:
    """Every ``k`` consecutive words, in order (none when there are fewer)."""
    places = F.when(F.size(words) >= k, F.sequence(F.lit(1), F.size(words) - k + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.slice(words, i, k))


def template_table(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per template: number, words, label, and whether it must match word for word."""
    rows = [(i, t, label, i < len(phrases)) for i, (t, label) in enumerate([*phrases, *notices])]
    return spark.createDataFrame(rows, "template int, phrase string, label string, exact boolean").select(
        "template", words_of(F.col("phrase")).alias("t_words"), "label", "exact"
    )


def matches_of(votes: Column) -> Column:
    """Matching runs by place, each with its place ``at`` in the document and ``back``, minus its place in the template.

    ``votes`` are structs of ``diagonal``, ``block`` and ``matched`` (bit i: the template's run ``64 * block + i``).
    """
    of_vote = lambda v: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("getbit", v["matched"], i) == 1),
        lambda i: F.struct((v["diagonal"] + v["block"] * 64 + i).alias("at"), (-v["block"] * 64 - i).alias("back")),
    )
    # Of several runs at one place the last comes first, so that they do not chain.
    return F.array_sort(F.flatten(F.transform(votes, of_vote)))


def on_one_diagonal(matches: Column, k: int) -> Column:
    """What :func:`in_order` returns for matches of a single diagonal, all of which are in order."""
    steps = F.zip_with(F.slice(matches, 2, F.size(matches)), matches, lambda b, a: F.least(F.lit(k), b["at"] - a["at"]))
    words = F.aggregate(F.slice(steps, 1, F.size(matches) - 1), F.lit(k), lambda total, n: total + n)
    return F.struct(
        F.size(matches).alias("n"), words.cast("int").alias("words"),
        F.get(matches, F.lit(0))["at"].cast("int").alias("first"), F.element_at(matches, -1)["at"].cast("int").alias("last"),
    )


def in_order(matches: Column, runs: Column, k: int) -> Column:
    """The longest chain of matching runs that go forward in both document and template.

    ``runs`` is the template's number of runs. Returns a struct: ``n`` runs, document ``words`` that
    they explain, and the places ``first`` and ``last`` of the outer runs.
    """
    places = F.sequence(F.lit(0), runs - 1)
    chain = lambda n, words, first, last: F.struct(
        n.cast("int").alias("n"), words.cast("int").alias("words"), first.cast("int").alias("first"), last.cast("int").alias("last")
    )
    none = chain(F.lit(0), F.lit(0), F.lit(-1), F.lit(-1))

    def extend(best: Column, match: Column) -> Column:
        """``best`` holds the best chain that ends with each run of the template."""
        before = F.coalesce(F.array_max(F.slice(best, 1, -match["back"])), none)
        fresh = before["n"] == 0
        longer = chain(
            before["n"] + 1, before["words"] + F.when(fresh, k).otherwise(F.least(F.lit(k), match["at"] - before["last"])),
            F.when(fresh, match["at"]).otherwise(before["first"]), match["at"],
        )
        return F.transform(best, lambda b, t: F.when(t == -match["back"], F.greatest(b, longer)).otherwise(b))

    return F.array_max(F.aggregate(matches, F.transform(places, lambda _: none), extend))


def without_weaker(spans: Column, k: int) -> Column:
    """Drop notices that overlap one which explains more words. Phrases all stay."""
    notices = F.reverse(F.array_sort(F.transform(F.filter(spans, lambda s: ~s["exact"]), lambda s: F.struct(s["words"].alias("words"), s.alias("span")))))

    def add(kept: Column, one: Column) -> Column:
        s = one["span"]
        stronger = lambda o: (o["words"] > s["words"]) & (o["first"] < s["last"] + k) & (s["first"] < o["last"] + k)
        return F.when(F.exists(kept, stronger), kept).otherwise(F.concat(kept, F.array(s)))

    return F.concat(F.filter(spans, lambda s: s["exact"]), F.aggregate(notices, F.slice(spans, 1, 0), add))


def scan_licences(
    documents: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    k: int = 2,
    drift: int = 2,
    share: float = 0.8,
) -> DataFrame:
    """Licence spans of ``documents`` (``doc_id``, ``text``), one row per document.

    Columns: ``doc_id``, ``n_words``, ``spans`` (array of ``start``, ``template``, ``label``,
    ``exact``, ``coverage``). Templates have at least ``k`` words and may be whole licences. A notice counts when at least
    ``share`` of its runs stand, in order, on diagonals at most ``drift`` apart, and no overlapping
    notice explains more words. Null and empty
    texts have no words and no spans. Documents are told apart by ``doc_id`` and text: repeated
    rows give repeated results.
    """
    templates = template_table(documents.sparkSession, phrases, notices)
    grams = templates.select(
        "template", "label", "exact", F.size("t_words").alias("t_size"), F.posexplode(runs(F.col("t_words"), k)).alias("t_at", "t_run")
    ).withColumn("code", F.xxhash64("t_run"))
    base = documents.select("doc_id", F.xxhash64("text").alias("text_code"), words_of(F.col("text")).alias("words"))
    votes = (
        # The outer form keeps Spark from adding a filter that would split the text once per word.
        base.select("doc_id", "text_code", F.posexplode_outer(runs(F.col("words"), k)).alias("at", "run"))
        .withColumn("code", F.xxhash64("run"))
        .join(F.broadcast(grams), "code")
        .where(F.col("run") == F.col("t_run"))
        .groupBy("doc_id", "text_code", "template", "label", "exact", "t_size", (F.col("at") - F.col("t_at")).alias("diagonal"),
                 F.expr("cast(t_at div 64 as int)").alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, t_at % 64))").alias("matched"))
    )
    # Phrases count on a single diagonal only; notices may drift over neighbouring ones.
    order = Window.partitionBy("doc_id", "text_code", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(order)
    merged = (
        votes.withColumn("fresh", F.when(gap.isNull() | (gap > F.when(F.col("exact"), 0).otherwise(drift)), 1).otherwise(0))
        .withColumn("run", F.sum("fresh").over(order))
        .groupBy("doc_id", "text_code", "template", "label", "exact", "t_size", "run")
        .agg(F.min("diagonal").alias("start"), F.max("diagonal").alias("end"), F.sum(F.bit_count("matched")).alias("n_matches"),
             F.collect_list(F.struct("diagonal", "block", "matched")).alias("votes"))
    )
    size, least = F.col("t_size") - k + 1, F.when(F.col("exact"), 1.0).otherwise(share)
    different = F.size(F.array_distinct(F.transform("matches", lambda m: m["back"])))
    verified = (
        merged.where(F.col("n_matches") / size >= least)
        .withColumn("matches", matches_of(F.col("votes"))).where(different / size >= least)
        .withColumn("chain", F.when(F.col("start") == F.col("end"), on_one_diagonal(F.col("matches"), k))
                    .otherwise(in_order(F.col("matches"), size, k)))
        .withColumn("coverage", F.col("chain.n") / size).where(F.col("coverage") >= least)
    )
    found = verified.groupBy("doc_id", "text_code").agg(
        F.collect_list(F.struct("start", "template", "label", "exact", "coverage", "chain.words", "chain.first", "chain.last")).alias("spans")
    )
    fields = lambda s: F.struct(*[s[c].alias(c) for c in ("start", "template", "label", "exact", "coverage")])
    spans = found.select("doc_id", "text_code", F.sort_array(F.transform(without_weaker(F.col("spans"), k), fields)).alias("spans"))
    counts = documents.select("doc_id", F.xxhash64("text").alias("text_code"), F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    same = counts["doc_id"].eqNullSafe(spans["doc_id"]) & (counts["text_code"] == spans["text_code"])
    return counts.join(spans, same, "left").select(
        counts["doc_id"], "n_words", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )
