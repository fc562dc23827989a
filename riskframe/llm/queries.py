"""The jobs of this package: each reads tables of a data folder and returns one DataFrame."""
from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm import bpe, clusters, exact, grams, licences, manifest, mixing, passages, pieces, quality, shingles, toxicity, vectors, warc
from riskframe.session import new_work_dir
from riskframe.sources.tables import read_table

# Rows of each class that a classifier learns from at most.
SAMPLE_GOOD, SAMPLE_BAD = 4000, 2000


def held_out() -> Column:
    """Documents set aside for measuring accuracy: a third, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Model learned from the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.fit_toxicity(
        grams.labelled_texts(documents, labels, "toxic", ~held_out(), SAMPLE_GOOD, SAMPLE_BAD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of 0.7."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(spark, documents, data_dir)
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; ``predicted`` is 1 from a score of 0.5."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = quality.fit_quality(
        grams.labelled_texts(documents, labels, "quality", ~held_out(), SAMPLE_BAD, SAMPLE_GOOD)
    )
    scored = documents.select("doc_id", held_out().alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizer_dir`` defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), bpe.load_definition(spark, path))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of SentencePiece ids of every document, digests of the ids and of the decoded text.

    ``tokenizer_dir`` defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_pieces(read_table(spark, data_dir, "documents"), pieces.load_model(spark, path))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against the root; a fifth are checked with a changed text.

    The change, lower-casing A-Z, shows that a proof holds only for the text it was made for.
    """
    documents = read_table(spark, data_dir, "documents")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = documents.select(
        "doc_id", "source", manifest.leaf_digest(*others, F.col("text")).alias("leaf"),
        F.when(changed, manifest.leaf_digest(*others, F.translate("text", letters, letters.lower()))).alias("claimed"))
    return manifest.prove_rows(rows).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", "").cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with their places and labels."""
    found = licences.scan_licences(read_table(spark, data_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(phrases, lambda s: s["start"].cast("bigint"))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether it is the one that stays."""
    return exact.exact_groups(read_table(spark, data_dir, "documents"))


def page_records(records: DataFrame) -> DataFrame:
    """Page number, payload length and digest, type and page referred to of archived pages."""
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(.*)>$", 1).try_cast("bigint")
    stated = F.regexp_extract("http_head", r"(?im)^content-length: *(\d+)", 1).try_cast("bigint")
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        F.coalesce(F.length("payload").cast("bigint"), stated).alias("payload_bytes"),
        F.regexp_replace(F.col("fields")["warc-payload-digest"], "^sha1:", "").alias("payload_digest"),
        "record_type", page(F.col("fields")["warc-refers-to"]).alias("refers_to"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives below the shared work folder and read them back."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(warc.with_revisits(read_table(spark, data_dir, "pages")), path)
    return page_records(warc.read_archives(spark, path))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space (null: 0)."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def cyclic_weights(documents: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (place % 3 + 1).cast("int"))
    return documents.select("source").distinct().select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, by cyclic weights, takes from every document."""
    documents = read_table(spark, data_dir, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(sized, cyclic_weights(documents)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).cast("bigint").alias("taken")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that lie in passages of 35 words or more found elsewhere too, removed from every document."""
    cleaned = passages.remove_repeated(read_table(spark, data_dir, "documents"), length=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-duplicates of every embedding, and the group it belongs to."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, its distance to the centroid, and how tight the clusters are."""
    found, centroids = clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digests = spark.createDataFrame([(i, clusters.centroid_digest(c)) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    tightness = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row per cluster
    inertia = tightness.select(F.sum("cluster_inertia")).scalar()
    return found.join(F.broadcast(tightness.join(digests, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicate texts that every document belongs to."""
    return shingles.similar_texts(read_table(spark, data_dir, "documents"), k=5, percent=75)
