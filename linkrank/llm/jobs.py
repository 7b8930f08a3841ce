"""The corpus operators applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (decontaminate, fingerprints, langid, licenses, neardup, neighbours, packing, passages, secrets,
                          toxicity, vector_codes, warc)
from linkrank.session import read_table, scratch_path


def _fold(parts: int) -> Column:
    """A document's fold among ``parts``, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every stored page to web archives and read the archives back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), packing.read_tokenizer())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by a similarity of 0.8 over four-word shingles."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"), words=4, similarity=0.8)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of all documents, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = langid.fit(docs.where(F.coalesce(_fold(4) != 2, F.lit(False))))
    return langid.identify(docs, model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents: counts by kind, a digest of the plain ones, and all spans."""
    found = secrets.scan(read_table(spark, folder, "documents"))
    of = lambda kind: F.filter("found", lambda s: s["kind"] == secrets.KINDS.index(kind))
    base = F.filter("found", lambda s: s["kind"] < len(secrets.BASE))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE],
        F.sha2(secrets.described(base), 256).alias("base_sha256"), secrets.described(F.col("found")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in all documents."""
    found = licenses.scan(read_table(spark, folder, "documents"))
    labels = F.array_sort(F.array_union("phrase_labels", "notice_labels"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
                        "score", "blocks")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two thirds of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(F.coalesce(_fold(3) != 1, F.lit(False))))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, in any order of their parts."""
    return decontaminate.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints differ in at most three bits."""
    found = fingerprints.near_fingerprints(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code all embeddings with eight codebooks of sixteen entries, and sum the errors by label."""
    coded, books = vector_codes.encode(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
    rows = coded.select(
        "vec_id", "label", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (rows.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
