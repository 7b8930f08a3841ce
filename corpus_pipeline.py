"""The training-corpus pipeline: language, near duplicates, benchmark leaks, secrets, packing.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one before it kept, and
returns documents with the same columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import decontaminate, langid, neardup, packing, secrets
from linkrank.session import read_table, scratch_path


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Find every document's languages and drop those without any: no text, or no letter in it.

    If no document has a label to learn from, only letters count.
    """
    model = langid.fit(docs)
    spoken = F.size("languages") > 0 if model[0] else F.col("text").rlike(r"\p{L}")
    # Documents may have columns named like the results.
    given = {c: f"given_{c}" for c in docs.columns if c != "text"}
    found = langid.identify(docs.withColumnsRenamed(given), model, whole=True).where(spoken)
    return found.select(*[F.col(given.get(c, c)).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Rows that share an id stay or go together; those without one stay.
    """
    dropped = neardup.near_duplicates(docs, words=5, similarity=0.8).where("not kept")
    # Copies can be a large share of the documents: no list of them is sent to every task.
    return docs.join(dropped.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark.  Each row is judged by its own text, whatever its id.

    The keys of leaking texts are stored first: with their size known, Spark sends a short list to
    every task and only shuffles the texts for a long one.
    """
    key = F.xxhash64("text")
    found = decontaminate.leaks(docs.select(key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    path = scratch_path(spark, "leaks")
    found.select(F.col("doc_id").alias("leak")).distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), key == F.col("leak"), "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("language", in_a_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmark_leaks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to ``documents``; each one's result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
