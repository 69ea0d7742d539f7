"""Prepare a training corpus: filter languages, deduplicate, remove benchmark passages and encode.

Each stage takes (spark, docs, folder) and works on everything that the one
before it kept. ``run`` writes every stage's result under the shared folder and
reads it again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.llm import bpe, decontaminate, exact_dedup, language_id, ngram_join
from cytolake.llm.jobs import table
from cytolake.session import run_path


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str, wanted: tuple[str, ...] | None = None) -> DataFrame:
    """Drop documents without a language (null texts and texts without a letter), and give each other one its language.

    A missing ``lang`` becomes the language found. With ``wanted``, documents
    found to be in other languages go too. Without any labelled text there is
    nothing to learn from; then every document is without a language.
    """
    found = language_id.identify_languages(docs, language_id.learn_languages(docs))
    keep = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    if wanted:
        keep = keep.where(F.col("lang_pred").isin(*wanted))
    columns = [F.coalesce(docs[c], keep["lang_pred"]).alias(c) if c == "lang" else docs[c] for c in docs.columns]
    return docs.join(keep, docs["doc_id"] == keep["doc_id"]).select(columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with identical text, keep one."""
    return docs.join(exact_dedup.deduplicate(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by 80 % overlap of their five-word shingles, keep the one with the smallest id."""
    groups = ngram_join.similar_documents(docs, size=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; ``n_chars``, if there, follows."""
    cut = decontaminate.remove_passages(docs, table(spark, folder, "benchmark"))
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns doc_id and ids."""
    docs = table(spark, folder, "documents")
    base = run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
