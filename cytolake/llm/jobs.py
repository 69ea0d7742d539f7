"""Jobs over the text and web tables of one folder, each taking a session and that folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.llm import (
    bpe,
    chat,
    decontaminate,
    exact_dedup,
    html_text,
    language_id,
    license_scan,
    ngram_join,
    personal_data,
    ranked_search,
    url_filter,
    warc,
    whitening,
)
from cytolake.session import reliable_checkpoint, run_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 90 % overlap of their three-word shingles, with the smallest id of each group."""
    return ngram_join.similar_documents(table(spark, folder, "documents"), size=3, percent=90)


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of every group of identical texts stays."""
    return exact_dedup.deduplicate(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item, and which items they are."""
    found = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that language models are tested on."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled three quarters."""
    docs = table(spark, folder, "documents")
    models = language_id.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs, models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return bpe.round_trip(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and report each capture."""
    path = run_path(spark, "warc")
    warc.write_archive(table(spark, folder, "pages"), path)
    captures = warc.assemble_captures(reliable_checkpoint(warc.read_records(spark, path, with_payload=False)))
    return warc.stored_pages(reliable_checkpoint(captures))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return chat.format_conversations(table(spark, folder, "conversations"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight leading principal components, scaled to unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"), count=8)


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), top=50)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")
