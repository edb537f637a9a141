"""Every operator applied to a folder of tables, as functions of (spark, root)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from supplyscope.llm import (
    decontamination,
    fertility,
    filter_audit,
    html_template,
    language,
    ngram_join,
    packing,
    substring_dedup,
    token_counts,
    token_files,
    toxicity,
)
from supplyscope.llm.encoding import tokenizer_json
from supplyscope.sources.io import table_path
from supplyscope.workspace import shared_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of 0.85 or more on four-word shingles."""
    return ngram_join.similar_groups(_table(spark, root, "documents"), width=4, percent=85).drop("text_key")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in 400-byte strings that occur elsewhere."""
    return substring_dedup.remove_repeated_passages(_table(spark, root, "documents"), length=400).drop("kept_text")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_template.extract_articles(_table(spark, root, "pages"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    rated = toxicity.rate_toxicity(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels"))
    return rated.select("doc_id", "severity", "toxic_share", "toxic")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are well formed and fit a public vocabulary as their language usually does."""
    return fertility.fertility_rules(_table(spark, root, "documents"), fertility.read_model("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    return language.identify_languages(_table(spark, root, "documents"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to ORC files, and report what the files hold."""
    path = shared_path(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer_json("word_bpe_49k.json"), end_id=2)
    return token_files.stored_documents(spark, path)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_json("byte_bpe_50k.json"), end_id=2, capacity=1024)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    found = decontamination.find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"), width=10)
    return found.drop("spans")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and how much of each fits 1024 tokens."""
    return token_counts.token_counts(_table(spark, root, "documents"), tokenizer_json("byte_bpe_50k.json"), limit=1024)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes in each language, in every order they could run."""
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))
