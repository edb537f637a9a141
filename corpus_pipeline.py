"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.batches import small_enough, stored
from supplyscope.llm.decontamination import find_benchmark_passages
from supplyscope.llm.encoding import tokenizer_json
from supplyscope.llm.ngram_join import similar_groups
from supplyscope.llm.packing import pack_documents
from supplyscope.llm.substring_dedup import remove_repeated_passages
from supplyscope.llm.toxicity import rate_toxicity
from supplyscope.sources.io import table_path
from supplyscope.workspace import shared_path


def _bundled(docs: DataFrame) -> DataFrame:
    """doc_id, text and all else in one column, so that no name meets one that an operator uses."""
    return docs.select("doc_id", "text", F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("document"))


def _unbundled(kept: DataFrame, docs: DataFrame, **replaced: Column) -> DataFrame:
    """The columns of `docs` again, some with new values."""
    values = {"text": F.col("text"), **replaced}
    return kept.select(*[values.get(c, F.col("document").getField(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the severity model rates as toxic."""
    rated = rate_toxicity(_bundled(docs), spark.read.parquet(table_path(sf_dir, "labels")))
    return _unbundled(rated.where("not toxic"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with a Jaccard similarity of 0.8 or more on five-word shingles."""
    groups = stored(similar_groups(docs, width=5, percent=80), "groups")
    keys = _bundled(docs).withColumn("text_key", F.xxhash64("text"))
    copies = stored(groups.where("component_id != doc_id").select("doc_id", "text_key").distinct(), "copies")
    kept = keys.join(small_enough(copies), ["doc_id", "text_key"], "left_anti")
    again = groups.where("component_id = doc_id and n_shingles > 0").groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = small_enough(stored(again, "repeated-ids"))
    once = kept.join(again, "doc_id", "left_anti")
    # Rows under one doc_id: equal ones are copies, different texts stay.
    repeated = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text_key"])
    return _unbundled(once.unionByName(repeated), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of over 50 words, and 400-byte strings, that occur more than once.

    Texts that this empties go; a null text stays, as an empty one.
    """
    cut = remove_repeated_passages(_bundled(docs), length=400, keep=["document"], words=51)
    cut = cut.where((F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\S"))
    return _unbundled(cut, docs, text=F.col("kept_text"), n_chars=F.length("kept_text"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    found = find_benchmark_passages(_bundled(docs), spark.read.parquet(table_path(sf_dir, "benchmark")), width=10, keep=["document", "text"])
    return _unbundled(found.where("not contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = shared_path(spark, "corpus", f"{name.replace(' ', '-')}-{uuid.uuid4().hex}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
