"""The corpus pipeline: documents in, cleaned, mixed and sharded documents out.

Each stage is written as Parquet and read back as the next one's documents, so a lost
executor repeats one stage at most.  All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwatch.llm import decontamination, hilbert, language, mixing, similarity
from cropwatch.llm.common import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text has no identifiable language; if none is labelled, those without letters."""
    model = language.train_language_model(docs)
    if model is None:
        return docs.where(language.has_letter())
    rows = docs.select(F.struct("*").alias("document"), "text")
    return language.identify_languages(rows, model).where("lang_familiar").select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of equal or similar texts."""
    return similarity.without_similar(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    found = decontamination.find_benchmark_passages(rows, read_table(spark, data_dir, "benchmark"))
    return found.where(F.col("passages.n_hit") == 0).select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as its source's target share of words asks for."""
    return mixing.mixed_documents(docs)


def curve_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and slot along a Hilbert curve over its metadata."""
    return hilbert.with_shards(docs)


STAGES = [
    ("language", known_language),
    ("similar documents", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed_sources),
    ("shards", curve_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
