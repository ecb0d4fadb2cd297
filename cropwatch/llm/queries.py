"""Corpus jobs of (spark, data_dir), each over its whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwatch.llm import decontamination, hilbert, language, lines, mixing, passages, phrases, privacy, similarity, tokens, topk
from cropwatch.llm import toxicity as toxic
from cropwatch.llm.common import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, for the sources' target shares."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, which would spoil later evaluations."""
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"))


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts whose documents are alike in source, language and size."""
    return hilbert.shard_report(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    return language.language_report(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors most alike to every twentieth embedding."""
    return topk.top_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that earlier ones have too."""
    return lines.without_repeated_lines(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the words that give it away."""
    return privacy.privacy_report(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once in them."""
    return passages.passage_report(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word n-grams are at least 80 % the same."""
    return similarity.similarity_report(read_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxic.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most closely."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded; by default with a vocabulary in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return tokens.token_report(read_table(spark, data_dir, "documents"), ranks_file)
