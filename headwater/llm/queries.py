"""The corpus operators applied to stored tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from headwater.llm import (
    balanced_packing,
    decontamination,
    html_text,
    language_id,
    middle_filling,
    nearest_vectors,
    packing,
    personal_data,
    secrets,
    simhash,
    token_counts,
    url_rules,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors.search_every_twentieth(_table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and component of near duplicates."""
    return simhash.near_duplicate_report(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens under ``piece_bpe_32k.model`` in ``tokenizer_dir``.

    The folder defaults to the one that the environment variable ``TOKENIZER_DIR`` names.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), model_file)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decides."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.secrets_report(_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and place of every document."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them."""
    return language_id.held_out_report(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark."""
    return decontamination.overlap_report(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def middle_filling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and rearranged to train filling in the middle."""
    return middle_filling.middle_filling_report(_table(spark, tables_dir, "documents"))


def balanced_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens under ``word_bpe_49k.json``, packed into sequences of about equal cost.

    The tokenizer's folder defaults to the one that the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return balanced_packing.packed_tokens_report(_table(spark, tables_dir, "documents"), tokenizer_file)
