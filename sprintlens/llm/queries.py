"""The operators over a folder of tables, each as ``name(spark, base_dir)``."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from sprintlens.llm import (
    clusters,
    divergence,
    exact,
    fingerprints,
    language,
    mixing,
    packing,
    passages,
    pseudonyms,
    quality,
    secrets,
    simhash,
    token_files,
)
from sprintlens.llm.tables import read_table


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return mixing.source_mix(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    return packing.packed_sequences(read_table(spark, base_dir, "documents"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact.exact_duplicates(read_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.scored_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return language.predicted_languages(read_table(spark, base_dir, "documents"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return secrets.secret_spans(read_table(spark, base_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Pass a secret ``key`` of your own to keep several tables linked.  Without one a
    random key serves this call alone, and nobody can undo the result."""
    return pseudonyms.pseudonymise(read_table(spark, base_dir, "documents"), key or token_hex(32))


def compared_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    return fingerprints.compared_fingerprints(read_table(spark, base_dir, "documents"))


def passage_removals(spark: SparkSession, base_dir: str) -> DataFrame:
    return passages.passage_removals(read_table(spark, base_dir, "documents"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    return divergence.source_divergence(read_table(spark, base_dir, "documents"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return clusters.cluster_vectors(read_table(spark, base_dir, "embeddings"))


def tokenised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_files.tokenised_documents(read_table(spark, base_dir, "documents"))
