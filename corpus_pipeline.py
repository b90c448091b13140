"""Prepare a document collection for training: filter, deduplicate, decontaminate, mix and encode.

Each stage gets the documents that the one before it kept, stored as Parquet. All but
the last return rows with the columns of ``documents``; the last stores token files and
returns each document's place in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.llm import benchmark_search, languages, mixing, similar_sets, token_files
from campusflow.session import stored


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return languages.in_known_language(docs, languages.train(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return similar_sets.without_similar(docs, words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return benchmark_search.without_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.sampled_to_targets(docs)


def as_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return token_files.token_sequences(spark, docs)


STAGES = [
    ("language identification", known_languages),
    ("similar documents", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("mixing to target weights", to_target_weights),
    ("token files", as_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
