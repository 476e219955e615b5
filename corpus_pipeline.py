"""The corpus pipeline: from raw documents to a training mix, in five stages.

Each stage takes the documents that its predecessor kept and is written as
Parquet before the next one reads it, so a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.common import read_table
from starloom.llm.decontamination import without_leaks
from starloom.llm.language import held_out, known_language, train_on
from starloom.llm.mixing import mixed_documents
from starloom.llm.near_duplicates import first_of_each_component
from starloom.llm.secrets import new_ledger, redact_secrets
from starloom.session import checkpoint_dir


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return known_language(docs, train_on(docs.where(~held_out()), with_noise=True))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return first_of_each_component(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank the secrets in the texts, keeping every document."""
    return redact_secrets(docs, new_ledger(spark))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and draw documents so that the sources have their target shares."""
    return mixed_documents(docs, read_table(spark, sf_dir, "labels"))


STAGES = [
    ("language ID", language_id),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_scan),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result.

    The stages' tables go to a new folder below the shared checkpoint folder.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
