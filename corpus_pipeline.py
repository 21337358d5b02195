"""Prepare a corpus for training, in stages that each write what they keep.

``run(spark, data_dir)`` takes the ``documents`` table through ``STAGES``.  A
stage is ``(spark, docs, data_dir) -> DataFrame``.  Its result is written as
Parquet in the session's shared folder and read again for the next stage, so a
lost executor never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keytally.llm import decontamination, jobs, language_id, mixing, near_duplicates, token_files
from keytally.session import new_work_dir, table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language_id.keep_identified(docs, jobs.language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents by their source's weight, and keep each at least once."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS, share=1.5, most=2.0, least=1)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    return token_files.token_digests(docs, jobs.tokenizer_path())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(place))
        stage(spark, docs, data_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
