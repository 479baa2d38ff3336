"""Prepare a document table for training: filter, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage
before it kept.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import decontamination, exact_dedup, packing, queries, quality_trees, simhash
from stratus.llm.storage import saved
from stratus.llm.word_tokens import tokenizer_file
from stratus.sources.inputs import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality trees reject."""
    score = quality_trees.quality_score(queries.quality_model(spark, data_dir), F.col("text"))
    return docs.where(score >= queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place what is left in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), end_id=0)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder, each saved before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
