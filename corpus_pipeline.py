"""From raw documents to training shards: quality, near-duplicates, leaks, mixture, shards.

``run(spark, folder)`` applies the stages in order to the table ``documents``
of a folder. Each stage's result is written to the shared folder and read back,
so a stage never repeats the work of the ones before it, not even after a loss
of executors.

The quality stage drops texts that repeat themselves and what the learned rules
reject. It keeps short texts: brevity alone is no sign of junk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plant_analytics.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from plant_analytics.llm.storage import read_table, shared_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which over 30 percent repeats, and those that the rules learned from ``labels`` reject."""
    return quality_rules.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources so that no source dominates; every document stays."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document of the mixture to a shard; shards have equal bytes, at most about 256 MB."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
