"""From raw documents to shards of training text, in five stages.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet and read again, so a lost executor never costs more than one
stage.

Null and empty texts are clean, near-duplicates of each other (one stays) and hold no
benchmark passage. Rows without an id stay unless a near-duplicate has one. Null languages
and sources are groups of their own. An empty table gives an empty result. Further
columns of the documents are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import session
from fleetlens.llm import decontamination, mixing, sharding, simhash, toxicity
from fleetlens.sources.tables import read_table

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.keep_clean(spark, docs, data_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.keep_unseen(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One epoch at most: what the stages before made unique isn't repeated."""
    return mixing.mix_documents(docs, max_epochs=1).select(docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = read_table(spark, data_dir, "documents"), session.fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
