"""Reproducible shuffling of rows into shards.

Rows are numbered from 0 in the order of a hash of their id and text, so the
numbers don't depend on files or partitions. A Feistel network permutes the
numbers: it is a bijection on a power of four, and numbers that leave the range
are sent through again until they are back in it. Position p of the shuffle is
slot p // shards of shard p % shards, so the place of any row number can be
computed without a look at the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.sources.tables import read_table

ROUNDS = 6
BUCKET_ROWS = 50_000
MIN_BUCKET_BITS = 10


def permute(numbers: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """The place of each number of 0..size-1 in a pseudorandom order of all of them."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(1, 2**63, ROUNDS, dtype=np.uint64)
    out, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def number_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """rows with a column row_number from 0 without gaps, in the order of a hash of doc_id and text_crc32; and their count.

    Equal rows may trade numbers, which changes nothing that can be seen.
    """
    key = F.xxhash64("doc_id", "text_crc32")
    total = rows.count()
    bits = max(MIN_BUCKET_BITS, (total // BUCKET_ROWS).bit_length())
    rows = rows.withColumn("row_key", key).withColumn("bucket", F.shiftrightunsigned("row_key", 64 - bits).cast("int"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"))
    before = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("row_key", "doc_id", "text_crc32"))
    # One row for each bucket of about BUCKET_ROWS rows: small whatever the size of the table.
    numbered = rows.withColumn("within", within).join(F.broadcast(before), "bucket")
    return numbered.withColumn("row_number", F.col("before") + F.col("within") - 1).drop("before", "within", "bucket", "row_key"), total


def shard_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """docs with text_crc32, row_number, shard and slot; shard sizes differ by one row at most.

    docs needs doc_id and either text or text_crc32. Null texts count as empty.
    Repeated rows and rows without an id get places of their own. Columns of docs
    with the names added here, or named row_key, bucket, before or within, are replaced.
    """
    if "text_crc32" not in docs.columns or "text" in docs.columns:
        docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    own = ("row_key", "bucket", "before", "within", "row_number", "shard", "slot")
    numbered, total = number_rows(docs.drop(*own))

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    placed = numbered.withColumn("place", place("row_number"))
    shard, slot = (F.col("place") % shards).cast("int"), F.floor(F.col("place") / shards).cast("long")
    return placed.withColumn("shard", shard).withColumn("slot", slot).drop("place")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards with equal numbers of rows."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_documents(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
