"""Documents drawn in proportion to how much they resemble a target collection.

Every document's features, its runs of words, are hashed into buckets. A bucket's
gain is the logarithm of how much more common it is in the target than among the
documents, in thousandths. A document's weight is the sum of its features' gains,
and with noise from a hash of its id added, the highest scores are a weighted draw
without replacement that anybody can repeat.

Weights are exact integers, added up in slices of bits. The counts of a document's
buckets become bitplanes: plane p holds bit p of every bucket's count. The gains
become planes of signed numbers in the same way. For each pair of planes, the
buckets that have both bits are counted and stand for a power of two.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.sources.tables import read_table

BUCKETS = 10_000
#: Letters, digits and everything beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
DOCUMENTS_AT_ONCE = 256


def features(text: str | None, longest_run: int = 1) -> tuple[int, Counter]:
    """The number of words of a text, and how often each run of up to longest_run words occurs. Only A-Z are lower-cased."""
    words = WORD.findall((text or "").encode().lower())
    runs = Counter(words)
    for length in range(2, longest_run + 1):
        runs.update(b" ".join(words[i : i + length]) for i in range(len(words) - length + 1))
    return len(words), runs


def bucket_counts(texts: DataFrame, longest_run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. One number a bucket leaves each task."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                runs = features(text, longest_run)[1]
                np.add.at(total, [crc32(run) % buckets for run in runs], list(runs.values()))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():  # at most one row a bucket
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share in the documents, one count added to each."""
    size, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_documents + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(documents.tolist(), target.tolist())
    ], np.int64)


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of a multiple of 64 booleans as 64-bit words."""
    return np.packbits(bits, axis=1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The bitplanes of signed numbers, and what a bit of each plane stands for; the highest plane counts as negative."""
    places = int(np.abs(gains).max(initial=0)).bit_length() + 1
    padded = np.zeros(-(-len(gains) // 64) * 64, np.int64)
    padded[: len(gains)] = gains
    planes = _pack((padded >> np.arange(places)[:, None]) & 1 == 1)
    return planes, [2**p for p in range(places - 1)] + [-(2 ** (places - 1))]


def summed_gains(documents: Iterable[Counter], planes: np.ndarray, values: list[int], buckets: int) -> np.ndarray:
    """The sum of each document's gains, each feature as often as it occurs."""
    documents, width = list(documents), planes.shape[1] * 64
    cells = [row * width + crc32(run) % buckets for row, runs in enumerate(documents) for run in runs]
    cells, which = np.unique(np.array(cells, np.int64), return_inverse=True)
    occurrences = np.array([n for runs in documents for n in runs.values()], np.int64)
    counts = np.zeros(len(cells), np.int64)
    np.add.at(counts, which, occurrences)
    sums = np.zeros(len(documents), np.int64)
    for p in range(int(counts.max(initial=0)).bit_length()):
        bits = np.zeros(len(documents) * width, bool)
        bits[cells[(counts >> p) & 1 == 1]] = True
        own = _pack(bits.reshape(len(documents), width))
        for plane, value in zip(planes, values):
            sums += np.bitwise_count(own & plane).sum(axis=1, dtype=np.int64) * (value << p)
    return sums


def weigh_documents(
    docs: DataFrame, target: DataFrame, longest_run: int = 1, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """docs with n_words, n_features, weight and score; the higher the score, the sooner a document is drawn.

    docs needs doc_id and text, target needs text. Null texts, and texts without
    words, have no features and weigh 0. The noise depends on doc_id and seed alone; rows
    without an id share theirs. If docs or target are empty, all shares come from the added counts.
    Columns of docs with the names added here are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    planes, values = gain_planes(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = [pd.DataFrame({"n_words": [], "n_features": [], "weight": []}, dtype="int64")]
        for start in range(0, len(texts), DOCUMENTS_AT_ONCE):
            words, runs = zip(*(features(text, longest_run) for text in texts[start : start + DOCUMENTS_AT_ONCE]))
            out.append(pd.DataFrame({
                "n_words": words, "n_features": [r.total() for r in runs], "weight": summed_gains(runs, planes, values, buckets),
            }))
        return pd.concat(out, ignore_index=True)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    added = ("n_words", "n_features", "weight", "score")
    weighed = docs.drop(*added).withColumn("_weighed", weigh("text"))
    weighed = weighed.select(*(c for c in weighed.columns if c != "_weighed"), "_weighed.*")
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def draw(weighed: DataFrame, percent: int = 10, min_words: int = 20) -> DataFrame:
    """weighed documents with rank: 1, 2, 3 ... for the percent of those with min_words words that score highest, else null.

    The percentage is rounded down, and ties go to the smaller doc_id; rows equal in both trade
    places freely. Rows are cut into ranges of the order, numbered in each range, and
    the ranges' sizes, one row for each range, give the number each starts with. All columns
    travel with the rows: leave out texts that aren't needed. A column rank is replaced.
    """
    drawable = F.col("n_words") >= min_words
    order = [F.desc("_drawable"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("_row")]
    rows = weighed.drop("rank").withColumns({"_drawable": drawable, "_row": F.monotonically_increasing_id()})
    # Ranges are cut from a sample, which reads the rows once more; the second checkpoint fixes which range each row is in.
    ranged = session.cut_lineage(session.cut_lineage(rows).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("n"), F.count_if("_drawable").alias("drawable"))
    before = sizes.select("_range", (F.sum("n").over(Window.orderBy("_range")) - F.col("n")).alias("_before"))
    drawn = percent * (sizes.agg(F.sum("drawable")).first()[0] or 0) // 100
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = ranged.join(F.broadcast(before), "_range").withColumn("rank", place)
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_drawable", "_row", "_range", "_before")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their resemblance to the benchmark texts, and every document's weight."""
    weighed = weigh_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    drawn = draw(weighed.select("doc_id", "n_words", "n_features", "weight", "score"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
