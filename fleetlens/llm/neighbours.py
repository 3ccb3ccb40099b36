"""Nearest neighbours of many vectors by products of small blocks.

Queries and rows are cut into blocks of bounded size, and each pair of blocks is
a tile of its own. In a tile, vectors are first compared as codes of one byte a
component. The length of what the codes leave out bounds the error of each
product, so most pairs can be ruled out: their largest possible product is below
the k-th best that is certain. Pairs that survive are computed again from the
original vectors. Each tile returns k neighbours a query at most, in order, and
heaps merge those lists.
"""

from __future__ import annotations

from heapq import merge
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import is_finite_vector
from fleetlens.sources.tables import read_table

QUERY_BLOCK = 32_768
#: Blocks of rows are as large as keeps all cores busy, within these bounds.
ROW_BLOCK = (2_048, 65_536)
QUERIES_AT_ONCE = 256
PAIRS_AT_ONCE = 200_000


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes from -127 to 127, what one step of a vector's codes is worth, and the lengths of the coded vector and of the rest."""
    step = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / step[:, None])
    coded = codes * step[:, None]
    return codes.astype(np.int8), step, np.linalg.norm(coded, axis=1), np.linalg.norm(vectors - coded, axis=1)


def _code_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of codes; whole numbers, which single precision holds exactly up to 2^24."""
    kind = np.float32 if left.shape[1] * 127 * 127 < 2**24 else np.float64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.float64)


def _products(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows in double precision; equal pairs give equal results, wherever they stand."""
    starts = range(0, len(i), PAIRS_AT_ONCE)
    return np.concatenate([(left[i[s : s + PAIRS_AT_ONCE]] * right[j[s : s + PAIRS_AT_ONCE]]).sum(axis=1) for s in starts] or [np.empty(0)])


def nearest_in_tile(query_ids, queries, row_ids, rows, k: int):
    """The k rows with the largest inner product for each query: query position, row id, product; nearest first, ties to smaller ids."""
    codes, step, coded, rest = quantise(rows)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        own = queries[start : start + QUERIES_AT_ONCE]
        own_codes, own_step, own_coded, own_rest = quantise(own)
        about = _code_products(own_codes, codes) * own_step[:, None] * step
        # |xy - x'y'| <= |x||y| - |x'||y'| if lengths add up; a little more covers rounding.
        error = np.outer((own_coded + own_rest) * (1 + 1e-9), coded + rest) - np.outer(own_coded, coded)
        itself = query_ids[start : start + QUERIES_AT_ONCE, None] == row_ids
        certain = np.where(itself, -np.inf, about - error)
        limit = np.partition(certain, -k, axis=1)[:, -k] if k < len(rows) else np.full(len(own), -np.inf)
        i, j = np.nonzero((about + error >= limit[:, None]) & ~itself)
        score = _products(own, rows, i, j)
        order = np.lexsort((row_ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        first = np.arange(len(i)) - np.searchsorted(i, i) < k
        yield start + i[first], row_ids[j[first]], score[first]


def _tile(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame(columns=["query_id", "scores", "ids"], dtype=object)
        if not len(queries) or not len(rows):
            return nothing
        left, right = (np.array(side["vector"].to_list(), np.float64) for side in (queries, rows))
        query_ids, found = queries["id"].to_numpy(), []
        for i, ids, score in nearest_in_tile(query_ids, left, rows["id"].to_numpy(), right, k):
            which, starts = np.unique(i, return_index=True)
            if len(i):
                found.append(pd.DataFrame({"query_id": query_ids[which], "scores": np.split(score, starts[1:]), "ids": np.split(ids, starts[1:])}))
        return pd.concat(found, ignore_index=True) if found else nothing

    return run


def _merge_lists(k: int):
    """Merge the lists of each query in a partition. Memory grows with the partition's queries, not with the number of tiles."""

    def run(batches):
        best = {}
        for batch in batches:
            for query, scores, ids in zip(batch["query_id"], batch["scores"], batch["ids"]):
                best[query] = list(islice(merge(best.get(query, ()), zip((-scores).tolist(), ids.tolist())), k))
        rows = [(query, rank, i, -s) for query, found in best.items() for rank, (s, i) in enumerate(found, 1)]
        yield pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"])

    return run


def nearest_vectors(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k rows with the largest inner product for each query.

    Both tables need vec_id and embedding; further columns are ignored. Rows with the query's own
    vec_id aren't its neighbours. Ties go to the smaller vec_id. A query with fewer than k candidates
    gets all of them, one without any has no rows. Vectors that are null, empty, zero or hold
    null or non-finite parts, and rows without an id, take no part; vectors of different
    lengths don't meet. A query id with several vectors is searched with the smallest of them;
    rows that repeat an id take a rank each.
    """
    vector = F.col("embedding")
    sound = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull()
    queries, rows = (t.where(sound).select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")) for t in (queries, rows))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))

    smallest, largest = ROW_BLOCK
    total, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(1, -(-total // largest), min(4 * cores, total // smallest))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in a block of its table, once for each block of the other; dealt by place, so no key is hot."""
        placed = table.withColumns({"size": F.size("vector"), own: F.pmod(F.monotonically_increasing_id(), F.lit(blocks))})
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    tile = ["size", "query_block", "row_block"]
    left = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*tile)
    right = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*tile)
    found = left.cogroup(right).applyInPandas(_tile(k), "query_id long, scores array<double>, ids array<long>")
    return found.repartition("query_id").mapInPandas(_merge_lists(k), "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
