"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A side of a join is broadcast when it is measured to hold no more rows than this.
BROADCAST_ROWS = 100_000


def id_fold(id_column: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id written as text, modulo the number of folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int = 17) -> DataFrame:
    """About `rows` rows of df at most, picked by a hash of `key`; all of a smaller df."""
    total = df.count()
    if total <= rows:
        return df
    share = int(1_000_000 * rows / total)
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) < share)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """df marked for broadcast if it has few rows. Use it on tables that are cheap to count."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def over_batches(function: Callable) -> Callable:
    """A mapInPandas function that applies `function` to each pandas batch with rows."""

    def run(batches):
        for batch in batches:
            if len(batch):
                yield function(batch)

    return run


def is_finite_vector(vector: Column) -> Column:
    """Whether an array has parts and all of them are finite numbers; false for null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))
