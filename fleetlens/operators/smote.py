"""SMOTE oversampling (Chawla et al., 2002) as a Spark job.

Each smaller class grows to the majority count with points
``x + u (y - x)``, ``y`` one of the ``k`` nearest same-class neighbours of
``x``. Exact neighbour search is quadratic, so a class of more than
``block_rows`` rows is cut into ranges along a seeded random projection
(nearby points tend to share a range), and a range of more rows, for example
one with many equal points, into random blocks of about ``block_rows`` rows.
Neighbours are searched and points made inside a block with numpy in ``applyInPandas``. A
class that fits in one block gets exact neighbours; in a larger class a
neighbour is near but may not be the nearest.

Which row is a base and which neighbour and gap it gets are drawn from
hashes of the seed and the synthetic row number, so the output does not
depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.operators.features import class_rank
from fleetlens.operators.ranking import place_among

DEFAULT_BLOCK_ROWS = 2048
MAX_RANGES = 256
#: Rows whose distances are held at once; those of a few rows stay in the processor's cache.
ROWS_AT_ONCE = 32


def _uniform(seed: int, *parts) -> F.Column:
    """A deterministic uniform [0, 1) from a hash of the seed and the parts."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.pmod(h, F.lit(1 << 30)).cast("double")) / float(1 << 30)


def nearest(x: np.ndarray, k: int, of: np.ndarray) -> np.ndarray:
    """Places of the k nearest other rows of each row in ``of``, nearest first; of a single row itself."""
    k = min(k, len(x) - 1)
    if k <= 0:
        return of[:, None]
    sq, found = (x * x).sum(axis=1), np.empty((len(of), k), np.int64)
    for start in range(0, len(of), ROWS_AT_ONCE):
        own = of[start : start + ROWS_AT_ONCE]
        d, row = sq[own][:, None] + sq - 2.0 * x[own] @ x.T, np.arange(len(own))
        at = own
        for i in range(k):
            d[row, at] = np.inf  # the row itself, then each neighbour found
            at = found[start : start + ROWS_AT_ONCE, i] = d.argmin(axis=1)
    return found


def points_between(label_col: str, features: Sequence[str], k: int):
    """Synthetic rows of one search block: one for each of a row's gaps and picks, towards the picked neighbour."""
    cols = list(features)

    def grow(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        x, times = block[cols].to_numpy(dtype=float), block["_gaps"].map(len).to_numpy()
        of = np.flatnonzero(times)
        if not len(of):
            return pd.DataFrame(columns=[label_col, *cols])
        near, base = nearest(x, k, of), np.repeat(np.arange(len(of)), times[of])
        gaps, picks = (np.concatenate(block[c].to_numpy()) for c in ("_gaps", "_picks"))
        start, end = x[of[base]], x[near[base, (picks * near.shape[1]).astype(int)]]
        out = pd.DataFrame(start + gaps[:, None] * (end - start), columns=cols)
        out.insert(0, label_col, key[0])
        return out

    return grow


def search_blocks(
    rows: DataFrame, label_col: str, features: Sequence[str], counts: dict, seed: int, block_rows: int
) -> DataFrame:
    """Add ``_range`` and ``_part``, which with the class name a row's search block."""
    direction = np.random.default_rng(seed).normal(size=len(features))
    projected = rows.withColumn("_proj", sum((F.col(f) * float(w) for f, w in zip(features, direction)), F.lit(0.0)))
    large = [c for c, n in counts.items() if n > block_rows]
    bounds = {}
    if large:
        cuts = min(MAX_RANGES, math.ceil(max(counts[c] for c in large) / block_rows))
        shares = [i / cuts for i in range(1, cuts)]
        found = projected.where(F.col(label_col).isin(large)).groupBy(label_col).agg(F.percentile_approx("_proj", shares, 10000))
        bounds = {r[0]: sorted(set(r[1])) for r in found.collect()}
    place = F.lit(0)
    for c, cuts in bounds.items():
        place = F.when(F.col(label_col) == F.lit(c), place_among(cuts, F.col("_proj"))).otherwise(place)
    ranged = projected.withColumn("_range", place).drop("_proj")
    sizes = ranged.groupBy(label_col, "_range").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("_parts"))
    return ranged.join(sizes, [label_col, "_range"]).withColumn(
        "_part", F.pmod(F.xxhash64(F.lit(seed), F.col("_row")), F.col("_parts"))
    ).drop("_parts")


def smote(
    df: DataFrame,
    id_col: str,
    label_col: str,
    features: Sequence[str],
    seed: int = 42,
    k: int = 5,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Input rows (synthetic false) plus synthetic rows (id null) until every
    class has the majority count. Feature columns must be non-null doubles.
    Returns id, synthetic, label and the feature columns."""
    feats = list(features)
    base = df.select(F.col(id_col), F.col(label_col), *[F.col(f).cast("double").alias(f) for f in feats])
    counts = {r[0]: r[1] for r in base.groupBy(label_col).count().collect()}
    original = base.select(id_col, F.lit(False).alias("synthetic"), label_col, *feats)
    if len(counts) < 2 or min(counts.values()) < 2:
        return original
    majority = max(counts.values())
    need = {c: majority - n for c, n in counts.items() if majority - n > 0}
    if not need:
        return original
    minority = base.where(F.col(label_col).isin(list(need)))
    # index rows 0..n_c-1 within their class in seeded hash order
    ranked = class_rank(minority, id_col, label_col, seed).withColumn("_row", F.col("_rank") - 1).drop("_rank")
    # Ranked once: the ranges, their sizes and the blocks all read these rows.
    blocked = search_blocks(session.cut_lineage(ranked), label_col, feats, {c: counts[c] for c in need}, seed, block_rows)
    need_map = F.create_map(*[x for c, m in need.items() for x in (F.lit(c), F.lit(m))])
    size_map = F.create_map(*[x for c in need for x in (F.lit(c), F.lit(counts[c]))])
    sized = blocked.withColumns({"_n": size_map[F.col(label_col)], "_m": need_map[F.col(label_col)]})
    copies = (F.floor(F.col("_m") / F.col("_n")) + F.when(F.col("_row") < F.pmod("_m", "_n"), 1).otherwise(0)).cast("int")
    numbers = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), lambda i: F.col("_row") + i * F.col("_n")))

    def drawn(what: str) -> F.Column:
        return F.coalesce(F.transform(numbers, lambda j: _uniform(seed, F.col(label_col), j, F.lit(what))), F.array().cast("array<double>"))

    grown = sized.select(label_col, "_range", "_part", *feats, drawn("gap").alias("_gaps"), drawn("pick").alias("_picks")).groupBy(
        label_col, "_range", "_part"
    ).applyInPandas(points_between(label_col, feats, k), ", ".join([f"`{label_col}` {_type(base, label_col)}", *(f"`{f}` double" for f in feats)]))
    synth = grown.select(F.lit(None).cast(_type(base, id_col)).alias(id_col), F.lit(True).alias("synthetic"), label_col, *feats)
    return original.unionByName(synth)


def _type(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()
