"""Vectors compressed to one byte for each of a few parts (product quantisation).

Components become whole numbers, vectors are cut into equal parts, and each part
is replaced by the index of its nearest entry in the codebook of its position.
Codebooks are learned in rounds: assign all parts, then move each entry to the mean
of its parts.

Between rounds every part keeps its few closest entries, nearest first, and for each
a lower bound of the distance to all entries behind it; the last bound covers every
entry that isn't kept. Once entries have moved, bounds shrink by the movement. Where
a bound is still above the distance to the part's own entry, nothing behind it can
be nearer, so most parts look at few entries or none. How many entries are kept
adapts to how deep the last search had to look. Distances that decide are compared
as whole numbers, so codes and errors are exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.llm.common import is_finite_vector, small_side
from fleetlens.sources.tables import read_table

#: Whole numbers are held within this, so that squared distances fit into 64 bits.
LARGEST = 2**27


def whole_numbers(vectors: pd.Series, parts: int, scale: int) -> np.ndarray:
    """The floor of scale times each component, by vector, part and position in the part."""
    scaled = np.floor(np.array(vectors.to_list(), np.float64) * scale)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), parts, -1)


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points - entries) ** 2).sum(axis=-1)


def search_all(points: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The keep nearest entries of each point, and lower bounds of the distance to those behind each. Ties go to the lower index."""
    real, centres = points.astype(np.float64), entries.astype(np.float64)
    lengths = (real**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    squares, slack = lengths - 2 * real @ centres.T, lengths.max(axis=1) * 2.0**-48
    unsure = squares <= (squares.min(axis=1) + 2 * slack)[:, None]
    best = squares.argmin(axis=1)
    i, j = np.nonzero(unsure & (unsure.sum(axis=1) > 1)[:, None])
    order = np.lexsort((j, _distances(points[i], entries[j]), i))
    rows, first = np.unique(i[order], return_index=True)
    best[rows] = j[order][first]

    squares = np.maximum(squares - slack[:, None], 0)
    squares[np.arange(len(points)), best] = -1
    near = np.argsort(squares, axis=1)[:, : keep + 1]
    bounds = np.full((len(points), keep), np.inf)
    behind = np.sqrt(np.take_along_axis(squares, near[:, 1:], axis=1))
    bounds[:, : behind.shape[1]] = behind
    return near[:, :keep], bounds


def search_near(points, entries, near, bounds, moved) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same after entries have moved, from what was kept before; and how many kept entries each point looked at beyond its own.

    That number equals the count of kept entries if all entries had to be searched.
    """
    keep = near.shape[1]
    near, bounds = near.copy(), bounds - np.concatenate([moved[near[:, 1:]], np.full((len(near), 1), moved.max())], axis=1)
    bounds = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]
    reach = np.sqrt(_distances(points, entries[near[:, 0]]).astype(np.float64)) * (1 + 1e-9)
    depth = (bounds <= reach[:, None]).sum(axis=1)

    some = np.flatnonzero((depth > 0) & (depth < keep))
    if len(some):
        place = np.arange(depth[some].max() + 1)
        front, looked = near[some, : len(place)], place <= depth[some, None]
        distance = np.where(looked, _distances(points[some, None], entries[front]), 0)
        order = np.lexsort((np.where(looked, front, place), distance, ~looked), axis=1)  # what wasn't looked at stays in place
        near[some, : len(place)] = np.take_along_axis(front, order, axis=1)
        known = np.sqrt(np.take_along_axis(distance, order, axis=1)[:, 1:].astype(np.float64)) * (1 - 1e-9)
        new = bounds[some]
        new[:, : len(place) - 1] = np.where(looked[:, 1:], known, new[:, : len(place) - 1])
        bounds[some] = np.minimum.accumulate(new[:, ::-1], axis=1)[:, ::-1]
    every = np.flatnonzero(depth == keep)
    if len(every):
        near[every], bounds[every] = search_all(points[every], entries, keep)
    return near, bounds, depth


KEPT = "near binary, bounds binary"


def _packed(near: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
    """near and bounds (vector, part, kept) as bytes a vector; bounds are rounded down to half precision."""
    low = np.clip(bounds * (1 - 2.0**-10) - 1e-3, 0, 60_000).astype(np.float16)
    return pd.DataFrame({"near": [x.tobytes() for x in near.astype(np.uint8)], "bounds": [x.tobytes() for x in low]})


def _unpacked(column: pd.Series, parts: int, kind: type, keep: int) -> np.ndarray:
    """The first `keep` of each part. A bound also covers what is cut off behind it."""
    return np.stack([np.frombuffer(x, kind).reshape(parts, -1)[:, :keep] for x in column])


def _first_search(codebooks: np.ndarray, scale: int):
    parts, size = codebooks.shape[:2]

    @F.pandas_udf(KEPT)
    def search(vectors: pd.Series) -> pd.DataFrame:
        numbers = whole_numbers(vectors, parts, scale)
        found = [search_all(numbers[:, p], codebooks[p], max(1, size // 4)) for p in range(parts)]
        return _packed(*(np.stack(side, axis=1) for side in zip(*found)))

    return search("vector")


def _next_search(codebooks: np.ndarray, before: np.ndarray, scale: int):
    parts, size = codebooks.shape[:2]
    moved = np.sqrt(_distances(codebooks, before).astype(np.float64)) * (1 + 1e-9)

    @F.pandas_udf(KEPT)
    def search(vectors: pd.Series, near: pd.Series, bounds: pd.Series) -> pd.DataFrame:
        keep = near.str.len().min() // parts
        numbers, near = whole_numbers(vectors, parts, scale), _unpacked(near, parts, np.uint8, keep).astype(np.int64)
        bounds = _unpacked(bounds, parts, np.float16, keep).astype(np.float64)
        found = [search_near(numbers[:, p], codebooks[p], near[:, p], bounds[:, p], moved[p]) for p in range(parts)]
        near, bounds, depth = (np.stack(side, axis=1) for side in zip(*found))
        keep = min(keep, max(1, size // 8, int(np.quantile(depth, 0.95)) + 1))
        return _packed(near[:, :, :keep], bounds[:, :, :keep])

    return search("vector", "near", "bounds")


def _moved_entries(assigned: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down. Entries without parts stay."""
    parts, size, width = codebooks.shape

    def add_up(batches):
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, size), np.int64)
        for rows in batches:
            if len(rows):
                numbers = whole_numbers(rows["vector"], parts, scale)
                own = _unpacked(rows["near"], parts, np.uint8, 1)[:, :, 0]
                np.add.at(sums, (np.arange(parts), own), numbers)
                np.add.at(counts, (np.arange(parts), own), 1)
        part, entry = np.nonzero(counts)
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})

    added = assigned.select("vector", "near").mapInPandas(add_up, "part int, entry int, n long, sums array<long>")
    totals = added.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width)))
    out = codebooks.copy()
    for part, entry, n, *sums in totals.collect():  # one row an entry
        out[part, entry] = [total // n for total in sums]
    return out


def _code_and_error(codebooks: np.ndarray, scale: int):
    parts = len(codebooks)

    @F.pandas_udf("code binary, error long")
    def finish(vectors: pd.Series, near: pd.Series) -> pd.DataFrame:
        own = _unpacked(near, parts, np.uint8, 1)[:, :, 0]
        error = _distances(whole_numbers(vectors, parts, scale), codebooks[np.arange(parts), own]).sum(axis=1)
        return pd.DataFrame({"code": [x.tobytes() for x in own], "error": error})

    return finish("vector", "near")


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code (one byte a part) and error (squared distance in whole numbers) of each vector, and the codebooks.

    vectors needs vec_id, embedding and label; further columns are ignored. Vectors that are
    null, empty or hold null or non-finite parts are left out, and so are those whose length isn't that of
    the smallest vec_id with a length that can be cut into the parts. Codebooks start as the
    parts of the smallest vec_ids, rows without an id last; with fewer vectors than entries, they are
    that much smaller. Entries are 256 at most. Components beyond 2^27 / scale count as that. An
    empty table gives an empty result and codebooks without entries.
    """
    kind = vectors.schema["label"].dataType.simpleString()
    sound = vectors.where(is_finite_vector(F.col("embedding")) & (F.size("embedding") % parts == 0)).select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector")
    )
    order = [F.asc_nulls_last("vec_id"), "vector"]
    shortest = sound.orderBy(*order).select(F.size("vector")).first()
    if not shortest:
        return vectors.sparkSession.createDataFrame([], f"vec_id long, label {kind}, code binary, error long"), np.zeros((parts, 0, 0), np.int64)
    sound = sound.where(F.size("vector") == shortest[0])
    first = pd.Series([r["vector"] for r in sound.orderBy(*order).limit(entries).collect()])
    codebooks = whole_numbers(first, parts, scale).transpose(1, 0, 2)

    def searched(rows: DataFrame, found) -> DataFrame:
        return session.cut_lineage(rows.select("vec_id", "label", "vector", found.alias("kept")).select("vec_id", "label", "vector", "kept.*"))

    state = searched(sound, _first_search(codebooks, scale))
    for _ in range(rounds):
        before, codebooks = codebooks, _moved_entries(state, codebooks, scale)
        state = searched(state, _next_search(codebooks, before, scale))
    return state.select("vec_id", "label", _code_and_error(codebooks, scale).alias("coded")).select("vec_id", "label", "coded.*"), codebooks


def restored_vectors(codes: np.ndarray, codebooks: np.ndarray, scale: int = 256) -> np.ndarray:
    """Vectors near the originals, from codes (vector, part) and codebooks."""
    return ((codebooks[np.arange(len(codebooks)), codes] + 0.5) / scale).reshape(len(codes), -1)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code of 16 bytes and its error, each label's error, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = session.cut_lineage(coded)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    of_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(small_side(session.cut_lineage(of_label)), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
