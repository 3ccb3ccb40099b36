"""Near-duplicate embeddings by a range join on parts of rotated vectors.

Vectors are scaled to length one and rotated by a fixed random rotation, which
spreads any difference evenly over the coordinates, and split into blocks. Two
vectors with a cosine of at least c are at most 2 - 2c apart in squared
distance, so in at least one block they are within that budget divided by the
number of blocks. A range join finds those pairs block by block: the vectors of
a label are cut into chunks along the block's first coordinate, and only chunks
closer than the budget allows are compared. The union of what the blocks find
is checked exactly; a pair found by several blocks counts for the first.

Pairs never leave the task that finds them. It returns each vector's number of
links, and one link that keeps connected vectors connected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.llm.common import small_side
from fleetlens.llm.components import connected_components
from fleetlens.sources.tables import read_table

BLOCKS = 4
CHUNK_ROWS = 4096
#: Steps of the first coordinate in which vectors are counted to cut chunks, for each unit of length.
STEPS = 1000
ROWS_AT_ONCE = 512


def rotation(size: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.to_list(), dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # very large and very small numbers keep their precision
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _first_coordinates(batches):
    """Each vector once for each block, with its first coordinate there."""
    for batch in batches:
        for size, rows in batch.groupby(batch["vector"].str.len()):
            turned = unit_vectors(rows["vector"]) @ rotation(size)
            for block, columns in enumerate(np.array_split(np.arange(size), BLOCKS)):
                at = turned[:, columns[0]] if len(columns) else np.zeros(len(rows))
                yield pd.DataFrame({"rep": rows["rep"], "label": rows["label"], "size": size, "block": block, "at": at})


def _close_blocks(left: np.ndarray, right: np.ndarray, budget: float) -> np.ndarray:
    squares = (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1)[None, :] - 2 * left @ right.T
    return squares <= budget


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that links lead to from each of n positions."""
    root = np.arange(n)
    while True:
        before, low = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def _compare(min_cosine: float):
    budget = (2 - 2 * min_cosine + 1e-9) / BLOCKS

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rep", ignore_index=True)
        block, same = int(rows["block"][0]), rows["one"][0] == rows["two"][0]
        unit, copies = unit_vectors(rows["vector"]), rows["copies"].to_numpy(np.int64)
        turned = unit @ rotation(unit.shape[1])
        parts = np.array_split(np.arange(unit.shape[1]), BLOCKS)
        own = rows["chunk"].to_numpy()
        left, right = (np.flatnonzero(own == rows[side][0]) for side in ("one", "two"))
        pairs = []
        for start in range(0, len(left), ROWS_AT_ONCE):
            i = left[start : start + ROWS_AT_ONCE]
            near = _close_blocks(turned[np.ix_(i, parts[block])], turned[np.ix_(right, parts[block])], budget)
            if same:
                near &= i[:, None] < right[None, :]
            if not near.any():
                continue
            near &= unit[i] @ unit[right].T >= min_cosine
            for earlier in parts[:block] if near.any() else ():
                near &= ~_close_blocks(turned[np.ix_(i, earlier)], turned[np.ix_(right, earlier)], budget)
            a, b = np.nonzero(near)
            pairs.append(np.stack([i[a], right[b]]).astype(np.int32))
        a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int32)
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root, linked = _local_roots(len(rows), a, b), links > 0
        ids = rows["rep"].to_numpy()
        return pd.DataFrame({"rep": ids[linked], "links": links[linked].astype(np.int64), "linked_to": ids[root[linked]]})

    return run


def _chunks(spread: DataFrame) -> DataFrame:
    """spread (rep, label, size, block, at) with a chunk: a run of steps with about CHUNK_ROWS rows, or a share of a crowded step."""
    group = ["label", "size", "block"]
    spread = spread.withColumn("step", F.floor(F.col("at") * STEPS))
    counted = spread.groupBy(*group, "step").agg(F.count("*").alias("n"))
    before = F.expr(f"sum(n) over (partition by {', '.join(group)} order by step) - n")
    cuts = counted.select(*group, "step", F.floor(before / CHUNK_ROWS).alias("run"), F.ceil(F.col("n") / CHUNK_ROWS).alias("shares"))
    placed = spread.join(small_side(session.cut_lineage(cuts)), [*group, "step"])
    share = F.when(F.col("shares") == 1, -1).otherwise(F.pmod(F.xxhash64("rep", "block"), "shares"))
    return placed.withColumn("chunk", F.concat_ws(":", "run", F.when(F.col("shares") > 1, F.col("step")), share))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of vectors (vec_id, embedding, label).

    Vectors of one label with a cosine of at least min_cosine are linked, compared
    in double precision. Null or empty vectors, zero vectors, vectors with null or
    non-finite parts, and rows without a label or id link with nothing, nor do
    vectors of different lengths. Equal vectors are compared once and all counted.
    Rows that repeat an id under other vectors or labels are linked each by its own.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding", F.coalesce(
        sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)
    ).alias("sound"))
    reps = session.cut_lineage(
        rows.where("sound").groupBy("label", F.col("embedding").alias("vector"))
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("rep"), "first_id", "label", "copies", "vector")
    )
    kind = reps.schema["label"].dataType.simpleString()
    placed = session.cut_lineage(_chunks(reps.select("rep", "label", "vector").mapInPandas(
        _first_coordinates, f"rep long, label {kind}, size int, block int, at double"
    )))

    group = ["label", "size", "block"]
    spans = placed.groupBy(*group, "chunk").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    other = spans.select(*group, F.col("chunk").alias("two"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    reach = ((2 - 2 * min_cosine + 1e-9) / BLOCKS) ** 0.5
    meetings = spans.join(other, group).where(
        (F.col("chunk") <= F.col("two")) & (F.col("low2") <= F.col("high") + reach) & (F.col("low") <= F.col("high2") + reach)
    ).select(*group, F.col("chunk").alias("one"), "two")
    sides = F.explode(F.array_distinct(F.array("one", "two"))).alias("chunk")
    meetings = session.cut_lineage(meetings.select(*group, "one", "two", sides))

    members = placed.select("rep", *group, "chunk").join(small_side(meetings), [*group, "chunk"]).join(
        reps.select("rep", "copies", "vector"), "rep"
    )
    found = session.cut_lineage(members.groupBy(*group, "one", "two").applyInPandas(
        _compare(min_cosine), "rep long, links long, linked_to long"
    ))
    components = connected_components(found.select("rep", "linked_to"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    placed = reps.join(components.withColumnRenamed("node", "rep"), "rep", "left").withColumn("group", F.coalesce("component", "rep"))
    named = placed.groupBy("group").agg(F.min("first_id").alias("component"))
    classes = placed.drop("component").join(named, "group").join(links, "rep", "left").select(
        F.col("label").alias("of_label"), "vector", F.coalesce("links", F.lit(0)).alias("links"), "copies", "component"
    )
    out = rows.join(classes, F.expr("sound and label = of_label and embedding = vector"), "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
