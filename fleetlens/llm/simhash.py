"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each bit that is set in over half of the hashes of
a text's word shingles, so similar texts have fingerprints with few differing
bits. Documents with equal fingerprints are one class from the start, and only
classes are compared.

Pairs are found by the pigeonring principle. The 64 bits are cut into a ring of
`max_bits + 1` segments. If two fingerprints differ in at most `max_bits` bits,
there is a segment from which every chain of 1, 2, 3, ... segments has at most
its proportional share of the differences, rounded down. So the first segment
of the chain is equal, and the first two together differ in at most one bit.
Then one half of the second segment is equal as well: first segment and half
make a key to join on. Pairs with equal keys must have a whole chain within
the budgets before their full distance is counted.

A key that very many classes share would give too many pairs. Its classes are
linked through their neighbours instead: two fingerprints are at most two bits
apart exactly if flipping at most one bit in each can make them equal, and all
that meet in one such point are linked to its smallest. That is exact as well.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from fleetlens import session
from fleetlens.llm.common import over_batches
from fleetlens.llm.components import connected_components
from fleetlens.sources.tables import read_table

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
HASHES_AT_ONCE = 200_000
#: Classes under one key that are compared pair by pair; more are linked through their neighbours.
PAIRED_CLASSES = 32


def row_hash() -> Column:
    """Tells the rows of a table apart, but for exact repeats."""
    return F.xxhash64("doc_id", "text")


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed integer; 0 for a text without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        part = words[start : start + HASHES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.frombuffer(b"".join([xxh64_digest(s, SEED) for s in shingles]), dtype=np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, row_hash and fingerprint (both longs) of every row of docs (doc_id, text)."""

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        prints = [fingerprint(text, shingle_words) for text in batch["text"]]
        return pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "row_hash": batch["row_hash"], "fingerprint": prints})

    rows = docs.select(F.col("doc_id").cast("long"), "text", row_hash().alias("row_hash"))
    return rows.mapInPandas(over_batches(run), "doc_id long, row_hash long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _bits(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def _keys(value: Column, max_bits: int) -> Column:
    """Join keys: for each segment, the segment with either half of the next one."""
    ring, out = _segments(max_bits), []
    for i, (start, width) in enumerate(ring):
        after, size = ring[(i + 1) % len(ring)]
        half = size // 2
        for j, (a, w) in enumerate(((after, half), (after + half, size - half))):
            out.append(F.struct(F.lit(2 * i + j).alias("part"), _bits(value, start, width).alias("a"), _bits(value, a, w).alias("b")))
    return F.array(*out)


def _chain(difference: Column, max_bits: int) -> Column:
    """Whether some segment starts chains of every length with differences within their share."""
    ring = _segments(max_bits)
    counts = [F.bit_count(_bits(difference, start, width)) for start, width in ring]

    def whole(i: int) -> Column:
        sums = [reduce(Column.__add__, [counts[(i + k) % len(ring)] for k in range(length)]) for length in range(1, len(ring) + 1)]
        return reduce(Column.__and__, [s <= length * max_bits // len(ring) for length, s in enumerate(sums, 1)])

    return reduce(Column.__or__, [whole(i) for i in range(len(ring))])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (one column, fingerprint) at most two bits apart.

    Not every such pair is returned, but any two are joined by a chain of links.
    """
    max_bits = 2
    value = F.col("fingerprint")
    keyed = session.cut_lineage(prints.select(value, F.explode(_keys(value, max_bits)).alias("key")).select("fingerprint", "key.*"))
    key = ["part", "a", "b"]
    sizes = keyed.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    few = keyed.join(sizes.where(f"n <= {PAIRED_CLASSES}"), key, "left_semi")
    other = few.select(*key, value.alias("other"))
    difference = value.bitwiseXOR(F.col("other"))
    pairs = few.join(other, key).where(value < F.col("other")).where(_chain(difference, max_bits))
    pairs = pairs.where(F.bit_count(difference) <= max_bits).select("fingerprint", "other")

    crowded = keyed.join(sizes.where(f"n > {PAIRED_CLASSES}"), key, "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    points = crowded.select(value, F.explode(flips).alias("flip")).select(value, value.bitwiseXOR(F.col("flip")).alias("point"))
    least = points.groupBy("point").agg(F.min("fingerprint").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    around = points.join(least, "point").where("fingerprint <> other").select("fingerprint", "other")
    return pairs.unionByName(around).distinct()


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, row_hash, fingerprint, component and component_id of every row of docs (doc_id, text).

    Two documents are linked when their fingerprints differ in at most two bits;
    component_id is the smallest doc_id that links lead to. Null and empty texts
    share the fingerprint 0. Repeated rows stay. Rows without an id are grouped
    like others; component_id is null if no row of the component has an id.
    """
    rows = session.cut_lineage(add_fingerprints(docs, shingle_words))
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(fingerprint_links(classes.select("fingerprint")))
    classes = classes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    classes = classes.withColumn("component", F.coalesce("component", "fingerprint"))
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = session.cut_lineage(classes.join(named, "component").select("fingerprint", "component", "component_id"))
    return rows.join(classes, "fingerprint")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, fingerprints in hexadecimal digits."""
    found = group_near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """docs with one row of each near-duplicate component: the one with the smallest doc_id.

    Of different texts under that id one stays, and so does one of exactly repeated
    rows. Rows without an id stay only in components where no row has one.
    """
    found = group_near_duplicates(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash"))["row_hash"]
    chosen = found.groupBy("component").agg(first.alias("chosen_hash"))
    copies = found.groupBy("row_hash").agg(F.count("*").alias("n"))
    chosen = session.cut_lineage(chosen.join(copies, F.col("chosen_hash") == F.col("row_hash")).select("chosen_hash", "n"))
    same = row_hash() == F.col("chosen_hash")
    once = docs.join(chosen.where("n = 1"), same, "left_semi")
    repeated = docs.join(chosen.where("n > 1"), same, "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))
