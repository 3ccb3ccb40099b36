"""Benchmark passages in training documents, also edited ones.

Rare word n-grams of the test items are the seeds. They leave out a word, so that an
item in which every fourth word was changed still has some. How rare an n-gram is, is
counted over all documents, and judged against the n-grams around it in its item,
so an item or excerpt that many documents hold keeps its seeds. A document that shares seeds
with an item is aligned with it around that place by the Smith-Waterman
algorithm over words, which allows for changed, added and missing words. The
score is the alignment's value over that of a full copy. A long excerpt counts as
found however small its share of the item is.

Items are taken in groups of bounded size, so that a group's seeds fit into
every task however large the benchmark is.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import read_table

WORD = re.compile(r"\w+")
#: The words of a seed, counted from its first; it spans SEED_WORDS words.
SEED_PATTERN = (0, 1, 3)
SEED_WORDS = SEED_PATTERN[-1] + 1
#: Seeds that an item of at least LONG_ITEM words must share with a place; shorter ones need one.
SHARED_SEEDS, LONG_ITEM = 2, 12
#: An n-gram is rare if it is in no more documents than this, or than twice the median of the n-grams around it.
RARE_DOCUMENTS = 10
#: An excerpt of so many words is a find by itself.
EXCERPT_WORDS = 25
#: N-grams that one is judged against: few enough for the middle of an excerpt to be judged by the excerpt alone.
NEARBY = (EXCERPT_WORDS - SEED_WORDS + 1) // 2
MATCH, MISMATCH, GAP = 2, -1, -1
GROUP_CHARS = 20_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def ngram_codes(ids: np.ndarray) -> np.ndarray:
    """A 64-bit code of the seed that begins at each word number; 0 for seeds with an unknown word (-1)."""
    n = len(ids) - SEED_WORDS + 1
    if n < 1:
        return np.empty(0, dtype=np.uint64)
    code, known = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
    for i in SEED_PATTERN:
        part = ids[i : i + n]
        known &= part >= 0
        code = (code ^ part.astype(np.uint64)) * MIX
        code ^= code >> np.uint64(31)
    return np.where(known, code, np.uint64(0))


@dataclass
class Items:
    """Test items as word numbers, and the place of every n-gram that can be a seed."""

    vocabulary: dict[str, int]
    item_ids: list[int]
    words: list[np.ndarray]
    codes: np.ndarray  # sorted
    owners: np.ndarray  # of each code: the item's position in the lists
    offsets: np.ndarray  # of each code: where it begins in the item

    def number(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(-1)), dtype=np.int64, count=len(words))

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in a document and in `codes` where they agree; for repeated codes the first."""
        found = ngram_codes(ids)
        at = np.flatnonzero(found)
        if not len(at) or not len(self.codes):
            return at[:0], at[:0]
        place = np.minimum(np.searchsorted(self.codes, found[at]), len(self.codes) - 1)
        equal = self.codes[place] == found[at]
        return at[equal], place[equal]


def index_items(rows: list[tuple[int, str]]) -> Items:
    """Every n-gram of the items (item_id, text). Items of fewer words than a seed are indexed by nothing."""
    vocabulary: dict[str, int] = {}
    words = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)], dtype=np.int64) for _, text in rows]
    codes = [ngram_codes(w) for w in words]
    owners = np.repeat(np.arange(len(rows)), [len(c) for c in codes])
    offsets = np.concatenate([np.arange(len(c)) for c in codes] or [np.empty(0, int)])
    flat = np.concatenate(codes or [np.empty(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    return Items(vocabulary, [i for i, _ in rows], words, flat[order], owners[order], offsets[order])


def count_documents(docs: DataFrame, items: Items) -> np.ndarray:
    """For each code of `items`, the number of documents that hold it."""

    def run(batches):
        counts = np.zeros(len(items.codes), dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[np.unique(items.hits(items.number(words_of(text)))[1])] += 1
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"place": found, "n": counts[found]})

    totals = docs.select("text").mapInPandas(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(items.codes), dtype=np.int64)
    counts[totals["place"].to_numpy(int)] = totals["n"].to_numpy(int)
    return counts[np.searchsorted(items.codes, items.codes)]  # repeated codes share the first one's count


def rare_seeds(items: Items, counts: np.ndarray) -> Items:
    """`items` with its rare n-grams only."""
    order, usual = np.lexsort((items.offsets, items.owners)), np.zeros(len(counts))
    if len(counts):
        nearby = pd.Series(counts[order]).groupby(items.owners[order]).rolling(NEARBY, center=True, min_periods=1)
        usual[order] = nearby.median().to_numpy(float)
    rare = counts <= np.maximum(RARE_DOCUMENTS, 2 * usual)
    return Items(items.vocabulary, items.item_ids, items.words, items.codes[rare], items.owners[rare], items.offsets[rare])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Value of the best local alignment and the place in the passage where it ends."""
    steps = -GAP * np.arange(len(item) + 1)
    above, best, end = np.zeros(len(item) + 1), 0.0, 0
    for at, word in enumerate(passage):
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(item == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(row + steps) - steps  # gaps along the item
        if (top := row.max()) > best:
            best, end = float(top), at + 1
        above = row
    return best, end


def is_excerpt(score: float, length: int, min_score: float) -> bool:
    """Whether an alignment over `length` words is long and close enough; EXCERPT_WORDS equal words always are at 0.5."""
    return length >= EXCERPT_WORDS and score >= min_score * MATCH * min(length, MATCH * EXCERPT_WORDS)


def find_items(text: str | None, seeds: Items, min_score: float) -> list[tuple[int, float, int, int]]:
    """(item_id, score, first word, word after the last) of the best place of each item found in a text."""
    ids = seeds.number(words_of(text))
    at, place = seeds.hits(ids)
    starts: dict[int, Counter[int]] = {}
    for position, first in zip(at.tolist(), place.tolist()):
        code = seeds.codes[first]
        while first < len(seeds.codes) and seeds.codes[first] == code:  # every item with this seed
            starts.setdefault(int(seeds.owners[first]), Counter())[position - int(seeds.offsets[first])] += 1
            first += 1
    found = []
    for owner, begins in starts.items():
        item = seeds.words[owner]
        slack, windows, needed = len(item) // 3 + SEED_WORDS, [], SHARED_SEEDS if len(item) >= LONG_ITEM else 1
        if begins.total() < needed:
            continue
        for begin in sorted(begins):
            low, high = max(0, begin - slack), begin + len(item) + slack
            if windows and low <= windows[-1][1]:
                windows[-1][1] = high
                windows[-1][2] += begins[begin]
            else:
                windows.append([low, high, begins[begin]])
        places = []
        for low, high, shared in windows:
            if shared < needed:
                continue
            score, end = align(item, ids[low:high])
            if score >= min_score * MATCH * min(len(item), EXCERPT_WORDS):
                _, length = align(item[::-1], ids[low : low + end][::-1])
                if score >= min_score * MATCH * len(item) or is_excerpt(score, length, min_score):
                    places.append((score, low + end - length, low + end))
        if places:
            score, first, end = max(places)
            found.append((seeds.item_ids[owner], score / (MATCH * len(item)), first, end))
    return found


def benchmark_seeds(docs: DataFrame, benchmark: DataFrame) -> list[Items]:
    """The seeds of all items of benchmark (item_id, text), in groups of about GROUP_CHARS characters."""
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    groups = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS
    out = []
    for group in range(groups):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        items = index_items([tuple(r) for r in part])
        out.append(rare_seeds(items, count_documents(docs, items)))
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """doc_id, item_id, score, first_word and end_word of each item found in a document.

    An item is found where the alignment has `min_score` of the value of a copy of
    the item, or of its own part of the item if that is an excerpt of 25 words or more.

    docs: doc_id, text. benchmark: item_id, text. Null and empty texts match
    nothing, nor do items of fewer than four words. Repeated rows of docs repeat
    their matches; rows without an id keep theirs with a null. Other columns are ignored.
    """

    def search(seeds: Items):
        def run(batches):
            for batch in batches:
                rows = [
                    (doc_id, *match) for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"])
                    for match in find_items(text, seeds, min_score)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "first_word", "end_word"]).astype({"doc_id": "Int64"})

        return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
            run, "doc_id long, item_id long, score double, first_word int, end_word int"
        )

    return reduce(DataFrame.unionByName, [search(seeds) for seeds in benchmark_seeds(docs, benchmark)])


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def _holds_item(seeds: Items, min_score: float):
    @F.pandas_udf("boolean")
    def leaked(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(find_items(text, seeds, min_score)) for text in texts], dtype=bool)

    return leaked


def keep_unseen(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """docs without the documents that hold a benchmark passage."""
    for seeds in benchmark_seeds(docs, benchmark):
        docs = docs.where(~_holds_item(seeds, min_score)("text"))
    return docs
