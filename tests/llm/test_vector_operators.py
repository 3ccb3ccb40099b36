"""Vector codes, nearest neighbours and importance resampling against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import importance, neighbours, vector_codes

VECTOR = "vec_id long, embedding array<float>, label int, near string"
BROKEN = [(900, None, 1), (901, [], 1), (902, [0.5] * 31 + [float("nan")], 2), (903, [None] + [0.5] * 31, 2), (904, [float("inf")] * 32, None)]


def _vectors(count: int, size: int, seed: int = 5) -> list[tuple]:
    """Clustered vectors with repeats and rare labels."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((8, size))
    vectors = (centres[rng.integers(0, 8, count)] + 0.3 * rng.standard_normal((count, size))).astype(np.float32)
    vectors[count // 2 : count // 2 + 20] = vectors[3]
    return [(i, v.tolist(), None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors)]


def _plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, list, list]:
    """Codes, errors and codebooks by looking at every entry in every round, in whole numbers."""
    numbers = [[math.floor(256 * x) for x in vector] for _, vector, _ in rows]
    width = len(numbers[0]) // parts
    cut = [[n[p * width : (p + 1) * width] for p in range(parts)] for n in numbers]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def assign():
        out = []
        for c in cut:
            near = [min((sum((a - b) ** 2 for a, b in zip(c[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)]
            out.append(([k for _, k in near], sum(d for d, _ in near)))
        return out

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [c[p] for c, (code, _) in zip(cut, found) if code[p] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    return [bytes(code) for code, _ in found], [error for _, error in found], books


@pytest.mark.parametrize("count, rounds", [(300, 2), (300, 5), (10, 2)])
def test_codes_equal_a_search_of_all_entries(spark, count, rounds):
    rows = _vectors(count, 32)
    table = spark.createDataFrame([(*r, "x") for r in rows[::-1] + BROKEN], VECTOR)
    coded, books = vector_codes.compress_vectors(table, parts=8, entries=64, rounds=rounds)
    found = {r["vec_id"]: r for r in coded.collect()}
    codes, errors, plain = _plain_codes(rows, 8, 64, rounds)
    assert books.tolist() == plain
    assert [bytes(found[i]["code"]) for i in range(count)] == codes and len(found) == count
    assert [found[i]["error"] for i in range(count)] == errors
    assert [found[i]["label"] for i in range(count)] == [label for *_, label in rows]
    near = vector_codes.restored_vectors(np.array([list(c) for c in codes]), books)
    assert np.abs(near - np.array([v for _, v, _ in rows])).mean() < 0.35


def test_codes_of_very_large_numbers_and_of_no_vectors(spark):
    rows = [(i, [float(2 ** (i % 19)) + j for j in range(4)], 1) for i in range(60)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(*r, "") for r in rows], VECTOR), parts=2, entries=9)
    codes, errors, plain = _plain_codes(rows, 2, 9, 2)
    assert books.tolist() == plain and [(bytes(r["code"]), r["error"]) for r in coded.orderBy("vec_id").collect()] == list(zip(codes, errors))
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(*r, "") for r in BROKEN], VECTOR))
    assert coded.count() == 0 and books.size == 0


def test_neighbours_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROW_BLOCK", (50, 100))
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    rows = _vectors(400, 32) + [(500, [0.0] * 32, 1), (501, [1.0] * 16, 1), (None, [9.0] * 32, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + BROKEN], VECTOR)
    found = neighbours.nearest_vectors(table.where("vec_id % 10 = 0 or vec_id = 501"), table, 7).collect()
    vectors = np.array([v for _, v, _ in rows[:400]])
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    assert len(got) == len(found) == 40 * 7
    for q in range(0, 400, 10):
        products = (vectors[q] * vectors).sum(axis=1)
        best = sorted((-s, i) for i, s in enumerate(products.tolist()) if i != q)[:7]
        assert [got[q, rank] for rank in range(1, 8)] == [(i, -s) for s, i in best]


def test_few_candidates_and_repeated_queries(spark):
    rows = [(1, [1.0, 2.0], 0, ""), (1, [1.0, 2.0], 0, ""), (2, [2.0, 1.0], 0, ""), (3, [-1.0, 0.0], 0, "")]
    table = spark.createDataFrame(rows, VECTOR)
    found = neighbours.nearest_vectors(table.where("vec_id = 1"), table).collect()
    assert [tuple(r) for r in sorted(found)] == [(1, 1, 2, 4.0), (1, 2, 3, -1.0)]
    assert neighbours.nearest_vectors(table.limit(0), table).count() == neighbours.nearest_vectors(table, table.limit(0)).count() == 0


def test_bitplane_sums_equal_plain_sums():
    rng = np.random.default_rng(1)
    gains = rng.integers(-9000, 9000, 500)
    documents = [Counter({str(w).encode(): int(n) for w, n in zip(rng.integers(0, 9999, size), rng.integers(1, 2000, size))}) for size in (0, 1, 700)]
    sums = importance.summed_gains(documents, *importance.gain_planes(gains), 500)
    assert sums.tolist() == [sum(n * int(gains[zlib.crc32(w) % 500]) for w, n in d.items()) for d in documents]


@pytest.mark.parametrize("longest_run", [1, 2])
def test_drawn_documents_equal_a_plain_draw(spark, longest_run):
    words = ["Alpha", "beta", "Äpfel", "gamma7", "x", "delta"]
    texts = [" ".join(words[(i * k) % 6] for k in range(i % 40)) + "!" for i in range(120)] + [None, "", "-- !", "beta " * 5000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7])] * 3 + [(None, texts[39])] * 2
    target = ["beta gamma7 beta", None, "ÄPFEL x"]
    docs = spark.createDataFrame([(*r, "s", 5) for r in rows], "doc_id long, text string, source string, weight int")
    weighed = importance.weigh_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest_run, 100)
    drawn = importance.draw(weighed, 25, 10).collect()

    def runs(text):
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(found), [" ".join(found[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(found) - n + 1)]

    def buckets(texts):
        return Counter(zlib.crc32(r.encode()) % 100 for t in texts for r in runs(t)[1])

    s, t = buckets(text for _, text in rows), buckets(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]

    def expected(doc_id, text):
        found, weight = runs(text), sum(gain[b] * n for b, n in buckets([text]).items())
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return found[0], len(found[1]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))

    plain = sorted((-expected(*r)[3], r[0] is None, r[0] or 0) for r in rows if expected(*r)[0] >= 10)
    limit = 25 * len(plain) // 100
    key = lambda r: (r is None, r or 0)
    assert sorted((r["rank"], r["doc_id"]) for r in drawn if r["rank"]) == [(n, None if null else i) for n, (_, null, i) in enumerate(plain[:limit], 1)]
    assert sorted((key(r["doc_id"]), r["n_words"], r["n_features"], r["weight"], r["score"]) for r in drawn) == sorted((key(r[0]), *expected(*r)) for r in rows)
    assert {"text", "source"} <= set(drawn[0].asDict())


def test_draw_from_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw(importance.weigh_documents(docs, docs)).count() == 0
    some = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    assert [r["rank"] for r in importance.draw(importance.weigh_documents(some, docs)).collect()] == [None] * 3
