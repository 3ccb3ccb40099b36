"""Near-duplicates, decontamination, mixing and sharding against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import components, decontamination, embedding_dedup, mixing, sharding, simhash

DOC = "doc_id long, text string, lang string, source string"


def _components(n: int, linked) -> list[int]:
    """The smallest position reachable from each of n positions; linked(i, j) tells whether two are linked."""
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *(root[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == root:
            break
        root = new
    return root


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (200, 201)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_fingerprint_links_match_brute_force(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(63) for _ in range(60)}
    prints |= {p ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for p in list(prints)[:30]}
    prints |= {5 ^ (1 << i) ^ (1 << j) for i in range(40, 52) for j in range(40, 52)}  # more under one key than are paired
    prints = sorted(prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = dict(map(tuple, components.connected_components(links).collect()))
    root = _components(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert [found.get(p, p) for p in prints] == [prints[r] for r in root]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(4, text), (2, text.upper()), (2, text.upper()), (3, "other words here entirely"), (None, text), (5, None), (6, ""), (None, "alone without id")]
    docs = spark.createDataFrame([(*r, "en", "s") for r in rows], DOC)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.select("doc_id", F.coalesce("text", F.lit("-")).alias("text")).collect()) == [
        (0, "alone without id"), (2, text.upper()), (3, "other words here entirely"), (5, "-")]
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base, base + 0.15 * rng.standard_normal((30, 16)), base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 30 % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(110, rows[0][1], None), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("copies", F.lit("clash"))
    found = {r["vec_id"]: tuple(r)[1:] for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & ~np.eye(len(unit), dtype=bool)
    near &= np.equal.outer(np.arange(len(unit)) % 30 % 2, np.arange(len(unit)) % 30 % 2)
    root = _components(len(unit), lambda i, j: near[i, j])
    assert len(found) == len(rows) and near.sum() > 20
    assert all(found[i] == (near[i].sum(), root[i], root[i] == i) for i in range(len(unit)))
    assert all(found[i] == (0, i, True) for i in (*range(100, 106), 110)) and found[None][0] == 0
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_benchmark_passages_are_found(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    item, other, edited = words(30), words(30), None
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    docs = [(1, words(200) + item + words(9)), (2, words(50) + edited + words(50)), (3, words(300)), (4, item[:8] + words(90)), (5, [])]
    table = spark.createDataFrame([(i, " ".join(w).upper(), "en", "s") for i, w in docs] + [(6, None, None, None)], DOC)
    bench = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_benchmark_passages(table, bench).collect()}
    assert found.keys() == {(1, 10), (2, 10)}
    assert (found[1, 10]["score"], found[1, 10]["first_word"], found[1, 10]["end_word"]) == (1.0, 200, 230)
    assert [r["doc_id"] for r in decontamination.keep_unseen(table, bench).orderBy("doc_id").collect()] == [3, 4, 5, 6]
    assert decontamination.find_benchmark_passages(table, bench.limit(0)).count() == 0


def test_excerpts_of_long_items_are_found(spark):
    """Also one that many documents quote, while the rest of the item is in none."""
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    item = words(600)
    edited = [w if i % 7 else "changed" for i, w in enumerate(item[400:440])]
    docs = [words(40) + item[100:350] + words(40), words(9) + edited + words(9), words(60) + item[:12] + words(60)]
    docs += [words(30) + item[500:525] + words(30) for _ in range(40)]
    table = spark.createDataFrame([(i, " ".join(w), "en", "s") for i, w in enumerate(docs)], DOC)
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_benchmark_passages(table, bench).collect()}
    assert found.keys() == {0, 1, *range(3, 43)}
    assert found[0]["first_word"] <= 40 and found[0]["end_word"] >= 290 and 0.41 < found[0]["score"] < 0.43
    assert [r["doc_id"] for r in decontamination.keep_unseen(table, bench).collect()] == [2]


def test_alignment_matches_the_plain_recurrence():
    rng = np.random.default_rng(4)
    for _ in range(30):
        a, b = rng.integers(0, 4, 9), rng.integers(0, 4, 14)
        h = np.zeros((len(b) + 1, len(a) + 1))
        for i in range(1, len(b) + 1):
            for j in range(1, len(a) + 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (2 if a[j - 1] == b[i - 1] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert decontamination.align(a, b)[0] == h.max()


def test_shortages_go_to_siblings_first(spark):
    leaves = [("short", "en", "a", 10), ("short", "en", "b", 1000), ("short", "de", "c", 1000), ("long", "en", "d", 1000)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    found = {r["source"]: r["budget"] for r in mixing.leaf_budgets(table, 400.0, 1, {}).collect()}
    assert found == {"a": 10.0, "b": 90.0, "c": 100.0, "d": 200.0}
    found = {r["source"]: r["budget"] for r in mixing.leaf_budgets(table, 2600.0, 1, {}).collect()}
    assert found == {"a": 10.0, "b": 790.0, "c": 800.0, "d": 1000.0}


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, "x" * 400, "en" if i % 10 else "de", "s") for i in range(500)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, DOC).withColumn("epoch", F.lit("clash"))
    taken = mixing.mix_documents(docs, budget_share=0.5, max_epochs=3, weights={"lang": {"en": 1.0, "de": 1.0}})
    tokens = {r["lang"]: r["t"] for r in taken.groupBy("lang").agg(F.sum("tokens").alias("t")).collect()}
    assert tokens == {"de": 12_500, "en": 12_500} or tokens == {"de": 12_500, "en": 12_500, None: 0}
    epochs = Counter(r["doc_id"] for r in taken.where("lang = 'de'").collect())
    assert len(epochs) == 50 and set(epochs.values()) == {2, 3}
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_permutation_is_a_bijection():
    for size in (1, 2, 3, 17, 1000, 4097):
        places = sharding.permute(np.arange(size), size, seed=1)
        assert sorted(places) == list(range(size))
    assert (places != np.arange(size)).mean() > 0.9


def test_shards_are_even_and_reproducible(spark):
    rows = [(i if i % 9 else None, f"text {i // 3}", "en", "s") for i in range(500)] + [(7, None, None, None)] * 3
    docs = spark.createDataFrame(rows, DOC).withColumn("slot", F.lit("clash"))
    read = lambda df: sorted((r["shard"], r["slot"], r["doc_id"] or -1, r["text"] or "") for r in sharding.shard_documents(df, 7).collect())
    found = read(docs)
    sizes = Counter(shard for shard, *_ in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all([slot for s, slot, *_ in found if s == shard] == list(range(n)) for shard, n in sizes.items())
    assert found == read(docs.repartition(13))
    assert sharding.shard_documents(docs.limit(0), 7).count() == 0
