"""Inputs that once gave wrong results or never ended. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import chat, decontamination, embedding_dedup, mixing, toxicity, warc

DOC = "doc_id long, text string, lang string, source string"


def test_messages_that_answer_each_other_in_a_circle(spark):
    """3 -> 5 -> 4 -> 3 with 6 below it, a message that answers itself, and a plain tree beside them."""
    rows = [("a", 3, 5), ("a", 5, 4), ("a", 4, 3), ("a", 6, 4), ("b", 7, 7), ("b", 8, 7), ("c", 1, None), ("c", 2, 1)]
    messages = spark.createDataFrame([(*r, "user", f"m{r[1]}", 1.0) for r in rows],
                                     "tree_id string, message_id long, parent_id long, role string, text string, score double")
    found = {r["tree_id"]: [t["text"] for t in r["turns"]] for r in chat.format_branches(messages).select(
        "tree_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {"a": ["m3", "m4", "m5"], "b": ["m7", "m8"], "c": ["m1", "m2"]}


def test_one_id_under_several_vectors(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 1), (2, [1.0, 0.01], 0), (3, [0.01, 1.0], 1), (4, [1.0, 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(tuple(r)[:3] for r in embedding_dedup.near_duplicate_vectors(table).collect())
    assert found == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 0, 4)]


@pytest.mark.parametrize("chunk_rows", [40, 4096])
def test_vectors_in_several_chunks_match_brute_force(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(embedding_dedup, "CHUNK_ROWS", chunk_rows)
    rng = np.random.default_rng(8)
    base = rng.standard_normal((150, 24))
    vectors = np.concatenate([base, base + 0.25 * rng.standard_normal((150, 24))])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert links.sum() > 50 and [found[i] for i in range(300)] == links.tolist()


def test_groups_of_weight_zero_are_left_out(spark):
    docs = spark.createDataFrame([(i, "x" * 400, "en" if i % 2 else "de", "s") for i in range(200)], DOC)
    taken = mixing.mix_documents(docs, budget_share=0.25, weights={"lang": {"de": 0}}).groupBy("lang").agg(F.sum("tokens")).collect()
    assert [tuple(r) for r in taken] == [("en", 5000)]
    assert mixing.mix_documents(docs, weights={"lang": {"de": 0, "en": 0}}).count() == 0


def test_documents_without_ids_are_mixed_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"{i:03} " * 100, "en", "s") for i in range(100)], DOC)
    assert mixing.mix_documents(docs, budget_share=0.5, max_epochs=1).count() == 50


def test_very_long_texts_are_searched_in_proportion():
    lexicon = toxicity.Lexicon({"zork": 2.0}, ["zork garden"])
    automaton = toxicity.build_automaton(lexicon)
    words = ["zork", "garden", "zorky", "day"] * 250_000
    began = time.process_time()
    hits = toxicity.find_stems(automaton, words)
    assert len(hits) == 250_000 and time.process_time() - began < 30


def test_labels_outweigh_built_in_terms(spark):
    rows = [(i, "the moron field is vast" if i < 200 else "zork zork") for i in range(230)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= 200).cast("int").alias("toxic"))
    lexicon = toxicity.fit_lexicon(docs, labels)
    assert "moron" not in lexicon.weights and "idiot" in lexicon.weights


@pytest.mark.parametrize("share", [0.1, 0.2, 0.25])
def test_most_edited_copies_are_found(spark, share):
    rng = random.Random(int(share * 100))
    words = lambda n: ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]
    items = [words(rng.randint(15, 60)) for _ in range(120)]
    changed = [set(rng.sample(range(len(item)), int(share * len(item)))) for item in items]
    edited = [[words(1)[0] if i in places else w for i, w in enumerate(item)] for item, places in zip(items, changed)]
    docs = [(i, " ".join(words(80) + e + words(80)), "en", "s") for i, e in enumerate(edited)]
    docs += [(1000 + i, " ".join(words(200)), "en", "s") for i in range(100)]
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(spark.createDataFrame(docs, DOC), bench).collect()
    assert all(r["doc_id"] == r["item_id"] for r in found) and len(found) >= 0.9 * len(items)


def test_an_item_with_every_fourth_word_changed_is_found(spark):
    item = [f"w{i}" for i in range(40)]
    text = " ".join("other" if i % 4 == 3 else w for i, w in enumerate(item))
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontamination.find_benchmark_passages(spark.createDataFrame([(5, text, "en", "s")], DOC), bench).count() == 1


def test_archives_end_at_their_size(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, f"u:{i}", "".join(rng.choices("abcdefghijklmnop", k=4000))) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "a"), archive_bytes=50_000)
    sizes = [os.path.getsize(tmp_path / "a" / f) for f in os.listdir(tmp_path / "a") if f.startswith("part-")]
    assert len(sizes) > 5 and max(sizes) < 50_000 + 4000 + 65_536 + 1000
    assert {r["page_id"]: r["payload"].decode() for r in warc.read_archives(spark, str(tmp_path / "a")).collect()} == {i: h for i, _, h in rows}
