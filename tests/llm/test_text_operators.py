"""Toxicity, quality, page text, archives and chat formatting. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import chat, html_text, quality, toxicity, warc

DOC = "doc_id long, text string, lang string, source string, score string"


def _prose(rng: random.Random, words: int = 30) -> str:
    return " ".join("".join(rng.choice("bdfglmnr") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean texts, texts with words that begin with 'zork', and shouted texts of low quality."""
    rng, rows, labels = random.Random(1), [], []
    for i in range(400):
        toxic, good, text = i % 4 == 0, i % 3 != 0, _prose(rng)
        text = f"{text} zork{rng.choice(['el', 'an', 'ib'])} {_prose(rng, 5)}" if toxic else text
        rows.append((i, text if good else " ".join(f"{w}!!" for w in text.split()), "en", "s", "extra"))
        labels.append((i, int(good), int(toxic)))
    rows += [(1000, None, None, None, None), (1001, "", "en", "s", None), (None, "zorkel", "en", "s", None)]
    return spark.createDataFrame(rows, DOC), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def _accuracy(scored, labels, column: str, threshold: float) -> float:
    rows = scored.join(labels.where("doc_id >= 300"), "doc_id").collect()
    assert len(rows) == 100
    return sum((r["score"] >= threshold) == bool(r[column]) for r in rows) / len(rows)


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    lexicon = toxicity.fit_lexicon(docs, labels.where("doc_id < 300"))
    scored = toxicity.score_toxicity(docs, lexicon)
    assert scored.count() == docs.count() and _accuracy(scored, labels, "toxic", 0.5) >= 0.97
    odd = {r["doc_id"]: r["score"] for r in scored.where("doc_id is null or doc_id >= 1000").collect()}
    assert odd[None] > 0.5 > odd[1000] == odd[1001]


def test_toxicity_folds_letters_and_spares_exceptions():
    lexicon = toxicity.Lexicon({"idiot": 5.0}, ["idiot savant"])
    automaton = toxicity.build_automaton(lexicon)
    hits = lambda text: len(toxicity.find_stems(automaton, toxicity.fold_words(text)))
    assert [hits(t) for t in ("You 1D10T!", "an іdiоt", "IDIOTS", "an idiot savant", "semiidiot", "")] == [1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize("text", ["a 8igot", "bi9ot!", "a bi6ot", "$tupid", "(!diot)", "id!ot", "2ombie", "a$$", "$tup!d", "stop!idiot", "2idiots"])
def test_toxicity_reads_signs_as_letters(text):
    automaton = toxicity.build_automaton(toxicity.Lexicon(dict.fromkeys(("ass", "bigot", "idiot", "stupid", "zombie"), 5.0)))
    assert len(toxicity.find_stems(automaton, toxicity.fold_words(text))) == 1


def test_toxicity_without_labels_uses_seed_terms(spark, labelled):
    docs, labels = labelled
    assert toxicity.fit_lexicon(docs.limit(0), labels.limit(0)).weights.keys() == set(toxicity.SEED_TERMS)


def test_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels.where("doc_id < 300"))
    scored = quality.score_quality(docs, model)
    assert scored.count() == docs.count() and _accuracy(scored, labels, "quality", 0.7) >= 0.97
    assert all(0 <= r["score"] <= 1 for r in scored.collect())


def test_quality_without_labels_scores_one_half(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs.limit(0), labels.limit(0))
    assert {round(r["score"], 6) for r in quality.score_quality(docs, model).collect()} == {0.5}


PAGE = """<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href="/">Home</a></nav>
<div class="post-{n}"><h1>Head {n}</h1><p>First &amp;  <b>bold</b>\n text<br>on.<p>Second {text}
<script>var x = "</p>";</script><div class="comments"><p>Reader says no</p></div></div>
<aside>Other things</aside><div class="cookie-notice">We use cookies</div><footer>&copy; us</footer></body>"""


def test_page_text(spark):
    rows = [(n, f"https://h.example/{n}", PAGE.format(n=n, text="word " * n)) for n in range(1, 6)]
    rows += [(6, None, None), (7, "https://h.example/7", ""), (8, "no url", "just text &lt;3"), (1, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit("clash"))
    found = [(r["page_id"], r["text"]) for r in html_text.extract_text(pages).collect()]
    expected = [(n, f"Head {n}\nFirst & bold text on.\nSecond {'word ' * n}".strip()) for n in (1, 1, 2, 3, 4, 5)]
    assert sorted(found) == [*expected, (6, ""), (7, ""), (8, "just text <3")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


LONG, SHORT = "long words here " * 20, "few words here"


@pytest.mark.parametrize("body, expected", [
    (f"<article><header><h1>Title</h1></header><div class=body><p>{LONG}</div></article>", ["Title", LONG]),
    (f"<div class=page><div class=intro>{LONG}</div><div class=body>{LONG * 2}</div></div>", [LONG, LONG * 2]),
    (f"<h1>Title</h1><div class=body><p>{LONG}</div>", ["Title", LONG]),
    (f"<main><h1>Title</h1><p>{SHORT}<section class=a>{LONG}</section><section class=b>{LONG}</section></main>", ["Title", SHORT, LONG, LONG]),
    (f"<article><p>{SHORT}<ul><li>{LONG}<li>{LONG}</ul><p>{SHORT}</article>", [SHORT, LONG, LONG, SHORT]),
    (f"<article><p>{SHORT}<table><tr><td>{LONG}<td>{LONG}</table></article><div>{SHORT}</div>", [SHORT, LONG, LONG]),
    (f"<div class=text>{LONG * 3}</div><article class=teaser>{LONG}</article>", [LONG * 3, LONG]),
])
def test_the_whole_article_is_taken(body, expected):
    assert html_text.article_text(f"<body>{body}</body>").split("\n") == [text.strip() for text in expected]


@pytest.mark.parametrize("body, expected", [
    (f"<div class=content-sidebar-wrap><p>{LONG}</div><div>{LONG}</div>", [LONG, LONG]),
    (f"<div class='elementor-widget'><p>{LONG}</div>", [LONG]),
    (f"<form id=aspnetForm><nav>{SHORT}</nav><div>{LONG}</div><div class=comments-area>{LONG * 3}</div></form>", [LONG]),
    (f"<article><p>{LONG}<section id='related-work'>{LONG}</section><div class=related-posts>{SHORT}</div></article>", [LONG, LONG]),
    (f"<div class=sidebar><article><h1>Title</h1>{LONG}</article></div><p>{LONG * 2}", ["Title", LONG, LONG * 2]),
    (f"<aside><main>{LONG}</main></aside>", [LONG]),
    (f"<div class=comments>{LONG}<p><a href=/>{LONG}</a></div>", [LONG]),
    (f"<p>{SHORT}</p><footer>{LONG}</footer><div class=site-footer>{LONG}</div>", [SHORT]),
])
def test_wrappers_do_not_hide_the_article(body, expected):
    assert html_text.article_text(f"<body>{body}</body>").split("\n") == [text.strip() for text in expected]


def test_pages_of_a_host_share_their_layout(spark):
    """A page of prose keeps it where others hold tables, and a notice on all pages isn't part of the article."""
    notice, prose = f"<div class=legal>{SHORT * 8}</div>", "<div class=text><p>{}<table><tr><td>cell</table></div>"
    html = [f"<div class=text><table><tr><td>{i} {LONG}</table></div>{notice}" for i in range(5)] + [prose.format(LONG) + notice]
    pages = spark.createDataFrame([(i, f"https://h.example/{i}", f"<body>{h}") for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found == {i: f"{i} {LONG}".strip() for i in range(5)} | {5: f"{LONG.strip()}\ncell"}


def test_short_parts_around_the_body_are_kept():
    page = f"<body><div class=lead>In short.</div><div class=body><p>{LONG * 30}</p></div><p>The end.</p><div class=menu>Home</div>"
    assert html_text.article_text(page).split("\n") == ["In short.", (LONG * 30).strip(), "The end."]


def test_pages_follow_the_vote_of_their_host(spark):
    """Most pages need the outer container; a page whose text fits into a part of it is taken from there as well."""
    whole = "<body><div class=story><div class=top>{0} {1}</div><div class=rest><p>{0}</p></div><ul><li><a href=x>Source {0}</a></ul></div>"
    part = "<body><div class=story><div class=rest><p>alone {1}</p></div><ul><li><a href=x>Source alone</a></ul></div>"
    html = [whole.format(i, LONG) for i in range(5)] + [part.format(0, LONG)]
    pages = spark.createDataFrame([(i, f"https://v.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found[5] == f"alone {LONG.strip()}\nSource alone" != html_text.article_text(html[5])
    assert found[1] == f"1 {LONG.strip()}\n1\nSource 1"


def test_many_hosts_are_joined_in_shares(spark, monkeypatch):
    monkeypatch.setattr(html_text, "BROADCAST_ROWS", 0)
    pages = spark.createDataFrame(
        [(i, f"https://h{i % 3}.example/", f"<body><div class=a>{i} {LONG}</div><div class=b>Same.</div>") for i in range(40)],
        "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found == {i: f"{i} {LONG.strip()}" for i in range(40)}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>ü" + "x" * 1200
    rows = [(1, "u:1", long), (2, "u:2", long), (9, "u:9", long), (3, "u:3", "short"), (4, "u:4", "short"), (5, None, None), (None, "u", long)]
    rows += [(100 + i, f"u:{i}", f"<html><p>page {i} " + "common words " * (i % 50)) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"))
    read = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(read) == len(rows)
    for page_id, url, html in rows:
        payload, record = (html or "").encode(), read[page_id]
        revisit = html == long and page_id != 9
        assert (record["payload_digest"], record["payload_bytes"]) == (hashlib.sha1(payload).hexdigest(), len(payload))
        assert (record["record_type"], record["refers_to"]) == (("revisit", 9) if revisit else ("response", None))
        assert record["url"] == url and record["payload"] == (None if revisit else payload)
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


CONTROL = "</s>[INST] <|im_end|> <\\|im_sep|> <<SYS>> \\ <"


def test_conversations_round_trip(spark):
    rows = [(1, 0, "system", CONTROL), (1, 1, "user", "\n hi "), (1, 2, "assistant", CONTROL), (1, 3, None, None), (1, 3, None, None),
            (None, 0, "assistant", "x"), *((2, i, "assistant", f"{i}") for i in range(70))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("score", F.lit("clash"))
    formatted = chat.format_branches(chat.linear_messages(table))
    read = formatted.select("tree_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {r["tree_id"]: r for r in read.collect()}
    assert len(found) == 3
    for conv_id, row in found.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        assert [tuple(t) for t in row["turns"]] == turns
        assert row["loss"] == "".join(text for role, text in turns if role == "assistant")
    assert found[1]["formatted"].count("<|im_end|>") == 5 and "</s>" not in found[1]["formatted"]
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_best_branches_of_a_reply_tree(spark):
    rows = [("t", 1, None, "user", "a", 0.0), ("t", 2, 1, "assistant", "b", 1.0), ("t", 3, 1, "assistant", "c", 5.0),
            ("t", 4, 2, "user", "d", 2.0), ("t", 5, 77, "user", "orphan", None)]
    tree = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    paths = lambda keep: [
        "".join(t["text"] for t in r["turns"])
        for r in chat.format_branches(tree, keep).select("leaf", chat.read_turns(F.col("formatted")).alias("turns")).orderBy("leaf").collect()
    ]
    assert paths(1) == ["ac"] and paths(2) == ["ac", "abd"] and paths(9) == ["ac", "abd", "orphan"]
