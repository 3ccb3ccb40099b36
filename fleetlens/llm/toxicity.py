"""Toxicity scores from a weighted lexicon of word stems.

Texts are folded first: lower case, look-alike letters of other scripts and
digits standing for letters become plain letters, everything else that is not
a letter becomes a space. Signs that can be either are read both ways. One Aho-Corasick automaton then finds every lexicon
stem at the start of a word, and every exception phrase. Stems inside an
exception phrase don't count. The weights found are summed, normalised by the
text's length, and turned into a probability.

The lexicon is learned from labelled documents: stems whose presence goes with
the toxic label, chosen greedily so that each covers toxic documents the
others miss. Phrases that hold a stem but occur in clean documents only become
exceptions.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.llm.common import bounded_sample, id_fold, over_batches
from fleetlens.sources.tables import read_table

#: Look-alike letters of Cyrillic and Greek, and digits and signs read as letters.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a",
}
#: Digits and signs that stand for a letter or part two words; words with them are read both ways.
AMBIGUOUS = {"2": "z", "6": "g", "8": "b", "9": "g", "$": "s", "!": "i"}
#: Weight of a seed term that the labelled documents say nothing about.
SEED_WEIGHT = 4.0
SEED_TERMS = ("idiot", "moron", "stupid", "worthless", "disgusting", "pathetic", "scum", "loser")

STEM_LENGTHS = range(3, 10)
FLUSH_STEMS = 400_000
FRAME_ROWS = 50_000

_FOLD = {ord(k): v for k, v in HOMOGLYPHS.items()}
_FOLD |= {c: " " for c in range(128) if not chr(c).isalpha() and c not in _FOLD}
_FOLD |= {0xFF41 + i: chr(97 + i) for i in range(26)}  # full-width letters
_FOLD |= dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))  # invisible characters
_FOLD_ALL = _FOLD | {ord(k): v for k, v in AMBIGUOUS.items()}
#: An ambiguous sign before a letter or digit, or two dollar signs that end a word.
_SIGNED = re.compile(r"[2689$!](?=[^\W_]|[@$!]+[^\W_])|(?<=[^\W_])\$\$(?!\$)")
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Lexicon:
    """Stem weights, exception phrases, and the logistic curve from strength to probability."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 4.0
    intercept: float = -3.0


def fold_words(text: str | None) -> list[str]:
    """The folded words of a text, then other readings of words with ambiguous signs; none for null."""
    text = (text or "").lower()
    words = text.translate(_FOLD).split()
    if _SIGNED.search(text):
        signed = [word.rstrip("!") for word in text.split() if _SIGNED.search(word) and _LETTER.search(word)]
        words += " ".join(signed).translate(_FOLD_ALL).split()
    return words


def build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for stem, weight in lexicon.weights.items():
        automaton.add_word(f" {stem}", (len(stem) + 1, weight, stem))
    for phrase in lexicon.exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, None, phrase))
    automaton.make_automaton()
    return automaton


def find_stems(automaton: ahocorasick.Automaton, words: list[str]) -> list[tuple[int, float, str]]:
    """(offset, weight, stem) of each stem outside exception phrases, in the words joined by spaces."""
    if not len(automaton):
        return []
    found = [(end - size + 1, end, weight, key) for end, (size, weight, key) in automaton.iter(f" {' '.join(words)} ")]
    spared = sorted((start, end) for start, end, weight, _ in found if weight is None)
    starts, ends = [start for start, _ in spared], list(accumulate((end for _, end in spared), max))
    return [
        (start, weight, key) for start, end, weight, key in found
        if weight is not None and not ((before := bisect_right(starts, start)) and end <= ends[before - 1])
    ]


def strength(hits: list[tuple[int, float, str]], n_words: int) -> float:
    """Summed weights over a slowly growing function of the length, on a log scale."""
    return math.log1p(sum(w for _, w, _ in hits) / (1 + math.log1p(n_words / 100)))


def _stems(words: list[str]) -> set[str]:
    return {w[:k] for w in set(words) for k in STEM_LENGTHS if len(w) >= k}


def _count_stems(batches):
    """(stem, toxic documents, clean documents), summed within the task as far as memory allows."""
    counts = {0: Counter(), 1: Counter()}

    def rows():
        keys = list(counts[0].keys() | counts[1].keys())
        for part in (keys[i : i + FRAME_ROWS] for i in range(0, len(keys), FRAME_ROWS)):
            yield pd.DataFrame({"stem": part, "toxic": [counts[1][k] for k in part], "clean": [counts[0][k] for k in part]})

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[int(label)].update(_stems(fold_words(text)))
            if len(counts[0]) + len(counts[1]) > FLUSH_STEMS:
                yield from rows()
                counts = {0: Counter(), 1: Counter()}
    yield from rows()


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    return np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))


def _candidates(counts: pd.DataFrame, at_most: int) -> pd.DataFrame:
    """Stems that no longer stem replaces without losing documents, those in most toxic documents first."""
    support = dict(zip(counts["stem"], counts["toxic"]))
    extended = {stem[:-1] for stem, n in support.items() if n >= 0.95 * support.get(stem[:-1], math.inf)}
    return counts[~counts["stem"].isin(extended)].sort_values(["toxic", "stem"], ascending=[False, True]).head(at_most)


def _cover(seen: np.ndarray, clean: np.ndarray, least: float) -> list[int]:
    """Greedy choice of columns of seen (documents x stems): each must add `least` documents, less twice its clean ones."""
    chosen, open_rows = [], np.ones(len(seen), dtype=bool)
    while open_rows.any():
        gain = seen[open_rows].sum(axis=0) - 2.0 * clean
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(best)
        open_rows &= ~seen[:, best]
    return chosen


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a logistic curve by Newton's method with a little shrinkage."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (p - y) / len(y) + ridge * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design / len(y) + ridge * np.eye(2)
        beta = beta - np.linalg.solve(hessian, gradient)
    return float(beta[0]), float(beta[1])


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000, min_documents: int = 3, candidates: int = 4000,
    seed_terms: tuple[str, ...] = SEED_TERMS,
) -> Lexicon:
    """Learn a lexicon from documents (doc_id, text) and labels (doc_id, toxic 0/1).

    At most about `sample_rows` labelled documents are used. Rows without an id
    or a label teach nothing. Without toxic or clean examples the seed terms
    alone make the lexicon.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    picked = F.broadcast(bounded_sample(known, "doc_id", sample_rows))  # sample_rows bounds it
    sample = session.cut_lineage(docs.select("doc_id", "text").join(picked, "doc_id").select("text", "label"))
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    lexicon = Lexicon({term: SEED_WEIGHT for term in seed_terms})
    if not size.get(0) or not size.get(1):
        return lexicon

    least = max(min_documents, math.ceil(0.004 * size[1]))
    counted = sample.mapInPandas(_count_stems, "stem string, toxic long, clean long").groupBy("stem")
    counted = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    for r in counted.where(F.col("stem").isin(list(seed_terms)) & (F.col("clean") >= min_documents)).collect():
        odds = float(_log_odds(r["toxic"], r["clean"], size[1], size[0]))
        lexicon.weights[r["stem"]] = min(SEED_WEIGHT, max(0.0, odds))  # labels outweigh what is built in
    lexicon.weights = {stem: weight for stem, weight in lexicon.weights.items() if weight > 0}
    rare = F.col("clean") / size[0] <= 0.05 * F.col("toxic") / size[1]
    top = _candidates(counted.where((F.col("toxic") >= least) & rare).toPandas(), candidates).reset_index(drop=True)
    place = {stem: i for i, stem in enumerate(top["stem"])}

    def present(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"found": [[place[s] for s in _stems(fold_words(t)) if s in place] for t in batch["text"]]})

    rows = sample.where("label = 1").mapInPandas(over_batches(present), "found array<int>").collect()
    seen = np.zeros((len(rows), len(top)), dtype=bool)
    for i, row in enumerate(rows):
        seen[i, row["found"]] = True
    weights = _log_odds(top["toxic"].to_numpy(float), top["clean"].to_numpy(float), size[1], size[0])
    if len(top):
        lexicon.weights |= {top["stem"][i]: float(weights[i]) for i in _cover(seen, top["clean"].to_numpy(float), least)}

    lexicon.exceptions = _learn_exceptions(sample, lexicon, min_documents)
    scored = sample.mapInPandas(over_batches(_strengths(lexicon)), "x double, label int").toPandas()
    lexicon.slope, lexicon.intercept = _fit_curve(scored["x"].to_numpy(), scored["label"].to_numpy(float))
    return lexicon


def _strengths(lexicon: Lexicon):
    def run(batch: pd.DataFrame) -> pd.DataFrame:
        automaton, words = build_automaton(lexicon), [fold_words(t) for t in batch["text"]]
        return pd.DataFrame({"x": [strength(find_stems(automaton, w), len(w)) for w in words], "label": batch["label"]})

    return run


def _learn_exceptions(sample: DataFrame, lexicon: Lexicon, min_documents: int) -> list[str]:
    """Two-word phrases around a stem that several clean documents hold and no toxic one."""

    def phrases(batch: pd.DataFrame) -> pd.DataFrame:
        automaton, out = build_automaton(lexicon), []
        for text, label in zip(batch["text"], batch["label"]):
            words = fold_words(text)
            if hits := find_stems(automaton, words):
                starts = np.cumsum([0] + [len(w) + 1 for w in words])
                for at in {int(np.searchsorted(starts, start)) for start, _, _ in hits}:
                    out += {(" ".join(words[i : i + 2]), int(label)) for i in (at - 1, at) if 0 <= i < len(words) - 1}
        return pd.DataFrame(out, columns=["phrase", "label"])

    found = sample.mapInPandas(over_batches(phrases), "phrase string, label int").groupBy("phrase")
    found = found.agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    return sorted(r["phrase"] for r in found.where(f"toxic = 0 and all >= {min_documents}").collect())


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score (0 to 1) and matched_terms of every row of docs (doc_id, text).

    Null and empty texts score as a text without any match. Repeated rows and
    null ids are scored row by row; other columns of docs are ignored.
    """

    def run(batches):
        automaton = build_automaton(lexicon)
        for batch in batches:
            scores, terms = [], []
            for text in batch["text"]:
                words = fold_words(text)
                hits = find_stems(automaton, words)
                scores.append(1 / (1 + math.exp(-lexicon.slope * strength(hits, len(words)) - lexicon.intercept)))
                terms.append(sorted({stem for _, _, stem in hits}))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores, "matched_terms": terms})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, score double, matched_terms array<string>"
    )


def trained_lexicon(spark: SparkSession, docs: DataFrame, data_dir: str) -> Lexicon:
    """The lexicon learned from the labelled documents outside the held-out fifth."""
    return fit_lexicon(docs, read_table(spark, data_dir, "labels").where(id_fold("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to judge the scores by."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, trained_lexicon(spark, docs, data_dir)).select(
        "doc_id",
        F.coalesce(id_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "matched_terms",
    )


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """docs without the documents that score as toxic. Rows without an id are judged by their text as well."""
    lexicon = trained_lexicon(spark, docs, data_dir)

    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        scored = _strengths(lexicon)(pd.DataFrame({"text": texts, "label": 0}))["x"]
        return pd.Series(lexicon.slope * scored + lexicon.intercept >= 0)

    return docs.where(~toxic("text"))
