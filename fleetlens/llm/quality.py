"""Document quality from supervised subword embeddings.

Every word, its character n-grams and every pair of neighbouring words is
hashed to a learned vector. A document is the average of its vectors, and a
softmax over two classes reads the average. Training is plain stochastic
gradient descent in numpy over a bounded sample of labelled documents, in one
Spark task.

Since the softmax is linear in the average, each vector's pull towards the
good class is a single number once training has ended. Scoring therefore
averages one number for each n-gram, and keeps the sums of words seen before.
"""

from __future__ import annotations

from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import bounded_sample, id_fold, over_batches
from fleetlens.sources.tables import read_table

BUCKETS = 1 << 17
DIMENSIONS = 12
NGRAM_LENGTHS = (3, 4, 5)
KNOWN_WORDS = 300_000
PAIR_FACTOR = 2_654_435_761


def word_buckets(word: str) -> list[int]:
    """Buckets of a word and of the character n-grams of the word in angle brackets."""
    marked = f"<{word}>".encode()
    size = len(marked)
    return [crc32(marked) % BUCKETS] + [
        crc32(marked[i : i + n]) % BUCKETS for n in NGRAM_LENGTHS for i in range(size - n + 1) if n < size
    ]


def pair_buckets(words: list[str]) -> np.ndarray:
    """Buckets of neighbouring words. A word after itself counts as the same pair, whatever the word."""
    codes = np.fromiter((crc32(w.encode()) for w in words), dtype=np.uint64, count=len(words))
    pairs = (codes[:-1] * np.uint64(PAIR_FACTOR) + codes[1:]) >> np.uint64(7)
    return np.where(codes[:-1] == codes[1:], np.uint64(0), pairs % np.uint64(BUCKETS)).astype(np.int64)


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of each."""
    words = (text or "").split()
    found = [b for w in words for b in word_buckets(w)]
    buckets, counts = np.unique(np.concatenate([np.array(found, dtype=np.int64), pair_buckets(words)]), return_counts=True)
    return buckets, (counts / max(1, counts.sum())).astype(np.float32)


def train(docs: list[tuple[np.ndarray, np.ndarray]], labels: list[int], *, epochs: int = 4, rate: float = 0.5, seed: int = 5) -> tuple[np.ndarray, float]:
    """Each bucket's pull towards class 1, and the bias, by stochastic gradient descent over the documents' features."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            buckets, shares = docs[i]
            step = rate * (1 - done / steps)
            mean = shares @ vectors[buckets]
            logits = output @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[int(labels[i])] -= 1
            back = error @ output
            output -= step * np.outer(error, mean)
            bias -= step * error
            # Shares are tiny in long texts: scaled by the largest, each text moves its vectors as far as a short one does.
            vectors[buckets] -= step * np.outer(shares / max(shares.max(initial=0), 1e-9), back)
            done += 1
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def fit_quality(docs: DataFrame, labels: DataFrame, *, sample_rows: int = 6000) -> tuple[np.ndarray, float]:
    """Train on documents (doc_id, text) and labels (doc_id, quality 0/1).

    About `sample_rows` labelled documents at most are read, in one task. Rows
    without an id or a label teach nothing; without any labels each text scores 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    picked = F.broadcast(bounded_sample(known, "doc_id", sample_rows))  # sample_rows bounds it
    sample = docs.select("doc_id", "text").join(picked, "doc_id")

    def reduce_text(batch: pd.DataFrame) -> pd.DataFrame:
        found = [document_features(text) for text in batch["text"]]
        return batch[["doc_id", "label"]].assign(buckets=[b.tobytes() for b, _ in found], shares=[s.tobytes() for _, s in found])

    def run(batches):
        rows = pd.concat([pd.DataFrame({"doc_id": [], "label": [], "buckets": [], "shares": []}), *batches])
        rows = rows.sort_values(["doc_id", "buckets", "shares"])
        docs = [(np.frombuffer(b, np.int64), np.frombuffer(s, np.float32)) for b, s in zip(rows["buckets"], rows["shares"])]
        pull, bias = train(docs, list(rows["label"]))
        yield pd.DataFrame({"pull": [pull.astype("<f4").tobytes()], "bias": [bias]})

    # A document leaves at most one number for each bucket, however long its text is.
    reduced = sample.mapInPandas(over_batches(reduce_text), "doc_id long, label long, buckets binary, shares binary")
    model = reduced.repartition(1).mapInPandas(run, "pull binary, bias double").first()
    return (np.frombuffer(model["pull"], "<f4"), model["bias"]) if model else (np.zeros(BUCKETS, np.float32), 0.0)


class _WordPulls(dict):
    """Word -> complex number: the summed pull of its buckets, and their number as the imaginary part."""

    def __init__(self, pull: np.ndarray):
        super().__init__()
        self.pull = pull.tolist()

    def __missing__(self, word: str) -> complex:
        buckets = word_buckets(word)
        value = complex(sum(itemgetter(*buckets, 0)(self.pull)) - self.pull[0], len(buckets))
        if len(self) < KNOWN_WORDS:
            self[word] = value
        return value


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and score (0 to 1) of every row of docs (doc_id, text).

    Null and empty texts score by the bias alone. Repeated rows and null ids are
    scored row by row; other columns of docs are ignored.
    """
    pull, bias = model

    def run(batches):
        pulls = _WordPulls(pull)
        for batch in batches:
            margins = []
            for text in batch["text"]:
                words = (text or "").split()
                pairs = pull[pair_buckets(words)]
                total = sum(map(pulls.__getitem__, words)) + complex(pairs.sum(dtype=np.float64), len(pairs))
                margins.append(bias + total.real / max(1.0, total.imag))
            scores = 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to judge the scores by."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(id_fold("doc_id", 4) != 2))
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(id_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
