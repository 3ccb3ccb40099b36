"""Random forests whose trees are grown by many tasks, and the search for their best settings.

A forest's rows are dealt into blocks of bounded size, and its trees are dealt over the
blocks: every tree learns from one block, the forest from all of them. The cost therefore
grows with the number of trees, not with rows times trees, and no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import trees as tr
from fleetlens.operators.array_model import ArrayModel
from fleetlens.operators.metrics import f1

#: Rows that one tree learns from, at most.
BLOCK_ROWS = 100_000
#: Rows that a search learns from and scores in each fold, at most.
SEARCH_ROWS = 100_000
TREES_PER_TASK = 25


class ForestModel(ArrayModel):
    """The mean of the trees' class shares."""

    @staticmethod
    def apply(arrays, rows):
        trees = tr.Trees(*(arrays[f] for f in tr.Trees._fields))
        sums = tr.summed_values(trees, tr.binned(rows, arrays["edges"]), len(trees.feature))
        return sums / sums.sum(axis=1, keepdims=True)


def forest_limits(params: dict, width: int) -> tr.Limits:
    return tr.Limits(
        int(params["max_depth"]), int(params.get("min_samples_leaf", 1)), int(params.get("min_samples_split", 2)),
        tr.features_tried(str(params.get("max_features", "sqrt")), width),
    )


class HistogramForest(Estimator):
    """A random forest with n_estimators, max_depth, min_samples_leaf, min_samples_split and max_features.

    Fits `feature_array` to `label` (0, 1, ...). Rows count as often as a tree draws
    them. The same rows, settings and seed give the same forest.
    """

    def __init__(self, params: dict, seed: int = 42, block_rows: int = BLOCK_ROWS):
        super().__init__()
        self.settings, self.seed, self.block_rows = dict(params), seed, block_rows

    def _fit(self, df: DataFrame) -> ForestModel:
        edges, seed = tr.bin_edges(df), self.seed
        rows, highest = df.agg(F.count("*"), F.max("label")).first()
        count, classes = int(self.settings["n_estimators"]), max(2, int(highest) + 1)
        limits, blocks = forest_limits(self.settings, len(edges)), -(-rows // self.block_rows)
        copies = max(1, -(-count // (blocks * TREES_PER_TASK)))

        def grow(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
            own = range(key[0] * copies + key[1], count, blocks * copies)
            if not len(own):
                return pd.DataFrame(columns=tr.Trees._fields)
            block = block.sort_values(["codes", "label"])
            codes = np.frombuffer(b"".join(block["codes"]), np.uint8).reshape(len(block), -1)
            return tr.packed(tr.grow(codes, block["label"].to_numpy(np.int64), classes, own, limits, seed))

        numbered = df.select("feature_array", "label", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int").alias("block"))
        # With more blocks than trees, the last blocks have no tree.
        dealt = numbered.where(F.col("block") < count).select(
            tr.binned_column(edges).alias("codes"), F.col("label").cast("long"), "block",
        ).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        grown = dealt.groupBy("block", "copy").applyInPandas(grow, tr.PACKED).collect()
        trees = tr.joined([tr.unpacked(r, classes) for r in sorted(grown)])
        return ForestModel(trees._asdict() | {"edges": edges})


class Fold(NamedTuple):
    """One round of cross-validation: binned rows with labels to learn from, and others to score."""

    codes: np.ndarray
    labels: np.ndarray
    held: np.ndarray
    truth: np.ndarray


def search_fold(train: DataFrame, held: DataFrame, rows: int = SEARCH_ROWS) -> Fold:
    """A fold's rows for a search; beyond `rows` rows a part, a random sample of about that many."""
    edges, parts = tr.bin_edges(train), []
    for part in (train, held):
        share = min(1.0, rows / max(1, part.count()))
        sample = part if share == 1 else part.sample(share, seed=1)
        found = sample.select(tr.binned_column(edges).alias("codes"), F.col("label").cast("long")).toPandas().sort_values(["codes", "label"])
        parts += [np.frombuffer(b"".join(found["codes"]), np.uint8).reshape(len(found), -1), found["label"].to_numpy(np.int64)]
    return Fold(*parts)


def search_scores(spark: SparkSession, folds: Sequence[Fold], classes: int, trials: Sequence[dict], seed: int = 42) -> list[list[float]]:
    """The F1 of each trial's forest in each fold.

    Trials that agree in leaf size and features a node share their trees, grown to
    the loosest of their limits. Tasks grow a few trees each and score the held-out rows with
    every trial's part of them, so what they return grows with rows and trials, not with trees.
    """
    shared, sizes = {}, [int(t["n_estimators"]) for t in trials]
    for fold, own in enumerate(folds):
        for trial, params in enumerate(trials):
            limits = forest_limits(params, own.codes.shape[1])
            shared.setdefault((fold, limits.leaf, limits.features), {})[trial] = limits
    groups = list(shared.items())
    steps = [(g, start) for g, (_, members) in enumerate(groups) for start in range(0, max(sizes[t] for t in members), TREES_PER_TASK)]
    data = spark.sparkContext.broadcast(list(folds))  # at most SEARCH_ROWS rows a part, of one byte a feature

    def score(batches):
        for batch in batches:
            for g, start in zip(batch["group"], batch["start"]):
                (fold, leaf, features), members = groups[g]
                members = {t: limits for t, limits in members.items() if sizes[t] > start}
                loosest = tr.Limits(max(m.depth for m in members.values()), leaf, min(m.split for m in members.values()), features)
                numbers = range(start, min(start + TREES_PER_TASK, max(sizes[t] for t in members)))
                trees = tr.grow(data.value[fold].codes, data.value[fold].labels, classes, numbers, loosest, seed)
                # Each row goes down a tree once; every trial looks up where it would have stopped.
                cuts = [(sizes[t] - start, tr.ends(trees, limits)) for t, limits in members.items()]
                for t, sums in zip(members, tr.summed_cuts(trees, data.value[fold].held, loosest.depth, cuts)):
                    yield pd.DataFrame({"trial": [t], "fold": fold, "start": start, "sums": [sums.tobytes()]})

    def total(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        trial, fold = key
        sums = sum(np.frombuffer(x) for x in parts.sort_values("start")["sums"]).reshape(-1, classes)
        predicted = sums[:, 1] >= sizes[trial] / 2 if classes == 2 else sums.argmax(axis=1)
        return pd.DataFrame({"trial": [trial], "fold": fold, "f1": f1(data.value[fold].truth, predicted)})

    tasks = spark.createDataFrame(steps, "group int, start int").repartition(max(1, len(steps) // 2))
    scored = tasks.mapInPandas(score, "trial int, fold int, start int, sums binary").groupBy("trial", "fold")
    found = {(r["trial"], r["fold"]): r["f1"] for r in scored.applyInPandas(total, "trial int, fold int, f1 double").collect()}
    return [[found[t, fold] for fold in range(len(folds))] for t in range(len(trials))]
