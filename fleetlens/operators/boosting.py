"""Gradient-boosted trees for any number of classes, fitted to a softmax loss.

Each round adds one small tree a class: a histogram for each feature and level sums the
gradients by (node, bin). Rounds follow each other, so a model learns in one task, from a
bounded sample of large tables. Scoring is spread over all rows' partitions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import trees as tr
from fleetlens.operators.array_model import ArrayModel

#: Rows that a model learns from, at most.
SAMPLE_ROWS = 200_000
#: Weight of the squared leaf values in the loss, and the least curvature that a child needs.
RIDGE, LEAST_CURVATURE = 1.0, 1.0


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Class probabilities of margins (row, class); a single margin is that of class 1 against class 0."""
    if margins.shape[1] == 1:
        one = 1 / (1 + np.exp(-margins[:, 0]))
        return np.stack([1 - one, one], axis=1)
    shares = np.exp(margins - margins.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def _level_splits(cells: list[np.ndarray], slope, curve, nodes: int) -> tuple[np.ndarray, ...]:
    """Each node's best feature (-1: none helps) and cut, and its sums of slopes and curvatures.

    The cells tell each row's node and bin, feature by feature, so that a feature's counts stay in the processor's cache.
    """
    sums = [np.stack([np.bincount(cell, x, nodes * tr.BINS).reshape(nodes, tr.BINS) for cell in cells], axis=1) for x in (slope, curve)]
    totals = [x[:, 0].sum(axis=1) for x in sums]
    left = [x.cumsum(axis=2)[:, :, :-1] for x in sums]
    right = [total[:, None, None] - x for total, x in zip(totals, left)]
    gain = sum(g**2 / (h + RIDGE) for g, h in (left, right)) - (totals[0] ** 2 / (totals[1] + RIDGE))[:, None, None]
    gain = np.where((left[1] >= LEAST_CURVATURE) & (right[1] >= LEAST_CURVATURE), gain, 0).reshape(nodes, -1)
    best = gain.argmax(axis=1)
    feature = np.where(gain[np.arange(nodes), best] > 1e-9, best // (tr.BINS - 1), -1)
    return feature, best % (tr.BINS - 1), *totals


def _grow(columns: np.ndarray, row: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, end: np.ndarray) -> tr.Trees:
    """A tree grown on the given rows of binned features (feature, row); end takes the node that each of them ends in."""
    flat, count, levels, first = columns.ravel(), columns.shape[1], [], 0
    node, nodes = np.zeros(len(row), np.int64), 1
    for level in range(depth + 1):
        start = node * tr.BINS
        feature, cut, g, h = _level_splits([start + column.take(row) for column in columns], slope, curve, nodes)
        split = np.flatnonzero(feature >= 0) if level < depth else np.empty(0, np.int64)
        end[row] = first + node
        left, at = first + np.arange(nodes), np.full(nodes, tr.BINS)
        first += nodes
        left[split], at[split] = first + 2 * np.arange(len(split)), cut[split]
        levels.append((np.maximum(feature, 0), at, left, h, (-g / (h + RIDGE))[:, None]))
        if not len(split):
            break
        if len(split) < nodes:
            place = np.full(nodes, -1)
            place[split] = np.arange(len(split))
            node = place.take(node)
            inside = np.flatnonzero(node >= 0)
            row, node, slope, curve = (x.take(inside) for x in (row, node, slope, curve))
        right = flat.take((feature[split] * count).take(node) + row) > cut[split].take(node)
        node, nodes = 2 * node + right, 2 * len(split)
    return tr.Trees(np.zeros(1, np.int64), *(np.concatenate(part) for part in zip(*levels)))


def boosting_round(codes: np.ndarray, rows: np.ndarray, slopes: np.ndarray, curves: np.ndarray, depth: int, ends: np.ndarray | None = None) -> tr.Trees:
    """One tree for each column of slopes (row, class), grown on the given rows to lower the loss.

    If given, ends (class, row) takes the node of all trees that each of the rows ends in.
    """
    columns, grown, first = np.ascontiguousarray(codes.T), [], 0
    ends = np.empty(slopes.T.shape, np.int64) if ends is None else ends
    for slope, curve, end in zip(slopes[rows].T.copy(), curves[rows].T.copy(), ends):
        grown.append(_grow(columns, rows, slope, curve, depth, end))
        end[rows] += first
        first += len(grown[-1].feature)
    return tr.chained(grown)


def boost(codes: np.ndarray, labels: np.ndarray, classes: int, params: dict, seed: int) -> tr.Trees:
    """All rounds' trees, one a class and round in turn; two classes need one."""
    draws, columns = np.random.default_rng(seed), 1 if classes == 2 else classes
    truth = labels[:, None] == (np.arange(classes) if columns > 1 else [1])
    margins, rounds = np.zeros((len(codes), columns)), []
    for _ in range(int(params["n_estimators"])):
        shares = probabilities(margins)[:, -columns:]
        drawn = draws.random(len(codes)) < float(params["subsample"])
        ends = np.empty((columns, len(codes)), np.int64)
        grown = boosting_round(codes, np.flatnonzero(drawn), shares - truth, shares * (1 - shares), int(params["max_depth"]), ends)
        others = np.flatnonzero(~drawn)  # the tree hasn't seen them, so they go down it now
        ends[:, others] = tr.reached(grown, codes[others], len(codes)).T
        rounds.append(grown._replace(value=grown.value * float(params["learning_rate"])))
        margins += rounds[-1].value[:, 0].take(ends).T
    return tr.joined(rounds)


class BoostedModel(ArrayModel):
    """Class probabilities from the summed leaf values of each class's trees."""

    @staticmethod
    def apply(arrays, rows):
        trees, columns, codes = tr.Trees(*(arrays[f] for f in tr.Trees._fields)), int(arrays["columns"][0]), tr.binned(rows, arrays["edges"])
        return probabilities(np.hstack([tr.summed_values(trees._replace(roots=trees.roots[k::columns]), codes, 99) for k in range(columns)]))


class BoostedTrees(Estimator):
    """Boosted trees with n_estimators (rounds), max_depth, learning_rate and subsample.

    Fits `feature_array` to `label` (0, 1, ...) on at most sample_rows rows, beyond that a
    random sample of about that many.
    """

    def __init__(self, params: dict, seed: int = 42, sample_rows: int = SAMPLE_ROWS):
        super().__init__()
        self.settings, self.seed, self.sample_rows = dict(params), seed, sample_rows

    def _fit(self, df: DataFrame) -> BoostedModel:
        edges, settings, seed = tr.bin_edges(df), self.settings, self.seed
        rows, highest = df.agg(F.count("*"), F.max("label")).first()
        classes = max(2, int(highest) + 1)
        sample = df if rows <= self.sample_rows else df.sample(self.sample_rows / rows, seed=seed)

        def learn(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["codes", "label"])
            codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(len(rows), -1)
            return tr.packed(boost(codes, rows["label"].to_numpy(np.int64), classes, settings, seed))

        learned = sample.select(tr.binned_column(edges).alias("codes"), F.col("label").cast("long")).groupBy().applyInPandas(learn, tr.PACKED)
        trees = tr.unpacked(learned.first(), 1)
        return BoostedModel(trees._asdict() | {"edges": edges, "columns": np.array([1 if classes == 2 else classes])})
