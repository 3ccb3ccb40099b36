"""Boosted trees and support vector machines against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.operators import boosting, svm
from fleetlens.operators import models as md
from fleetlens.operators import trees as tr


def _rows(count: int, classes: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((count, 4))
    return x, np.digitize(x[:, 0] + x[:, 1] ** 2 + 0.3 * rng.standard_normal(count), np.linspace(0, 2, classes + 1)[1:-1])


def _table(spark, x, y):
    return spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "feature_array array<double>, label double").repartition(3)


def _plain_boosting_tree(codes, slope, curve, rows, depth):
    """The value of the leaf that each row falls into, by trying every split."""

    def score(at):
        return slope[at].sum() ** 2 / (curve[at].sum() + boosting.RIDGE)

    best = None
    if depth:
        for feature in range(codes.shape[1]):
            for cut in range(tr.BINS - 1):
                sides = rows[codes[rows, feature] <= cut], rows[codes[rows, feature] > cut]
                gain = sum(map(score, sides)) - score(rows)
                if min(curve[s].sum() for s in sides) >= boosting.LEAST_CURVATURE and gain > 1e-9 and (best is None or gain > best[0] + 1e-12):
                    best = gain, sides
    if best is None:
        return {int(r): -slope[rows].sum() / (curve[rows].sum() + boosting.RIDGE) for r in rows}
    return {k: v for side in best[1] for k, v in _plain_boosting_tree(codes, slope, curve, side, depth - 1).items()}


def test_boosting_round_equals_plain_trees():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 32, (200, 3)).astype(np.uint8)
    slopes, curves = rng.standard_normal((200, 3)), rng.random((200, 3))
    rows = np.flatnonzero(rng.random(200) < 0.8)
    grown = boosting.boosting_round(codes, rows, slopes, curves, 3)
    values = grown.value[tr.reached(grown, codes, 9), 0]
    for k in range(3):
        plain = _plain_boosting_tree(codes, slopes[:, k], curves[:, k], rows, 3)
        assert np.allclose(values[rows, k], [plain[r] for r in rows])


def test_boosting_round_tells_where_its_rows_end():
    rng = np.random.default_rng(5)
    codes, rows = rng.integers(0, 32, (300, 3)).astype(np.uint8), np.arange(0, 300, 2)
    ends = np.full((2, 300), -1)
    grown = boosting.boosting_round(codes, rows, rng.standard_normal((300, 2)), rng.random((300, 2)), 4, ends)
    assert len(grown.left) > 20 and np.array_equal(ends[:, rows], tr.reached(grown, codes[rows], 9).T)
    assert (ends[:, 1::2] == -1).all()


@pytest.mark.parametrize("classes", [2, 4])
@pytest.mark.parametrize("family, params", [
    ("boosted_trees", {"n_estimators": 30, "max_depth": 3, "learning_rate": 0.2, "subsample": 0.9}),
    ("svm", {"kernel": "rbf", "C": 2.0, "gamma": "scale"}),
])
def test_models_score_every_class(spark, family, params, classes):
    train, (x, y) = _table(spark, *_rows(600, classes)), _rows(300, classes, seed=1)
    scored = md.with_scores(md.fit(md.estimator(family, params, train, 4), train).transform(_table(spark, x, y)), classes).collect()
    assert np.mean([r["prediction"] == r["label"] for r in scored]) > 0.7
    if classes > 2:
        assert all(abs(sum(r["class_scores"]) - 1) < 1e-9 for r in scored)


def test_machines_fitted_together_equal_separate_ones_and_are_optimal(spark):
    x, y = _rows(400, 3)
    table = _table(spark, x, y)
    maps = [svm.draw_map(k, 4, 5, 24) for k in (svm.Kernel("linear"), svm.Kernel("rbf", 0.3), svm.Kernel("poly", 0.5, 2))]
    machines = [svm.Machine(m, cost) for m in range(3) for cost in (0.1, 20.0)]
    together = svm.fit_machines(table, maps, machines, 3)
    alone = svm.fit_machines(table, maps[1:2], [svm.Machine(0, 20.0)], 3)[0]
    assert np.allclose(together[3], alone, atol=1e-6)
    for (which, cost), weights in zip(machines, together):
        points = svm.mapped(maps[which], x)
        for k in range(3):
            sign = np.where(y == k, 1, -1)
            lack = np.maximum(1 - sign * (points @ weights[:, k]), 0)
            slope = np.append(weights[:-1, k], 0) - 2 * cost * (sign * lack) @ points
            assert np.abs(slope).max() < 1e-4 * (1 + cost)
    counts = svm.count_predictions(table, maps, machines, together)
    for i, (machine, weights) in enumerate(zip(machines, together)):
        own, named = counts[counts["machine"] == i], (svm.mapped(maps[machine.map], x) @ weights).argmax(axis=1)
        assert own["n"].sum() == 400 and own[own["label"] == own["predicted"]]["n"].sum() == (named == y).sum()


def test_only_rows_that_change_sides_change_the_products(spark):
    x, y = _rows(300, 2)
    weights, before = np.random.default_rng(3).standard_normal((2, 5))
    same, moved = (svm._changes(_table(spark, x, y), [{}], 1, {(0, 0): (0, weights, w)})[0, 0] for w in (weights, before))
    points, sign = svm.mapped({}, x), np.where(y == 1, 1, -1)
    lack, near, was = 1 - sign * (points @ weights), *(points[sign * (points @ w) < 1] for w in (weights, before))
    assert not same[2].any() and np.allclose(moved[2], near.T @ near - was.T @ was)
    assert np.allclose([moved[0], *moved[1]], [(np.maximum(lack, 0) ** 2).sum(), *(sign * np.maximum(lack, 0)) @ points])


@pytest.mark.parametrize("kernel", [svm.Kernel("rbf", 0.4), svm.Kernel("poly", 0.5, 2), svm.Kernel("poly", 0.5, 3)])
def test_feature_maps_approach_their_kernels(kernel):
    x = np.random.default_rng(0).standard_normal((30, 12)) / 3
    if kernel.kind == "rbf":
        exact = np.exp(-kernel.gamma * ((x[:, None] - x) ** 2).sum(axis=2))
    else:
        exact = (kernel.gamma * x @ x.T) ** kernel.degree
    errors = []
    for components in (32, 16_384):
        points = svm.mapped(svm.draw_map(kernel, 12, 1, components), x)[:, :-1]
        errors.append(np.abs(points @ points.T - exact).mean())
    assert errors[1] < 0.02 and errors[1] < errors[0] / 2
