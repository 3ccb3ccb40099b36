"""Histogram forests against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from fleetlens.operators import forest, trees


def _rows(count: int, classes: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = np.round(rng.standard_normal((count, 5)), 1)
    x[:, 4] = x[:, 4] > 0.5
    y = np.digitize(x[:, 0] + x[:, 1] * x[:, 4] + 0.3 * rng.standard_normal(count), np.linspace(-1, 1, classes + 1)[1:-1])
    return x, y


def _plain_tree(codes, labels, classes, tree, limits, seed):
    """One tree as nested tuples, node by node: (class shares, size, feature, cut, left, right)."""
    drawn = np.repeat(np.arange(len(codes)), trees.tree_rows(tree, len(codes), seed))

    def node(rows, path, depth):
        counts = np.bincount(labels[rows], minlength=classes)
        best = None
        if depth < limits.depth and len(rows) >= limits.split and counts.max() < len(rows):
            for feature in trees.tried_features(path, codes.shape[1], limits.features)[0]:
                for cut in range(trees.BINS - 1):
                    left = codes[rows, feature] <= cut
                    if min(left.sum(), (~left).sum()) < limits.leaf:
                        continue
                    purity = sum((np.bincount(labels[side], minlength=classes) ** 2.0).sum() / len(side) for side in (rows[left], rows[~left]))
                    if purity > (counts**2.0).sum() / len(rows) * (1 + 1e-9) and (best is None or purity > best[0]):
                        best = purity, feature, cut
        if best is None:
            return counts / len(rows), len(rows)
        left = codes[rows, best[1]] <= best[2]
        below = [node(rows[side], trees._mixed(p), depth + 1) for side, p in ((left, path), (~left, ~path))]
        return counts / len(rows), len(rows), *best[1:], *below

    root = trees._mixed(np.array([tree], np.uint64) + np.uint64(seed) * np.uint64(1 << 32))
    return node(drawn, root, 0)


def _nested(grown, node):
    own = grown.value[node], grown.size[node]
    if grown.left[node] == node:
        return own
    return *own, grown.feature[node], grown.cut[node], _nested(grown, grown.left[node]), _nested(grown, grown.left[node] + 1)


def _same(a, b) -> bool:
    return len(a) == len(b) and np.allclose(a[0], b[0]) and a[1:4] == b[1:4] and all(map(_same, a[4:], b[4:]))


@pytest.mark.parametrize("classes, limits", [(2, trees.Limits(12, 1, 2, 2)), (4, trees.Limits(5, 4, 15, 5)), (3, trees.Limits(0, 1, 2, 1))])
def test_trees_equal_plain_ones(classes, limits, monkeypatch):
    x, y = _rows(300, classes)
    codes = np.stack([np.unique(x[:, i], return_inverse=True)[1] * 31 // 70 for i in range(5)], axis=1).astype(np.uint8)
    grown = trees.grow(codes, y, classes, range(3, 13), limits, 7)
    for root, number in zip(grown.roots, range(3, 13)):
        assert _same(_nested(grown, root), _plain_tree(codes, y, classes, number, limits, 7))
    monkeypatch.setattr(trees, "CELLS", 1)  # one node at a time
    assert all(np.array_equal(a, b) for a, b in zip(grown, trees.grow(codes, y, classes, range(3, 13), limits, 7)))


def test_cut_back_trees_equal_trees_with_that_limit():
    x, y = _rows(400, 2)
    codes = np.clip(x * 5 + 15, 0, 31).astype(np.uint8)
    deep = trees.grow(codes, y, 2, range(6), trees.Limits(20, 2, 2, 2), 1)
    for depth, split in ((3, 2), (20, 30), (6, 11)):
        own = trees.grow(codes, y, 2, range(6), trees.Limits(depth, 2, split, 2), 1)
        assert np.array_equal(trees.summed_values(own, codes, 99), trees.summed_values(trees.cut_back(deep, split), codes, depth))


def test_one_way_down_serves_all_limits():
    x, y = _rows(400, 3)
    codes = np.clip(x * 5 + 15, 0, 31).astype(np.uint8)
    deep = trees.grow(codes, y, 3, range(6), trees.Limits(20, 2, 2, 2), 1)
    limits = [trees.Limits(3, 2, 2, 2), trees.Limits(20, 2, 30, 2), trees.Limits(6, 2, 11, 2)]
    found = trees.summed_cuts(deep, codes, 20, [(count, trees.ends(deep, own)) for count, own in zip((6, 4, 1), limits)])
    for count, own, sums in zip((6, 4, 1), limits, found):
        assert np.array_equal(sums, trees.summed_values(trees.grow(codes, y, 3, range(count), own, 1), codes, 99))


def _table(spark, x, y):
    return spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "feature_array array<double>, label double")


@pytest.mark.parametrize("block_rows", [10_000, 200])
def test_forest_learns_and_reloads(spark, tmp_path, block_rows):
    table = _table(spark, *_rows(900, 3))
    settings = {"n_estimators": 40, "max_depth": 8, "min_samples_leaf": 3, "max_features": "log2"}
    model = forest.HistogramForest(settings, block_rows=block_rows).fit(table)
    x, y = _rows(500, 3, seed=1)
    scored = model.transform(_table(spark, x, y)).collect()
    shares = np.array([r["probability"].toArray() for r in scored])
    assert len(model.arrays["roots"]) == 40 and np.allclose(shares.sum(axis=1), 1)
    assert (shares.argmax(axis=1) == [r["label"] for r in scored]).mean() > 0.7
    PipelineModel(stages=[model]).write().overwrite().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model")).transform(_table(spark, x, y)).collect()
    assert np.array_equal(shares, [r["probability"].toArray() for r in again])


def test_values_of_a_class_lie_together():
    grown = trees.Trees(*[np.zeros(1)] * 5, value=np.arange(6, dtype=np.float32).reshape(3, 2))
    values = trees.values_by_class(grown, np.array([2, 0]))
    assert values.tolist() == [[4, 0], [5, 1]] and all(own.flags.c_contiguous for own in values)
