"""Growing many decision trees at once from shared histograms.

Features are binned once, so a row is a few bytes. Trees grow level by level: one
histogram counts (tree, node, feature, bin, class) for a whole level of several
trees, and every node takes its best split from its part. Random choices are hashes
of the seed, the tree and the node's path, so a tree doesn't depend on the trees
grown beside it.

A tree remembers how many rows reached each node. Cut at a smaller depth or a larger
split size, it equals the tree grown with that limit, so forests whose settings differ
only in these, or in their number of trees, share their trees.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
#: Rows of trees grown together, about; more share each pass, fewer stay in the processor's cache.
ROWS_TOGETHER = 2**16
#: Whole numbers of so many bits are exact as doubles.
EXACT_BITS = 53
#: Cells of a histogram held at once.
CELLS = 2**22
ROWS_AT_ONCE = 8192


class Limits(NamedTuple):
    """When a node stays a leaf, and how many features it may choose from."""

    depth: int
    leaf: int
    split: int
    features: int


class Trees(NamedTuple):
    """Trees as arrays over all their nodes. A leaf is its own left child and sends no row to the right."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray  # rows with a larger bin go right
    left: np.ndarray  # the right child follows the left one
    size: np.ndarray
    value: np.ndarray  # of each node; for forests the share of each class


def bin_edges(df: DataFrame, column: str = "feature_array") -> np.ndarray:
    """Upper edges of each feature's bins at approximate quantiles, from one pass; unused edges are infinite."""
    width = df.select(F.max(F.size(column))).first()[0] or 0
    shares = [i / (BINS - 1) for i in range(BINS - 1)]
    found = df.agg(*(F.percentile_approx(F.col(column)[i], shares, 10_000) for i in range(width))).first() if width > 0 else []
    edges = np.full((max(width, 0), BINS - 1), np.inf)
    for own, values in zip(edges, found):
        distinct = sorted(set(values or []))
        own[: len(distinct)] = distinct
    return edges


def binned(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Rows (row, feature) as bin numbers of one byte."""
    return np.stack([np.searchsorted(own, rows[:, i]) for i, own in enumerate(edges)], axis=1).clip(0, BINS - 1).astype(np.uint8)


def binned_column(edges: np.ndarray, column: str = "feature_array"):
    @F.pandas_udf("binary")
    def bins(rows: pd.Series) -> pd.Series:
        return pd.Series([r.tobytes() for r in binned(np.stack(rows), edges)] if len(rows) else [], dtype=object)

    return bins(column)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers."""
    x = (numbers + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tree_rows(tree: int, rows: int, seed: int) -> np.ndarray:
    """How often each row is drawn for a tree; as many draws as rows."""
    return np.bincount(np.random.default_rng([seed, tree]).integers(0, rows, rows), minlength=rows)


def tried_features(paths: np.ndarray, width: int, count: int) -> np.ndarray:
    """The features that nodes may split on, in order: those with the smallest hashes of path and feature."""
    ranks = _mixed(paths[:, None] ^ _mixed(np.arange(1, width + 1, dtype=np.uint64)))
    return np.sort(np.argsort(ranks, axis=1)[:, :count], axis=1)


class _Drawn(NamedTuple):
    """The rows that trees learn from, each with its node, its place in the flat bins and its count by class.

    Several classes share a number, each in `bits` bits of it, so one sum counts them all exactly.
    """

    node: np.ndarray
    place: np.ndarray
    amounts: list[np.ndarray]

    def of(self, chosen: np.ndarray) -> _Drawn:
        return _Drawn(self.node[chosen], self.place[chosen], [a[chosen] for a in self.amounts])


def _by_class(sums: list[np.ndarray], bits: int, classes: int) -> list[np.ndarray]:
    """The counts of each class in sums of amounts."""
    out, together = [], EXACT_BITS // bits
    for i, rest in enumerate(sums):
        parts = []
        for k in reversed(range(1, min(together, classes - i * together))):
            parts.append(np.floor(rest * 0.5 ** (bits * k)))
            rest = rest - parts[-1] * 2.0 ** (bits * k)
        out += [rest, *reversed(parts)]
    return out


def _best_splits(flat, rows: _Drawn, bits: int, counts, tried, leaf) -> tuple[np.ndarray, np.ndarray]:
    """Feature (-1: none helps) and cut of each node by the lowest Gini impurity; ties go to the first feature, then the lowest bin."""
    nodes, classes = counts.shape
    feature, cut = np.full(nodes, -1), np.zeros(nodes, np.int64)
    step = max(1, CELLS // (BINS * classes))
    for start in range(0, nodes, step):
        stop = min(start + step, nodes)
        near = rows if step >= nodes else rows.of((rows.node >= start) & (rows.node < stop))
        node, totals = near.node - start, counts[start:stop]
        best = (totals**2).sum(axis=1) / totals.sum(axis=1) * (1 + 1e-9)
        for column in tried[start:stop].T:
            cell = node * BINS + flat.take(near.place + column.take(node))
            tables = [np.bincount(cell, a, len(totals) * BINS).reshape(-1, BINS).cumsum(axis=1)[:, :-1] for a in near.amounts]
            left = _by_class(tables, bits, classes)
            right = [total[:, None] - x for total, x in zip(totals.T, left)]
            n_left, n_right = sum(left), sum(right)
            purity = sum(x * x for x in left) / np.maximum(n_left, 1) + sum(x * x for x in right) / np.maximum(n_right, 1)
            purity[(n_left < leaf) | (n_right < leaf)] = -1
            at = purity.argmax(axis=1)
            found = purity[np.arange(len(at)), at]
            better = found > best
            best[better], feature[start:stop][better], cut[start:stop][better] = found[better], column[better], at[better]
    return feature, cut


def _grow_together(codes, labels, classes, numbers, limits: Limits, seed: int) -> Trees:
    flat, bits = codes.ravel(), len(codes).bit_length()
    together = EXACT_BITS // bits
    drawn = np.stack([tree_rows(t, len(codes), seed) for t in numbers])
    node, row = np.nonzero(drawn)
    amount = drawn[node, row] * 2.0 ** (bits * (labels[row] % together))
    rows = _Drawn(node, row * codes.shape[1], [np.where(labels[row] // together == k, amount, 0) for k in range(-(-classes // together))])
    paths = _mixed(np.array(numbers, np.uint64) + np.uint64(seed) * np.uint64(1 << 32))
    levels, first = [], 0
    for depth in range(limits.depth + 1):
        nodes = len(paths)
        counts = np.stack(_by_class([np.bincount(rows.node, a, nodes) for a in rows.amounts], bits, classes), axis=1)
        size = counts.sum(axis=1)
        feature, cut, left = np.zeros(nodes, np.int64), np.full(nodes, BINS), first + np.arange(nodes)
        levels.append((feature, cut, left, size, counts / size[:, None]))
        open_nodes = np.flatnonzero((size >= max(limits.split, 2 * limits.leaf)) & (counts.max(axis=1) < size))
        if depth == limits.depth or not len(open_nodes):
            break
        rows = _moved(rows, open_nodes, nodes)
        tried = tried_features(paths[open_nodes], codes.shape[1], limits.features)
        found, at = _best_splits(flat, rows, bits, counts[open_nodes], tried, limits.leaf)
        helped = np.flatnonzero(found >= 0)
        if not len(helped):
            break
        rows, split = _moved(rows, helped, len(open_nodes)), open_nodes[helped]
        feature[split], cut[split] = found[helped], at[helped]
        first += nodes
        left[split] = first + 2 * np.arange(len(split))
        right = flat.take(rows.place + found[helped].take(rows.node)) > at[helped].take(rows.node)
        rows = rows._replace(node=2 * rows.node + right)
        paths = _mixed(np.stack([paths[split], ~paths[split]], axis=1).ravel())
    return Trees(np.arange(len(numbers)), *(np.concatenate(part) for part in zip(*levels)))


def _moved(rows: _Drawn, kept: np.ndarray, nodes: int) -> _Drawn:
    """The rows in the kept nodes, which are numbered anew."""
    if len(kept) == nodes:
        return rows
    place = np.full(nodes, -1)
    place[kept] = np.arange(len(kept))
    node = place.take(rows.node)
    return rows._replace(node=node).of(np.flatnonzero(node >= 0))


KINDS = (np.int32, np.int16, np.uint8, np.int32, np.float32, np.float32)
#: Columns of a set of trees that leaves a task.
PACKED = ", ".join(f"{f} binary" for f in Trees._fields)


def packed(trees: Trees) -> pd.DataFrame:
    return pd.DataFrame({f: [x.tobytes()] for f, x in zip(Trees._fields, trees)})


def unpacked(row, values: int) -> Trees:
    """Trees from a row of bytes, with so many values a node."""
    trees = Trees(*(np.frombuffer(row[f], kind) for f, kind in zip(Trees._fields, KINDS)))
    return trees._replace(value=trees.value.reshape(-1, values))


def chained(parts: list[Trees]) -> Trees:
    """Several sets of trees as one."""
    starts = np.cumsum([0, *(len(p.feature) for p in parts)])[:-1]
    moved = [p._replace(roots=p.roots + s, left=p.left + s) for p, s in zip(parts, starts)]
    return Trees(*(np.concatenate(column) for column in zip(*moved)))


def joined(parts: list[Trees]) -> Trees:
    """Several sets of trees as one, in small types."""
    return Trees(*(column.astype(kind) for column, kind in zip(chained(parts), KINDS)))


def grow(codes: np.ndarray, labels: np.ndarray, classes: int, numbers: range, limits: Limits, seed: int) -> Trees:
    """The trees with the given numbers, from binned rows and labels 0 to classes - 1."""
    together = max(1, ROWS_TOGETHER // max(1, len(codes)))
    steps = range(0, len(numbers), together)
    return joined([_grow_together(codes, labels, classes, numbers[s : s + together], limits, seed) for s in steps])


def cut_back(trees: Trees, split: int) -> Trees:
    """The same trees as if nodes of fewer than `split` rows had not been split."""
    small = trees.size < split
    return trees._replace(left=np.where(small, np.arange(len(small)), trees.left), cut=np.where(small, BINS, trees.cut))


def ends(trees: Trees, limits: Limits) -> np.ndarray:
    """For each node, the node where its rows end if the trees are cut at a smaller depth or a larger split size."""
    end, level = np.arange(len(trees.left)), trees.roots
    for depth in range(len(trees.left)):
        level = level[trees.left[level] != level]
        if not len(level):
            break
        stops = (trees.size[level] < limits.split) | (end[level] != level) | (depth >= limits.depth)
        below = trees.left[level]
        for child in (below, below + 1):
            end[child] = np.where(stops, end[level], child)
        level = np.concatenate([below, below + 1])
    return end


def leaves(trees: Trees, codes: np.ndarray, depth: int):
    """For each tree in turn, the node that each row ends in."""
    flat, start = codes.ravel(), np.arange(len(codes)) * codes.shape[1]
    # A node's left child, feature and cut share a number, so that a step looks up one.
    steps = trees.left.astype(np.int64) << 24 | trees.feature.astype(np.int64) << 8 | trees.cut
    for root in trees.roots:
        end, row, place = np.full(len(codes), root, np.int64), np.arange(len(codes)), start
        node = end
        for level in range(depth):
            step = steps.take(node)
            below = (step >> 24) + (flat.take(place + (step >> 8 & 0xFFFF)) > (step & 0xFF))
            if level % 3 == 2:  # rows that have arrived go no further
                moving = np.flatnonzero(below != node)
                if len(moving) < 0.8 * len(node):
                    end[row] = below
                    row, place, below = row.take(moving), place.take(moving), below.take(moving)
            node = below
            if not len(node):
                break
        end[row] = node
        yield end


def reached(trees: Trees, codes: np.ndarray, depth: int) -> np.ndarray:
    """The node (row, tree) that each row ends in."""
    return np.stack(list(leaves(trees, codes, depth)), axis=1)


def values_by_class(trees: Trees, nodes: np.ndarray) -> np.ndarray:
    """The nodes' values (class, node). Those of a class lie together, or every lookup would copy all of them first."""
    return trees.value[nodes].T.astype(np.float64, order="C")


def summed_cuts(trees: Trees, codes: np.ndarray, depth: int, cuts: Sequence[tuple[int, np.ndarray]]) -> list[np.ndarray]:
    """For each cut (number of trees, ends of nodes), each row's node values summed over the first trees."""
    sums = [np.zeros((trees.value.shape[1], len(codes))) for _ in cuts]
    values = [values_by_class(trees, end) for _, end in cuts]
    for s in range(0, len(codes), ROWS_AT_ONCE):
        for tree, node in enumerate(leaves(trees, codes[s : s + ROWS_AT_ONCE], depth)):
            for (count, _), total, value in zip(cuts, sums, values):
                for own, column in zip(total, value) if tree < count else ():
                    own[s : s + ROWS_AT_ONCE] += column.take(node)
    return [total.T for total in sums]


def summed_values(trees: Trees, codes: np.ndarray, depth: int) -> np.ndarray:
    """Each row's node values, summed over trees."""
    return summed_cuts(trees, codes, depth, [(len(trees.roots), np.arange(len(trees.left)))])[0]


def features_tried(choice: str, width: int) -> int:
    """How many features a node chooses from: 'sqrt' or 'log2' of their number."""
    return max(1, int(math.sqrt(width) if choice == "sqrt" else math.log2(width)))
