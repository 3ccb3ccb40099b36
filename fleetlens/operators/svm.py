"""Support vector machines with kernels, many fitted at once.

A kernel becomes a feature map whose inner products approach it: random Fourier features
for the Gaussian kernel, a tensor sketch for powers of the inner product. On the mapped
rows a linear machine with a squared hinge loss is solved by Newton steps. Each step needs
one pass over the rows, and that pass serves all maps, costs and classes together: the
weights of one map are the columns of a matrix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.array_model import ArrayModel

COMPONENTS = 128
MAX_STEPS = 40
#: Partial sums meet in so many tasks first, so that no task gets those of all partitions.
SHARES = 8


class Kernel(NamedTuple):
    """kind: linear, rbf: exp(-gamma |x - y|^2), or poly: (gamma x.y)^degree."""

    kind: str
    gamma: float = 1.0
    degree: int = 3


def draw_map(kernel: Kernel, width: int, seed: int, components: int = COMPONENTS) -> dict[str, np.ndarray]:
    """The random numbers of a kernel's feature map for rows of the given width."""
    rng = np.random.default_rng(seed)
    if kernel.kind == "rbf":
        return {"directions": rng.normal(0, np.sqrt(2 * kernel.gamma), (width, components)), "phases": rng.uniform(0, 2 * np.pi, components)}
    if kernel.kind == "poly":
        places = rng.integers(0, components, (kernel.degree, width))
        signs = rng.choice([-1.0, 1.0], (kernel.degree, width)) * np.sqrt(kernel.gamma)
        tables = np.zeros((kernel.degree, width, components))
        np.put_along_axis(tables, places[:, :, None], signs[:, :, None], axis=2)
        return {"sketches": tables}
    return {}


def mapped(arrays: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Rows under a feature map, and a last column of ones for the offset."""
    if "phases" in arrays:
        rows = np.cos(rows @ arrays["directions"] + arrays["phases"]) * np.sqrt(2 / len(arrays["phases"]))
    elif "sketches" in arrays:
        # A product of transforms is the sketch of the rows' tensor product. The few features are transformed, not the rows.
        rows = np.fft.irfft((rows @ np.fft.rfft(arrays["sketches"], axis=2)).prod(axis=0), arrays["sketches"].shape[2], axis=1)
    return np.hstack([rows, np.ones((len(rows), 1))])


class Machine(NamedTuple):
    """One setting to fit: which of the maps, and the cost of rows on the wrong side."""

    map: int
    cost: float


def _signs(labels: np.ndarray, columns: int) -> np.ndarray:
    """1 or -1 for each row and column: class 1 against class 0, or each class against the rest."""
    return np.where(labels[:, None] == (np.arange(columns) if columns > 1 else [1]), 1.0, -1.0)


def _added(rows: DataFrame, part, schema: str = "machine int, column int, share int, sums binary") -> dict[tuple, np.ndarray]:
    """The sums over all partitions of what `part` finds in each: an array for each machine and column."""

    def shared(batches):
        found, share = part(batches), TaskContext.get().partitionId() % SHARES
        yield pd.DataFrame([(*k, share, v.tobytes()) for k, v in found.items()], columns=["machine", "column", "share", "sums"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return parts[:1].assign(sums=[sum(np.frombuffer(x) for x in parts["sums"]).tobytes()])

    found = rows.select("feature_array", "label").mapInPandas(shared, schema).groupBy("machine", "column", "share").applyInPandas(add, schema)
    total = found.groupBy("machine", "column").applyInPandas(add, schema).collect()  # one row a machine and class
    return {(r["machine"], r["column"]): np.frombuffer(r["sums"]) for r in total}


def _all_products(rows: DataFrame, maps: list[dict]) -> list[np.ndarray]:
    """The products of all rows' components with each other, for each map."""

    def part(batches):
        sums = {}
        for batch in batches:
            for i, m in enumerate(maps if len(batch) else []):
                points = mapped(m, np.stack(batch["feature_array"]))
                sums[i, 0] = sums.get((i, 0), 0) + (points.T @ points).ravel()
        return sums

    found = _added(rows, part)
    return [found[i, 0].reshape(2 * [math.isqrt(len(found[i, 0]))]) for i in range(len(maps))]


def _changes(rows: DataFrame, maps: list[dict], columns: int, weights: dict[tuple, tuple]) -> dict[tuple, tuple]:
    """For each machine and column, from its map, its weights and those of the pass before: the loss and its pull on the
    weights over the rows on the wrong side of their margin, and the products of rows that came there less those that left."""
    keys = [[k for k, (i, *_) in weights.items() if i == m] for m in range(len(maps))]

    def part(batches):
        sums = {}
        for batch in batches:
            if not len(batch):
                continue
            signs, x = _signs(batch["label"].to_numpy(), columns), np.stack(batch["feature_array"])
            for m, own in zip(maps, keys):
                if not own:
                    continue
                points, sides = mapped(m, x), signs[:, [column for _, column in own]]
                lack, before = (1 - sides * (points @ np.stack([weights[k][at] for k in own], axis=1)) for at in (1, 2))
                near, was = lack > 0, before > 0
                lack = np.where(near, lack, 0)
                pull, loss = (sides * lack).T @ points, (lack**2).sum(axis=0)
                for i, key in enumerate(own):
                    came, left = (points[side] for side in (near[:, i] & ~was[:, i], was[:, i] & ~near[:, i]))
                    found = np.concatenate([loss[i : i + 1], pull[i], (came.T @ came - left.T @ left).ravel()])
                    sums[key] = sums.get(key, 0) + found
        return sums

    out = {}
    for key, sums in _added(rows, part).items():
        width = len(weights[key][1])
        out[key] = sums[0], sums[1 : 1 + width], sums[1 + width :].reshape(width, width)
    return out


def fit_machines(rows: DataFrame, maps: list[dict], machines: Sequence[Machine], classes: int) -> list[np.ndarray]:
    """The weights (component and offset, column) of each machine, from rows with feature_array and label.

    Two classes need one column, more have one each, against the rest. The loss is
    half the squared length of the weights plus cost times the squared lack of margin. A step that
    raises the loss is halved; a column is done once a step no longer moves it.

    A step needs the products of the rows on the wrong side of their margin. With weights of zero these
    are all rows, whatever the machine. From then on few rows change sides, and only theirs are added or taken away.
    """
    columns = 1 if classes == 2 else classes
    everywhere = _all_products(rows, maps)
    keys = [(i, c) for i in range(len(machines)) for c in range(columns)]
    trial = {(i, c): np.zeros(len(everywhere[machines[i].map])) for i, c in keys}
    best, last = {key: (np.inf, w) for key, w in trial.items()}, dict(trial)
    products = {(i, c): everywhere[machines[i].map] for i, c in keys}
    for _ in range(MAX_STEPS):
        if not trial:
            break
        found = _changes(rows, maps, columns, {key: (machines[key[0]].map, w, last[key]) for key, w in trial.items()})
        for key, w in list(trial.items()):
            loss, pull, changed = found[key]
            last[key], products[key] = w, products[key] + changed
            cost, penalty = machines[key[0]].cost, np.append(np.ones(len(w) - 1), 1e-9)
            total = (penalty * w**2).sum() / 2 + cost * loss
            if total > best[key][0] * (1 + 1e-12):
                trial[key] = (w + best[key][1]) / 2
            else:
                best[key] = total, w
                trial[key] = w - np.linalg.solve(np.diag(penalty) + 2 * cost * products[key], penalty * w - 2 * cost * pull)
            if np.abs(trial[key] - best[key][1]).max() <= 1e-7 * (1 + np.abs(w).max()):
                del trial[key]
    return [np.stack([best[i, c][1] for c in range(columns)], axis=1) for i in range(len(machines))]


def predicted(margins: np.ndarray) -> np.ndarray:
    return (margins[:, 0] > 0).astype(int) if margins.shape[1] == 1 else margins.argmax(axis=1)


def count_predictions(rows: DataFrame, maps: list[dict], machines: Sequence[Machine], weights: list[np.ndarray]) -> pd.DataFrame:
    """How often each machine names a class for rows of each label: machine, label, predicted, n."""

    def count(batches):
        for batch in batches:
            if len(batch):
                points = [mapped(m, np.stack(batch["feature_array"])) for m in maps]
                for i, (machine, w) in enumerate(zip(machines, weights)):
                    named = pd.DataFrame({"machine": i, "label": batch["label"].astype(int), "predicted": predicted(points[machine.map] @ w)})
                    yield named.groupby(["machine", "label", "predicted"]).size().reset_index(name="n")

    counted = rows.select("feature_array", "label").mapInPandas(count, "machine int, label int, predicted int, n long")
    return counted.groupBy("machine", "label", "predicted").agg(F.sum("n").alias("n")).toPandas()


class MarginModel(ArrayModel):
    """Distances from the separating planes, one a class beyond two classes."""

    @staticmethod
    def apply(arrays, rows):
        return mapped(arrays, rows) @ arrays["weights"]


class KernelMachine(Estimator):
    """A support vector machine that adds its margins as a vector column."""

    def __init__(self, kernel: Kernel, cost: float = 1.0, seed: int = 42, outputCol: str = "margins"):
        super().__init__()
        self.kernel, self.cost, self.seed, self.output = kernel, cost, seed, outputCol

    def _fit(self, df: DataFrame) -> MarginModel:
        width, highest = df.agg(F.max(F.size("feature_array")), F.max("label")).first()
        arrays = draw_map(self.kernel, width, self.seed)
        weights = fit_machines(df, [arrays], [Machine(0, self.cost)], max(2, int(highest) + 1))
        return MarginModel(arrays | {"weights": weights[0]}, outputCol=self.output)
