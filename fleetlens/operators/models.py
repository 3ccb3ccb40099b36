"""Classifiers: baseline settings and the settings of a seeded random search.

Every model is fitted to `feature_array` or `features` and `label`, and is a stage of an
MLlib pipeline, so preprocessing and classifier save and load together. Scores are P(class 1)
from the `probability` column, or the probabilities of all classes.
"""

from __future__ import annotations

import math
import random

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.boosting import BoostedTrees
from fleetlens.operators.forest import HistogramForest
from fleetlens.operators.svm import Kernel, KernelMachine

SEED = 42
FOREST_BASELINE = {"n_estimators": 300, "max_depth": 14, "min_samples_leaf": 3, "min_samples_split": 2,
                   "max_features": "sqrt"}
BASELINES = {
    "logistic_regression": {},
    "random_forest": FOREST_BASELINE,
    "svm": {"kernel": "rbf", "C": 1.0, "gamma": "scale"},
    "boosted_trees": {"n_estimators": 400, "max_depth": 6, "learning_rate": 0.08, "subsample": 0.9},
}


def logistic(n_train: int, c: float = 1.0, max_iter: int = 500) -> LogisticRegression:
    """L2 logistic regression with inverse strength C on the summed log-loss:
    MLlib averages the loss, so regParam = 1 / (C n)."""
    return LogisticRegression(
        regParam=1.0 / (c * max(1, n_train)), elasticNetParam=0.0, standardization=False, maxIter=max_iter
    )


def rbf_gamma(train: DataFrame, dim: int, kind: str = "scale", array_col: str = "feature_array") -> float:
    """'scale' is 1 / (d Var X) over all entries of the training matrix; 'auto' is 1 / d."""
    if kind == "auto":
        return 1.0 / dim
    var = train.select(F.explode(array_col).alias("v")).agg(F.var_pop("v")).first()[0] or 0.0
    return 1.0 / (dim * var) if var > 0 else 1.0


def kernel_svm(train: DataFrame, dim: int, c: float = 1.0, kernel: str = "rbf", gamma: str = "scale", degree: int = 3, seed: int = SEED) -> Pipeline:
    """A kernel machine whose margins a logistic regression turns into probabilities (Platt scaling)."""
    machine = KernelMachine(Kernel(kernel, rbf_gamma(train, dim, gamma), degree), c, seed)
    return Pipeline(stages=[machine, LogisticRegression(featuresCol="margins", maxIter=100)])


def estimator(family: str, params: dict, train: DataFrame, dim: int, seed: int = SEED) -> Estimator:
    """An unfitted model of a family with the given settings."""
    if family == "random_forest":
        return HistogramForest(params, seed)
    if family == "svm":
        return kernel_svm(train, dim, float(params["C"]), params["kernel"], params["gamma"], int(params.get("degree", 3)), seed)
    if family == "boosted_trees":
        return BoostedTrees(params, seed)
    if family == "logistic_regression":
        return logistic(train.count())
    raise ValueError(family)


def with_scores(pred: DataFrame, n_classes: int = 2) -> DataFrame:
    """Add ``score`` (P(class 1)) or ``class_scores`` (all classes) and ``prediction``."""
    probs = vector_to_array("probability")
    if n_classes <= 2:
        return pred.withColumn("score", F.element_at(probs, 2)).withColumn(
            "prediction", (F.col("score") >= 0.5).cast("int")
        )
    return pred.withColumn("class_scores", probs).withColumn(
        "prediction", (F.array_position(probs, F.array_max(probs)) - 1).cast("int")
    )


def typed_params(params: dict) -> dict:
    """Settings read from text, with whole numbers as such."""
    whole = ("n_estimators", "max_depth", "min_samples_leaf", "min_samples_split", "degree")
    return {k: int(float(v)) if k in whole else float(v) if k == "C" else v for k, v in params.items()}


def fit(estimator: Estimator, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=[estimator]).fit(train) if not isinstance(estimator, Pipeline) else estimator.fit(train)


def sample_forest_params(space: dict, rng: random.Random) -> dict:
    return {
        "n_estimators": rng.randint(*space["n_estimators"]),
        "max_depth": rng.randint(*space["max_depth"]),
        "min_samples_leaf": rng.randint(*space["min_samples_leaf"]),
        "min_samples_split": rng.randint(*space["min_samples_split"]),
        "max_features": rng.choice(["sqrt", "log2"]),
    }


def sample_svm_params(rng: random.Random) -> dict:
    kernel = rng.choice(["linear", "rbf", "poly"])
    params = {"kernel": kernel, "C": math.exp(rng.uniform(math.log(0.1), math.log(50))),
              "gamma": rng.choice(["scale", "auto"])}
    if kernel == "poly":
        params["degree"] = rng.randint(2, 4)
    return params
