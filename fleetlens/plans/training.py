"""Model jobs: baselines, cross-validation, random search, family choice,
leaderboards, the multiclass sensor model, and the whole training run.

A search prepares its folds once and then fits all trials together: forests share
their trees and support vector machines their passes over the rows. Finished stages
are recorded by data and seed, so jobs that need the same search, refit or leaderboard
share it, and a stopped run resumes.
"""

from __future__ import annotations

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.operators import cleaning as cl
from fleetlens.operators import features as fe
from fleetlens.operators import forest, svm
from fleetlens.operators import metrics as mt
from fleetlens.operators import models as md
from fleetlens.operators.smote import smote
from fleetlens.plans import preparation as prep
from fleetlens.plans.ledger import Ledger, fingerprint
from fleetlens.plans.profiles import ENGINE, PROFILES, SENSORS, VEHICLE
from fleetlens.sources.tables import read_table

TRIALS = 20
FOLDS = 3
KEEP_RUNS = 3
FOREST_SPACES = {
    VEHICLE.name: {"n_estimators": (100, 600), "max_depth": (4, 30), "min_samples_leaf": (1, 10),
                   "min_samples_split": (2, 20)},
    SENSORS.name: {"n_estimators": (100, 500), "max_depth": (3, 20), "min_samples_leaf": (1, 8),
                   "min_samples_split": (2, 12)},
    ENGINE.name: {"n_estimators": (100, 600), "max_depth": (3, 25), "min_samples_leaf": (1, 10),
                  "min_samples_split": (2, 20)},
}


def n_classes(p: prep.Prepared) -> int:
    return len(p.classes) if p.classes is not None else 2


def save_with_preprocessor(p: prep.Prepared, model: PipelineModel, name: str) -> str:
    """Save the fitted preprocessor and classifier together as one PipelineModel."""
    full = PipelineModel(stages=[p.preprocessor, *model.stages])
    path = f"{p.path}/models/{name}"
    full.write().overwrite().save(path)
    return path


def classifier(path: str) -> PipelineModel:
    """A saved model without its preprocessor, for rows that are prepared already."""
    return PipelineModel(stages=PipelineModel.load(path).stages[1:])


def fit_family(p: prep.Prepared, family: str, params: dict) -> PipelineModel:
    dim = len(p.preprocessor.feature_names())
    return md.fit(md.estimator(family, md.typed_params(params), p.train, dim, prep.SEED), p.train)


def baseline(spark: SparkSession, data_dir: str, profile: str, kind: str) -> DataFrame:
    """Fit one baseline on the profile's train set and score its test set."""
    p = prep.prepare(spark, data_dir, profile)
    model = fit_family(p, kind, md.BASELINES[kind])
    save_with_preprocessor(p, model, kind)
    scored = md.with_scores(model.transform(p.test), n_classes(p))
    return scored.select(
        PROFILES[profile].id_col, F.col("label").cast("bigint").alias("label"), "score", F.col("prediction").cast("int")
    )


def random_forest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forest (300 trees, depth 14, leaf 3) on the vehicle sets."""
    return baseline(spark, data_dir, VEHICLE.name, "random_forest")


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline L2 logistic regression (C = 1) on the vehicle sets."""
    return baseline(spark, data_dir, VEHICLE.name, "logistic_regression")


def kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline RBF SVM with calibrated probabilities on the engine sets."""
    return baseline(spark, data_dir, ENGINE.name, "svm")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline gradient-boosted trees (400 rounds, depth 6) on the engine sets."""
    return baseline(spark, data_dir, ENGINE.name, "boosted_trees")


def _folded_raw(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    """The profile's training rows (before encoding) with their fold."""
    pr = PROFILES[profile]
    split = session.cut_lineage(prep.split_rows(spark, data_dir, pr))
    rec = prep.RECIPES[profile]
    train = split.where(F.col("split") == "train").withColumn("fold", fe.fold_of(F.col("_train_rank"), FOLDS))
    if rec.encode_label:
        label = fe.class_code(F.col(rec.label), fe.vocabularies(train, [rec.label])[rec.label])
    else:
        label = F.col(rec.label)
    return train.withColumn("label", label.cast("double"))


def fit_round(profile: str, train: DataFrame, held: DataFrame, seed: int = prep.SEED, keep: tuple[str, ...] = ()):
    """Sets to learn from and to score, and the number of features. Features are fitted on the training
    rows only, which are then oversampled; held-out rows are only transformed, and keep the columns `keep`."""
    rec = prep.RECIPES[profile]
    pr = rec.profile
    train, vec, _ = prep.fit_features(train, rec)
    tr = vec.transform(train).select(pr.id_col, "label", "feature_array")
    te = vec.transform(held).select("label", "feature_array", *keep)
    if rec.oversample:
        n = len(vec.feature_names())
        wide = tr.select(pr.id_col, "label", *[F.col("feature_array")[i].alias(f"_f{i}") for i in range(n)])
        grown = smote(wide, pr.id_col, "label", [f"_f{i}" for i in range(n)], seed=seed)
        tr = grown.select("label", F.array(*[F.col(f"_f{i}") for i in range(n)]).alias("feature_array"))
    return session.cut_lineage(tr.select("label", "feature_array")), session.cut_lineage(te), len(vec.feature_names())


@dataclass
class FoldSets:
    """Materialised cross-validation rounds of one profile."""

    profile: str
    rounds: list  # (train, held_out) per fold, both with label and feature_array
    n_classes: int
    dims: list  # features per round; screening may keep different ones


def fold_sets(spark: SparkSession, data_dir: str, profile: str, seed: int = prep.SEED) -> FoldSets:
    """Build the rounds once, side by side, with encoders and oversampling of their own,
    and checkpoint them, so every trial of a search only fits a model."""
    rows = session.cut_lineage(_folded_raw(spark, data_dir, profile))
    classes = max(2, rows.select("label").distinct().count())
    with ThreadPoolExecutor(FOLDS) as pool:
        found = pool.map(lambda k: fit_round(profile, rows.where(F.col("fold") != k), rows.where(F.col("fold") == k), seed), range(FOLDS))
        rounds = list(found)
    return FoldSets(profile, [(tr, te) for tr, te, _ in rounds], classes, [dim for *_, dim in rounds])


def forest_scores(fs: FoldSets, trials: list[dict], seed: int = prep.SEED) -> list[list[float]]:
    """F1 of each forest setting in each fold."""
    spark = fs.rounds[0][0].sparkSession
    return forest.search_scores(spark, [forest.search_fold(tr, te) for tr, te in fs.rounds], fs.n_classes, trials, seed)


def svm_scores(fs: FoldSets, trials: list[dict], seed: int = prep.SEED) -> list[list[float]]:
    """F1 of each support vector machine setting in each fold. Trials with the same kernel share its feature map."""

    def of_fold(fold: int) -> list[float]:
        (train, held), width = fs.rounds[fold], fs.dims[fold]
        gammas = {kind: md.rbf_gamma(train, width, kind) for kind in {t["gamma"] for t in trials}}
        kernels = [svm.Kernel(t["kernel"], *(() if t["kernel"] == "linear" else (gammas[t["gamma"]], int(t.get("degree", 3))))) for t in trials]
        maps = list(dict.fromkeys(kernels))
        drawn = [svm.draw_map(k, width, seed) for k in maps]
        machines = [svm.Machine(maps.index(k), float(t["C"])) for k, t in zip(kernels, trials)]
        counts = svm.count_predictions(held, drawn, machines, svm.fit_machines(train, drawn, machines, fs.n_classes))
        own = [counts[counts["machine"] == i] for i in range(len(trials))]
        return [mt.f1(*(c[x].to_numpy() for x in ("label", "predicted", "n"))) for c in own]

    with ThreadPoolExecutor(FOLDS) as pool:
        return [list(scores) for scores in zip(*pool.map(of_fold, range(len(fs.rounds))))]


def cross_validate_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold F1 of the baseline forest on the vehicle training rows."""
    fs = fold_sets(spark, data_dir, VEHICLE.name)
    folds = forest_scores(fs, [md.FOREST_BASELINE])[0]
    sizes = [held.count() for _, held in fs.rounds]
    return spark.createDataFrame(
        [(k, n, f1, sum(folds) / len(folds)) for k, (n, f1) in enumerate(zip(sizes, folds))],
        "fold int, n_rows bigint, f1 double, mean_f1 double",
    )


def sampled_trials(profile: str, family: str, trials: int, seed: int = prep.SEED) -> list[dict]:
    rng = random.Random(f"{seed}:{profile}:{family}")
    if family == "random_forest":
        return [md.sample_forest_params(FOREST_SPACES[profile], rng) for _ in range(trials)]
    return [md.sample_svm_params(rng) for _ in range(trials)]


class ProfileRun:
    """One profile's training stages over the data as they are. Each is done once and then read from the ledger."""

    def __init__(self, spark: SparkSession, data_dir: str, profile: str, trials: int = TRIALS):
        self.spark, self.data_dir, self.profile, self.trials = spark, data_dir, profile, trials
        table = read_table(spark, data_dir, PROFILES[profile].table)
        self.ledger = Ledger(spark, profile, f"{fingerprint(table)}-{prep.SEED}-{trials}")

    def prepared(self) -> prep.Prepared:
        def work():
            p = prep.prepare(self.spark, self.data_dir, self.profile)
            return p.path, p.classes, p.kept_features

        return prep.load_prepared(self.spark, self.profile, *self.ledger.once("prepared", work))

    def families(self) -> dict[str, int]:
        """The families to search, with their numbers of trials."""
        if self.profile == SENSORS.name:
            return dict.fromkeys(("random_forest", "svm"), max(5, math.ceil(self.trials / 2)))
        return {"random_forest": self.trials}

    def search(self, families: dict[str, int]) -> dict[str, list[tuple[dict, float]]]:
        """Settings and mean F1 over the folds of each family's trials."""
        sets = []

        def work(family: str, count: int):
            sets[:] = sets or [fold_sets(self.spark, self.data_dir, self.profile)]
            trials = sampled_trials(self.profile, family, count)
            scores = (forest_scores if family == "random_forest" else svm_scores)(sets[0], trials)
            return [({k: str(v) for k, v in t.items()}, sum(f) / len(f)) for t, f in zip(trials, scores)]

        return {family: self.ledger.once(f"search_{family}_{n}", lambda f=family, n=n: work(f, n)) for family, n in families.items()}

    def refit(self, family: str, trials: list) -> str:
        """Where the best trial's model lies, fitted to all training rows and saved with its preprocessor."""

        def work():
            p, name = self.prepared(), f"tuned_{family}_{len(trials)}"
            path = save_with_preprocessor(p, fit_family(p, family, trials[best_trial(trials)][0]), name)
            if p.classes is not None:
                self.spark.createDataFrame([(json.dumps(p.classes),)], "classes string").write.mode("overwrite").parquet(f"{path}_classes")
            return path

        return self.ledger.once(f"refit_{family}_{len(trials)}", work)

    def tuned(self) -> tuple[dict, str, str]:
        """All trials by family, the chosen family (the forest on ties), and where its refitted model lies."""
        results = self.search(self.families())
        chosen = max(results, key=lambda family: max(f1 for _, f1 in results[family]))
        return results, chosen, self.refit(chosen, results[chosen])

    def leaderboard(self) -> DataFrame:
        """Test metrics of the tuned model and the baselines, ranked by F1 (ties by name), and appended to the history."""

        def work():
            p = self.prepared()
            with ThreadPoolExecutor(1) as pool:  # boosting takes one core for long, so the search goes on beside it
                baselines = pool.submit(_baselines, p)
                _, family, path = self.tuned()
                board = _board(p, family, classifier(path), baselines.result()).withColumn("recorded_at", F.current_timestamp())
            target = session.fresh_path(self.spark, "leaderboards", self.profile)
            board.write.parquet(target)
            history = session.output_path(self.spark, "leaderboard_history", session.dataset_tag(self.data_dir))
            self.spark.read.parquet(target).write.mode("append").parquet(history)
            return target

        return self.spark.read.parquet(self.ledger.once("leaderboard", work)).drop("recorded_at")


def best_trial(trials: list[tuple[dict, float]]) -> int:
    """Position of the highest score, the earliest on ties."""
    return max(range(len(trials)), key=lambda i: (trials[i][1], -i))


def tune_forest(spark: SparkSession, data_dir: str, trials: int = TRIALS) -> DataFrame:
    """Random search of forest settings per profile; the best is refit and saved."""
    rows = []
    for profile in PROFILES:
        run = ProfileRun(spark, data_dir, profile, trials)
        found = run.search({"random_forest": trials})["random_forest"]
        run.refit("random_forest", found)
        rows += [(profile, i + 1, params, f1, i == best_trial(found)) for i, (params, f1) in enumerate(found)]
    return spark.createDataFrame(
        rows, "profile_name string, trial int, params map<string,string>, cv_f1 double, best boolean"
    )


def select_model_family(spark: SparkSession, data_dir: str, trials: int = TRIALS) -> DataFrame:
    """Forest against SVM for the sensor profile; the higher CV score wins, forest on ties."""
    results, chosen, _ = ProfileRun(spark, data_dir, SENSORS.name, trials).tuned()
    rows = [(family, len(found), max(f1 for _, f1 in found), family == chosen) for family, found in results.items()]
    return spark.createDataFrame(rows, "family string, n_trials int, best_cv_f1 double, chosen boolean")


def train_sensor_multiclass(spark: SparkSession, data_dir: str, trials: int = TRIALS) -> DataFrame:
    """Multiclass maintenance-type model for the sensor profile, returning class names."""
    run = ProfileRun(spark, data_dir, SENSORS.name, trials)
    p, (*_, path) = run.prepared(), run.tuned()
    scored = md.with_scores(classifier(path).transform(p.test), 3)
    names = F.array(*[F.lit(c) for c in p.classes])
    # A test row may carry a class that no training row has; its name is read from the table.
    checks = read_table(spark, data_dir, SENSORS.table).select("check_id", F.coalesce("maintenance_type", F.lit("0")).alias("true_class"))
    return scored.join(checks, "check_id").select(
        "check_id", "true_class", F.element_at(names, F.col("prediction") + 1).alias("predicted_class"), "class_scores"
    )


def _metrics_row(model: PipelineModel, p: prep.Prepared) -> tuple:
    k = n_classes(p)
    scored = md.with_scores(model.transform(p.test), k).withColumn("y", F.col("label").cast("int"))
    scored = session.cut_lineage(scored.select("y", "prediction", "score" if k <= 2 else "class_scores"))
    m = mt.classification_metrics(scored, "y", "prediction").first()
    if k <= 2:
        auc = mt.auc(scored, "y", "score").first()["auc"]
    else:
        per = scored.select("y", F.posexplode("class_scores").alias("cls", "s"))
        aucs = mt.auc(per, "y", "s", by=["cls"], positive=F.col("y") == F.col("cls")).collect()
        scored_classes = [a for a in aucs if a["auc"] is not None]
        total = sum(a["n_pos"] for a in scored_classes)
        auc = sum(a["auc"] * a["n_pos"] for a in scored_classes) / total if total else None
    return m["f1"], m["precision"], m["recall"], m["accuracy"], auc


def _baselines(p: prep.Prepared) -> list[tuple]:
    """The baselines' metrics, fitted and measured side by side. A baseline that fails to fit is left out."""

    def measured(name: str) -> tuple | None:
        try:
            model = fit_family(p, name, md.BASELINES[name])
        except Exception:
            return None
        return p.profile, name, name, False, *_metrics_row(model, p)

    with ThreadPoolExecutor(len(md.BASELINES)) as pool:
        return [r for r in pool.map(measured, md.BASELINES) if r]


def _board(p: prep.Prepared, family: str, tuned_model: PipelineModel, baselines: list[tuple]) -> DataFrame:
    """The tuned model and the baselines, ranked."""
    rows = [*baselines, (p.profile, f"tuned_{family}", family, True, *_metrics_row(tuned_model, p))]
    df = p.train.sparkSession.createDataFrame(
        rows, "profile_name string, name string, family string, is_tuned boolean, f1 double, precision double, "
              "recall double, accuracy double, roc_auc double",
    )
    w = Window.partitionBy("profile_name").orderBy(F.desc("f1"), "name")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def model_leaderboard(spark: SparkSession, data_dir: str, trials: int = TRIALS) -> DataFrame:
    """Leaderboard of every profile; appended to the leaderboard history."""
    boards = [ProfileRun(spark, data_dir, profile, trials).leaderboard() for profile in PROFILES]
    out = boards[0]
    for board in boards[1:]:
        out = out.unionByName(board)
    return out


def _champion_f1(spark: SparkSession, data_dir: str) -> dict:
    """F1 of each profile's newest promoted run in the run history."""
    runs = read_table(spark, data_dir, "model_runs")
    promoted = F.coalesce(F.col("promoted"), F.lit(False))
    rows = runs.groupBy("profile_name").agg(
        F.max_by(F.when(promoted, F.struct(F.col("metrics.f1").alias("f1"))),
                 F.when(promoted, F.struct("created_at", "run_id"))).alias("c")
    ).collect()
    return {r["profile_name"]: (r["c"]["f1"] if r["c"] is not None else None) for r in rows}


def train_profiles(spark: SparkSession, data_dir: str, profiles=None, trials: int = TRIALS) -> DataFrame:
    """The whole training run per profile: store the run's dataset copy,
    validate it, prepare, tune, build the leaderboard, compare with the
    champion, and publish only a strict improvement.

    A failed validation ends that profile's run. Published models are added to the serving
    registry; only the newest per profile stay registered, older ones are marked expired. A run over
    data that were trained on before reads the finished stages and publishes nothing twice.
    """
    from fleetlens.plans import scoring

    champions, out = _champion_f1(spark, data_dir), []
    for name in profiles or PROFILES:
        run, pr, champion = ProfileRun(spark, data_dir, name, trials), PROFILES[name], champions.get(name)
        raw = read_table(spark, data_dir, pr.table)

        def stored(raw=raw, name=name):
            path = session.fresh_path(spark, "training_runs", name)
            raw.write.parquet(path)
            return path

        run.ledger.once("dataset", stored)
        if not cl.schema_check(raw.columns, pr.schema_columns, pr.ignored)["passed"]:
            out.append((name, False, None, champion, False, False))
            continue
        new_f1 = run.leaderboard().where("is_tuned").first()["f1"]
        accepted = new_f1 is not None and new_f1 > (champion or 0.0)
        if accepted:
            def publish(run=run, name=name):
                *_, path = run.tuned()
                scoring.register_served(spark, data_dir, name, path, promoted=True)
                return path

            run.ledger.once("published", publish)
        out.append((name, True, new_f1, champion, accepted, accepted))
    _expire_old_runs(spark, data_dir)
    return spark.createDataFrame(
        out, "profile_name string, validated boolean, new_f1 double, champion_f1 double, accepted boolean, "
             "published boolean",
    )


def _expire_old_runs(spark: SparkSession, data_dir: str) -> None:
    """Mark all but the newest ``KEEP_RUNS`` served models per profile as expired."""
    from fleetlens.plans import scoring

    reg = session.read_if_exists(spark, scoring._registry_path(spark, data_dir))
    if reg is None:
        return
    w = Window.partitionBy("profile_name").orderBy(F.desc("created_at"), F.desc("model_path"))
    marked = reg.withColumn("_r", F.row_number().over(w))
    expired = marked.where(F.col("_r") > KEEP_RUNS).select("profile_name", "model_path", "created_at")
    expired.write.mode("overwrite").parquet(
        session.output_path(spark, "serving_expired", session.dataset_tag(data_dir))
    )
