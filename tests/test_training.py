"""The training run: its laws, and that a stopped run resumes."""

from __future__ import annotations

import threading

import pytest
from fleetlens.plans import training
from fleetlens.plans.profiles import PROFILES

TRIALS = 2


def test_a_stopped_run_resumes_and_trains_nothing_again(spark, sf001, monkeypatch):
    fitted = []

    def counted(name, stop=False):
        plain = getattr(training, name)

        def run(*args, **kwargs):
            fitted.append(name)
            if stop:
                raise KeyboardInterrupt
            return plain(*args, **kwargs)

        return run

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(training, "forest_scores", counted("forest_scores"))
        patch.setattr(training, "_board", counted("_board", stop=True))
        training.train_profiles(spark, sf001, ["cars_hyundai"], TRIALS)
    assert fitted == ["forest_scores", "_board"]
    for name in ("forest_scores", "svm_scores", "fold_sets"):
        monkeypatch.setattr(training, name, counted(name))
    fitted.clear()
    first = training.train_profiles(spark, sf001, ["cars_hyundai"], TRIALS).collect()
    monkeypatch.setattr(training, "fit_family", counted("fit_family"))
    assert first == training.train_profiles(spark, sf001, ["cars_hyundai"], TRIALS).collect() and not fitted
    assert first[0]["accepted"] == first[0]["published"] == (first[0]["new_f1"] > (first[0]["champion_f1"] or 0))

    board = training.ProfileRun(spark, sf001, "cars_hyundai", TRIALS).leaderboard().collect()
    assert sorted(r["rank"] for r in board) == [1, 2, 3, 4, 5] and sum(r["is_tuned"] for r in board) == 1
    assert all(0 <= r[m] <= 1 for r in board for m in ("f1", "precision", "recall", "accuracy", "roc_auc"))
    families = training.select_model_family(spark, sf001, TRIALS).collect()
    assert {r["family"]: r["n_trials"] for r in families} == {"random_forest": 5, "svm": 5}
    assert [r["chosen"] for r in sorted(families, key=lambda r: (-r["best_cv_f1"], r["family"]))] == [True, False]
    scored = training.train_sensor_multiclass(spark, sf001, TRIALS).collect()
    assert all(abs(sum(r["class_scores"]) - 1) < 1e-9 and r["predicted_class"] for r in scored) and not fitted


def test_baselines_are_fitted_beside_the_search(spark, sf001, monkeypatch):
    began = threading.Event()

    def fitted(*_):
        began.set()
        raise ValueError  # so the baseline is left out

    def searched(_):
        assert began.wait(20)
        raise LookupError

    monkeypatch.setattr(training, "fit_family", fitted)
    monkeypatch.setattr(training.ProfileRun, "prepared", lambda _: None)
    monkeypatch.setattr(training.ProfileRun, "tuned", searched)
    with pytest.raises(LookupError):
        training.ProfileRun(spark, sf001, "engine_data", TRIALS + 1).leaderboard()


def test_sampled_settings_lie_in_their_spaces():
    for profile in PROFILES:
        trials = training.sampled_trials(profile, "random_forest", 50)
        assert trials == training.sampled_trials(profile, "random_forest", 50)
        for name, (low, high) in training.FOREST_SPACES[profile].items():
            assert all(low <= t[name] <= high for t in trials)
    assert training.best_trial([({}, 0.5), ({}, 0.7), ({}, 0.7)]) == 1
