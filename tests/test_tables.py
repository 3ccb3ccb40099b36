"""Jobs over the test tables: reference SQL in DuckDB, and properties."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetlens.plans import cleaning, drift, evaluation, features, profiling, rules

TABLES = ("fleet_records", "sensor_checks", "engine_telemetry", "score_requests", "prediction_log",
          "vin_decodes", "repair_costs", "model_runs")

ORACLES = {
    "numeric_summary": (profiling.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    "feature_histogram": (profiling.feature_histogram, profiling.FEATURE_HISTOGRAM_SQL),
    "category_counts": (profiling.category_counts, profiling.CATEGORY_COUNTS_SQL),
    "class_balance": (profiling.class_balance, profiling.CLASS_BALANCE_SQL),
    "decode_predictions": (evaluation.decode_predictions, evaluation.DECODE_PREDICTIONS_SQL),
    "score_confidence": (evaluation.score_confidence, evaluation.SCORE_CONFIDENCE_SQL),
    "classification_metrics": (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    "dedupe_records": (cleaning.dedupe_records, cleaning.DEDUPE_RECORDS_SQL),
    "clean_training_data": (cleaning.clean_training_data, cleaning.CLEAN_TRAINING_DATA_SQL),
    "drop_configured_features": (cleaning.drop_configured_features, cleaning.DROP_CONFIGURED_FEATURES_SQL),
    "default_vehicle_attributes": (cleaning.default_vehicle_attributes, cleaning.DEFAULT_VEHICLE_ATTRIBUTES_SQL),
    "ordinal_encode": (features.ordinal_encode, features.ORDINAL_ENCODE_SQL),
    "trailing_window_log": (drift.trailing_window_log, drift.TRAILING_WINDOW_LOG_SQL),
    "roc_auc_binary": (evaluation.roc_auc_binary, evaluation.ROC_AUC_BINARY_SQL),
    "feature_impacts": (rules.feature_impacts, rules.FEATURE_IMPACTS_SQL),
    "psi_numeric": (drift.psi_numeric, drift.PSI_NUMERIC_SQL),
    "psi_categorical": (drift.psi_categorical, drift.PSI_CATEGORICAL_SQL),
    "drift_report": (drift.drift_report, drift.DRIFT_REPORT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, sf01, name):
    job, sql = ORACLES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    df = job(spark, sf01)
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)


def test_dedupe_laws(spark, odd):
    out = cleaning.dedupe_records(spark, odd)
    assert out.count() == out.select("record_no").distinct().count()
    data = [c for c in out.columns if c not in ("record_no", "vin", "loaded_at")]
    assert out.count() == out.select(*data).distinct().count()


def test_split_and_folds(spark, sf01):
    split = features.stratified_split(spark, sf01)
    n = split.count()
    test = split.where("split = 'test'").count()
    assert test == math.ceil(0.2 * n)
    again = features.stratified_split(spark, sf01).where("split = 'test'").select("record_no")
    assert again.join(split.where("split = 'test'").select("record_no"), "record_no", "left_anti").count() == 0
    folds = features.stratified_folds(spark, sf01).groupBy("label", "fold").count().collect()
    by_label = {}
    for r in folds:
        by_label.setdefault(r["label"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_label.values())


def test_smote_balances_classes(spark, sf001):
    out = features.smote_oversample(spark, sf001)
    counts = [r["count"] for r in out.groupBy("label").count().collect()]
    assert len(set(counts)) == 1
    originals = out.where(~F.col("synthetic")).count()
    assert originals == spark.read.parquet(os.path.join(sf001, "engine_telemetry.parquet")).select("reading_id").distinct().count()


def test_drift_report_and_history_agree(spark, sf001):
    report = drift.drift_report(spark, sf001).select("profile_name", "feature", "psi", "verdict", "n_live")
    hist = drift.drift_history_daily(spark, sf001).where(F.col("as_of") == F.lit("2025-03-31 00:00:00").cast("timestamp"))
    hist = hist.select("profile_name", "feature", "psi", "verdict", "n_live")
    assert _rows(report.collect()) == _rows(hist.collect())


def test_catalogue_has_every_trigger(spark, sf001):
    costs = rules.estimate_service_cost(spark, sf001)
    assert costs.where(F.col("cost_low").isNull()).count() == 0
