"""Evaluation jobs over stand-in predictions built from the tables, and over
the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import metrics as mt
from fleetlens.plans.profiles import ENGINE, SENSORS
from fleetlens.sources.tables import read_table

OVR_CLASSES = ("Component Replacement", "Repair", "Routine Maintenance")


def coolant_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A transparent stand-in model on engine telemetry: score from coolant
    temperature, ``min(1, max(0, (coolant_temp - 70) / 40))``; one row per
    reading with a label and a coolant reading."""
    t = read_table(spark, data_dir, ENGINE.table).dropDuplicates(["reading_id"])
    ok = (
        F.col("engine_condition").isNotNull()
        & F.col("coolant_temp").isNotNull()
        & ~F.isnan("coolant_temp")
    )
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("coolant_temp") - 70) / 40))
    return t.where(ok).select(
        "reading_id",
        F.col("engine_condition").alias("truth"),
        score.alias("score"),
    ).withColumn("prediction", mt.threshold_label(F.col("score")))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of the stand-in model."""
    return mt.binary_metrics(coolant_predictions(spark, data_dir), "truth", "prediction")


def roc_auc_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the stand-in coolant score against engine condition."""
    return mt.auc(coolant_predictions(spark, data_dir), "truth", "score")


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest AUC per maintenance type from per-class stand-in scores."""
    t = read_table(spark, data_dir, SENSORS.table)
    truth = F.regexp_replace("maintenance_type", r"^\s+|\s+$", "")
    rows = t.where(
        F.col("engine_temperature").isNotNull()
        & F.col("brake_pad_thickness").isNotNull()
        & F.col("tire_pressure").isNotNull()
        & truth.isin(*OVR_CLASSES)
    ).select(
        truth.alias("truth"),
        F.array(
            ((14 - F.col("brake_pad_thickness")) / 14),
            ((F.col("engine_temperature") - 40) / 90),
            (1 - F.abs(F.col("tire_pressure") - 33) / 17),
        ).alias("scores"),
    )
    per_class = rows.select(
        "truth", F.posexplode("scores").alias("k", "score")
    ).withColumn("class", F.element_at(F.array(*[F.lit(c) for c in OVR_CLASSES]), F.col("k") + 1))
    aucs = mt.auc(per_class, "truth", "score", by=["class"], positive=F.col("truth") == F.col("class"))
    classes = spark.createDataFrame([(c,) for c in OVR_CLASSES], "class string")
    out = classes.join(aucs, "class", "left").select(
        "class", F.coalesce("n_pos", F.lit(0)).alias("support"), "auc"
    )
    return _with_weighted(out)


def _with_weighted(out: DataFrame) -> DataFrame:
    """Add the support-weighted mean AUC (a window over one row per class)."""
    w = Window.partitionBy(F.lit(0))
    num = F.sum(F.col("auc") * F.col("support")).over(w)
    den = F.sum(F.when(F.col("auc").isNotNull(), F.col("support"))).over(w)
    return out.select(
        "class", F.col("support").cast("bigint"), "auc", (num / den).alias("weighted_auc")
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class labels from the logged scores (threshold 0.5)."""
    log = read_table(spark, data_dir, "prediction_log")
    return log.select("log_id", "score", mt.threshold_label(F.col("score")).alias("decoded"))


def score_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent confidence shown for each logged prediction."""
    log = read_table(spark, data_dir, "prediction_log")
    asks = F.lower(F.col("status")).contains("required")
    c = F.when(asks, F.col("score")).otherwise(1 - F.col("score"))
    return log.select(
        "log_id", "status", "score", F.round(c * 100, 0).cast("int").alias("confidence_pct")
    )


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.
DECODE_PREDICTIONS_SQL = """
SELECT log_id, score, CAST(CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS decoded
FROM prediction_log
"""

SCORE_CONFIDENCE_SQL = """
SELECT log_id, status, score,
       CAST(round(100 * CASE WHEN lower(status) LIKE '%required%' THEN score ELSE 1 - score END) AS INTEGER)
         AS confidence_pct
FROM prediction_log
"""

CLASSIFICATION_METRICS_SQL = """
WITH p AS (
  SELECT DISTINCT reading_id, engine_condition AS truth,
         least(1.0, greatest(0.0, (coolant_temp - 70) / 40)) AS score
  FROM engine_telemetry
  WHERE engine_condition IS NOT NULL AND coolant_temp IS NOT NULL AND NOT isnan(coolant_temp)
), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE truth = 1 AND score >= 0.5) AS tp,
         count(*) FILTER (WHERE truth <> 1 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE truth = 1 AND score < 0.5) AS fn,
         count(*) FILTER (WHERE truth <> 1 AND score < 0.5) AS tn
  FROM p
), m AS (
  SELECT *, CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT n, tp, fp, fn, tn, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

ROC_AUC_BINARY_SQL = """
WITH p AS (
  SELECT DISTINCT reading_id, engine_condition AS y,
         least(1.0, greatest(0.0, (coolant_temp - 70) / 40)) AS s
  FROM engine_telemetry
  WHERE engine_condition IS NOT NULL AND coolant_temp IS NOT NULL AND NOT isnan(coolant_temp)
), r AS (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS avg_rank FROM p),
c AS (SELECT count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y <> 1) AS n_neg,
             sum(avg_rank) FILTER (WHERE y = 1) AS rank_sum FROM r)
SELECT n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc
FROM c
"""
