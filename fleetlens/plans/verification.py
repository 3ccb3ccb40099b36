"""Checking live verdicts against what later inspections found."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.functions.times import utc_day
from fleetlens.operators import cleaning as cl
from fleetlens.operators import conform as cf
from fleetlens.operators import metrics as mt
from fleetlens.operators import models as md
from fleetlens.operators import vin as vn
from fleetlens.operators.matching import with_next
from fleetlens.plans import training
from fleetlens.plans.cleaning import training_rows
from fleetlens.plans.profiles import VEHICLE
from fleetlens.sources.tables import read_table

CUTOFF = datetime(2025, 3, 3, tzinfo=timezone.utc)


def scores_as_of(records: DataFrame, requests: DataFrame, cutoff: datetime, settings: dict = md.FOREST_BASELINE) -> DataFrame:
    """request_id, vin, received_at, score and label of conformed requests, by a forest
    that has learned from the records loaded before the cutoff only."""
    before = cl.dedupe_rows(records.where(F.col("loaded_at") < F.lit(cutoff)), VEHICLE.schema_columns, keep_smallest=VEHICLE.id_col)
    known = cl.fill_missing(before).withColumn("label", F.col(VEHICLE.target).cast("double"))
    unknown = requests.withColumn("label", F.lit(None).cast("double"))
    train, rows, dim = training.fit_round(VEHICLE.name, known, unknown, keep=("request_id", "vin", "received_at"))
    scored = md.with_scores(md.fit(md.estimator("random_forest", settings, train, dim), train).transform(rows))
    return scored.select("request_id", "vin", "received_at", "score", F.col("prediction").alias("label"))


def with_outcomes(scored: DataFrame, records: DataFrame) -> DataFrame:
    """Add the next inspection of each request's vehicle: record_no, observed label and days until then."""
    inspected = records.where(F.col(VEHICLE.target).isNotNull()).withColumn("vin", vn.vin_key(F.col("vin")))
    waited = F.unix_micros("next.loaded_at") - F.unix_micros("received_at")
    return with_next(scored, inspected, "vin", "received_at", "loaded_at", "record_no", [VEHICLE.target]).select(
        *scored.columns, "next.record_no", F.col("next")[VEHICLE.target].alias("observed"), F.floor(waited / 86_400_000_000).cast("int").alias("wait_days"),
    )


def verify_live_predictions(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Did the verdicts on live vehicle requests come true at the vehicles' next inspections?

    The precision, recall and F1 of each week's verified requests are written to the workspace.
    """
    records = training_rows(spark, data_dir, VEHICLE)
    live = read_table(spark, data_dir, "score_requests").where(F.col("received_at") >= F.lit(cutoff))
    requests = cf.conform(live, cf.VEHICLE_REQUEST, texts=("vin",)).where("accepted")
    key = vn.vin_key(F.col("vin"))
    scored = scores_as_of(records, requests.withColumn("vin", F.when(key != "", key)), cutoff)
    out = session.cut_lineage(with_outcomes(scored, records))
    day = utc_day(F.col("received_at"))
    verified = out.where(F.col("observed").isNotNull()).withColumn("week_start", F.date_sub(day, F.weekday(day)))
    mt.classification_metrics(verified, "observed", "label", by=["week_start"]).write.parquet(
        session.fresh_path(spark, "live_verification", session.dataset_tag(data_dir)))
    return out.drop("received_at")
