"""Next inspections, verified verdicts and effective repairs, over made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fleetlens.operators.matching import with_next
from fleetlens.operators.rules import resolve_catalogue
from fleetlens.plans import verification
from fleetlens.plans.profiles import VEHICLE_NOMINAL, VEHICLE_ORDINAL, VEHICLE_SCORING_NUMERIC
from fleetlens.sources.tables import read_table


@pytest.mark.parametrize("span", [1, 30, 10_000])
def test_next_rows_equal_a_plain_search(spark, span):
    draw = random.Random(span)
    start = datetime(2025, 1, 7)

    def rows(count, step):
        return [(n * step, draw.choice(["a", "a", "a", "b", "c", None]), start + timedelta(seconds=draw.randrange(200))) for n in range(count)]

    asked, seen = rows(150, 1), [r for r in rows(60, -1) if r[1] != "c"]
    expected = {n: min(((t, i) for i, k, t in seen if k == key and t > time), default=None) if key else None for n, key, time in asked}
    found = with_next(
        spark.createDataFrame(asked, "id long, key string, time timestamp"), spark.createDataFrame(seen + seen[:9], "other long, key string, at timestamp"),
        "key", "time", "at", "other", [], span_seconds=span).collect()
    assert len(found) == len(asked)
    assert {r["id"]: r["next"] and tuple(r["next"]) for r in found} == expected


def test_outcomes_of_requests(spark):
    day = datetime(2025, 3, 10)
    scored = spark.createDataFrame([(1, "V1", day), (2, None, day), (3, "V2", day)], "request_id long, vin string, received_at timestamp")
    records = spark.createDataFrame(
        [(5, " v1", day + timedelta(days=2, hours=23), 1), (4, "V1", day + timedelta(days=1), None), (6, "V1", day, 0), (7, None, day + timedelta(1), 1)],
        "record_no long, vin string, loaded_at timestamp, Need_Maintenance long")
    found = {r["request_id"]: (r["record_no"], r["observed"], r["wait_days"]) for r in verification.with_outcomes(scored, records).collect()}
    assert found == {1: (5, 1, 2), 2: (None, None, None), 3: (None, None, None)}


def test_later_records_change_no_score(spark, sf001):
    cutoff = datetime(2025, 3, 3, tzinfo=timezone.utc)
    records = read_table(spark, sf001, "fleet_records")
    requests = records.dropDuplicates(["record_no"]).dropna().where(F.col("loaded_at") >= F.lit(cutoff)).selectExpr(
        "record_no as request_id", "vin", "loaded_at as received_at", *VEHICLE_SCORING_NUMERIC, *VEHICLE_ORDINAL, *VEHICLE_NOMINAL)
    settings = {"n_estimators": 5, "max_depth": 4, "min_samples_leaf": 3, "min_samples_split": 2, "max_features": "sqrt"}
    early = records.where(F.col("loaded_at") < F.lit(cutoff))
    whole, cut = ({r["request_id"]: r["score"] for r in verification.scores_as_of(known, requests, cutoff, settings).collect()}
                  for known in (records, early.unionByName(early.limit(20))))
    assert whole == pytest.approx(cut) and len(whole) > 10 and len(set(whole.values())) > 1


class WornPartsModel:
    """Stands in for a fitted model: each worn part adds 0.3 to the score, a past of accidents 0.5."""

    def transform(self, rows):
        worn = sum(F.when(F.col(c).isin("Worn Out", "Weak"), 0.3).otherwise(0.0) for c in VEHICLE_ORDINAL)
        score = worn + F.when(F.col("Accident_History") > 5, 0.5).otherwise(0.1)
        return rows.withColumn("probability", array_to_vector(F.array(1 - score, score)))
