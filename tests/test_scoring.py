"""Serving models, rescoring of the log, and fleet assessment."""

from __future__ import annotations

import os

import pytest
from fleetlens.plans import rules


@pytest.fixture(scope="module")
def log(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "prediction_log.parquet"))


def _rows(spark, folder: str, table: str, rows: list[dict]):
    """Made-up rows with a table's columns; those not named are null."""
    schema = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema.simpleString()[7:-1].replace(":", " "))


def test_impact_shares_of_one_entry(spark):
    rows = [(1, {"Brake_Condition": "Worn Out", "Vehicle_Age": "6", "Odometer_Reading": "junk"}), (2, {"Vehicle_Age": "1e300"})]
    found = rules.impact_shares(spark.createDataFrame(rows, "log_id long, input map<string,string>")).orderBy("log_id", "rank").collect()
    assert [(r["feature"], round(r["contribution"], 4), round(r["percent"], 2)) for r in found[:3]] == [
        ("Brake Condition", 0.38, 100.0), ("Odometer Reading", -0.2, 52.63), ("Tire Condition", 0.0, 0.0)]
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5, 6] * 2
