"""Jobs that add to stored tables: merged or replayed rows count once. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from fleetlens.plans import preparation
from fleetlens.plans.profiles import ENGINE, VEHICLE, VEHICLE_COLUMNS
from fleetlens.sources.tables import read_table

LOG = "log_id long, ts timestamp, profile_name string, input map<string,string>, score double, label int, status string"


def _entry(log_id: int, hour: int, score: float | None):
    ts = datetime(2025, 1, 6) + timedelta(hours=hour, minutes=log_id % 60)
    return log_id, ts, "engine_data", {"engine_rpm": str(log_id)}, score, int((score or 0) >= 0.5), "s"


def test_vehicle_columns_are_the_dataset_contract():
    assert tuple(VEHICLE.schema_columns) == tuple(VEHICLE_COLUMNS) and VEHICLE.id_col == "record_no"


def _files(folder) -> dict[str, float]:
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("part-*")}


def test_training_stops_at_a_dataset_off_its_contract(spark, odd, tmp_path):
    table = read_table(spark, odd, ENGINE.table)
    table.withColumnRenamed("engine_rpm", "rpm").write.parquet(str(tmp_path / f"{ENGINE.table}.parquet"))
    with pytest.raises(ValueError, match="engine_rpm.*rpm"):
        preparation.prepare(spark, str(tmp_path), ENGINE.name)
