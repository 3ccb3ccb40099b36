"""Jobs over small made-up tables whose results were worked out by hand."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pytest

from fleetlens import session
from fleetlens.operators import cleaning as cl
from fleetlens.operators import selection as sel
from fleetlens.plans import cleaning, evaluation, features, rules
from fleetlens.sources.tables import table_path

DAY = datetime(2025, 1, 7)


@pytest.fixture
def fill(spark, sf001, tmp_path):
    """Write made-up rows as a table of a new folder, and return the folder. Columns not named are null."""

    def write(name: str, rows: list[dict]) -> str:
        schema = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).schema
        made = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
        made.write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return write


def test_missing_numbers_become_zero(spark):
    rows = spark.createDataFrame([(None, math.nan, DAY), (3, None, None), (4, 0.5, DAY)], "n int, x double, t timestamp")
    filled = cl.fill_missing(rows)
    assert filled.dtypes == rows.dtypes
    assert [tuple(r) for r in filled.collect()] == [(0, 0.0, DAY), (3, 0.0, None), (4, 0.5, DAY)]


def test_information_of_equal_constant_and_unrelated_features(spark):
    rows = spark.createDataFrame([(y, y, 1, u) for y in (0, 1) for u in (0, 1)], "y int, same int, constant int, unrelated int")
    found = {r["feature"]: r for r in sel.mutual_information(rows, ["unrelated", "same", "constant"], "y").collect()}
    assert found["same"]["mi"] == pytest.approx(math.log(2))
    assert found["same"]["mi_corrected"] == pytest.approx(math.log(2) - 1 / 8)
    assert [found[f]["mi_corrected"] for f in ("constant", "unrelated")] == [0, 0]
    assert [found[f]["rank"] for f in ("same", "constant", "unrelated")] == [1, 2, 3]


def test_only_informative_features_reach_training(spark, fill):
    rows = [{"record_no": i, "loaded_at": DAY, "Mileage": i, "Vehicle_Age": i % 2, "Need_Maintenance": i % 2} for i in range(8)]
    folder = fill("fleet_records", rows)
    kept = {r["feature"] for r in features.drop_uninformative(spark, folder).collect() if r["kept"]}
    assert kept == {"Vehicle_Age"}
    passed_on = spark.read.parquet(session.output_path(spark, "screened_vehicles", session.dataset_tag(folder)))
    assert passed_on.columns == ["record_no", "Vehicle_Age", "Need_Maintenance"] and passed_on.count() == 8


def test_vector_of_ordinal_one_hot_and_scaled_features(spark, fill):
    common = {"loaded_at": DAY, "Fuel_Type": "Petrol", "Brake_Condition": "New"}
    folder = fill("fleet_records", [
        {**common, "record_no": 1, "Tire_Condition": "Worn Out", "Vehicle_Model": "SUV", "Reported_Issues": 1, "Need_Maintenance": 1},
        {**common, "record_no": 2, "Tire_Condition": "Good", "Vehicle_Model": "Car", "Reported_Issues": 2},
        {**common, "record_no": 3, "Tire_Condition": "worn", "Battery_Status": "Strong", "Reported_Issues": 5},
    ])
    found = features.fit_preprocessor(spark, folder).orderBy("record_no").collect()
    # Tire, brake, battery; the models '0', Car and SUV; Petrol; transmission '0'; issues less 2, over 3.5 - 1.5; five constants.
    assert [r["features"] for r in found] == [
        [0, 2, -1, 0, 0, 1, 1, 1, -0.5, 0, 0, 0, 0, 0],
        [1, 2, -1, 0, 1, 0, 1, 1, 0, 0, 0, 0, 0, 0],
        [-1, 2, 2, 1, 0, 0, 1, 1, 1.5, 0, 0, 0, 0, 0],
    ]
    assert [r["label"] for r in found] == [1, 0, 0]


def test_auc_of_each_maintenance_type(spark, fill):
    readings = [("Repair", 130.0, 14.0, 33.0), (" Repair", 40.0, 7.0, 50.0), ("Component Replacement", 85.0, 0.0, 33.0), ("repair", 40.0, 0.0, 33.0)]
    folder = fill("sensor_checks", [
        {"check_id": i, "maintenance_type": t, "engine_temperature": e, "brake_pad_thickness": b, "tire_pressure": p}
        for i, (t, e, b, p) in enumerate(readings)])
    found = {r["class"]: tuple(r)[1:] for r in evaluation.roc_auc_ovr(spark, folder).collect()}
    weighted = pytest.approx((2 * 0.5 + 1) / 3)
    assert found == {"Repair": (2, 0.5, weighted), "Component Replacement": (1, 1.0, weighted), "Routine Maintenance": (0, None, weighted)}


def test_targets_of_the_datasets(spark, sf001):
    found = {r["profile_name"]: (r["target"], r["n_features"]) for r in cleaning.resolve_target(spark, sf001).collect()}
    assert found == {"vehicle_maintenance": ("Need_Maintenance", 19), "cars_hyundai": ("maintenance_type", 3),
                     "engine_data": ("engine_condition", 6)}


def test_clean_tables_have_one_spelling_and_no_impossible_values(spark, fill, tmp_path):
    truck = {"record_no": 1, "loaded_at": DAY, "Vehicle_Model": "\u00a0tRUCK\t", "Odometer_Reading": -1, "Fuel_Type": "Hay"}
    fill("fleet_records", [truck, truck, {"record_no": 2, "loaded_at": DAY, "Vehicle_Model": "Car", "Odometer_Reading": 0}])
    fill("sensor_checks", [{"check_id": 1, "tire_pressure": math.nan}, {"check_id": 2, "tire_pressure": 50.0}, {"check_id": 3, "tire_pressure": -999.0}])
    folder, clean, again = fill("engine_telemetry", []), str(tmp_path / "clean"), str(tmp_path / "again")
    found = {r["column_name"]: tuple(r)[1:] for r in cleaning.publish_clean_tables(spark, folder, clean).collect()}
    assert len(found) == 17
    assert [found[c] for c in ("Vehicle_Model", "Odometer_Reading", "Fuel_Type", "tire_pressure", "engine_rpm")] == [
        (2, 0, 1, 0), (2, 0, 0, 1), (2, 1, 0, 1), (3, 1, 0, 1), (0, 0, 0, 0)]
    rows = spark.read.parquet(table_path(clean, "fleet_records")).orderBy("record_no")
    assert [tuple(r) for r in rows.select("Vehicle_Model", "Odometer_Reading", "Fuel_Type").collect()] == [("Truck", None, None), ("Car", 0, None)]
    changes = spark.read.parquet(f"{clean}/changes").select("row_id", "column_name", "old_value", "change").collect()
    assert {tuple(r) for r in changes} == {
        (1, "Vehicle_Model", truck["Vehicle_Model"], "respelled"), (1, "Odometer_Reading", "-1", "emptied"), (1, "Fuel_Type", "Hay", "emptied"),
        (1, "tire_pressure", "NaN", "nan"), (3, "tire_pressure", "-999.0", "emptied")}
    cleaning.publish_clean_tables(spark, clean, again)
    assert not spark.read.parquet(f"{again}/changes").count()


def test_fleet_costs_count_each_vehicles_latest_record(spark, fill):
    later = datetime(2025, 1, 8)
    fill("fleet_records", [
        {"record_no": 1, "vin": "V1", "loaded_at": DAY, "Vehicle_Model": "Van"},
        {"record_no": 2, "vin": "V1", "loaded_at": later, "Vehicle_Model": " truck", "Brake_Condition": "Worn Out"},
        {"record_no": 3, "vin": "V2", "loaded_at": DAY, "Vehicle_Model": "Truck", "Brake_Condition": "worn out"},
        {"record_no": 4, "vin": "V3", "loaded_at": DAY, "Vehicle_Model": "Pickup"},
        {"record_no": 5, "loaded_at": DAY, "Vehicle_Model": "Truck"},
    ])
    folder = fill("repair_costs", [
        {"entry_no": 1, "trigger": "default", "cost_low": 10.0, "cost_high": 20.0},
        {"entry_no": 2, "trigger": "brake_worn", "cost_low": 1.0, "cost_high": 2.0},
        {"entry_no": 3, "trigger": "brake_worn", "cost_low": 100.0, "cost_high": 200.0},
    ])
    found = rules.fleet_cost_rollup(spark, folder).select("vehicle_model", "trigger", "vehicles", "cost_low_total", "cost_high_total")
    assert {tuple(r) for r in found.collect()} == {("Truck", "brake_worn", 2, 200.0, 400.0), ("Other", "default", 1, 10.0, 20.0)}


def test_stored_features_hold_every_prepared_row(spark, sf001):
    stored = features.feature_store_roundtrip(spark, sf001).collect()
    prepared = {r["record_no"]: r["Need_Maintenance"] for r in cleaning.prepared_vehicles(spark, sf001).collect()}
    assert len(stored) == len(prepared) and {r["record_no"]: r["label"] for r in stored} == prepared
    assert {r["split"] for r in stored} == {"train", "test"} and len({len(r["features"]) for r in stored}) == 1
