"""The three training profiles as data.

A profile names its dataset, the roles of its columns and the texts that
scoring returns. Operators take these as plain arguments, so a new profile
is a new ``Profile`` value, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Profile:
    name: str
    table: str
    id_col: str
    time_col: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    target: str
    configured_target: str
    schema_target: str
    # contract columns, in table order (the columns validation expects)
    schema_columns: tuple[str, ...]
    # the schema's numerical and categorical roles, as the contract names them
    schema_numerical: tuple[str, ...]
    schema_categorical: tuple[str, ...]
    # columns that are keys or times, never features
    ignored: tuple[str, ...]
    # feature column -> key used for it in the prediction log
    log_keys: dict[str, str] = field(default_factory=dict)
    positive_status: str = ""
    negative_status: str = ""

    def log_key(self, feature: str) -> str:
        return self.log_keys.get(feature, feature)


VEHICLE_NUMERIC = (
    "Mileage", "Reported_Issues", "Vehicle_Age", "Engine_Size", "Odometer_Reading",
    "Insurance_Premium", "Service_History", "Accident_History", "Fuel_Efficiency",
)
VEHICLE_CATEGORICAL = (
    "Vehicle_Model", "Maintenance_History", "Fuel_Type", "Transmission_Type",
    "Last_Service_Date", "Warranty_Expiry_Date", "Owner_Type", "Tire_Condition",
    "Brake_Condition", "Battery_Status",
)
VEHICLE_COLUMNS = (
    "Vehicle_Model", "Mileage", "Maintenance_History", "Reported_Issues", "Vehicle_Age",
    "Fuel_Type", "Transmission_Type", "Engine_Size", "Odometer_Reading",
    "Last_Service_Date", "Warranty_Expiry_Date", "Owner_Type", "Insurance_Premium",
    "Service_History", "Accident_History", "Fuel_Efficiency", "Tire_Condition",
    "Brake_Condition", "Battery_Status", "Need_Maintenance",
)
# Columns removed before training by default.
VEHICLE_DROP = (
    "Mileage", "Maintenance_History", "Last_Service_Date", "Warranty_Expiry_Date",
    "Owner_Type", "Insurance_Premium", "Service_History",
)
# The twelve scoring inputs: numeric, ordinal and nominal features.
VEHICLE_SCORING_NUMERIC = (
    "Reported_Issues", "Vehicle_Age", "Engine_Size", "Odometer_Reading",
    "Accident_History", "Fuel_Efficiency",
)
VEHICLE_ORDINAL = ("Tire_Condition", "Brake_Condition", "Battery_Status")
VEHICLE_NOMINAL = ("Vehicle_Model", "Fuel_Type", "Transmission_Type")
# Declared level orders of the ordinal features.
ORDINAL_LEVELS = {
    "Tire_Condition": ("Worn Out", "Good", "New"),
    "Brake_Condition": ("Worn Out", "Good", "New"),
    "Battery_Status": ("Weak", "Good", "Strong"),
}

SENSOR_NUMERIC = ("engine_temperature", "brake_pad_thickness", "tire_pressure")
ENGINE_NUMERIC = (
    "engine_rpm", "lub_oil_pressure", "fuel_pressure", "coolant_pressure",
    "lub_oil_temp", "coolant_temp",
)

VEHICLE = Profile(
    name="vehicle_maintenance",
    table="fleet_records",
    id_col="record_no",
    time_col="loaded_at",
    numeric=VEHICLE_NUMERIC,
    categorical=VEHICLE_CATEGORICAL,
    target="Need_Maintenance",
    configured_target="need_maintenance",
    schema_target="Need_Maintenance",
    schema_columns=VEHICLE_COLUMNS,
    schema_numerical=VEHICLE_NUMERIC,
    schema_categorical=VEHICLE_CATEGORICAL,
    ignored=("record_no", "vin", "loaded_at"),
    positive_status="Maintenance Required",
    negative_status="No Maintenance Needed",
)

SENSORS = Profile(
    name="cars_hyundai",
    table="sensor_checks",
    id_col="check_id",
    time_col="checked_at",
    numeric=SENSOR_NUMERIC,
    categorical=("maintenance_type",),
    target="maintenance_type",
    configured_target="Maintenance Type",
    schema_target="Anomaly Indication",
    schema_columns=(
        "engine_temperature", "brake_pad_thickness", "tire_pressure",
        "maintenance_type", "anomaly_indication",
    ),
    schema_numerical=SENSOR_NUMERIC,
    schema_categorical=("maintenance_type",),
    ignored=("check_id", "vin", "checked_at"),
    log_keys={
        "engine_temperature": "Engine Temperature (°C)",
        "brake_pad_thickness": "Brake Pad Thickness (mm)",
        "tire_pressure": "Tire Pressure (PSI)",
        "maintenance_type": "Maintenance Type",
    },
    positive_status="Anomaly Detected",
    negative_status="Normal",
)

ENGINE = Profile(
    name="engine_data",
    table="engine_telemetry",
    id_col="reading_id",
    time_col="read_at",
    numeric=ENGINE_NUMERIC,
    categorical=(),
    target="engine_condition",
    configured_target="Engine Condition",
    schema_target="Engine Condition",
    schema_columns=ENGINE_NUMERIC + ("engine_condition",),
    schema_numerical=(
        "Engine rpm", "Lub oil pressure", "Fuel pressure", "Coolant pressure",
        "lub oil temp", "Coolant temp", "Engine Condition",
    ),
    schema_categorical=(),
    ignored=("reading_id", "unit_id", "read_at", "received_at"),
    log_keys={
        "engine_rpm": "Engine rpm",
        "lub_oil_pressure": "Lub oil pressure",
        "fuel_pressure": "Fuel pressure",
        "coolant_pressure": "Coolant pressure",
        "lub_oil_temp": "lub oil temp",
        "coolant_temp": "Coolant temp",
    },
    positive_status="Engine Issue Detected",
    negative_status="Engine Healthy",
)

PROFILES: dict[str, Profile] = {p.name: p for p in (VEHICLE, SENSORS, ENGINE)}


def get_profile(name: str) -> Profile:
    if name not in PROFILES:
        raise KeyError(f"unknown profile {name!r}; known: {sorted(PROFILES)}")
    return PROFILES[name]
