"""Cleaning jobs over the vehicle dataset, and dataset checks for all profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.operators import cleaning as cl
from fleetlens.plans.profiles import ENGINE, PROFILES, SENSORS, VEHICLE, VEHICLE_COLUMNS, VEHICLE_DROP, Profile
from fleetlens.sources.tables import read_table, table_path


def dedupe_vehicles(df: DataFrame) -> DataFrame:
    return cl.dedupe_rows(df, VEHICLE_COLUMNS, keep_smallest="record_no")


def prepared_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle rows deduplicated on the 20 data columns, then filled (null label -> 0)."""
    return cl.fill_missing(dedupe_vehicles(read_table(spark, data_dir, VEHICLE.table)))


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle records without whole-row repeats of the 20 data columns (earliest kept)."""
    return dedupe_vehicles(read_table(spark, data_dir, VEHICLE.table))


def fill_missing_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle records with every missing number 0 and every missing text '0'."""
    return cl.fill_missing(read_table(spark, data_dir, VEHICLE.table))


def drop_configured_features(spark: SparkSession, data_dir: str, drop=VEHICLE_DROP) -> DataFrame:
    """Vehicle records without the configured unimportant columns."""
    return cl.drop_columns(read_table(spark, data_dir, VEHICLE.table), drop)


def default_vehicle_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle attributes with scoring defaults filled in."""
    df = cl.default_attributes(read_table(spark, data_dir, VEHICLE.table))
    return df.select(
        "record_no", "vin", "Vehicle_Age", "Engine_Size", "Vehicle_Model", "Fuel_Type",
        "Transmission_Type",
    )


def training_rows(spark: SparkSession, data_dir: str, p: Profile) -> DataFrame:
    """The profile's table, if its columns meet the profile's contract; anything else must not be trained on."""
    rows = read_table(spark, data_dir, p.table)
    check = cl.schema_check(rows.columns, p.schema_columns, p.ignored)
    if not check["passed"]:
        raise ValueError(f"{p.table} can't be trained on: missing columns {check['missing']}, extra columns {check['extra']}")
    return rows


DATASETS = (("vehicles", VEHICLE), ("sensors", SENSORS), ("engine", ENGINE))


def validation_report(spark: SparkSession, data_dir: str) -> list[dict]:
    rows = []
    for name, p in DATASETS:
        cols = read_table(spark, data_dir, p.table).columns
        rows.append({"dataset": name, "profile_name": p.name,
                     **cl.schema_check(cols, p.schema_columns, p.ignored)})
    return rows


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training dataset against its column contract: counts, missing and extra names."""
    rows = [
        (r["dataset"], r["expected_columns"], r["actual_columns"], r["missing"], r["extra"],
         r["passed"])
        for r in validation_report(spark, data_dir)
    ]
    return spark.createDataFrame(
        rows,
        "dataset string, expected_columns int, actual_columns int, missing array<string>, "
        "extra array<string>, passed boolean",
    )


def resolve_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's target column and feature columns, found by name."""
    rows = []
    for p in PROFILES.values():
        cols = [c for c in read_table(spark, data_dir, p.table).columns if c not in p.ignored]
        target, feats = cl.resolve_target(
            cols, p.configured_target, p.schema_target,
            list(p.schema_numerical) + list(p.schema_categorical),
        )
        rows.append((p.name, target, feats, len(feats)))
    return spark.createDataFrame(
        rows, "profile_name string, target string, features array<string>, n_features int"
    )


# The known categories of the training tables' text columns.
CATEGORIES = {
    "Vehicle_Model": ("Car", "SUV", "Truck", "Van", "Bus", "Motorcycle"),
    "Fuel_Type": ("Petrol", "Diesel", "Electric"),
    "Transmission_Type": ("Automatic", "Manual"),
    "Tire_Condition": ("New", "Good", "Worn Out"),
    "Brake_Condition": ("New", "Good", "Worn Out"),
    "Battery_Status": ("Strong", "Good", "Weak"),
    "maintenance_type": ("Repair", "Routine Maintenance", "Component Replacement"),
}
# The lowest and highest value that each reading can have.
POSSIBLE = {
    "Odometer_Reading": (0, float("inf")),
    "engine_temperature": (40, 130),
    "brake_pad_thickness": (0, 14),
    "tire_pressure": (18, 50),
    "engine_rpm": (0, 6500),
    "lub_oil_pressure": (0, 8),
    "fuel_pressure": (0, 80),
    "coolant_pressure": (0, 5),
    "lub_oil_temp": (30, 140),
    "coolant_temp": (30, 130),
}


def publish_clean_tables(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write cleaned copies of the training tables to ``folder``, and report on each cleaned column.

    Every row is kept once per id. Categories get one spelling; unknown texts, impossible
    numbers and NaN become null. ``folder`` can then serve as ``data_dir`` of other jobs. Each
    changed value is logged in its ``changes``, by table.
    """
    reports = []
    for p in PROFILES.values():
        raw = read_table(spark, data_dir, p.table)
        names = [c for c in (*CATEGORIES, *POSSIBLE) if c in raw.columns]
        cl.clean_values(raw.dropDuplicates([p.id_col]), CATEGORIES, POSSIBLE).write.parquet(table_path(folder, p.table))
        log = f"{folder}/changes/table={p.table}"
        cl.value_changes(raw, p.id_col, CATEGORIES, POSSIBLE).write.parquet(log)

        filled = read_table(spark, folder, p.table).agg(F.count(F.lit(1)).alias("n_rows"), *(F.count(c).alias(c) for c in names))
        counts = filled.select("n_rows", F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_filled")) for c in names))))
        changed = spark.read.parquet(log).groupBy("column_name").agg(
            *(F.count_if(F.col("change") == kind).alias(f"n_{kind}") for kind in ("respelled", "emptied")))
        reports.append(counts.join(changed, "column_name", "left").na.fill(0))
    return reduce(DataFrame.unionByName, reports).select(
        "column_name", "n_rows", (F.col("n_rows") - F.col("n_filled") - F.col("n_emptied")).alias("n_missing"), "n_respelled", "n_emptied"
    )


def clean_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned copies of the training tables in a new folder of the workspace, and report on each cleaned column."""
    return publish_clean_tables(spark, data_dir, session.fresh_path(spark, "clean", session.dataset_tag(data_dir)))


def _quoted(cols) -> str:
    return ", ".join(f'"{c}"' for c in cols)


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.
DEDUPE_RECORDS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_quoted(VEHICLE_COLUMNS)} ORDER BY record_no) AS rn
  FROM fleet_records
) WHERE rn = 1
"""

DROP_CONFIGURED_FEATURES_SQL = f"SELECT * EXCLUDE ({_quoted(VEHICLE_DROP)}) FROM fleet_records"

DEFAULT_VEHICLE_ATTRIBUTES_SQL = """
SELECT record_no, vin, coalesce(Vehicle_Age, 0) AS Vehicle_Age, coalesce(Engine_Size, 0) AS Engine_Size,
       CASE WHEN Vehicle_Model IS NULL OR regexp_replace(Vehicle_Model, '^\\s+|\\s+$', '', 'g') = '' THEN 'Car'
            ELSE Vehicle_Model END AS Vehicle_Model,
       CASE WHEN Fuel_Type IS NULL OR regexp_replace(Fuel_Type, '^\\s+|\\s+$', '', 'g') = '' THEN 'Petrol'
            ELSE Fuel_Type END AS Fuel_Type,
       CASE WHEN Transmission_Type IS NULL OR regexp_replace(Transmission_Type, '^\\s+|\\s+$', '', 'g') = ''
            THEN 'Automatic' ELSE Transmission_Type END AS Transmission_Type
FROM fleet_records
"""


def _clean_report_sql(p: Profile, name: str) -> str:
    """Counts of one column, from its table with one row per id."""
    if name in CATEGORIES:
        missing, text = f"{name} IS NULL", f"lower(regexp_replace({name}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"
        known = f"{text} IN ({', '.join(repr(c.lower()) for c in CATEGORIES[name])})"
        respelled = f"{known} AND {name} NOT IN ({', '.join(map(repr, CATEGORIES[name]))})"
    else:
        low, high = POSSIBLE[name]
        missing = f"({name} IS NULL OR isnan(CAST({name} AS DOUBLE)))"
        known, respelled = f"{name} BETWEEN {low} AND CAST('{high}' AS DOUBLE)", "false"
    return f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({missing}) AS n_missing,
       count(*) FILTER ({respelled}) AS n_respelled, count(*) FILTER (NOT {missing} AND NOT ({known})) AS n_emptied
FROM (SELECT DISTINCT ON ({p.id_col}) * FROM {p.table})"""


CLEAN_TRAINING_DATA_SQL = "\nUNION ALL\n".join(
    _clean_report_sql(p, c) for p in PROFILES.values() for c in (*CATEGORIES, *POSSIBLE) if c in p.schema_columns
)
