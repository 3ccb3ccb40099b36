"""Service-advice jobs over the vehicle records and the repair catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import strip_ws
from fleetlens.functions.values import parse_number
from fleetlens.operators import rules
from fleetlens.plans.profiles import VEHICLE
from fleetlens.sources.tables import read_table

VEHICLE_MODELS = ("Car", "SUV", "Truck", "Van", "Bus", "Motorcycle")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VEHICLE.table)


def _distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record_no (rows sharing a record_no are copies)."""
    return _records(spark, data_dir).dropDuplicates(["record_no"])


def catalogue(spark: SparkSession, data_dir: str) -> rules.Catalogue:
    return rules.resolve_catalogue(read_table(spark, data_dir, "repair_costs"))


def with_advice(df: DataFrame, cat: rules.Catalogue, score: str = "Need_Maintenance") -> DataFrame:
    """Add flags and the recommended trigger; the score stand-in is a column."""
    return df.withColumn("flags", rules.service_flags()).withColumn(
        "trigger", rules.recommend(F.col("flags"), F.col("Reported_Issues"), F.col(score), cat)
    )


def service_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service flags of every vehicle record, in fixed order."""
    return _records(spark, data_dir).select(
        "record_no", rules.service_flags().alias("flags")
    ).withColumn("n_flags", F.size("flags").cast("int"))


def recommend_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue trigger per vehicle record by the fixed rule priority."""
    cat = catalogue(spark, data_dir)
    return with_advice(_distinct_records(spark, data_dir), cat).select("record_no", "flags", "trigger")


def estimate_service_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommended service's name, cost and hour ranges and notes per record."""
    cat = catalogue(spark, data_dir)
    advised = with_advice(_distinct_records(spark, data_dir), cat).select("record_no", "trigger")
    return rules.attach_costs(advised, cat).select(
        "record_no", "trigger", "service", "cost_low", "cost_high", "hours_low", "hours_high", "notes"
    )


def feature_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-formula impact of each attribute per record, ranked by absolute size."""
    return (
        _distinct_records(spark, data_dir)
        .select("record_no", F.posexplode(rules.impacts()).alias("pos", "impact"))
        .select(
            "record_no",
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("impact.feature").alias("feature"),
            F.col("impact.display").alias("display"),
            F.col("impact.contribution").alias("contribution"),
        )
    )


def top_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest impacts per record, rounded, with a direction."""
    return (
        _distinct_records(spark, data_dir)
        .select("record_no", F.posexplode(rules.explanations(rules.impacts())).alias("pos", "e"))
        .select(
            "record_no",
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("e.feature").alias("feature"),
            F.col("e.contribution").alias("contribution"),
            F.col("e.direction").alias("direction"),
        )
    )


def impact_shares(entries: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` largest impacts behind each logged vehicle request, each also as
    a percentage of the entry's largest.

    ``input`` holds the fields as text; a number that is absent or doesn't parse counts 0.
    """
    whole, number = ("Vehicle_Age", "Reported_Issues", "Accident_History"), ("Odometer_Reading", "Fuel_Efficiency")
    fields = {c: F.col("input")[c] for c in ("Brake_Condition", "Tire_Condition", "Battery_Status")}
    fields |= {c: parse_number(F.col("input")[c]) for c in number}
    fields |= {c: parse_number(F.col("input")[c]).try_cast("bigint") for c in whole}
    typed = entries.select("log_id", *[v.alias(c) for c, v in fields.items()])
    largest = F.greatest(F.lit(0.0001), F.abs(F.col("impacts")[0]["contribution"]))
    return (
        typed.select("log_id", rules.impacts().alias("impacts"))
        .select("log_id", largest.alias("largest"), F.posexplode(F.slice("impacts", 1, k)).alias("pos", "impact"))
        .select(
            "log_id", (F.col("pos") + 1).cast("int").alias("rank"), "impact.feature", "impact.contribution",
            (100 * F.abs("impact.contribution") / F.col("largest")).alias("percent"),
        )
    )


def logged_impact_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """What weighed most in each logged vehicle prediction, relative to its largest impact."""
    log = read_table(spark, data_dir, "prediction_log").where(F.col("profile_name") == VEHICLE.name)
    return impact_shares(log.select("log_id", "input").dropDuplicates(["log_id"]))


def latest_per_vehicle(records: DataFrame) -> DataFrame:
    """Each non-null vin's latest record (greatest loaded_at, then record_no)
    and its number of rows.

    A ``max_by`` aggregate is combined on every task before the shuffle, so
    a fleet vehicle with a large share of the rows costs no more than any
    other.
    """
    cols = [c for c in records.columns if c != "vin"]
    return (
        records.where(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(
            F.max_by(F.struct(*cols), F.struct("loaded_at", "record_no")).alias("latest"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .select("vin", "n_records", "latest.*")
    )


def _fleet_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = catalogue(spark, data_dir)
    latest = latest_per_vehicle(_records(spark, data_dir))
    advised = with_advice(latest, cat)
    return rules.attach_costs(advised, cat)


def fleet_service_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: its latest record's flags, recommended service and cost range."""
    return _fleet_plan(spark, data_dir).select(
        "vin", "record_no", "n_records", "flags", "trigger", "service", "cost_low", "cost_high"
    )


def canonical_model(c) -> F.Column:
    """Vehicle model text, trimmed and case-folded, as Car, SUV, Truck, Van,
    Bus or Motorcycle; anything else (null and empty too) is 'Other'."""
    key = F.lower(strip_ws(c))
    out = F.lit("Other")
    for name in reversed(VEHICLE_MODELS):
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def fleet_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected service cost range totals per vehicle model and recommended service."""
    return (
        _fleet_plan(spark, data_dir)
        .withColumn("vehicle_model", canonical_model(F.col("Vehicle_Model")))
        .groupBy("vehicle_model", "trigger")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            F.sum("cost_low").alias("cost_low_total"),
            F.sum("cost_high").alias("cost_high_total"),
        )
    )


def _feature_impacts_sql() -> str:
    def strip(c: str) -> str:
        return f"regexp_replace(coalesce({c}, ''), '^\\s+|\\s+$', '', 'g')"

    def weight(t: str, weights: dict) -> str:
        cases = " ".join(f"WHEN '{k}' THEN CAST({v} AS DOUBLE)" for k, v in weights.items())
        return f"CASE {t} {cases} ELSE CAST(0 AS DOUBLE) END"

    def clip(x: str, lo, hi) -> str:
        inner = f"least(CAST({hi} AS DOUBLE), {x})"
        return inner if lo is None else f"greatest(CAST({lo} AS DOUBLE), {inner})"

    d = "CAST({} AS DOUBLE)".format
    return f"""
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_no) AS rn FROM fleet_records) WHERE rn = 1),
t AS (
  SELECT record_no,
         {strip('Brake_Condition')} AS brake, {strip('Tire_Condition')} AS tire, {strip('Battery_Status')} AS battery,
         coalesce(CAST(Odometer_Reading AS DOUBLE), 0) AS odo, coalesce(Vehicle_Age, 0) AS age,
         coalesce(Reported_Issues, 0) AS issues, coalesce(Accident_History, 0) AS acc,
         CASE WHEN Fuel_Efficiency IS NULL OR isnan(Fuel_Efficiency) THEN 0 ELSE Fuel_Efficiency END AS mpg
  FROM r
),
items AS (
  SELECT record_no, 0 AS pos, 'Brake Condition' AS feature, brake AS display, {weight('brake', rules.BRAKE_WEIGHTS)} AS c FROM t
  UNION ALL SELECT record_no, 1, 'Tire Condition', tire, {weight('tire', rules.TIRE_WEIGHTS)} FROM t
  UNION ALL SELECT record_no, 2, 'Battery Status', battery, {weight('battery', rules.BATTERY_WEIGHTS)} FROM t
  UNION ALL SELECT record_no, 3, 'Odometer Reading', format('{{:,}}', CAST(trunc(odo) AS BIGINT)) || ' km',
         {clip('(odo - 100000) / 200000', -0.2, 0.32)} FROM t
  UNION ALL SELECT record_no, 4, 'Vehicle Age', CAST(age AS VARCHAR) || ' yrs', {clip(d('age - 6') + ' * ' + d(0.035), -0.1, 0.26)} FROM t
  UNION ALL SELECT record_no, 5, 'Reported Issues', CAST(issues AS VARCHAR), {clip(d('issues') + ' * ' + d(0.08), None, 0.28)} FROM t
  UNION ALL SELECT record_no, 6, 'Accident History', CAST(acc AS VARCHAR), {clip(d('acc') + ' * ' + d(0.07), None, 0.18)} FROM t
  UNION ALL SELECT record_no, 7, 'Fuel Efficiency', printf('%.1f', mpg) || ' km/l',
         {clip('(' + d(14) + ' - mpg) * ' + d(0.02), -0.12, 0.14)} FROM t WHERE mpg > 0
)
SELECT record_no, CAST(row_number() OVER (PARTITION BY record_no ORDER BY abs(c) DESC, pos) AS INTEGER) AS rank,
       feature, display, c AS contribution
FROM items
"""


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.
FEATURE_IMPACTS_SQL = _feature_impacts_sql()
