"""Rule-based service advice: flags, the recommended repair, its cost, and
fixed-formula feature impacts with their explanations.

Everything here is a per-row projection (no shuffle) plus one broadcast
join to the few catalogue entries that the rules can pick.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import fixed1, strip_ws, thousands

FLAG_ORDER = ("brake_worn", "tire_worn", "battery_weak", "high_mileage_trans", "engine_age")
# Every trigger that a rule can pick.
RULE_TRIGGERS = (
    "multiple_flags", "brake_worn_severe", "battery_weak_severe", *FLAG_ORDER, "high_mileage_routine", "default",
)


def _text(c: str) -> Column:
    return F.lower(F.coalesce(F.col(c).cast("string"), F.lit("")))


def _num(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.coalesce(F.when(~F.isnan(v), v), F.lit(0.0))


def service_flags(
    brake: str = "Brake_Condition",
    tire: str = "Tire_Condition",
    battery: str = "Battery_Status",
    odometer: str = "Odometer_Reading",
    age: str = "Vehicle_Age",
) -> Column:
    """Flags in fixed order: brake_worn, tire_worn, battery_weak,
    high_mileage_trans (odometer > 150,000), engine_age (age > 10).
    Null text counts as '' and null numbers as 0."""
    return F.array_compact(
        F.array(
            F.when(_text(brake).contains("worn"), F.lit("brake_worn")),
            F.when(_text(tire).contains("worn"), F.lit("tire_worn")),
            F.when(_text(battery).contains("weak"), F.lit("battery_weak")),
            F.when(_num(odometer) > 150000, F.lit("high_mileage_trans")),
            F.when(F.coalesce(F.col(age).cast("bigint"), F.lit(0)) > 10, F.lit("engine_age")),
        )
    )


@dataclass
class Catalogue:
    """The entries of a repair catalogue that the rules can pick, one for each trigger."""

    entries: DataFrame  # trigger, service, cost_low, cost_high, hours_low, hours_high, notes
    triggers: list[str]
    first_trigger: str | None


def resolve_catalogue(source: DataFrame) -> Catalogue:
    """The largest entry_no wins per trigger; triggers match exactly. An empty catalogue gives no advice."""
    first = source.where(F.col("trigger").isNotNull()).agg(F.min_by("trigger", "entry_no")).first()[0]
    fields = ["service", "cost_low", "cost_high", "hours_low", "hours_high", "notes"]
    usable = source.where(F.col("trigger").isin(*RULE_TRIGGERS, *([first] if first else [])))
    winners = usable.groupBy("trigger").agg(
        F.max_by(F.struct(*fields), F.col("entry_no")).alias("w")
    ).select("trigger", *[F.col(f"w.{f}").alias(f) for f in fields])
    triggers = [r["trigger"] for r in winners.select("trigger").collect()]
    return Catalogue(entries=winners, triggers=triggers, first_trigger=first)


def recommend(flags: Column, issues: Column, score: Column, cat: Catalogue) -> Column:
    """The first rule whose trigger is in the catalogue.

    Priority: multiple_flags (3 or more flags); brake_worn_severe (worn brakes
    and engine age); battery_weak_severe (weak battery and 3 or more
    issues); each flag in order; high_mileage_routine (score >= 0.5);
    default; else the catalogue's first trigger by entry number.
    """
    def has(flag: str) -> Column:
        return F.array_contains(flags, F.lit(flag))

    issues_n = F.coalesce(issues.cast("double"), F.lit(0.0))
    candidates = F.array(
        F.when(F.size(flags) >= 3, F.lit("multiple_flags")),
        F.when(has("brake_worn") & has("engine_age"), F.lit("brake_worn_severe")),
        F.when(has("battery_weak") & (issues_n >= 3), F.lit("battery_weak_severe")),
        *[F.when(has(f), F.lit(f)) for f in FLAG_ORDER],
        F.when(F.coalesce(score.cast("double"), F.lit(0.0)) >= 0.5, F.lit("high_mileage_routine")),
        F.lit("default"),
    )
    known = F.array(*[F.lit(t) for t in cat.triggers]).cast("array<string>")
    usable = F.filter(candidates, lambda t: t.isNotNull() & F.array_contains(known, t))
    return F.coalesce(F.element_at(usable, 1), F.lit(cat.first_trigger).cast("string"))


def attach_costs(df: DataFrame, cat: Catalogue, trigger: str = "trigger") -> DataFrame:
    """Join the winning catalogue entry of each row's trigger (broadcast; there
    are no more entries than rules and one)."""
    return df.join(F.broadcast(cat.entries.withColumnRenamed("trigger", trigger)), trigger, "left")


# Fixed impact weights of the three condition readings (trimmed, case-sensitive).
BRAKE_WEIGHTS = {"Worn Out": 0.38, "Good": -0.05, "New": -0.18}
TIRE_WEIGHTS = {"Worn Out": 0.24, "Good": -0.04, "New": -0.12}
BATTERY_WEIGHTS = {"Weak": 0.22, "Good": -0.03, "Strong": -0.15}


def _weight(text: Column, weights: dict[str, float]) -> Column:
    expr = F.lit(0.0)
    for level, w in reversed(list(weights.items())):
        expr = F.when(text == F.lit(level), F.lit(w)).otherwise(expr)
    return expr


def _clip(x: Column, lo: float | None, hi: float) -> Column:
    inner = F.least(F.lit(hi), x)
    return inner if lo is None else F.greatest(F.lit(lo), inner)


def impacts(
    brake: str = "Brake_Condition",
    tire: str = "Tire_Condition",
    battery: str = "Battery_Status",
    odometer: str = "Odometer_Reading",
    age: str = "Vehicle_Age",
    issues: str = "Reported_Issues",
    accidents: str = "Accident_History",
    fuel: str = "Fuel_Efficiency",
) -> Column:
    """Array of (feature, display, contribution), sorted by absolute
    contribution descending, ties in the listed feature order."""
    brake_t = strip_ws(F.coalesce(F.col(brake).cast("string"), F.lit("")))
    tire_t = strip_ws(F.coalesce(F.col(tire).cast("string"), F.lit("")))
    battery_t = strip_ws(F.coalesce(F.col(battery).cast("string"), F.lit("")))
    odo = _num(odometer)
    age_n = F.coalesce(F.col(age).cast("bigint"), F.lit(0).cast("bigint"))
    issues_n = F.coalesce(F.col(issues).cast("bigint"), F.lit(0).cast("bigint"))
    acc_n = F.coalesce(F.col(accidents).cast("bigint"), F.lit(0).cast("bigint"))
    mpg = _num(fuel)
    items = [
        ("Brake Condition", brake_t, _weight(brake_t, BRAKE_WEIGHTS)),
        ("Tire Condition", tire_t, _weight(tire_t, TIRE_WEIGHTS)),
        ("Battery Status", battery_t, _weight(battery_t, BATTERY_WEIGHTS)),
        (
            "Odometer Reading",
            F.concat(thousands(odo), F.lit(" km")),
            _clip((odo - 100000) / 200000, -0.2, 0.32),
        ),
        ("Vehicle Age", F.concat(age_n.cast("string"), F.lit(" yrs")), _clip((age_n - 6) * 0.035, -0.1, 0.26)),
        ("Reported Issues", issues_n.cast("string"), _clip(issues_n * 0.08, None, 0.28)),
        ("Accident History", acc_n.cast("string"), _clip(acc_n * 0.07, None, 0.18)),
    ]
    structs = [
        F.struct(
            (-F.abs(c)).alias("order"),
            F.lit(i).alias("position"),
            F.lit(name).alias("feature"),
            disp.alias("display"),
            c.cast("double").alias("contribution"),
        )
        for i, (name, disp, c) in enumerate(items)
    ]
    fuel_c = _clip((14 - mpg) * 0.02, -0.12, 0.14)
    fuel_item = F.struct(
        (-F.abs(fuel_c)).alias("order"),
        F.lit(len(items)).alias("position"),
        F.lit("Fuel Efficiency").alias("feature"),
        F.concat(fixed1(mpg), F.lit(" km/l")).alias("display"),
        fuel_c.cast("double").alias("contribution"),
    )
    base = F.array(*structs)
    full = F.when(mpg > 0, F.concat(base, F.array(fuel_item))).otherwise(base)
    return F.transform(
        F.sort_array(full),
        lambda s: F.struct(
            s["feature"].alias("feature"),
            s["display"].alias("display"),
            s["contribution"].alias("contribution"),
        ),
    )


def explanations(sorted_impacts: Column, k: int = 5) -> Column:
    """The top ``k`` impacts: feature, contribution rounded to 4 places, direction."""
    return F.transform(
        F.slice(sorted_impacts, 1, k),
        lambda s: F.struct(
            s["feature"].alias("feature"),
            F.round(s["contribution"], 4).alias("contribution"),
            F.when(s["contribution"] >= 0, F.lit("+")).otherwise(F.lit("-")).alias("direction"),
        ),
    )
