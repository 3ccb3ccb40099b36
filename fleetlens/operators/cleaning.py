"""Cleaning and conforming: duplicates, missing values, column selection,
schema checks and target resolution."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from fleetlens.functions.text import listed_spelling

_NUMBER_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def dedupe_rows(df: DataFrame, data_cols: Sequence[str], keep_smallest: str) -> DataFrame:
    """Drop rows that repeat all ``data_cols`` (null = null, NaN = NaN), keeping
    from each group the row with the smallest ``keep_smallest``; columns and
    their order are unchanged.

    One ``groupBy`` with a ``min(struct)`` aggregate: partial aggregation on
    each task collapses copies before the shuffle, so a group holding a large
    share of the rows never lands in one task as raw rows.
    """
    data_cols = list(data_cols)
    rest = [c for c in df.columns if c not in data_cols and c != keep_smallest]
    kept = df.groupBy(*data_cols).agg(
        F.min(F.struct(F.col(keep_smallest), *[F.col(c) for c in rest])).alias("_kept")
    )
    flat = kept.select(
        *data_cols, *[F.col(f"_kept.{c}").alias(c) for c in [keep_smallest, *rest]]
    )
    return flat.select(*df.columns)


def fill_missing(df: DataFrame) -> DataFrame:
    """Every null (and NaN) number becomes 0 and every null text '0'; dates,
    timestamps and other types are left as they are."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            c = F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
        elif isinstance(field.dataType, _NUMBER_TYPES):
            c = F.coalesce(c, F.lit(0).cast(field.dataType))
        elif isinstance(field.dataType, StringType):
            c = F.coalesce(c, F.lit("0"))
        out.append(c.cast(field.dataType).alias(field.name))
    return df.select(*out)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the listed columns, matching names exactly; unknown names are ignored."""
    gone = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])


def blank_to(c: Column, default: str) -> Column:
    """Null, empty or white-space-only text becomes ``default``."""
    return F.when(
        c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == ""), F.lit(default)
    ).otherwise(c)


def default_attributes(df: DataFrame) -> DataFrame:
    """Scoring defaults: age and engine size 0, model Car, fuel Petrol,
    transmission Automatic; other values unchanged."""
    return df.withColumns(
        {
            "Vehicle_Age": F.coalesce("Vehicle_Age", F.lit(0).cast(df.schema["Vehicle_Age"].dataType)),
            "Engine_Size": F.coalesce("Engine_Size", F.lit(0).cast(df.schema["Engine_Size"].dataType)),
            "Vehicle_Model": blank_to(F.col("Vehicle_Model"), "Car"),
            "Fuel_Type": blank_to(F.col("Fuel_Type"), "Petrol"),
            "Transmission_Type": blank_to(F.col("Transmission_Type"), "Automatic"),
        }
    )


def schema_check(
    columns: Sequence[str], expected: Sequence[str], ignored: Sequence[str]
) -> dict:
    """Compare a table's column names with a contract (case-sensitive)."""
    actual = [c for c in columns if c not in set(ignored)]
    missing = sorted(set(expected) - set(actual))
    extra = sorted(set(actual) - set(expected))
    return {
        "expected_columns": len(expected),
        "actual_columns": len(actual),
        "missing": missing,
        "extra": extra,
        "passed": not missing and not extra,
    }


def normalise_name(name: str) -> str:
    """Lower case, letters and digits only: 'Maintenance Type' -> 'maintenancetype'."""
    return re.sub(r"[^0-9a-z]", "", name.lower())


def _match(name: str, candidates: Sequence[str]) -> str | None:
    if name in candidates:
        return name
    key = normalise_name(name)
    for c in candidates:
        if normalise_name(c) == key:
            return c
    return None


def resolve_target(
    candidates: Sequence[str],
    configured: str | None,
    schema_target: str | None,
    schema_features: Sequence[str],
) -> tuple[str, list[str]]:
    """Target column and sorted feature columns of a dataset.

    The target is the configured name, exact then normalised, else the
    schema's target the same two ways, else the last candidate. Features are
    the schema's feature names present in the dataset (normalised match), as
    the dataset names them, without the target.
    """
    target = None
    for name in (configured, schema_target):
        if name:
            target = _match(name, candidates)
            if target:
                break
    if target is None:
        target = candidates[-1]
    features = []
    for name in schema_features:
        hit = _match(name, candidates)
        if hit and hit != target and hit not in features:
            features.append(hit)
    return target, sorted(features)


def _cleaned(df: DataFrame, categories: dict[str, Sequence[str]], ranges: dict[str, tuple[float, float]]) -> dict[str, Column]:
    """The cleaned value of each column of ``df`` that has categories or a range."""
    # NaN compares as greater than any number, so no range holds it.
    within = {c: F.when((F.col(c) >= low) & (F.col(c) <= high), F.col(c)) for c, (low, high) in ranges.items() if c in df.columns}
    return {c: listed_spelling(F.col(c), names) for c, names in categories.items() if c in df.columns} | within


def clean_values(df: DataFrame, categories: dict[str, Sequence[str]], ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """One spelling per category; texts of no category and numbers outside their column's range become null."""
    return df.withColumns(_cleaned(df, categories, ranges))


def value_changes(df: DataFrame, row_id: str, categories: dict[str, Sequence[str]], ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """What :func:`clean_values` changes: row_id, column_name, old_value and new_value as text,
    and change ('respelled', 'emptied', or 'nan' for a NaN that becomes null). Copies of a row count once."""
    pairs = []
    for name, new in _cleaned(df, categories, ranges).items():
        old = F.col(name)
        kind = F.when(new.isNotNull(), "respelled").when(F.lit(name in ranges) & (old.cast("string") == "NaN"), "nan").otherwise("emptied")
        pairs.append(F.when(~old.eqNullSafe(new), F.struct(
            F.lit(name).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"), kind.alias("change"),
        )))
    return df.select(F.col(row_id).alias("row_id"), F.inline(F.array_compact(F.array(*pairs)))).dropDuplicates(["row_id", "column_name"])
