"""Small column expressions shared by many operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values (and nulls) pass through."""
    return F.when(~F.isnan(c), c)


def clean_double(c: Column | str) -> Column:
    """A numeric column as double with NaN turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return nan_to_null(col.cast("double"))


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def text_or_empty(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def number_or_zero(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(nan_to_null(col.cast("double")), F.lit(0.0))


DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(c: Column | str) -> Column:
    """Text of a decimal number to a finite double, else null (blank, junk, type suffixes, hexadecimal, too large)."""
    col = F.col(c) if isinstance(c, str) else c
    d = F.when(col.rlike(DECIMAL_NUMBER), col.try_cast("double"))
    return F.when(F.abs(d) != F.lit(float("inf")), d)
