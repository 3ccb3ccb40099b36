"""Ranks and ordered running sums without a single-partition window.

A window ordered over a whole table runs in one task. Instead, rows are cut
into value ranges at approximate quantiles (a few hundred numbers reach the
Spark driver), each range is ordered within its own window partition, and
the ranges' totals (one row per range) give each range its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetlens import session

DEFAULT_RANGES = 256


def place_among(bounds: Sequence[float], value: Column) -> Column:
    """How many of the sorted bounds are at most the value; 0 for null."""
    held = np.array(bounds, dtype=float)

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(held, values.to_numpy(dtype=float), side="right"))

    return F.when(value.isNull(), 0).otherwise(place(value))


def range_bucket(df: DataFrame, order_col: str, by: Sequence[str] = (), ranges: int = DEFAULT_RANGES):
    """Add ``_range``: the index of the value range ``order_col`` falls in.

    Boundaries are approximate quantiles of ``order_col`` over the whole
    table; equal values always share a range.
    """
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10000)).first()[0]
    bounds = sorted(set(float(b) for b in (bounds or [])))
    v = F.col(order_col).cast("double")
    if not bounds:
        return df.withColumn("_range", F.lit(0))
    return df.withColumn("_range", place_among(bounds, v))


def running_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """For each row, the sums of ``sum_cols`` over rows of its ``by`` group
    that come strictly before it in ``order_col`` order (``<col>_before``).

    ``order_col`` must be unique within a ``by`` group (aggregate first).
    """
    by = list(by)
    bucketed = range_bucket(df, order_col, by, ranges)
    totals = bucketed.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_range", *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    w_in = Window.partitionBy(*by, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = bucketed.select(
        "*", *[F.coalesce(F.sum(c).over(w_in), F.lit(0)).alias(f"_i_{c}") for c in sum_cols]
    )
    joined = inner.join(offsets, [*by, "_range"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.col(f"_i_{c}")).alias(f"{c}_before") for c in sum_cols],
    )


def _sort_keys(df: DataFrame, col: str) -> tuple[Column, Column]:
    """A column as (number, text); the one that doesn't fit its type is null. NaN has no place."""
    if isinstance(df.schema[col].dataType, StringType):
        return F.lit(None).cast("double"), F.col(col)
    number = F.col(col).cast("double")
    return F.when(~F.isnan(number), number), F.lit(None).cast("string")


def value_places(df: DataFrame, cols: Sequence[str]) -> dict[str, DataFrame]:
    """For each column a table of its distinct non-null values: number or text,
    ``position`` (0-based, among the sorted values) and ``rank`` (the average
    rank of the rows that hold the value).

    Numbers sort by value, texts by code point. All columns share one
    aggregation and one range partitioning. Each table is a folder of its own,
    so Spark knows its size when it chooses how to join it.
    """
    spark = df.sparkSession
    items = [F.struct(F.lit(i).alias("column"), *[k.alias(n) for k, n in zip(_sort_keys(df, c), ("number", "text"))])
             for i, c in enumerate(cols)]
    order = ["column", "number", "text"]
    counts = (
        df.select(F.inline(F.array(*items)))
        .where(F.col("number").isNotNull() | F.col("text").isNotNull())
        .groupBy(*order).agg(F.count(F.lit(1)).alias("n"))
    )
    # The checkpoint fixes which range each value is in.
    ranged = session.cut_lineage(counts.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("column", "part").agg(F.count("n").alias("values"), F.sum("n").alias("rows")).select(
        "column", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("values", "rows")]
    )
    within = Window.partitionBy("column", "part").orderBy("number", "text")
    places = ranged.select(
        "*", F.row_number().over(within).alias("nth"), F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("rows_to")
    ).join(starts, ["column", "part"]).select(
        "column", "number", "text",
        (F.col("values_before") + F.col("nth") - 1).alias("position"),
        (F.col("rows_before") + F.col("rows_to") - (F.col("n") - 1) / 2).alias("rank"),
    )
    path = session.fresh_path(spark, "value_places")
    places.write.partitionBy("column").parquet(path)
    schema = places.drop("column").schema
    held = {r["column"] for r in ranged.select("column").distinct().collect()}
    return {
        c: spark.read.schema(schema).parquet(f"{path}/column={i}") if i in held else spark.createDataFrame([], schema)
        for i, c in enumerate(cols)
    }


def replace_by_place(df: DataFrame, cols: Sequence[str], place: str) -> DataFrame:
    """Replace each column's values by their ``position`` or ``rank`` (double); null stays null."""
    out = df
    for c, places in value_places(df, cols).items():
        key = "text" if isinstance(df.schema[c].dataType, StringType) else "number"
        own = places.select(F.col(key).alias("_value"), F.col(place).cast("double").alias("_place"))
        value = F.col(c) if key == "text" else F.col(c).cast("double")
        out = out.join(own, value == F.col("_value"), "left").withColumn(c, F.col("_place")).drop("_value", "_place")
    return out
