"""Matching rows of one table with the next row of another, by key and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.episodes import time_span


def with_next(rows: DataFrame, others: DataFrame, key: str, row_time: str, other_time: str, other_id: str, columns: Sequence[str],
              span_seconds: int = 86_400) -> DataFrame:
    """Add ``next`` to ``rows``: of the others with the same ``key`` and a later time, the earliest.

    Ties go to the smallest ``other_id``. ``next`` has other_time, other_id and ``columns``; it
    is null without such a row and for a null key. Rows are first matched within short
    spans of time, so a key with a large share of all rows is spread over many tasks; then
    spans without a match take the first other of a later span.
    """
    other = F.struct(other_time, other_id, *columns)
    events = rows.where(F.col(key).isNotNull()).select(
        key, F.col(row_time).alias("_time"), F.struct(*rows.columns).alias("_row"), F.lit(None).cast(others.select(other).schema[0].dataType).alias("_other"),
    ).unionByName(others.where(F.col(key).isNotNull()).select(key, F.col(other_time).alias("_time"), other.alias("_other")), allowMissingColumns=True)
    spanned = events.withColumn("_span", time_span("_time", span_seconds))

    # From late to early, so that the last other seen is the next one; rows come before others of their own time.
    backwards = Window.partitionBy(key, "_span").orderBy(F.desc("_time"), F.col("_row").isNull(), F.desc(F.col("_other")[other_id]))
    matched = spanned.withColumn("_next", F.last("_other", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    later_spans = Window.partitionBy(key).orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spanned.groupBy(key, "_span").agg(F.min("_other").alias("_first")).select(
        key, "_span", F.last("_first", ignorenulls=True).over(later_spans).alias("_later"))
    found = matched.where("_row is not null").join(spans, [key, "_span"], "left").select("_row.*", F.coalesce("_next", "_later").alias("next"))
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
