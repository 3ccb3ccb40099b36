"""Episodes: unbroken runs of flagged rows of one key, in order of time.

Runs are first found within short spans of time, so a key with a large share of
all rows is spread over many tasks. Only a span's first and last run can belong to
a longer one, so no more than two rows a span meet by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_span(time: str, seconds: int) -> Column:
    """The number of the span of so many seconds that a timestamp lies in."""
    return F.floor(F.col(time).cast("timestamp").cast("double") / seconds)


def episodes(rows: DataFrame, key: str, time: str, row_id: str, flagged: str, marks: Sequence[str], span_seconds: int = 3600) -> DataFrame:
    """The longest runs of rows of one ``key`` whose boolean ``flagged`` is true.

    Rows are ordered by ``time``, then ``row_id``; copies of a row count once. Each
    episode has its first row's id, the key, started_at, ended_at, n_rows, whether any
    row has each of the boolean ``marks``, and over_at: the time of the key's next row
    that isn't flagged, null without one. No column may be null.
    """
    spanned = rows.select(key, row_id, time, flagged, *marks, time_span(time, span_seconds).alias("_span"))
    in_span = Window.partitionBy(key, "_span")
    ordered = in_span.orderBy(time, row_id)
    once = spanned.withColumn("_last", F.lag(row_id).over(ordered)).where("_last is null or _last != " + row_id)
    turns = F.coalesce(F.lag(flagged).over(ordered) != F.col(flagged), F.lit(True))
    runs = once.withColumn("_turn", turns.cast("int")).withColumn("_run", F.sum("_turn").over(ordered)).groupBy(key, "_span", "_run").agg(
        F.first(flagged).alias("_flagged"), F.min(F.struct(time, row_id)).alias("_head"), F.max(time).alias("ended_at"),
        F.count(F.lit(1)).alias("n_rows"), *(F.max(m).alias(m) for m in marks),
    ).withColumn("over_at", F.lead(F.col("_head")[time]).over(in_span.orderBy("_run")))
    at_edge = (F.col("_run") == 1) | F.col("over_at").isNull()

    by_key = Window.partitionBy(key).orderBy("_span", "_run")
    before = F.lag(F.struct("_flagged", "_span")).over(by_key)
    goes_on = F.coalesce((before["_flagged"] == F.col("_flagged")) & (before["_span"] != F.col("_span")), F.lit(False))
    edges = runs.where(at_edge).withColumns({
        "_starts": (~goes_on).cast("int"), "over_at": F.coalesce("over_at", F.lead(F.col("_head")[time]).over(by_key)),
    }).withColumn("_episode", F.sum("_starts").over(by_key))
    joined = edges.where("_flagged").groupBy(key, "_episode").agg(
        F.min("_head").alias("_head"), F.max("ended_at").alias("ended_at"), F.sum("n_rows").alias("n_rows"),
        *(F.max(m).alias(m) for m in marks), F.max_by("over_at", F.struct("_span", "_run")).alias("over_at"),
    )
    columns = [F.col("_head")[row_id].alias(row_id), key, F.col("_head")[time].alias("started_at"), "ended_at", "n_rows", *marks, "over_at"]
    return joined.select(*columns).unionByName(runs.where(~at_edge & F.col("_flagged")).select(*columns))
