"""Feature screening: Spearman rank correlation and mutual information.

Mutual information is the plug-in estimate over discrete cells (values, or
ten equal-width bins for features with more than 20 distinct values), with
the Miller-Madow bias ``(bx - 1)(by - 1) / 2n`` subtracted and clipped at 0,
so a feature unrelated to the target scores exactly 0. The joint counts are
one partial aggregation over (feature, cell, class).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.operators.profiling import equal_width_edges, value_ranges
from fleetlens.operators.ranking import replace_by_place

MAX_VALUES_AS_CELLS = 20


def sorted_codes(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Replace each text column by the 0-based position of its value among the
    column's sorted distinct values."""
    return replace_by_place(df, text_cols, "position")


def spearman(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """feature_a, feature_b, rho for every ordered pair (self pairs included).

    Each value is replaced by the average rank of its rows, found over the
    distinct values, so ties of any size share one rank; rho is the Pearson
    correlation of the ranks. Text columns rank by code point. rho is null when
    either column is constant or has nulls.
    """
    spark = df.sparkSession
    ranked = session.cut_lineage(replace_by_place(df.select(*cols), cols, "rank"))
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v", handleInvalid="keep").transform(ranked)
    m = Correlation.corr(vec, "_v").first()[0].toArray()
    spread = ranked.agg(*[(F.min(c) < F.max(c)).alias(c) for c in cols]).first()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = float(m[i, j])
            rows.append((a, b, v if v == v and spread[a] and spread[b] else None))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, rho double")


def distinct_above(df: DataFrame, features: Sequence[str], limit: int) -> dict[str, bool]:
    """Whether each column has more than ``limit`` distinct values.

    One pass of HyperLogLog sketches settles the clearly high-cardinality
    columns; only columns whose estimate is near the limit get an exact
    distinct count, and those have few values, so no exact distinct count
    of a high-cardinality column is ever taken.
    """
    approx = df.agg(*[F.approx_count_distinct(F.col(f)).alias(f) for f in features]).first()
    unsure = [f for f in features if approx[f] < 2 * limit]
    exact = df.agg(*[F.countDistinct(F.col(f)).alias(f) for f in unsure]).first() if unsure else {}
    return {f: (exact[f] > limit if f in unsure else True) for f in features}


def mutual_information(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """feature, mi, mi_corrected, rank (1 = most informative, ties by name)."""
    above = distinct_above(df, features, MAX_VALUES_AS_CELLS)
    wide = [f for f in features if above[f]]
    edges = {f: equal_width_edges(lo, hi) for f, (lo, hi) in (value_ranges(df, wide) if wide else {}).items()}

    def cell(f: str):
        if f in edges:
            es = edges[f]
            v = F.col(f).cast("double")
            inner = sum((F.when(v >= F.lit(e), 1).otherwise(0) for e in es[1:-1]), F.lit(0))
            return inner.cast("string")
        return F.col(f).cast("string")

    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), cell(f).alias("cell")) for f in features])
    joint = (
        df.select(F.col(target).cast("string").alias("y"), F.inline(pairs))
        .groupBy("feature", "cell", "y")
        .agg(F.count(F.lit(1)).alias("n_xy"))
    )
    wf = Window.partitionBy("feature")
    wx = Window.partitionBy("feature", "cell")
    wy = Window.partitionBy("feature", "y")
    shares = joint.select(
        "feature", "cell", "y", "n_xy",
        F.sum("n_xy").over(wf).alias("n"),
        F.sum("n_xy").over(wx).alias("n_x"),
        F.sum("n_xy").over(wy).alias("n_y"),
    )
    mi = shares.groupBy("feature").agg(
        F.sum((F.col("n_xy") / F.col("n")) * F.ln(F.col("n_xy") * F.col("n") / (F.col("n_x") * F.col("n_y")))).alias("mi"),
        F.countDistinct("cell").alias("bx"),
        F.countDistinct("y").alias("by"),
        F.first("n").alias("n"),
    )
    corrected = F.greatest(
        F.lit(0.0), F.col("mi") - (F.col("bx") - 1) * (F.col("by") - 1) / (2 * F.col("n"))
    )
    out = mi.select("feature", "mi", corrected.alias("mi_corrected"))
    w = Window.orderBy(F.desc("mi_corrected"), "feature")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
