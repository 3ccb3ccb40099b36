"""Profiling jobs over the three training datasets.

Each job reads the raw tables (repeated rows included, nothing cleaned) and
returns one tidy DataFrame covering all profiles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.operators import profiling as prof
from fleetlens.plans.profiles import PROFILES, Profile
from fleetlens.sources.tables import read_table


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _datasets(spark: SparkSession, data_dir: str) -> list[tuple[Profile, DataFrame]]:
    return [(p, read_table(spark, data_dir, p.table)) for p in PROFILES.values()]


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and sample std of each numeric feature per profile."""
    return _union(
        prof.numeric_summary(df, p.numeric).select(
            F.lit(p.name).alias("profile_name"), "feature", "n", "min", "max", "mean", "std"
        )
        for p, df in _datasets(spark, data_dir)
    )


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bin counts of each numeric feature per profile."""
    return _union(
        prof.histogram(df, p.numeric).select(
            F.lit(p.name).alias("profile_name"), "feature", "bin", "lo", "hi", "count"
        )
        for p, df in _datasets(spark, data_dir)
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each distinct text value of each categorical feature per profile."""
    return _union(
        prof.category_counts(df, p.categorical).select(
            F.lit(p.name).alias("profile_name"), "feature", "value", "count"
        )
        for p, df in _datasets(spark, data_dir)
        if p.categorical
    )


def build_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution baseline of every profile, computed from the raw tables."""
    return _union(
        prof.snapshot(df, p.name, p.numeric, p.categorical)
        for p, df in _datasets(spark, data_dir)
    )


def save_snapshots(spark: SparkSession, snapshots: DataFrame, run_id: str | None = None) -> str:
    """Write a snapshot set under ``snapshots/run_id=<id>/profile_name=<p>``; returns the run path.

    A fresh run id is used when none is given, so earlier baselines stay pinned.
    """
    run_path = (
        session.output_path(spark, "snapshots", f"run_id={run_id}")
        if run_id
        else session.fresh_path(spark, "snapshots")
    )
    snapshots.write.mode("overwrite").partitionBy("profile_name").parquet(run_path)
    return run_path


def load_snapshots(spark: SparkSession, run_path: str) -> DataFrame:
    return spark.read.parquet(run_path).select(
        "profile_name", "n_rows", "feature", "kind", "min", "max", "mean", "std",
        "edges", "counts", "categories",
    )


def distribution_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each profile's raw-row distribution as the drift baseline; return it as saved."""
    path = save_snapshots(spark, build_snapshots(spark, data_dir))
    return load_snapshots(spark, path)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of each profile's target and whether a stratified split is allowed."""
    return _union(
        prof.class_counts(df, p.target).select(
            F.lit(p.name).alias("profile_name"), "class", "count", "n_classes",
            "min_count", "stratify",
        )
        for p, df in _datasets(spark, data_dir)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of every numeric feature per profile."""
    return _union(
        prof.approx_quantiles(df, p.numeric).select(
            F.lit(p.name).alias("profile_name"), "feature", "n", "q25", "q50", "q75"
        )
        for p, df in _datasets(spark, data_dir)
    )


def _numeric_summary_sql() -> str:
    parts = []
    for p in PROFILES.values():
        for f in p.numeric:
            v = f'CASE WHEN isnan(CAST("{f}" AS DOUBLE)) THEN NULL ELSE CAST("{f}" AS DOUBLE) END'
            parts.append(
                f"SELECT '{p.name}' AS profile_name, '{f}' AS feature, count({v}) AS n, min({v}) AS min, "
                f"max({v}) AS max, avg({v}) AS mean, CASE WHEN count({v}) > 1 THEN stddev_samp({v}) END AS std "
                f"FROM {p.table}"
            )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE n > 0"


def _category_counts_sql() -> str:
    parts = []
    for p in PROFILES.values():
        for f in p.categorical:
            parts.append(
                f"SELECT '{p.name}' AS profile_name, '{f}' AS feature, coalesce(CAST(\"{f}\" AS VARCHAR), 'nan') AS value, "
                f"count(*) AS count FROM {p.table} GROUP BY 3"
            )
    return "\nUNION ALL\n".join(parts)


def _class_balance_sql() -> str:
    parts = [
        f"SELECT '{p.name}' AS profile_name, CAST({p.target} AS VARCHAR) AS class, count(*) AS count "
        f"FROM {p.table} GROUP BY 2"
        for p in PROFILES.values()
    ]
    return (
        "WITH c AS (\n" + "\nUNION ALL\n".join(parts) + "\n)\n"
        "SELECT profile_name, class, count, CAST(count(*) OVER (PARTITION BY profile_name) AS INTEGER) AS n_classes, "
        "min(count) OVER (PARTITION BY profile_name) AS min_count, "
        "(count(*) OVER (PARTITION BY profile_name) >= 2 AND min(count) OVER (PARTITION BY profile_name) >= 2) AS stratify "
        "FROM c"
    )


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.
NUMERIC_SUMMARY_SQL = _numeric_summary_sql()
CATEGORY_COUNTS_SQL = _category_counts_sql()
CLASS_BALANCE_SQL = _class_balance_sql()


def _feature_histogram_sql() -> str:
    values = "\nUNION ALL\n".join(
        f"SELECT '{p.name}' AS profile_name, '{f}' AS feature, CAST(\"{f}\" AS DOUBLE) AS v FROM {p.table}"
        for p in PROFILES.values()
        for f in p.numeric
    )
    inner = " + ".join(f"CAST(v >= {i} * ((hi - lo) / 10) + lo AS INTEGER)" for i in range(1, 10))
    return f"""
WITH vals AS ({values}),
clean AS (SELECT * FROM vals WHERE v IS NOT NULL AND NOT isnan(v)),
r AS (SELECT profile_name, feature, min(v) AS mn, max(v) AS mx FROM clean GROUP BY ALL),
e AS (SELECT profile_name, feature,
             CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r),
cells AS (
  SELECT profile_name, feature, CAST(b.bin AS INTEGER) AS bin,
         b.bin * ((hi - lo) / 10) + lo AS blo,
         CASE WHEN b.bin = 9 THEN hi ELSE (b.bin + 1) * ((hi - lo) / 10) + lo END AS bhi
  FROM e JOIN range(10) AS b(bin) ON TRUE
),
counted AS (
  SELECT profile_name, feature, {inner} AS bin, count(*) AS n
  FROM clean JOIN e USING (profile_name, feature) GROUP BY ALL
)
SELECT c.profile_name, c.feature, c.bin, c.blo AS lo, c.bhi AS hi, coalesce(n.n, 0) AS count
FROM cells c LEFT JOIN counted n USING (profile_name, feature, bin)
"""


FEATURE_HISTOGRAM_SQL = _feature_histogram_sql()
