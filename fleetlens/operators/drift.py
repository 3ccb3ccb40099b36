"""Population stability (PSI) between a baseline and live data.

PSI of one feature is ``sum((q - p) * ln(q / p))`` over the baseline's cells
(histogram bins or categories), ``p`` the baseline share and ``q`` the live
share of a cell, each floored at 1e-4 and not renormalised; a zero total
counts as 1. Live values outside the baseline's edges, or categories the
baseline never saw, are left out of the live counts and total and reported
as ``n_outside``.

The live side is always reduced to counts per (group, feature, cell) with a
partial aggregation before anything is joined, so the join and the PSI sum
run over a table of size groups x features x cells, whatever the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.functions.values import parse_number
from fleetlens.operators.profiling import bin_of_array, binned

SHARE_FLOOR = 1e-4
STABLE_BELOW = 0.1
WARNING_BELOW = 0.25


def verdict(psi: Column) -> Column:
    """'stable' below 0.1, 'warning' below 0.25, else 'drifted' (on unrounded PSI)."""
    return (
        F.when(psi.isNull(), None)
        .when(psi < STABLE_BELOW, "stable")
        .when(psi < WARNING_BELOW, "warning")
        .otherwise("drifted")
    )


def psi_table(
    base: DataFrame,
    live: DataFrame,
    by: Sequence[str],
    bucket: Sequence[str] = (),
    keep_unseen_groups: bool = False,
) -> DataFrame:
    """PSI per ``bucket + by`` group from cell counts.

    base: ``by + [cell, base_count]``, one row per baseline cell (zeros kept).
    live: ``bucket + by + [cell, live_count]``; cells unknown to the baseline
    count as outside. Returns ``bucket + by + [psi, n_live, n_outside]`` for
    every group with at least one live value; with ``keep_unseen_groups`` (only
    without ``bucket``) also the baseline groups without any.
    """
    by, bucket = list(by), list(bucket)
    groups = live.groupBy(*bucket, *by).agg(F.sum("live_count").alias("n_live"))
    if keep_unseen_groups:
        groups = base.select(*by).distinct().join(groups, by, "left").withColumn("n_live", F.coalesce("n_live", F.lit(0)))
    frame = groups.select(*bucket, *by).join(base, by)
    cells = frame.join(
        live.select(*bucket, *by, "cell", "live_count"), bucket + by + ["cell"], "left"
    ).withColumn("live_count", F.coalesce("live_count", F.lit(0)))
    w = Window.partitionBy(*bucket, *by)
    base_total = F.sum("base_count").over(w)
    live_total = F.sum("live_count").over(w)
    shares = cells.select(
        *bucket,
        *by,
        "live_count",
        F.greatest(
            F.col("base_count") / F.when(base_total == 0, 1).otherwise(base_total),
            F.lit(SHARE_FLOOR),
        ).alias("p"),
        F.greatest(
            F.col("live_count") / F.when(live_total == 0, 1).otherwise(live_total),
            F.lit(SHARE_FLOOR),
        ).alias("q"),
    )
    psi = shares.groupBy(*bucket, *by).agg(
        F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).alias("psi"),
        F.sum("live_count").alias("n_inside"),
    )
    return psi.join(groups, bucket + by).select(
        *bucket,
        *by,
        "psi",
        F.col("n_live").cast("bigint").alias("n_live"),
        (F.col("n_live") - F.col("n_inside")).cast("bigint").alias("n_outside"),
    )


def binned_counts(
    df: DataFrame, features: Sequence[str], edges: dict[str, list[float]]
) -> DataFrame:
    """feature, cell, live_count over fixed edges; cell '-1' holds outside values.

    Null and NaN values are not counted.
    """
    return binned(df, features, edges).select(
        "feature", F.col("bin").cast("string").alias("cell"), F.col("count").alias("live_count")
    )


def histogram_cells(hist: DataFrame) -> DataFrame:
    """Baseline cells from a histogram (feature, bin, count)."""
    return hist.select(
        "feature", F.col("bin").cast("string").alias("cell"), F.col("count").alias("base_count")
    )


def snapshot_cells(snapshot: DataFrame) -> DataFrame:
    """Baseline cells (profile_name, feature, kind, cell, base_count) of a snapshot."""
    numeric = snapshot.where(F.col("kind") == "numeric").select(
        "profile_name", "feature", "kind", F.posexplode("counts").alias("pos", "base_count")
    ).select(
        "profile_name", "feature", "kind",
        F.col("pos").cast("string").alias("cell"), "base_count",
    )
    categorical = snapshot.where(F.col("kind") == "categorical").select(
        "profile_name", "feature", "kind", F.explode("categories").alias("cell", "base_count")
    )
    return numeric.unionByName(categorical)


def log_feature_keys(snapshot: DataFrame, log_keys: DataFrame) -> DataFrame:
    """Which log key carries which baseline feature: profile_name, key, feature, kind, edges.

    ``log_keys`` maps (profile_name, feature) to the key used in the log.
    """
    return snapshot.select("profile_name", "feature", "kind", "edges").join(
        log_keys, ["profile_name", "feature"]
    )


def log_live_cells(entries: DataFrame, keys: DataFrame, bucket: Sequence[str] = ()) -> DataFrame:
    """Live cell counts of log entries: bucket + profile_name, feature, cell, live_count.

    ``entries``: bucket columns, profile_name and the ``input`` map. A value
    counts when its key equals the feature's key exactly; absent keys, empty
    strings and (for numeric features) unparseable numbers are skipped.
    """
    bucket = list(bucket)
    exploded = entries.select(
        *bucket, "profile_name", F.explode("input").alias("key", "value")
    ).where(F.col("value").isNotNull() & (F.col("value") != ""))
    joined = exploded.join(F.broadcast(keys), ["profile_name", "key"])
    numeric = F.col("kind") == "numeric"
    numbered = session.work_out(joined.withColumn("number", F.when(numeric, parse_number(F.col("value")))))
    cell = F.when(numeric, bin_of_array(F.col("number"), F.col("edges")).cast("string")).otherwise(F.col("value"))
    return (
        numbered.select(*bucket, "profile_name", "feature", cell.alias("cell"))
        .where(F.col("cell").isNotNull())
        .groupBy(*bucket, "profile_name", "feature", "cell")
        .agg(F.count(F.lit(1)).alias("live_count"))
    )
