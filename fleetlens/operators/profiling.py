"""Column profiling: summaries, histograms, category counts, class balance.

Every statistic over a table is one scan: the per-column aggregates of a
table are computed side by side in a single ``agg`` (partial aggregation on
each task, one tiny merge), and only then reshaped into one row per feature.
Only fitted statistics (a handful of numbers per column) ever reach the
Spark driver, for example the min and max that fix histogram edges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.values import clean_double

N_BINS = 10


def fitted_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of fitted values. From Arrow it becomes a literal relation
    of the plan, of known size, and needs no Python tasks."""
    names = [part.split()[0] for part in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return spark.createDataFrame(pa.table({n: list(c) for n, c in zip(names, columns)}), schema)


def _rows_from_structs(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one aggregated row into one row per struct (no shuffle)."""
    return one_row.select(F.inline(F.array(*structs)))


def numeric_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: n, min, max, mean and sample std of non-null, non-NaN values.

    Features without any value are left out. ``std`` is null when n = 1.
    """
    return (
        long_values(df, features)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("sd"),
        )
        .select("feature", "n", "min", "max", "mean", F.when(F.col("n") > 1, F.col("sd")).alias("std"))
    )


def equal_width_edges(lo: float, hi: float, n_bins: int = N_BINS) -> list[float]:
    """Edges ``lo + i * step`` with the last edge exactly ``hi``.

    A constant column spans its value +- 0.5, so it still has ten bins.
    """
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / n_bins
    edges = [i * step + lo for i in range(n_bins + 1)]
    edges[-1] = hi
    return edges


def value_ranges(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Min and max of each feature (NaN ignored); features without values are absent."""
    rows = (
        long_values(df, features)
        .groupBy("feature")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        .collect()
    )
    return {r["feature"]: (float(r["lo"]), float(r["hi"])) for r in rows}


def bin_of_array(v: Column, edges: Column) -> Column:
    """Bin index: the number of inner edges <= v; -1 when v lies outside the ``N_BINS + 1`` edges.

    Plain comparisons are compiled, a function over the array's elements is not.
    """
    inner = sum((F.when(v >= F.get(edges, F.lit(i)), 1).otherwise(0) for i in range(1, N_BINS)), F.lit(0))
    return F.when(v.isNull(), None).when(
        (v < F.element_at(edges, 1)) | (v > F.element_at(edges, -1)), F.lit(-1)
    ).otherwise(inner)


def histogram_edges(df: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    return {f: equal_width_edges(lo, hi) for f, (lo, hi) in value_ranges(df, features).items()}


def long_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, value) pairs of the given numeric columns, nulls and NaN dropped.

    The pairs feed a ``groupBy(feature, ...)`` whose partial aggregation runs
    in the same stage as the scan, so only features x cells rows per task
    reach the shuffle.
    """
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), clean_double(f).alias("value")) for f in features]
    )
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def edges_frame(spark, edges: dict[str, list[float]]) -> DataFrame:
    """A small (feature, edges) table of fixed histogram edges."""
    return fitted_table(
        spark, [(f, [float(e) for e in es]) for f, es in edges.items()], "feature string, edges array<double>"
    )


def binned(df: DataFrame, features: Sequence[str], edges: dict[str, list[float]]) -> DataFrame:
    """feature, bin, count over fixed edges; bin -1 counts values outside the edges.

    The edges table has one row per feature, so broadcasting it is bounded
    by the schema, not the data.
    """
    feats = [f for f in features if f in edges]
    long = long_values(df, feats).join(
        F.broadcast(edges_frame(df.sparkSession, {f: edges[f] for f in feats})), "feature"
    )
    return (
        long.select("feature", bin_of_array(F.col("value"), F.col("edges")).alias("bin"))
        .groupBy("feature", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def histogram(
    df: DataFrame,
    features: Sequence[str],
    edges: dict[str, list[float]] | None = None,
) -> DataFrame:
    """Ten equal-width bins per feature: feature, bin, lo, hi, count (empty bins kept).

    ``edges`` (from :func:`histogram_edges`) may be given to count other rows
    over fixed edges; values outside them are then not counted.
    """
    spark = df.sparkSession
    if edges is None:
        edges = histogram_edges(df, features)
    feats = [f for f in features if f in edges]
    if not feats:
        return spark.createDataFrame(
            [], "feature string, bin int, lo double, hi double, count bigint"
        )
    cells = fitted_table(
        spark, [(f, k, float(edges[f][k]), float(edges[f][k + 1])) for f in feats for k in range(N_BINS)],
        "feature string, bin int, lo double, hi double",
    )
    counts = binned(df, feats, edges).where(F.col("bin") >= 0)
    return (
        cells.join(counts, ["feature", "bin"], "left")
        .select("feature", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).alias("count"))
    )


def category_counts(df: DataFrame, features: Sequence[str], null_value: str = "nan") -> DataFrame:
    """feature, value, count for every distinct text value; nulls under ``null_value``."""
    if not features:
        return df.sparkSession.createDataFrame([], "feature string, value string, count bigint")
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
            for f in features
        ]
    )
    long = df.select(F.inline(pairs))
    return (
        long.withColumn("value", F.coalesce("value", F.lit(null_value)))
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def class_counts(df: DataFrame, target: str) -> DataFrame:
    """class (target as text, null kept), count, n_classes, min_count, stratify."""
    counts = df.groupBy(F.col(target).cast("string").alias("class")).agg(
        F.count(F.lit(1)).alias("count")
    )
    # The class table is tiny (one row per class), so a window over it is cheap.
    from pyspark.sql import Window

    w = Window.partitionBy(F.lit(0))
    return (
        counts.withColumn("n_classes", F.count(F.lit(1)).over(w).cast("int"))
        .withColumn("min_count", F.min("count").over(w))
        .withColumn("stratify", (F.col("n_classes") >= 2) & (F.col("min_count") >= 2))
    )


def approx_quantiles(
    df: DataFrame, features: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """feature, n, q25, q50, q75 with rank error at most ``1 / accuracy`` of n.

    ``percentile_approx`` keeps a bounded sketch per task, so this stays one
    scan with constant memory however large the table is.
    """
    aggs = []
    for i, f in enumerate(features):
        v = clean_double(f)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"n{i}").alias("n"),
            F.col(f"q{i}")[0].cast("double").alias("q25"),
            F.col(f"q{i}")[1].cast("double").alias("q50"),
            F.col(f"q{i}")[2].cast("double").alias("q75"),
        )
        for i, f in enumerate(features)
    ]
    return _rows_from_structs(one, structs).where(F.col("n") > 0)


NARROWING_BUCKETS = 1024
COLLECT_AT_MOST = 10_000


def value_spans(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float, int]]:
    """Min, max and number of each feature's values (NaN ignored); features without values are absent."""
    spans = long_values(df, features).groupBy("feature").agg(F.min("value"), F.max("value"), F.count("value"))
    return {f: (float(lo), float(hi), n) for f, lo, hi, n in spans.collect()}


def order_statistics(df: DataFrame, features: Sequence[str], ranks: dict[str, list[int]], spans: dict | None = None) -> dict:
    """Exact k-th smallest values (0-based ranks) of numeric columns, without
    holding a column's distinct values in one task.

    Each target rank keeps an interval [lo, hi] known to contain it and the
    number of values below lo. One scan counts the values of every interval
    in 1,024 equal-width buckets (with each bucket's min and max), and the
    interval shrinks to the bucket holding the rank. Once an interval holds
    at most ``COLLECT_AT_MOST`` values (or a single distinct value), those
    values are collected and the rank is read off. Every pass is one
    aggregation whose output is intervals x buckets rows; a column of n values
    needs about log_1024(n / 10,000) passes. ``spans`` are the columns' :func:`value_spans`, if known.
    """
    spark = df.sparkSession
    stats = value_spans(df, features) if spans is None else spans
    # target -> [lo, hi, below, inside]
    state = {}
    for f in features:
        if f not in stats:
            continue
        for k in sorted(set(ranks.get(f, []))):
            lo, hi, n = stats[f]
            state[(f, k)] = [lo, hi, 0, n]
    found: dict[tuple, float] = {}
    long = long_values(df, list({f for f, _ in state}))

    def inside(chosen: dict[int, tuple]) -> DataFrame:
        targets = fitted_table(spark, [(f, i, lo, hi) for i, (f, lo, hi) in chosen.items()], "feature string, i int, lo double, hi double")
        return long.join(F.broadcast(targets), "feature").where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))

    for _ in range(200):
        open_ = {t: s for t, s in state.items() if t not in found}
        for t, (lo, hi, *_) in list(open_.items()):
            if lo == hi:
                found[t] = lo
                del open_[t]
        if not open_:
            break
        # Ranks in the same interval share its values and counts.
        members: dict[tuple, list] = {}
        for (f, k), (lo, hi, *_) in open_.items():
            members.setdefault((f, lo, hi), []).append((f, k))
        intervals = dict(enumerate(members))
        small = {i: interval for i, interval in intervals.items() if state[members[interval][0]][3] <= COLLECT_AT_MOST}
        wide = {i: interval for i, interval in intervals.items() if i not in small}
        if small:
            for r in inside(small).groupBy("i").agg(F.sort_array(F.collect_list("value")).alias("vals")).collect():
                for t in members[small[r["i"]]]:
                    found[t] = float(r["vals"][t[1] - state[t][2]])
        if not wide:
            continue
        width = (F.col("hi") - F.col("lo")) / NARROWING_BUCKETS
        bucket = F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(NARROWING_BUCKETS - 1))
        counts = (
            inside(wide).groupBy("i", bucket.cast("int").alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("value").alias("mn"), F.max("value").alias("mx"))
            .collect()
        )
        per_interval: dict[int, list] = {}
        for r in sorted(counts, key=lambda x: x["b"]):
            per_interval.setdefault(r["i"], []).append(r)
        for i, rows in per_interval.items():
            for t in members[wide[i]]:
                run = state[t][2]
                for r in rows:
                    if run + r["c"] > t[1]:
                        state[t] = [float(r["mn"]), float(r["mx"]), run, int(r["c"])]
                        break
                    run += r["c"]
    missing = [t for t in state if t not in found]
    if missing:
        raise RuntimeError(f"order statistics did not converge for {missing[:3]}")
    return found


def exact_quantiles(
    df: DataFrame, features: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75)
) -> dict[str, list[float] | None]:
    """Linearly interpolated quantiles (positions q(n-1), 0-based) per feature,
    as fitted values; null and NaN are ignored. Exact, from
    :func:`order_statistics`, so no column is held in one task."""
    spans = value_spans(df, features)
    counts = {f: n for f, (*_, n) in spans.items()}
    ranks = {}
    for f, n in counts.items():
        ks = []
        for p in probs:
            pos = p * (n - 1)
            ks += [math.floor(pos), math.ceil(pos)]
        ranks[f] = ks
    stats = order_statistics(df, list(counts), ranks, spans)
    out: dict[str, list[float] | None] = {}
    for f in features:
        n = counts.get(f)
        if not n:
            out[f] = None
            continue
        values = []
        for p in probs:
            pos = p * (n - 1)
            lo_k, hi_k = math.floor(pos), math.ceil(pos)
            a, b = stats[(f, lo_k)], stats[(f, hi_k)]
            values.append(a + (b - a) * (pos - lo_k))
        out[f] = values
    return out


def snapshot(
    df: DataFrame,
    profile_name: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """The distribution baseline of one dataset, one row per feature.

    Columns: profile_name, n_rows, feature, kind, min, max, mean, std, edges
    (11), counts (10), categories (value text -> count, 'nan' for null).
    Features whose values are all missing are left out.
    """
    spark = df.sparkSession
    n_rows = df.count()
    stats = numeric_summary(df, numeric).collect() if numeric else []
    edges = {r["feature"]: equal_width_edges(r["min"], r["max"]) for r in stats}
    feats = [f for f in numeric if f in edges]
    parts = []
    if feats:
        hist = histogram(df, feats, edges).groupBy("feature").agg(
            F.array_sort(F.collect_list(F.struct("bin", "count"))).alias("bins")
        )
        stat_rows = fitted_table(
            spark, [(r["feature"], r["min"], r["max"], r["mean"], r["std"], edges[r["feature"]]) for r in stats],
            "feature string, min double, max double, mean double, std double, "
            "edges array<double>",
        )
        parts.append(
            stat_rows.join(hist, "feature").select(
                "feature",
                F.lit("numeric").alias("kind"),
                "min", "max", "mean", "std", "edges",
                F.transform("bins", lambda b: b["count"]).alias("counts"),
                F.lit(None).cast("map<string,bigint>").alias("categories"),
            )
        )
    if categorical:
        cats = category_counts(df, categorical).groupBy("feature").agg(
            F.map_from_entries(F.collect_list(F.struct("value", "count"))).alias("categories")
        )
        parts.append(
            cats.select(
                "feature",
                F.lit("categorical").alias("kind"),
                *[F.lit(None).cast("double").alias(c) for c in ("min", "max", "mean", "std")],
                F.lit(None).cast("array<double>").alias("edges"),
                F.lit(None).cast("array<bigint>").alias("counts"),
                "categories",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(profile_name).alias("profile_name"),
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        "feature", "kind", "min", "max", "mean", "std", "edges", "counts", "categories",
    )
