"""Drift jobs: PSI between periods of a table, and between the training
baseline and the prediction log, for one window or every day of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.functions.times import MICROS_PER_DAY, parse_window, ts_lit, utc, utc_day
from fleetlens.operators import drift as dr
from fleetlens.operators.profiling import fitted_table
from fleetlens.operators import profiling as prof
from fleetlens.plans import profiling as profiling_plans
from fleetlens.plans.profiles import ENGINE, PROFILES, SENSORS
from fleetlens.sources.tables import read_table

DEFAULT_CUT = "2025-03-10"
DEFAULT_AS_OF = "2025-03-31"


def _engine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry once per reading id (resent copies are identical rows)."""
    return read_table(spark, data_dir, ENGINE.table).dropDuplicates(["reading_id"])


def psi_numeric(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """PSI of each engine sensor, readings before ``cut`` against readings from it on."""
    readings = _engine_readings(spark, data_dir)
    t = ts_lit(cut)
    baseline = readings.where(F.col("read_at") < t)
    live = readings.where(F.col("read_at") >= t)
    edges = prof.histogram_edges(baseline, ENGINE.numeric)
    base = dr.histogram_cells(prof.histogram(baseline, ENGINE.numeric, edges))
    live_cells = dr.binned_counts(live, ENGINE.numeric, edges)
    return dr.psi_table(base, live_cells, by=["feature"], keep_unseen_groups=True).select(
        "feature", "psi", "n_live", "n_outside"
    )


def psi_categorical(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """PSI of the sensor maintenance type, checks before ``cut`` against the rest."""
    checks = read_table(spark, data_dir, SENSORS.table)
    t = ts_lit(cut)
    base = (
        prof.category_counts(checks.where(F.col("checked_at") < t), ["maintenance_type"])
        .select("feature", F.col("value").alias("cell"), F.col("count").alias("base_count"))
    )
    live = (
        checks.where((F.col("checked_at") >= t) & F.col("maintenance_type").isNotNull())
        .groupBy(F.col("maintenance_type").alias("cell"))
        .agg(F.count(F.lit(1)).alias("live_count"))
        .withColumn("feature", F.lit("maintenance_type"))
    )
    return dr.psi_table(base, live, by=["feature"], keep_unseen_groups=True).select(
        "feature", "psi", "n_live", F.col("n_outside").alias("n_unseen")
    )


def drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable / warning / drifted for the engine sensors and the maintenance type."""
    rows = psi_numeric(spark, data_dir).withColumn("type", F.lit("numeric")).unionByName(
        psi_categorical(spark, data_dir)
        .withColumnRenamed("n_unseen", "n_outside")
        .withColumn("type", F.lit("categorical"))
    )
    return rows.select(
        "feature", "type", F.round("psi", 4).alias("psi"), dr.verdict(F.col("psi")).alias("verdict")
    )


def trailing_window_log(
    spark: SparkSession,
    data_dir: str,
    profile_name: str = "engine_data",
    window: str = "7d",
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """One profile's log entries with ``as_of - window <= ts <= as_of`` (copies kept).

    A window text with a non-integer count is an error and gives no rows.
    """
    log = read_table(spark, data_dir, "prediction_log")
    try:
        span = parse_window(window)
    except ValueError:
        return log.where(F.lit(False))
    end = utc(as_of)
    return log.where(
        (F.col("profile_name") == profile_name)
        & (F.col("ts") >= ts_lit(end - span))
        & (F.col("ts") <= ts_lit(end))
    )


def log_keys(spark: SparkSession) -> DataFrame:
    """(profile_name, feature, key): which log key carries which baseline feature."""
    rows = [
        (p.name, f, p.log_key(f)) for p in PROFILES.values() for f in p.numeric + p.categorical
    ]
    return fitted_table(spark, rows, "profile_name string, feature string, key string")


def pinned_baseline(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The snapshot set saved at ``path``; without one, a set is built and saved for this run."""
    path = path or profiling_plans.save_snapshots(spark, profiling_plans.build_snapshots(spark, data_dir))
    return profiling_plans.load_snapshots(spark, path)


def _report(
    snapshot: DataFrame, entries: DataFrame, bucket: list[str]
) -> DataFrame:
    """PSI per bucket, profile and feature from deduplicated log entries."""
    spark = snapshot.sparkSession
    keys = dr.log_feature_keys(snapshot, log_keys(spark))
    base = dr.snapshot_cells(snapshot).select("profile_name", "feature", "cell", "base_count")
    live = dr.log_live_cells(entries, keys, bucket)
    psi = dr.psi_table(base, live, by=["profile_name", "feature"], bucket=bucket)
    kinds = snapshot.select(
        "profile_name", "feature",
        F.when(F.col("kind") == "numeric", "numeric").otherwise("categorical").alias("type"),
    )
    return psi.join(F.broadcast(kinds), ["profile_name", "feature"])


def _ranked(df: DataFrame, bucket: list[str]) -> DataFrame:
    w = Window.partitionBy(*bucket, "profile_name").orderBy(F.desc("psi"), "feature")
    return df.withColumn("rank", F.row_number().over(w))


def drift_report(
    spark: SparkSession,
    data_dir: str,
    window: str = "7d",
    as_of: str = DEFAULT_AS_OF,
    baseline: str | None = None,
) -> DataFrame:
    """Per profile, PSI of each baseline feature over the log's trailing window.

    Baselines are the profiles' distribution snapshots: those saved at
    ``baseline``, else new ones.
    Live values come from the entries with ``as_of - window <= ts <= as_of``,
    once per log id. Sorted by rounded PSI (``rank``), ties by feature.
    """
    snapshot = pinned_baseline(spark, data_dir, baseline)
    span = parse_window(window)
    end = utc(as_of)
    entries = (
        read_table(spark, data_dir, "prediction_log")
        .where((F.col("ts") >= ts_lit(end - span)) & (F.col("ts") <= ts_lit(end)))
        .select("log_id", "profile_name", "input")
        .dropDuplicates(["log_id"])
    )
    counts = entries.groupBy("profile_name").agg(F.count(F.lit(1)).alias("n_predictions"))
    report = _report(snapshot, entries, bucket=[]).join(counts, "profile_name")
    out = report.select(
        "profile_name", "feature", "type",
        F.round("psi", 4).alias("psi"),
        dr.verdict(F.col("psi")).alias("verdict"),
        "n_live", "n_outside", "n_predictions",
    )
    return _ranked(out, []).select(
        "profile_name", "feature", "type", "psi", "verdict", "n_live", "n_outside",
        "n_predictions", F.col("rank").cast("int"),
    )


def drift_history_daily(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-07",
    end: str = "2025-03-31",
    window: str = "7d",
    baseline: str | None = None,
) -> DataFrame:
    """Drift report for every UTC midnight ``as_of`` from ``start`` to ``end``.

    Each entry is counted once per window it falls in: entries are first
    reduced to counts per (UTC day, exactly-midnight flag, profile, feature,
    cell), and only those counts are expanded to the windows covering the
    day. The expansion therefore costs days x features x cells, not rows.
    The result is written with one partition per as_of date (replaced on
    rerun) and returned as read back.
    """
    span = parse_window(window)
    if span.total_seconds() % 86400:
        raise ValueError("daily drift history needs a whole number of days")
    days = int(span.total_seconds() // 86400)
    first, last = utc(start), utc(end)
    snapshot = pinned_baseline(spark, data_dir, baseline)
    micros = F.unix_micros("ts")
    entries = (
        read_table(spark, data_dir, "prediction_log")
        .where((F.col("ts") >= ts_lit(first - span)) & (F.col("ts") <= ts_lit(last)))
        .select("log_id", "ts", "profile_name", "input")
        .dropDuplicates(["log_id"])
        .select(
            "profile_name", "input",
            utc_day(F.col("ts")).alias("day"),
            ((micros % MICROS_PER_DAY) == 0).alias("at_midnight"),
        )
    )
    bucket = ["day", "at_midnight"]
    keys = dr.log_feature_keys(snapshot, log_keys(spark))
    live = dr.log_live_cells(entries, keys, bucket)
    n_pred = entries.groupBy(*bucket, "profile_name").agg(F.count(F.lit(1)).alias("n"))

    def windows_of(df: DataFrame) -> DataFrame:
        # An entry inside day D lies in the windows ending at midnights D+1 .. D+days;
        # one exactly at midnight D also lies in the window ending at D.
        lo = F.when(F.col("at_midnight"), 0).otherwise(1)
        return df.withColumn(
            "as_of_day", F.explode(F.sequence(F.date_add("day", lo), F.date_add("day", F.lit(days))))
        ).where(
            (F.col("as_of_day") >= F.lit(first.date())) & (F.col("as_of_day") <= F.lit(last.date()))
        )

    live_w = (
        windows_of(live)
        .groupBy("as_of_day", "profile_name", "feature", "cell")
        .agg(F.sum("live_count").alias("live_count"))
    )
    n_pred_w = windows_of(n_pred).groupBy("as_of_day", "profile_name").agg(
        F.sum("n").alias("n_predictions")
    )
    base = dr.snapshot_cells(snapshot).select("profile_name", "feature", "cell", "base_count")
    psi = dr.psi_table(base, live_w, by=["profile_name", "feature"], bucket=["as_of_day"])
    out = psi.join(n_pred_w, ["as_of_day", "profile_name"]).select(
        F.col("as_of_day").alias("as_of_date"),
        "profile_name", "feature",
        F.round("psi", 4).alias("psi"),
        dr.verdict(F.col("psi")).alias("verdict"),
        "n_live",
    )
    out = out.withColumn(
        "as_of",
        F.timestamp_micros(F.unix_date("as_of_date").cast("bigint") * MICROS_PER_DAY),
    )
    path = session.output_path(spark, "drift_history", session.dataset_tag(data_dir))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of_date")
        .parquet(path)
    )
    stored = spark.read.parquet(path).where(
        (F.col("as_of_date") >= F.lit(first.date())) & (F.col("as_of_date") <= F.lit(last.date()))
    )
    return stored.select("as_of", "profile_name", "feature", "psi", "verdict", "n_live")


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.
TRAILING_WINDOW_LOG_SQL = """
SELECT * FROM prediction_log
WHERE profile_name = 'engine_data'
  AND ts >= TIMESTAMPTZ '2025-03-24 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
"""


def _psi_numeric_sql(cut: str = DEFAULT_CUT) -> str:
    values = "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v, read_at < TIMESTAMPTZ '{cut} 00:00:00+00' AS base FROM r"
        for f in ENGINE.numeric
    )
    inner = " + ".join(f"CAST(v >= {i} * ((hi - lo) / 10) + lo AS INTEGER)" for i in range(1, 10))
    share = "greatest({n} / CASE WHEN {t} = 0 THEN 1 ELSE {t} END, 0.0001)"
    p, q = share.format(n="b", t="bt"), share.format(n="l", t="lt")
    return f"""
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS rn FROM engine_telemetry) WHERE rn = 1),
vals AS ({values}),
clean AS (SELECT * FROM vals WHERE v IS NOT NULL AND NOT isnan(v)),
mm AS (SELECT feature, min(v) AS mn, max(v) AS mx FROM clean WHERE base GROUP BY feature),
e AS (SELECT feature, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM mm),
binned AS (SELECT feature, base, CASE WHEN v < lo OR v > hi THEN -1 ELSE {inner} END AS bin
           FROM clean JOIN e USING (feature)),
bc AS (SELECT feature, bin, count(*) FILTER (WHERE base) AS b, count(*) FILTER (WHERE NOT base) AS l
       FROM binned GROUP BY ALL),
cells AS (SELECT feature, CAST(g.bin AS INTEGER) AS bin FROM e JOIN range(10) AS g(bin) ON TRUE),
j AS (SELECT c.feature, c.bin, coalesce(bc.b, 0) AS b, coalesce(bc.l, 0) AS l
      FROM cells c LEFT JOIN bc USING (feature, bin)),
tot AS (SELECT feature, sum(b) AS bt, sum(l) AS lt FROM j GROUP BY feature),
live AS (SELECT feature, sum(l) AS n_live, coalesce(sum(l) FILTER (WHERE bin = -1), 0) AS n_outside
         FROM bc GROUP BY feature)
SELECT j.feature, sum(({q} - {p}) * ln({q} / {p})) AS psi, any_value(n_live) AS n_live,
       any_value(n_outside) AS n_outside
FROM j JOIN tot USING (feature) JOIN live USING (feature)
GROUP BY j.feature
"""


def _psi_categorical_sql(cut: str = DEFAULT_CUT) -> str:
    share = "greatest({n} / CASE WHEN {t} = 0 THEN 1 ELSE {t} END, 0.0001)"
    p, q = share.format(n="b", t="bt"), share.format(n="l", t="lt")
    t = f"TIMESTAMPTZ '{cut} 00:00:00+00'"
    return f"""
WITH base AS (SELECT coalesce(maintenance_type, 'nan') AS cell, count(*) AS b
              FROM sensor_checks WHERE checked_at < {t} GROUP BY 1),
live AS (SELECT maintenance_type AS cell, count(*) AS l
         FROM sensor_checks WHERE checked_at >= {t} AND maintenance_type IS NOT NULL GROUP BY 1),
j AS (SELECT base.cell, b, coalesce(live.l, 0) AS l FROM base LEFT JOIN live USING (cell)),
tot AS (SELECT sum(b) AS bt, sum(l) AS lt FROM j),
n AS (SELECT sum(l) AS n_live FROM live)
SELECT 'maintenance_type' AS feature, sum(({q} - {p}) * ln({q} / {p})) AS psi,
       any_value(n_live) AS n_live, any_value(n_live) - any_value(lt) AS n_unseen
FROM j, tot, n
"""


PSI_NUMERIC_SQL = _psi_numeric_sql()
PSI_CATEGORICAL_SQL = _psi_categorical_sql()


def _drift_report_sql(window_days: int = 7, as_of: str = DEFAULT_AS_OF) -> str:
    numeric = "\nUNION ALL\n".join(
        f"SELECT '{p.name}' AS profile_name, '{f}' AS feature, CAST(\"{f}\" AS DOUBLE) AS v FROM {p.table}"
        for p in PROFILES.values() for f in p.numeric
    )
    categorical = "\nUNION ALL\n".join(
        f"SELECT '{p.name}' AS profile_name, '{f}' AS feature, coalesce(CAST(\"{f}\" AS VARCHAR), 'nan') AS cell "
        f"FROM {p.table}"
        for p in PROFILES.values() for f in p.categorical
    )
    keys = ", ".join(
        f"('{p.name}', '{f}', '{p.log_key(f)}', '{'numeric' if f in p.numeric else 'categorical'}')"
        for p in PROFILES.values() for f in p.numeric + p.categorical
    )
    inner = " + ".join(f"CAST(x >= {i} * ((hi - lo) / 10) + lo AS INTEGER)" for i in range(1, 10))
    share = "greatest({n} / CASE WHEN {t} = 0 THEN 1 ELSE {t} END, 0.0001)"
    p, q = share.format(n="b", t="bt"), share.format(n="l", t="lt")
    end = f"TIMESTAMPTZ '{as_of} 00:00:00+00'"
    return f"""
WITH nv AS (SELECT * FROM ({numeric}) WHERE v IS NOT NULL AND NOT isnan(v)),
mm AS (SELECT profile_name, feature, min(v) AS mn, max(v) AS mx FROM nv GROUP BY ALL),
e AS (SELECT profile_name, feature, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM mm),
nb AS (SELECT profile_name, feature, CAST({inner.replace('x >=', 'v >=')} AS VARCHAR) AS cell, count(*) AS b
       FROM nv JOIN e USING (profile_name, feature) GROUP BY ALL),
ncells AS (SELECT e.profile_name, e.feature, CAST(g.bin AS VARCHAR) AS cell, coalesce(nb.b, 0) AS b
           FROM e JOIN range(10) AS g(bin) ON TRUE
           LEFT JOIN nb ON nb.profile_name = e.profile_name AND nb.feature = e.feature AND nb.cell = CAST(g.bin AS VARCHAR)),
ccells AS (SELECT profile_name, feature, cell, count(*) AS b FROM ({categorical}) GROUP BY ALL),
base AS (SELECT * FROM ncells UNION ALL SELECT * FROM ccells),
keys AS (SELECT * FROM (VALUES {keys}) AS k(profile_name, feature, key, kind)),
entries AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id) AS rn FROM prediction_log
            WHERE ts >= {end} - INTERVAL {window_days} DAY AND ts <= {end}) WHERE rn = 1),
kv AS (SELECT profile_name, unnest(map_keys(input)) AS key, unnest(map_values(input)) AS value FROM entries),
lv AS (SELECT kv.profile_name, k.feature, k.kind, kv.value, TRY_CAST(kv.value AS DOUBLE) AS x
       FROM kv JOIN keys k ON k.profile_name = kv.profile_name AND k.key = kv.key
       WHERE kv.value IS NOT NULL AND kv.value <> ''),
lc AS (
  SELECT lv.profile_name, lv.feature,
         CASE WHEN lv.kind = 'categorical' THEN lv.value
              WHEN x < lo OR x > hi THEN '-1'
              ELSE CAST({inner} AS VARCHAR) END AS cell,
         count(*) AS l
  FROM lv LEFT JOIN e USING (profile_name, feature)
  WHERE lv.kind = 'categorical' OR (x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))
  GROUP BY ALL
),
groups AS (SELECT profile_name, feature, sum(l) AS n_live FROM lc GROUP BY ALL),
j AS (SELECT base.profile_name, base.feature, base.cell, base.b, coalesce(lc.l, 0) AS l
      FROM base JOIN groups USING (profile_name, feature)
      LEFT JOIN lc USING (profile_name, feature, cell)),
tot AS (SELECT profile_name, feature, sum(b) AS bt, sum(l) AS lt FROM j GROUP BY ALL),
psi AS (SELECT j.profile_name, j.feature, sum(({q} - {p}) * ln({q} / {p})) AS psi, any_value(lt) AS inside
        FROM j JOIN tot USING (profile_name, feature) GROUP BY ALL),
npred AS (SELECT profile_name, count(*) AS n_predictions FROM entries GROUP BY ALL),
rep AS (
  SELECT psi.profile_name, psi.feature, k.kind AS type, round(psi.psi, 4) AS psi,
         CASE WHEN psi.psi < 0.1 THEN 'stable' WHEN psi.psi < 0.25 THEN 'warning' ELSE 'drifted' END AS verdict,
         g.n_live, g.n_live - psi.inside AS n_outside, n.n_predictions
  FROM psi JOIN groups g USING (profile_name, feature) JOIN npred n USING (profile_name)
  JOIN keys k USING (profile_name, feature)
)
SELECT *, CAST(row_number() OVER (PARTITION BY profile_name ORDER BY psi DESC, feature) AS INTEGER) AS rank FROM rep
"""


DRIFT_REPORT_SQL = _drift_report_sql()
