"""Feature preparation: reproducible stratified splits and folds, encoders,
outlier caps and robust scaling.

Fitted values (vocabularies, quantiles, fences, class quotas) are small and
live on the Spark driver; applying them is a projection. Row membership in
splits and folds depends only on the seed and the row id: rows are ranked
by ``md5('<seed>:<id>')`` within their class, and the rank is computed per
hash-prefix bucket plus the bucket's offset, so no window ever covers a
whole class in one task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.values import clean_double
from fleetlens.operators.profiling import exact_quantiles

HASH_PREFIX = 4  # hex digits of the hash used as bucket: 65,536 buckets


def row_hash(id_col: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def class_rank(df: DataFrame, id_col: str, class_col: str, seed: int) -> DataFrame:
    """Add ``_rank`` (1-based) of each row within its class, in hash order.
    Rows without a class are a class of their own."""
    # A class in two columns without nulls: ranking and looking up the offsets then share one shuffle and one sort.
    bucket = ["_none", "_class", "_b"]
    keyed = df.withColumns({
        "_h": row_hash(id_col, seed), "_none": F.col(class_col).isNull(),
        "_class": F.coalesce(F.col(class_col), F.lit("0").cast(df.schema[class_col].dataType)),
    }).withColumn("_b", F.substring("_h", 1, HASH_PREFIX))
    counts = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy("_none", "_class").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    ranked = keyed.withColumn("_r", F.row_number().over(Window.partitionBy(*bucket).orderBy("_h", id_col)))
    return ranked.join(offsets, bucket).select(*df.columns, (F.col("_off") + F.col("_r")).alias("_rank"))


def largest_remainder_quotas(counts: dict, total: int) -> dict:
    """Share ``total`` among classes in proportion to ``counts`` (largest remainders)."""
    n = sum(counts.values())
    raw = {k: total * c / n for k, c in counts.items()}
    quotas = {k: math.floor(v) for k, v in raw.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda k: (-(raw[k] - quotas[k]), str(k)))
    for k in order[:left]:
        quotas[k] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    id_col: str,
    label_col: str,
    seed: int = 42,
    test_share: float = 0.2,
) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``_train_rank``.

    The test set holds ceil(test_share * n) rows, shared among classes by
    largest remainders when every class has at least two rows and there are
    at least two classes; otherwise it is drawn from all rows alike.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    n = sum(counts.values())
    total = math.ceil(test_share * n)
    stratify = len(counts) >= 2 and min(counts.values()) >= 2
    if stratify:
        quotas = largest_remainder_quotas(counts, total)
        strata = F.col(label_col)
        ranked = class_rank(df.withColumn("_stratum", strata.cast("string")), id_col, "_stratum", seed)
        quota_map = F.create_map(*[x for k, q in quotas.items() for x in (F.lit(str(k) if k is not None else "\u0000"), F.lit(q))])
        key = F.coalesce(F.col("_stratum"), F.lit("\u0000"))
        quota = quota_map[key]
    else:
        ranked = class_rank(df.withColumn("_stratum", F.lit("all")), id_col, "_stratum", seed)
        quota = F.lit(total)
    return (
        ranked.withColumn("split", F.when(F.col("_rank") <= quota, "test").otherwise("train"))
        .withColumn("_train_rank", F.col("_rank") - quota)
        .drop("_rank", "_stratum")
    )


def fold_of(train_rank: Column, k: int = 3) -> Column:
    """Fold of a training row from its rank among its class's training rows."""
    return F.pmod(train_rank - 1, F.lit(k)).cast("int")


def ordinal_code(c: Column, levels: Sequence[str]) -> Column:
    """0-based position of the exact value in ``levels``; -1 otherwise (also null)."""
    return (F.coalesce(F.array_position(F.array(*[F.lit(v) for v in levels]), c), F.lit(0)) - 1).cast("int")


def vocabularies(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted (code-point order) distinct non-null values of each text column, in one pass.

    These are fitted values of an encoder or a classifier's class names, which
    live with the model. To number the values of a column of any size, use
    ``ranking.value_places``.
    """
    out = {c: [] for c in cols}
    if cols:
        items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
        for r in df.select(F.inline(items)).where(F.col("value").isNotNull()).distinct().toLocalIterator():
            out[r["column"]].append(r["value"])
    return {c: sorted(values, key=lambda s: s.encode("utf-8")) for c, values in out.items()}


def text_array(values: Sequence[str]) -> Column:
    """A constant array of texts that stays one literal in the plan, however long it is."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def class_code(c: Column, classes: Sequence[str]) -> Column:
    """0-based position of a text among the classes; -1 for others, null for null."""
    return F.array_position(text_array(classes), c.cast("string")) - 1


def one_hot(c: Column, vocab: Sequence[str]) -> Column:
    """Array of 0/1 doubles, one per vocabulary entry; all zeros for null or unknown."""
    return F.transform(text_array(vocab), lambda v: F.when(c == v, F.lit(1.0)).otherwise(F.lit(0.0)))


def robust_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(median, IQR) per column from interpolated quantiles; IQR 0 becomes 1."""
    q = exact_quantiles(df, cols, (0.25, 0.5, 0.75))
    out = {}
    for c in cols:
        if q[c] is None:
            out[c] = (0.0, 1.0)
            continue
        q1, med, q3 = q[c]
        iqr = q3 - q1
        out[c] = (med, iqr if iqr != 0 else 1.0)
    return out


def robust_scaled(c: Column, median: float, iqr: float) -> Column:
    return (clean_double(c) - F.lit(median)) / F.lit(iqr)


def iqr_fences(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(Q1 - 1.5 IQR, Q3 + 1.5 IQR) per column."""
    q = exact_quantiles(df, cols, (0.25, 0.75))
    out = {}
    for c in cols:
        if q[c] is None:
            continue
        q1, q3 = q[c]
        iqr = q3 - q1
        out[c] = (q1 - 1.5 * iqr, q3 + 1.5 * iqr)
    return out


def capped(c: Column, low: float, high: float) -> Column:
    """min(max(x, low), high) with nulls kept null."""
    x = c.cast("double")
    return F.when(x.isNull(), None).otherwise(F.least(F.greatest(x, F.lit(low)), F.lit(high)))
