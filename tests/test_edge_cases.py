"""Hand-derived edge cases on small rows built by the tests."""

from __future__ import annotations

import contextlib
import io
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from fleetlens.functions.times import parse_window
from fleetlens.operators import drift as dr
from fleetlens.operators import features as fe
from fleetlens.operators import profiling as prof
from fleetlens.operators import rules
from fleetlens.operators.ranking import place_among
from fleetlens.operators.selection import sorted_codes, spearman
from fleetlens.operators.smote import nearest, search_blocks, smote
from fleetlens.sources.csv import read_csv_typed, write_csv


def test_constant_column_histogram(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    h = {r["bin"]: r for r in prof.histogram(df, ["x"]).collect()}
    assert h[0]["lo"] == 4.5 and h[9]["hi"] == 5.5
    assert h[5]["count"] == 3 and sum(r["count"] for r in h.values()) == 3


def _psi(spark, base_counts, live_values):
    """PSI over two baseline bins with edges 0, 1, 2 (values outside are cell -1)."""
    base = spark.createDataFrame(
        [("x", str(i), c) for i, c in enumerate(base_counts)], "feature string, cell string, base_count bigint"
    )
    live_df = spark.createDataFrame([(v,) for v in live_values], "x double")
    live = live_df.select(
        F.lit("x").alias("feature"),
        F.when((F.col("x") < 0) | (F.col("x") > 2), "-1").when(F.col("x") >= 1, "1").otherwise("0").alias("cell"),
    ).groupBy("feature", "cell").agg(F.count(F.lit(1)).alias("live_count"))
    return dr.psi_table(base, live, by=["feature"]).first()


def test_psi_numeric_examples(spark):
    r = _psi(spark, [50, 50], [0.5, 0.5, 0.5, 1.5])
    assert round(r["psi"], 4) == 0.2747
    r = _psi(spark, [50, 50], [0.5, 0.5, 0.5, 1.5, 9.0])
    assert round(r["psi"], 4) == 0.2747 and r["n_live"] == 5 and r["n_outside"] == 1
    r = _psi(spark, [50, 50], [9.0])
    assert round(r["psi"], 4) == 8.5155


def test_psi_categorical_example(spark):
    base = spark.createDataFrame([("m", "a", 60), ("m", "b", 40)], "feature string, cell string, base_count bigint")
    live = spark.createDataFrame([("m", "a", 1), ("m", "b", 1), ("m", "z", 1)], "feature string, cell string, live_count bigint")
    r = dr.psi_table(base, live, by=["feature"]).first()
    assert round(r["psi"], 4) == 0.0405 and r["n_outside"] == 1


def test_verdict_thresholds(spark):
    df = spark.createDataFrame([(0.0999,), (0.1,), (0.2499,), (0.25,)], "p double")
    got = [r[0] for r in df.select(dr.verdict(F.col("p"))).collect()]
    assert got == ["stable", "warning", "warning", "drifted"]


def test_psi_of_identical_data_is_zero(spark):
    df = spark.createDataFrame([(float(i % 17),) for i in range(300)], "x double")
    edges = prof.histogram_edges(df, ["x"])
    base = dr.histogram_cells(prof.histogram(df, ["x"], edges))
    live = dr.binned_counts(df, ["x"], edges)
    assert abs(dr.psi_table(base, live, by=["feature"]).first()["psi"]) < 1e-12


def test_iqr_fences_and_caps(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (100.0,)], "x double")
    lo, hi = fe.iqr_fences(df, ["x"])["x"]
    assert (lo, hi) == (-36.5, 65.5)
    out = [r[0] for r in df.select(fe.capped(F.col("x"), lo, hi)).collect()]
    assert out == [1.0, 2.0, 3.0, 65.5]


def test_robust_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (100.0,)], "x double")
    med, iqr = fe.robust_stats(df, ["x"])["x"]
    assert (med, iqr) == (2.5, 25.5)
    assert round((100 - med) / iqr, 4) == 3.8235


def test_ordinal_codes(spark):
    df = spark.createDataFrame([("Weak",), ("Strong",), ("New",), (None,), ("weak",)], "b string")
    got = [r[0] for r in df.select(fe.ordinal_code(F.col("b"), ["Weak", "Good", "Strong"])).collect()]
    assert got == [0, 2, -1, -1, -1]


def _catalogue(spark, *triggers: str):
    """A made-up catalogue with one entry for each trigger, in this order."""
    rows = [(i, t, f"service {i}", 10.0 * i, 20.0 * i, 1.0, 2.0, None) for i, t in enumerate(triggers, 1)]
    return spark.createDataFrame(rows, "entry_no bigint, trigger string, service string, cost_low double, "
                                       "cost_high double, hours_low double, hours_high double, notes string")


def _advice(spark, row: dict, score: float):
    cols = ["Brake_Condition", "Tire_Condition", "Battery_Status", "Odometer_Reading", "Vehicle_Age",
            "Reported_Issues", "Accident_History", "Fuel_Efficiency"]
    df = spark.createDataFrame(
        [tuple(float(row[c]) if c in ("Odometer_Reading", "Fuel_Efficiency") and c in row else row.get(c) for c in cols)
         + (score,)],
        "Brake_Condition string, Tire_Condition string, Battery_Status string, Odometer_Reading double, "
        "Vehicle_Age bigint, Reported_Issues bigint, Accident_History bigint, Fuel_Efficiency double, score double",
    )
    cat = rules.resolve_catalogue(_catalogue(spark, *rules.RULE_TRIGGERS))
    flags = rules.service_flags()
    return df.select(
        rules.recommend(flags, F.col("Reported_Issues"), F.col("score"), cat).alias("t"),
        rules.explanations(rules.impacts()).alias("e"),
    ).first()


def test_recommendation_rules(spark):
    assert _advice(spark, {"Brake_Condition": "Worn Out", "Vehicle_Age": 11}, 0.0)["t"] == "brake_worn_severe"
    assert _advice(spark, {"Battery_Status": "Weak", "Tire_Condition": "Worn Out", "Reported_Issues": 3}, 0.0)["t"] == "battery_weak_severe"
    assert _advice(spark, {"Odometer_Reading": 150000, "Vehicle_Age": 10}, 0.5)["t"] == "high_mileage_routine"
    assert _advice(spark, {"Odometer_Reading": 150000, "Vehicle_Age": 10}, 0.49)["t"] == "default"


def test_multiple_flags_and_top_explanations(spark):
    r = _advice(spark, {"Brake_Condition": "Worn Out", "Tire_Condition": "Good", "Battery_Status": "Weak",
                        "Odometer_Reading": 160000, "Vehicle_Age": 12, "Reported_Issues": 3,
                        "Accident_History": 1, "Fuel_Efficiency": 10.0}, 0.9)
    assert r["t"] == "multiple_flags"
    got = [(e["feature"], e["contribution"]) for e in r["e"]]
    assert got == [("Brake Condition", 0.38), ("Odometer Reading", 0.3), ("Reported Issues", 0.24),
                   ("Battery Status", 0.22), ("Vehicle Age", 0.21)]


@pytest.mark.parametrize("text,days", [("7d", 7), ("d", 7), ("h", 1), ("48h", 2), ("3w", 7)])
def test_window_parsing(text, days):
    assert parse_window(text).total_seconds() == days * 86400


def test_window_parsing_rejects_fractions():
    with pytest.raises(ValueError):
        parse_window("1.5d")


def test_largest_remainder_quotas():
    assert fe.largest_remainder_quotas({0: 501, 1: 1529}, 406) == {0: 100, 1: 306}


def test_exact_quantiles_match_numpy_when_narrowing(spark, monkeypatch):
    rng = np.random.default_rng(7)
    values = list(rng.normal(size=3000)) + [0.5] * 700 + list(rng.integers(0, 5, size=500).astype(float))
    rows = [(float(v),) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double").repartition(4)
    monkeypatch.setattr(prof, "COLLECT_AT_MOST", 50)
    monkeypatch.setattr(prof, "NARROWING_BUCKETS", 8)
    got = prof.exact_quantiles(df, ["x"], (0.0, 0.25, 0.5, 0.75, 0.9, 1.0))["x"]
    want = np.quantile(np.array(values), [0.0, 0.25, 0.5, 0.75, 0.9, 1.0])
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_ranks_in_the_same_interval_are_counted_together(spark, monkeypatch):
    held, table = [], prof.fitted_table
    monkeypatch.setattr(prof, "fitted_table", lambda spark, rows, schema: held.append(len(rows)) or table(spark, rows, schema))
    monkeypatch.setattr(prof, "COLLECT_AT_MOST", 100)
    df = spark.range(2000).select(F.col("id").cast("double").alias("x"), (-F.col("id")).cast("double").alias("y"))
    found = prof.exact_quantiles(df, ["x", "y"])
    assert found == {"x": [499.75, 999.5, 1499.25], "y": [-1499.25, -999.5, -499.75]}
    assert held[0] == 2  # one interval a column, not one a rank


def test_class_rank_needs_one_shuffle_and_keeps_rows_without_a_class(spark):
    rows = spark.createDataFrame([(i, None if i % 3 else "0") for i in range(60)], "id long, class string")
    ranked = fe.class_rank(rows, "id", "class", 1)
    assert ranked.columns == ["id", "class", "_rank"]
    for name, count in ((None, 40), ("0", 20)):
        own = [r["_rank"] for r in ranked.where(F.col("class").eqNullSafe(F.lit(name))).collect()]
        assert sorted(own) == list(range(1, count + 1))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        ranked.explain()
    assert plan.getvalue().count("Exchange hash") == 4  # rows once, their counts three times


def test_nearest_neighbours_equal_brute_force():
    x, of = np.random.default_rng(3).normal(size=(150, 4)), np.arange(0, 150, 2)
    far = ((x[of][:, None] - x) ** 2).sum(axis=2)
    far[np.arange(len(of)), of] = np.inf
    assert np.array_equal(nearest(x, 5, of), far.argsort(axis=1)[:, :5])


def test_kernel_svm_multiclass_gives_calibrated_class_scores(spark):
    import random

    from pyspark.ml.functions import array_to_vector

    from fleetlens.operators import models as md

    rnd = random.Random(0)
    rows = [(float(i % 3), [i % 3 + rnd.random(), rnd.random(), 2 * (i % 3) + rnd.random()]) for i in range(240)]
    df = spark.createDataFrame(rows, "label double, feature_array array<double>").withColumn(
        "features", array_to_vector("feature_array")
    )
    model = md.fit(md.kernel_svm(df, 3), df)
    out = md.with_scores(model.transform(df), 3).collect()
    assert all(abs(sum(r["class_scores"]) - 1) < 1e-9 for r in out)
    assert sum(r["prediction"] == r["label"] for r in out) / len(out) > 0.9


def test_catalogue_without_rule_triggers_advises_its_first_entry(spark):
    cat = rules.resolve_catalogue(_catalogue(spark, "z_special", "a_special"))
    assert (cat.first_trigger, cat.triggers) == ("z_special", ["z_special"])
    assert rules.resolve_catalogue(_catalogue(spark, "x").limit(0)).first_trigger is None


def test_psi_of_a_group_without_live_values(spark):
    base = spark.createDataFrame([("x", "a", 6), ("x", "b", 4)], "feature string, cell string, base_count long")
    live = spark.createDataFrame([], "feature string, cell string, live_count long")
    row = dr.psi_table(base, live, by=["feature"], keep_unseen_groups=True).first()
    assert (row["n_live"], row["n_outside"]) == (0, 0) and row["psi"] > 0.25
    assert dr.psi_table(base, live, by=["feature"]).count() == 0


def test_ranks_keep_rows_without_a_class(spark):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else i % 2) for i in range(50)], "id long, y long")
    ranks = fe.class_rank(df, "id", "y", 1).groupBy("y").agg(F.sort_array(F.collect_list("_rank")).alias("r")).collect()
    assert all(r["r"] == list(range(1, len(r["r"]) + 1)) for r in ranks) and sum(len(r["r"]) for r in ranks) == 50


def test_spearman_of_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    assert {(r[0], r[1]): r[2] for r in spearman(df, ["a", "b"]).collect()} == {
        ("a", "a"): 1.0, ("a", "b"): None, ("b", "a"): None, ("b", "b"): None}


def test_csv_keeps_empty_texts_apart_from_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "x,\"y")], "id long, t string")
    write_csv(df, str(tmp_path / "out"))
    rows, rejects = read_csv_typed(spark, str(tmp_path / "out"), df.schema, null_tokens=())
    assert sorted(map(tuple, rows.collect())) == [(1, ""), (2, None), (3, 'x,"y')] and rejects.count() == 0


def test_codes_of_a_column_with_many_values(spark):
    df = spark.range(120_000).select(F.col("id"), F.format_string("v%06d", F.lit(119_999) - F.col("id")).alias("t"))
    coded = sorted_codes(df, ["t"])
    assert coded.where(F.col("t") == 119_999 - F.col("id")).count() == 120_000


def test_spearman_matches_average_ranks(spark):
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 5, 300), rng.integers(0, 40, 300)
    t = [("b", "a", "é", "Z")[(i + j) % 4] for i, j in zip(x, y)]
    df = spark.createDataFrame([(int(i), float(i + j), k) for i, j, k in zip(x, y, t)], "a long, b double, c string")
    texts = pd.Series(t).map({"Z": 0, "a": 1, "b": 2, "é": 3})
    want = pd.DataFrame({"a": x, "b": x + y, "c": texts}).rank().corr()
    for r in spearman(df, ["a", "b", "c"]).collect():
        assert math.isclose(r["rho"], want.loc[r["feature_a"], r["feature_b"]], abs_tol=1e-9)


def test_search_blocks_stay_small_when_points_are_equal(spark):
    df = spark.range(40_000).select(
        F.col("id").alias("_row"), F.when(F.col("id") < 200, "small").otherwise("large").alias("y"),
        F.when(F.col("id") % 2 == 0, 1.0).otherwise(F.rand(3)).alias("x"),
    )
    blocks = search_blocks(df, "y", ["x"], {"small": 200, "large": 39_800}, 1, 2048).groupBy("y", "_range", "_part").count().collect()
    assert [b["count"] for b in blocks if b["y"] == "small"] == [200]
    assert sum(b["count"] for b in blocks) == 40_000 and max(b["count"] for b in blocks) < 2500


def test_synthetic_rows_lie_between_neighbours(spark):
    rows = [(i, 0, float(i), 0.0) for i in range(60)] + [(100 + i, 1, float(i * i), 5.0) for i in range(12)]
    grown = smote(spark.createDataFrame(rows, "id long, y int, a double, b double"), "id", "y", ["a", "b"], k=1)
    made = [r["a"] for r in grown.where("synthetic").collect()]
    points = [float(i * i) for i in range(12)]
    near = [(p, min((q for q in points if q != p), key=lambda q: abs(q - p))) for p in points]
    assert len(made) == 48 and all(any(min(p) <= a <= max(p) for p in near) for a in made)


def test_one_hot_of_unknown_and_missing_values(spark):
    df = spark.createDataFrame([('a"b',), ("c",), ("x",), (None,)], "v string")
    vocab = fe.vocabularies(df.where("v != 'x'"), ["v"])["v"]
    assert vocab == ['a"b', "c"]
    assert [r[0] for r in df.select(fe.one_hot(F.col("v"), vocab)).collect()] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_synthetic_rows_rank_their_class_once(spark):
    rows = [(i, int(i % 4 == 0), float(i), float(-i)) for i in range(40)]
    grown = smote(spark.createDataFrame(rows, "id long, y int, a double, b double"), "id", "y", ["a", "b"], k=2)
    assert "Window" not in grown._jdf.queryExecution().optimizedPlan().toString()
    made = grown.where("synthetic").collect()
    assert len(made) == 20 and all(r["y"] == 1 and r["a"] == pytest.approx(-r["b"]) and 0 <= r["a"] <= 36 for r in made)


def test_bins_need_no_function_over_edges(spark):
    edges = [float(i) for i in range(11)]
    values = [None, -0.5, 0.0, 0.99, 1.0, 9.5, 10.0, 10.5]
    binned = spark.createDataFrame([(v, edges) for v in values], "v double, edges array<double>").select(
        prof.bin_of_array(F.col("v"), F.col("edges")).alias("bin"))
    assert [r["bin"] for r in binned.collect()] == [None, -1, 0, 0, 1, 9, 9, -1]
    assert "lambda" not in binned._jdf.queryExecution().optimizedPlan().toString()


def test_place_among_bounds(spark):
    values = [(0, None), (1, 0.5), (2, 1.0), (3, 2.5), (4, float("nan"))]
    placed = spark.createDataFrame(values, "i int, v double").select("i", place_among([1.0, 2.0], F.col("v")).alias("place"))
    assert [r["place"] for r in placed.orderBy("i").collect()] == [0, 0, 1, 2, 2]


def test_logged_numbers_are_parsed_once(spark):
    entries = spark.createDataFrame([("p", {"a": "1.5", "b": "x"}), ("p", {"a": "junk", "b": ""})], "profile_name string, input map<string,string>")
    keys = spark.createDataFrame(
        [("p", "a", "A", "numeric", [float(i) for i in range(11)]), ("p", "b", "B", "text", None)],
        "profile_name string, key string, feature string, kind string, edges array<double>")
    cells = dr.log_live_cells(entries, keys)
    assert sorted(tuple(r) for r in cells.collect()) == [("p", "A", "1", 1), ("p", "B", "x", 1)]
    # Parsing a number mentions its pattern twice.
    assert cells._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
