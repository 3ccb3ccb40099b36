"""Training-set preparation per profile, and the feature jobs built on it.

``prepare`` runs, in order: distribution snapshot of the raw rows; dedupe
and fill; (vehicle) the configured column drop and the uninformative-feature
drop fitted on training rows; the seeded stratified 80/20 split; (sensors)
label encoding of the maintenance type; (vehicle) outlier caps on training
rows; the profile's encoders fitted on training rows and applied to both
sets; (vehicle, engine) SMOTE on the training rows. The split is
checkpointed once, since every later step reads it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.operators import cleaning as cl
from fleetlens.operators import features as fe
from fleetlens.operators import profiling as prof
from fleetlens.operators import selection as sel
from fleetlens.operators.preprocess import FeatureVectorizer, FeatureVectorizerModel
from fleetlens.operators.smote import smote
from fleetlens.plans.cleaning import training_rows
from fleetlens.plans.profiles import (
    ENGINE,
    ORDINAL_LEVELS,
    PROFILES,
    SENSORS,
    VEHICLE,
    VEHICLE_DROP,
    VEHICLE_NOMINAL,
    VEHICLE_ORDINAL,
    VEHICLE_SCORING_NUMERIC,
    Profile,
)

SEED = 42
TEST_SHARE = 0.2
VEHICLE_TEXT = ("Vehicle_Model", "Fuel_Type", "Transmission_Type", "Tire_Condition", "Brake_Condition", "Battery_Status")
# The 13 columns left after the configured drop, in table order.
VEHICLE_SCREENED = (
    "Vehicle_Model", "Reported_Issues", "Vehicle_Age", "Fuel_Type", "Transmission_Type", "Engine_Size",
    "Odometer_Reading", "Accident_History", "Fuel_Efficiency", "Tire_Condition", "Brake_Condition",
    "Battery_Status", "Need_Maintenance",
)


@dataclass(frozen=True)
class Recipe:
    """What preparation does for one profile."""

    profile: Profile
    label: str
    ordinal: tuple[str, ...] = ()
    nominal: tuple[str, ...] = ()
    scaled: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()
    screen: bool = False
    cap: bool = False
    encode_label: bool = False
    oversample: bool = False


RECIPES = {
    VEHICLE.name: Recipe(VEHICLE, "Need_Maintenance", VEHICLE_ORDINAL, VEHICLE_NOMINAL, VEHICLE_SCORING_NUMERIC,
                         drop=VEHICLE_DROP, screen=True, cap=True, oversample=True),
    SENSORS.name: Recipe(SENSORS, "maintenance_type", scaled=SENSORS.numeric, encode_label=True),
    ENGINE.name: Recipe(ENGINE, "engine_condition", scaled=ENGINE.numeric, oversample=True),
}
# The binary anomaly preset of the sensor profile, used for scoring car-sensor requests.
SENSOR_ANOMALY = "cars_hyundai_anomaly"
RECIPES[SENSOR_ANOMALY] = Recipe(SENSORS, "anomaly_indication", nominal=("maintenance_type",), scaled=SENSORS.numeric)


@dataclass
class Prepared:
    profile: str
    train: DataFrame  # id, label (double), features (vector), feature_array, synthetic
    test: DataFrame
    preprocessor: FeatureVectorizerModel
    classes: list[str] | None
    kept_features: list[str]
    path: str
    extra: dict = field(default_factory=dict)


def cleaned(spark: SparkSession, data_dir: str, p: Profile) -> DataFrame:
    """Raw rows deduplicated over the profile's data columns, then filled."""
    raw = training_rows(spark, data_dir, p)
    return cl.fill_missing(cl.dedupe_rows(raw, p.schema_columns, keep_smallest=p.id_col))


def split_rows(spark: SparkSession, data_dir: str, p: Profile, seed: int = SEED, recipe: str | None = None) -> DataFrame:
    rec = RECIPES[recipe or p.name]
    rows = session.cut_lineage(cleaned(spark, data_dir, p))  # deduplicated once; splitting reads them several times
    return fe.stratified_split(rows, p.id_col, rec.label, seed, TEST_SHARE)


def screen_features(train: DataFrame) -> DataFrame:
    """Corrected mutual information of the 12 vehicle features on the given rows."""
    feats = [c for c in VEHICLE_SCREENED if c != "Need_Maintenance"]
    coded = session.cut_lineage(sel.sorted_codes(train.select(*VEHICLE_SCREENED), VEHICLE_TEXT))
    return sel.mutual_information(coded, feats, "Need_Maintenance")


def _vector_cols(df: DataFrame, n: int, array_col: str = "feature_array") -> list:
    return [F.col(array_col)[i].alias(f"_f{i}") for i in range(n)]


def fit_features(train: DataFrame, rec: Recipe) -> tuple[DataFrame, FeatureVectorizerModel, list[str]]:
    """Screening, outlier caps and encoders, all fitted on the given training
    rows: the capped rows, the preprocessor and the features that stay."""
    dropped = set()
    if rec.screen:
        dropped = {r["feature"] for r in screen_features(train).collect() if r["mi_corrected"] == 0}
    ordinal, nominal, scaled = ([c for c in cols if c not in dropped] for cols in (rec.ordinal, rec.nominal, rec.scaled))
    if rec.cap and scaled:
        fences = fe.iqr_fences(train, scaled)
        train = train.withColumns({c: fe.capped(F.col(c), *fences[c]) for c in scaled if c in fences})
    model = FeatureVectorizer(
        ordinalCols=ordinal, ordinalLevels=[list(ORDINAL_LEVELS[c]) for c in ordinal],
        nominalCols=nominal, scaledCols=scaled,
    ).fit(train)
    return train, model, ordinal + nominal + scaled


def prepare(
    spark: SparkSession,
    data_dir: str,
    profile_name: str,
    seed: int = SEED,
    oversample: bool | None = None,
) -> Prepared:
    rec = RECIPES[profile_name]
    p = rec.profile
    root = session.fresh_path(spark, "prepared", profile_name)
    raw = training_rows(spark, data_dir, p)
    prof.snapshot(raw, p.name, p.numeric, p.categorical).write.mode("overwrite").parquet(f"{root}/snapshot")

    split = session.cut_lineage(split_rows(spark, data_dir, p, seed, recipe=profile_name))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")

    classes = None
    label = F.col(rec.label)
    if rec.encode_label:
        classes = fe.vocabularies(train, [rec.label])[rec.label]
        label = fe.class_code(F.col(rec.label), classes)
    train = train.withColumn("label", label.cast("double"))
    test = test.withColumn("label", label.cast("double"))

    train, model, kept = fit_features(train, rec)
    cols = [p.id_col, "label", "feature_array"]
    train_v = model.transform(train).select(*cols).withColumn("synthetic", F.lit(False))
    test_v = model.transform(test).select(*cols).withColumn("synthetic", F.lit(False))

    do_oversample = rec.oversample if oversample is None else oversample
    if do_oversample:
        n = len(model.feature_names())
        wide = train_v.select(p.id_col, "label", *_vector_cols(train_v, n))
        grown = smote(wide, p.id_col, "label", [f"_f{i}" for i in range(n)], seed=seed)
        train_v = grown.select(
            p.id_col, "label", F.array(*[F.col(f"_f{i}") for i in range(n)]).alias("feature_array"), "synthetic"
        )

    sets = train_v.withColumn("split", F.lit("train")).unionByName(test_v.withColumn("split", F.lit("test")))
    sets.write.mode("overwrite").partitionBy("split").parquet(f"{root}/sets")
    model.write().overwrite().save(f"{root}/preprocessor")
    if classes is not None:
        spark.createDataFrame([(json.dumps(classes),)], "classes string").write.mode("overwrite").parquet(
            f"{root}/classes"
        )
    return load_prepared(spark, profile_name, root, classes, kept)


def load_prepared(spark: SparkSession, profile_name: str, root: str, classes: list[str] | None, kept: list[str]) -> Prepared:
    """The sets and the preprocessor that `prepare` stored under root."""
    stored = spark.read.parquet(f"{root}/sets").withColumn("features", array_to_vector("feature_array"))
    return Prepared(
        profile=profile_name,
        train=stored.where(F.col("split") == "train"),
        test=stored.where(F.col("split") == "test"),
        preprocessor=FeatureVectorizerModel.load(f"{root}/preprocessor"),
        classes=classes,
        kept_features=kept,
        path=root,
    )


def class_name(label: float | None, classes: list[str] | None) -> str:
    """A label code as text: the class name for encoded labels, else the number."""
    if label is None:
        return "null"
    if classes is not None:
        return classes[int(label)] if label >= 0 else "unknown"
    return str(int(label))


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preparation per profile: one row per profile and split with its
    row count, feature count and class counts."""
    rows = []
    for name in PROFILES:
        prep = prepare(spark, data_dir, name)
        n_features = len(prep.preprocessor.feature_names())
        for split_name, df in (("train", prep.train), ("test", prep.test)):
            counts = df.groupBy("label").count().collect()
            class_counts = {class_name(r["label"], prep.classes): r["count"] for r in counts}
            rows.append((name, split_name, sum(class_counts.values()), n_features, class_counts))
    return spark.createDataFrame(
        rows, "profile_name string, split string, n_rows bigint, n_features int, class_counts map<string,bigint>"
    )
