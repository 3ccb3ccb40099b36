"""Feature jobs: splits, folds, encoders, caps, scaling, screening,
oversampling and the feature store."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.operators import features as fe
from fleetlens.operators import selection as sel
from fleetlens.operators.preprocess import FeatureVectorizer, FeatureVectorizerModel
from fleetlens.operators.ranking import value_places
from fleetlens.operators.smote import smote
from fleetlens.plans import preparation as prep
from fleetlens.plans.cleaning import prepared_vehicles
from fleetlens.plans.profiles import (
    ENGINE,
    ORDINAL_LEVELS,
    SENSORS,
    VEHICLE,
    VEHICLE_NOMINAL,
    VEHICLE_ORDINAL,
    VEHICLE_SCORING_NUMERIC,
)
from fleetlens.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str, seed: int = prep.SEED) -> DataFrame:
    """Prepared vehicle rows split 80/20, stratified by the maintenance label."""
    return prep.split_rows(spark, data_dir, VEHICLE, seed).select(
        "record_no", F.col("Need_Maintenance").alias("label"), "split"
    )


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = prep.SEED, k: int = 3) -> DataFrame:
    """Training rows of the vehicle split in three folds that keep class shares."""
    split = prep.split_rows(spark, data_dir, VEHICLE, seed)
    return split.where(F.col("split") == "train").select(
        "record_no", F.col("Need_Maintenance").alias("label"), fe.fold_of(F.col("_train_rank"), k).alias("fold")
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle numeric features clipped to their interquartile fences."""
    cols = list(VEHICLE_SCORING_NUMERIC)
    rows = session.cut_lineage(prepared_vehicles(spark, data_dir).select("record_no", *cols))
    fences = fe.iqr_fences(rows, cols)
    return rows.select(
        "record_no",
        *[(fe.capped(F.col(c), *fences[c]) if c in fences else F.col(c).cast("double")).alias(c) for c in cols],
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance type as codes 0..k-1 in sorted order; the class list is saved."""
    checks = read_table(spark, data_dir, SENSORS.table)
    path = session.fresh_path(spark, "label_classes", SENSORS.name)
    classes = value_places(checks, ["maintenance_type"])["maintenance_type"]
    classes.select(F.col("position").cast("int").alias("code"), F.col("text").alias("class")).write.parquet(path)
    return checks.join(spark.read.parquet(path), F.col("maintenance_type") == F.col("class"), "left").select(
        "check_id", "maintenance_type", "code"
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tire, brake and battery condition as positions in their declared order."""
    t = read_table(spark, data_dir, VEHICLE.table)
    return t.select(
        "record_no",
        fe.ordinal_code(F.col("Tire_Condition"), ORDINAL_LEVELS["Tire_Condition"]).alias("tire_code"),
        fe.ordinal_code(F.col("Brake_Condition"), ORDINAL_LEVELS["Brake_Condition"]).alias("brake_code"),
        fe.ordinal_code(F.col("Battery_Status"), ORDINAL_LEVELS["Battery_Status"]).alias("battery_code"),
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators over each nominal feature's sorted vocabulary, none dropped."""
    t = read_table(spark, data_dir, VEHICLE.table)
    vocabs = fe.vocabularies(t, VEHICLE_NOMINAL)
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                fe.text_array(vocabs[c]).alias("vocabulary"),
                fe.one_hot(F.col(c), vocabs[c]).alias("one_hot"),
            )
            for c in VEHICLE_NOMINAL
        ]
    )
    return t.select("record_no", F.inline(items))


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine sensors centred on their median and divided by their IQR."""
    t = read_table(spark, data_dir, ENGINE.table)
    stats = fe.robust_stats(t, ENGINE.numeric)
    return t.select(
        "reading_id", *[fe.robust_scaled(F.col(c), *stats[c]).alias(c) for c in ENGINE.numeric]
    )


def _vehicle_vectorizer() -> FeatureVectorizer:
    return FeatureVectorizer(
        ordinalCols=list(VEHICLE_ORDINAL),
        ordinalLevels=[list(ORDINAL_LEVELS[c]) for c in VEHICLE_ORDINAL],
        nominalCols=list(VEHICLE_NOMINAL),
        scaledCols=list(VEHICLE_SCORING_NUMERIC),
    )


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vehicle encoders on all prepared rows; one feature vector per row.

    The fitted preprocessor is saved, then reloaded to produce the vectors.
    """
    rows = session.cut_lineage(prepared_vehicles(spark, data_dir))
    model = _vehicle_vectorizer().fit(rows)
    path = session.fresh_path(spark, "preprocessors", VEHICLE.name)
    model.write().save(path)
    loaded = FeatureVectorizerModel.load(path)
    return loaded.transform(rows).select(
        "record_no", F.col("Need_Maintenance").alias("label"), F.col("feature_array").alias("features")
    )


def smote_oversample(spark: SparkSession, data_dir: str, seed: int = prep.SEED) -> DataFrame:
    """Engine readings with synthetic points that balance the condition classes."""
    t = read_table(spark, data_dir, ENGINE.table).dropDuplicates(["reading_id"])
    filled = t.select(
        "reading_id",
        F.coalesce(F.col("engine_condition"), F.lit(0)).cast("bigint").alias("label"),
        *[F.coalesce(F.when(~F.isnan(c), F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in ENGINE.numeric],
    )
    out = smote(filled, "reading_id", "label", ENGINE.numeric, seed=seed)
    return out.select("reading_id", "synthetic", "label", *ENGINE.numeric)


def feature_store_roundtrip(spark: SparkSession, data_dir: str, seed: int = prep.SEED) -> DataFrame:
    """Write the vehicle train and test sets (split partitions) with their
    preprocessor, and read them back."""
    split = session.cut_lineage(prep.split_rows(spark, data_dir, VEHICLE, seed))
    train = split.where(F.col("split") == "train")
    model = _vehicle_vectorizer().fit(train)
    root = session.fresh_path(spark, "feature_store", VEHICLE.name)
    model.write().save(f"{root}/preprocessor")
    out = model.transform(split).select(
        "record_no", "split", F.col("Need_Maintenance").alias("label"), F.col("feature_array").alias("features")
    )
    out.write.partitionBy("split").parquet(f"{root}/sets")
    return spark.read.parquet(f"{root}/sets").select("record_no", "split", "label", "features")


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of every pair of prepared vehicle columns."""
    rows = session.cut_lineage(prepared_vehicles(spark, data_dir).select(*prep.VEHICLE_SCREENED))
    return sel.spearman(rows, prep.VEHICLE_SCREENED)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected mutual information of each vehicle feature with the target."""
    return prep.screen_features(session.cut_lineage(prepared_vehicles(spark, data_dir).select(*prep.VEHICLE_SCREENED)))


def drop_uninformative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vehicle features carry information about the target; the
    prepared rows without the dropped ones are written for training."""
    mi = mutual_information(spark, data_dir).select(
        "feature", "mi_corrected", (F.col("mi_corrected") != 0).alias("kept")
    )
    mi = session.cut_lineage(mi)
    kept = [r["feature"] for r in mi.where("kept").collect()]
    rows = prepared_vehicles(spark, data_dir).select("record_no", *kept, "Need_Maintenance")
    rows.write.mode("overwrite").parquet(session.output_path(spark, "screened_vehicles", session.dataset_tag(data_dir)))
    return mi


def vector(df: DataFrame, array_col: str = "feature_array") -> DataFrame:
    return df.withColumn("features", array_to_vector(array_col))


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.
ORDINAL_ENCODE_SQL = """
SELECT record_no,
       CAST(coalesce(list_position(['Worn Out', 'Good', 'New'], Tire_Condition), 0) - 1 AS INTEGER) AS tire_code,
       CAST(coalesce(list_position(['Worn Out', 'Good', 'New'], Brake_Condition), 0) - 1 AS INTEGER) AS brake_code,
       CAST(coalesce(list_position(['Weak', 'Good', 'Strong'], Battery_Status), 0) - 1 AS INTEGER) AS battery_code
FROM fleet_records
"""
