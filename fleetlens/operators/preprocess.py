"""The MLlib stage that prepares a profile's features.

``FeatureVectorizer`` fits ordinal codes, one-hot vocabularies and robust
scaling and emits one feature vector per row, by column expressions. Its
params have default persistence, so a preprocessor and a classifier save and
load together as one ``PipelineModel``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import features as fe


class _VectorizerParams(Params):
    ordinalCols = Param(Params._dummy(), "ordinalCols", "ordinal columns", TypeConverters.toListString)
    ordinalLevels = Param(Params._dummy(), "ordinalLevels", "declared level order per ordinal column")
    nominalCols = Param(Params._dummy(), "nominalCols", "one-hot columns", TypeConverters.toListString)
    scaledCols = Param(Params._dummy(), "scaledCols", "robust-scaled columns", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", TypeConverters.toString)
    arrayCol = Param(Params._dummy(), "arrayCol", "array column", TypeConverters.toString)

    def _defaults(self):
        self._setDefault(ordinalCols=[], ordinalLevels=[], nominalCols=[], scaledCols=[],
                         outputCol="features", arrayCol="feature_array")


class FeatureVectorizer(Estimator, _VectorizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits vocabularies (sorted distinct values) and robust statistics (median
    and IQR of interpolated quantiles) on the rows it is given."""

    @keyword_only
    def __init__(self, *, ordinalCols=None, ordinalLevels=None, nominalCols=None, scaledCols=None,
                 outputCol="features", arrayCol="feature_array"):
        super().__init__()
        self._defaults()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "FeatureVectorizerModel":
        nominal = self.getOrDefault("nominalCols")
        scaled = self.getOrDefault("scaledCols")
        vocabs = list(fe.vocabularies(df, nominal).values())
        stats = fe.robust_stats(df, scaled) if scaled else {}
        model = FeatureVectorizerModel(
            ordinalCols=self.getOrDefault("ordinalCols"),
            ordinalLevels=self.getOrDefault("ordinalLevels"),
            nominalCols=nominal,
            scaledCols=scaled,
            outputCol=self.getOrDefault("outputCol"),
            arrayCol=self.getOrDefault("arrayCol"),
            vocabularies=vocabs,
            medians=[stats[c][0] for c in scaled],
            iqrs=[stats[c][1] for c in scaled],
        )
        return model


class FeatureVectorizerModel(Model, _VectorizerParams, DefaultParamsReadable, DefaultParamsWritable):
    vocabularies = Param(Params._dummy(), "vocabularies", "fitted vocabulary per one-hot column")
    medians = Param(Params._dummy(), "medians", "fitted medians", TypeConverters.toListFloat)
    iqrs = Param(Params._dummy(), "iqrs", "fitted interquartile ranges", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, ordinalCols=None, ordinalLevels=None, nominalCols=None, scaledCols=None,
                 outputCol="features", arrayCol="feature_array", vocabularies=None, medians=None, iqrs=None):
        super().__init__()
        self._defaults()
        self._setDefault(vocabularies=[], medians=[], iqrs=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def feature_names(self) -> list[str]:
        names = list(self.getOrDefault("ordinalCols"))
        for c, vocab in zip(self.getOrDefault("nominalCols"), self.getOrDefault("vocabularies")):
            names += [f"{c}={v}" for v in vocab]
        return names + list(self.getOrDefault("scaledCols"))

    def array_expr(self):
        parts = []
        ordinal = self.getOrDefault("ordinalCols")
        levels = self.getOrDefault("ordinalLevels")
        if ordinal:
            parts.append(F.array(*[fe.ordinal_code(F.col(c), lv).cast("double") for c, lv in zip(ordinal, levels)]))
        for c, vocab in zip(self.getOrDefault("nominalCols"), self.getOrDefault("vocabularies")):
            if vocab:
                parts.append(fe.one_hot(F.col(c).cast("string"), vocab))
        scaled = self.getOrDefault("scaledCols")
        if scaled:
            parts.append(F.array(*[
                F.coalesce(fe.robust_scaled(F.col(c), m, q), F.lit(0.0))
                for c, m, q in zip(scaled, self.getOrDefault("medians"), self.getOrDefault("iqrs"))
            ]))
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = self.array_expr()
        out = df.withColumn(self.getOrDefault("arrayCol"), arr)
        return out.withColumn(self.getOrDefault("outputCol"), array_to_vector(F.col(self.getOrDefault("arrayCol"))))
