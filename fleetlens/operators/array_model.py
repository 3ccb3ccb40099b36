"""A fitted model that consists of numpy arrays, saved beside its parameters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 2**26


class ArrayModel(Model, MLWritable, MLReadable):
    """Turns an array column into a vector column by `apply`, a function of the arrays and a matrix of rows.

    Tasks get the arrays by broadcast, so they have to fit into an executor's memory,
    as with any model that is applied to rows.
    """

    inputCol = Param(Params._dummy(), "inputCol", "array<double> input", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "vector output", TypeConverters.toString)

    def __init__(self, arrays: dict[str, np.ndarray] | None = None, inputCol="feature_array", outputCol="probability"):
        super().__init__()
        self.arrays = arrays or {}
        self._set(inputCol=inputCol, outputCol=outputCol)

    @staticmethod
    def apply(arrays: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def _transform(self, df: DataFrame) -> DataFrame:
        held, apply = df.sparkSession.sparkContext.broadcast(self.arrays), self.apply

        @F.pandas_udf("array<double>")
        def applied(rows: pd.Series) -> pd.Series:
            return pd.Series(list(apply(held.value, np.stack(rows))) if len(rows) else [], dtype=object)

        return df.withColumn(self.getOrDefault("outputCol"), array_to_vector(applied(self.getOrDefault("inputCol"))))

    def write(self) -> MLWriter:
        return _ArrayWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ArrayReader(cls)


class _ArrayWriter(MLWriter):
    def __init__(self, model: ArrayModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        pieces = [
            (name, str(array.dtype), list(array.shape), i, bytearray(array.tobytes()[i : i + PIECE_BYTES]))
            for name, array in self.model.arrays.items() for i in range(0, max(1, array.nbytes), PIECE_BYTES)
        ]
        schema = "name string, kind string, shape array<long>, start long, piece binary"
        self.sparkSession.createDataFrame(pieces, schema).write.parquet(f"{path}/arrays")


class _ArrayReader(MLReader):
    def __init__(self, cls: type[ArrayModel]):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> ArrayModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        pieces = {}
        for r in sorted(self.sparkSession.read.parquet(f"{path}/arrays").collect(), key=lambda r: (r["name"], r["start"])):
            pieces.setdefault((r["name"], r["kind"], tuple(r["shape"])), []).append(r["piece"])
        model = self.cls({name: np.frombuffer(b"".join(p), kind).reshape(shape) for (name, kind, shape), p in pieces.items()})
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
