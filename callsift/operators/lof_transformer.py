"""Local Outlier Factor as a Spark ML Transformer, for use inside ML pipelines."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.operators import lof as L


class LocalOutlierFactor(Transformer):
    """Adds ``lrd`` and ``lof`` columns scored within each group.

    The features column may hold ML vectors or arrays of doubles.  Scoring
    is the exact, distributed LOF of :mod:`callsift.operators.lof`.
    """

    k = Param(Params._dummy(), "k", "neighbourhood size", typeConverter=TypeConverters.toInt)
    metric = Param(Params._dummy(), "metric", "euclid, manhattan, clark or pearson", typeConverter=TypeConverters.toString)
    ties = Param(Params._dummy(), "ties", "distinct (count distinct distances) or points", typeConverter=TypeConverters.toString)
    featuresCol = Param(Params._dummy(), "featuresCol", "features column", typeConverter=TypeConverters.toString)
    groupCols = Param(Params._dummy(), "groupCols", "columns that split the point sets", typeConverter=TypeConverters.toListString)
    idCols = Param(Params._dummy(), "idCols", "columns that identify a row", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, k: int = 5, metric: str = "euclid", ties: str = "distinct", featuresCol: str = "features",
                 groupCols: list[str] | None = None, idCols: list[str] | None = None):
        super().__init__()
        self._setDefault(k=5, metric="euclid", ties="distinct", featuresCol="features", groupCols=[], idCols=["id"])
        kwargs = {key: value for key, value in self._input_kwargs.items() if value is not None}
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        groups, ids = self.getOrDefault(self.groupCols), self.getOrDefault(self.idCols)
        col = self.getOrDefault(self.featuresCol)
        feats = F.col(col)
        if not isinstance(dataset.schema[col].dataType, T.ArrayType):
            feats = vector_to_array(feats)
        group_cols = groups or ["_lof_set"]
        points = dataset.select(*[F.col(g) for g in groups], *[F.col(i) for i in ids],
                                feats.cast("array<double>").alias("features"))
        if not groups:
            points = points.withColumn("_lof_set", F.lit(0))
        scores = L.lof_scores(points, group_cols, ids, k=self.getOrDefault(self.k),
                              metric=self.getOrDefault(self.metric), ties=self.getOrDefault(self.ties))
        scores = scores.drop("_lof_set") if not groups else scores
        return dataset.join(scores, groups + ids, "left")
