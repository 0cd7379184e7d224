"""The detector as a Spark ML Estimator and Model pair.

    detector = IsolationForest(featureCols=FEATURE_COLUMNS, idCol="log_id")
    model = detector.fit(feature_matrix_df)
    scored = model.transform(df)   # adds anomaly_score and anomaly
    model.write().overwrite().save(path)
    model = IsolationForestModel.load(path)

Scaler, forest and offset are saved together. Both can be stages of a saved Pipeline.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession

from .model import forest_from_nodes
from .score import score
from .train import fit_detector


class _IsolationForestParams(HasSeed):
    featureCols = Param(Params._dummy(), "featureCols", "numeric feature columns, in model order",
                        typeConverter=TypeConverters.toListString)
    idCol = Param(Params._dummy(), "idCol", "unique 64-bit row id used for repeatable sampling",
                  typeConverter=TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxSamples = Param(Params._dummy(), "maxSamples", "rows per tree (at most)", typeConverter=TypeConverters.toInt)
    contamination = Param(Params._dummy(), "contamination", "share of training rows scored as outliers",
                          typeConverter=TypeConverters.toFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numTrees=500, maxSamples=256, contamination=0.01, seed=42, idCol="log_id")


class IsolationForest(Estimator, _IsolationForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a standardiser and an isolation forest, and calibrates the offset."""

    def __init__(self, featureCols=None, idCol="log_id", numTrees=500, maxSamples=256, contamination=0.01,
                 seed=42) -> None:
        super().__init__()
        kwargs = {"idCol": idCol, "numTrees": numTrees, "maxSamples": maxSamples,
                  "contamination": contamination, "seed": seed}
        if featureCols is not None:
            kwargs["featureCols"] = featureCols
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "IsolationForestModel":
        fitted = fit_detector(dataset, self.getOrDefault("idCol"), self.getOrDefault("featureCols"),
                              self.getOrDefault("numTrees"), self.getOrDefault("maxSamples"),
                              self.getOrDefault("contamination"), self.getOrDefault("seed"))
        return IsolationForestModel(fitted.forest, fitted.means, fitted.scales, fitted.offset,
                                    self.getOrDefault("featureCols"), fitted.nodes)


class IsolationForestModel(Model, MLReadable, MLWritable):
    """Scores rows: ``anomaly_score`` (lower is more unusual) and ``anomaly``
    (-1 for outliers, else 1)."""

    def __init__(self, forest, means, scales, offset, feature_cols, nodes: DataFrame | None = None) -> None:
        super().__init__()
        self.forest, self.means, self.scales = forest, list(means), list(scales)
        self.offset, self.feature_cols = float(offset), list(feature_cols)
        self.nodes = nodes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score(dataset, self.forest, self.means, self.scales, self.offset, self.feature_cols)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    """Writes the nodes as Parquet and everything else as metadata, which comes last and completes the model."""

    def __init__(self, model: IsolationForestModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model = self.model
        if model.nodes is None:
            raise ValueError("the model has no table of nodes to save")
        model.nodes.write.parquet(f"{path}/nodes")
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, {
            "featureCols": model.feature_cols, "means": model.means, "scales": model.scales, "offset": model.offset,
            "sampleSize": model.forest.sample_size})


class _ModelReader(MLReader):
    def load(self, path: str) -> IsolationForestModel:
        spark = SparkSession.active()
        saved = DefaultParamsReader.loadMetadata(path, spark)
        nodes = spark.read.parquet(f"{path}/nodes")
        model = IsolationForestModel(forest_from_nodes(nodes.toPandas(), saved["sampleSize"]), saved["means"],
                                     saved["scales"], saved["offset"], saved["featureCols"], nodes)
        model._resetUid(saved["uid"])
        return model
