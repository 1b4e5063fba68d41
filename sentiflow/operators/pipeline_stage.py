"""The token classifier as a stage of a Spark ML pipeline, saved and loaded with it."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.scoring import logit_cols, predicted_class, score_text
from sentiflow.sources.model_store import load_model, save_model


class TextClassifier(Transformer, HasInputCol, HasPredictionCol, MLWritable, MLReadable):
    """Adds ``logit_0`` and so on, and the predicted class, to every row of a table with texts.

    All input columns stay, and equal rows stay as many as they are. A null text counts as empty.
    Columns of a map type are not supported, as rows are grouped by their columns. ``weights`` are those of one model. Saving writes its tables beside the parameters, so a loaded pipeline needs nothing else.
    """

    def __init__(self, vocab: DataFrame, weights: DataFrame, inputCol: str = "text", predictionCol: str = "pred"):
        super().__init__()
        self.vocab, self.weights = vocab, weights
        self._set(inputCol=inputCol, predictionCol=predictionCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = dataset.columns
        rows = dataset.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_text", F.col(self.getInputCol()))
        weights = self.weights.withColumn("model_id", F.lit("model"))
        scored = score_text(rows, self.vocab, weights, [*columns, "_copies"], ["model"], text="_text")
        return (scored.withColumn(self.getPredictionCol(), predicted_class(logit_cols()))
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copy", "_copies"))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, stage: TextClassifier):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        save_model(self.sparkSession, f"{path}/model", self.stage.uid, self.stage.vocab, self.stage.weights)


class _Reader(MLReader):
    def load(self, path: str) -> TextClassifier:
        spark: SparkSession = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = load_model(spark, f"{path}/model")
        stage = TextClassifier(model.vocab, model.weights)
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
