"""``pyspark.ml`` stages around the boosted-tree learner, so it fits in a Pipeline.

The fitted model saves its parameters with Spark ML's own metadata format and
its trees as a node table next to them, so ``Pipeline.save`` /
``PipelineModel.load`` round-trip it with the built-in stages.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.operators import boosting as B


class _BoosterParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol):
    numClass = Param(Params._dummy(), "numClass", "number of classes (1 or 2 for logistic)", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "tree depth", TypeConverters.toInt)
    numRounds = Param(Params._dummy(), "numRounds", "boosting rounds", TypeConverters.toInt)
    eta = Param(Params._dummy(), "eta", "shrinkage", TypeConverters.toFloat)
    subSample = Param(Params._dummy(), "subSample", "row sample rate per tree", TypeConverters.toFloat)
    colSample = Param(Params._dummy(), "colSample", "feature sample rate per tree", TypeConverters.toFloat)
    minChildWeight = Param(Params._dummy(), "minChildWeight", "minimum child hessian sum", TypeConverters.toFloat)
    maxDeltaStep = Param(Params._dummy(), "maxDeltaStep", "leaf clip when positive", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "sampling seed", TypeConverters.toInt)

    def _booster_params(self) -> B.BoosterParams:
        k = self.getOrDefault(self.numClass)
        return B.BoosterParams(
            max_depth=self.getOrDefault(self.maxDepth), num_rounds=self.getOrDefault(self.numRounds),
            eta=self.getOrDefault(self.eta), sub_sample=self.getOrDefault(self.subSample),
            col_sample=self.getOrDefault(self.colSample), min_child_weight=self.getOrDefault(self.minChildWeight),
            max_delta_step=self.getOrDefault(self.maxDeltaStep), seed=self.getOrDefault(self.seed),
            num_class=1 if k <= 2 else k,
        )


def _dense(df: DataFrame, col: str):
    dtype = df.schema[col].dataType.simpleString()
    vals = F.col(col) if dtype.startswith("array") else vector_to_array(F.col(col))
    return vals.cast("array<double>")


class BoostedTreesClassifier(Estimator, _BoosterParams, MLWritable, MLReadable):
    """Estimator over a dense feature column (vector or array) and a 0-based label."""

    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction",
                 probabilityCol="probability", numClass=2, maxDepth=2, numRounds=10, eta=0.3, subSample=1.0,
                 colSample=1.0, minChildWeight=1.0, maxDeltaStep=0.0, seed=1):
        super().__init__()
        self._setDefault(numClass=2, maxDepth=2, numRounds=10, eta=0.3, subSample=1.0, colSample=1.0,
                         minChildWeight=1.0, maxDeltaStep=0.0, seed=1)
        self._set(featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol,
                  probabilityCol=probabilityCol, numClass=numClass, maxDepth=maxDepth, numRounds=numRounds, eta=eta,
                  subSample=subSample, colSample=colSample, minChildWeight=minChildWeight,
                  maxDeltaStep=maxDeltaStep, seed=seed)

    def _fit(self, dataset: DataFrame) -> BoostedTreesClassificationModel:
        vals = _dense(dataset, self.getFeaturesCol())
        rows = dataset.select(
            F.xxhash64(vals).alias("rid"), F.col(self.getLabelCol()).cast("double").alias("label"),
            F.lit(1.0).alias("w"), F.sequence(F.lit(1), F.size(vals)).alias("fids"), vals.alias("vals"),
        )
        ens = B.fit(rows, self._booster_params())
        model = BoostedTreesClassificationModel(ens)
        self._copyValues(model)
        return model

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class BoostedTreesClassificationModel(Model, _BoosterParams, MLWritable, MLReadable):
    """Fitted ensemble; ``transform`` adds class probabilities and the predicted index."""

    def __init__(self, ensemble: B.Ensemble | None = None):
        super().__init__()
        self.ensemble = ensemble
        self._setDefault(numClass=2, maxDepth=2, numRounds=10, eta=0.3, subSample=1.0, colSample=1.0,
                         minChildWeight=1.0, maxDeltaStep=0.0, seed=1, featuresCol="features", labelCol="label",
                         predictionCol="prediction", probabilityCol="probability")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vals = _dense(dataset, self.getFeaturesCol())
        staged = dataset.withColumn("_vals", vals).withColumn("_fids", F.sequence(F.lit(1), F.size("_vals")))
        scored = B.score(self.ensemble, staged, "_fids", "_vals")
        best = (F.array_position("probability", F.array_max("probability")) - 1).cast("double")
        out = scored.withColumn(self.getPredictionCol(), best)
        if self.getProbabilityCol() != "probability":
            out = out.withColumnRenamed("probability", self.getProbabilityCol())
        return out.drop("_vals", "_fids", "raw_margin")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, instance: BoostedTreesClassificationModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        from ctrforge.sources.models import save_ensemble

        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        save_ensemble(self.sparkSession, self.instance.ensemble, f"{path}/ensemble")


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> BoostedTreesClassificationModel:
        from ctrforge.sources.models import load_ensemble

        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.cls(load_ensemble(self.sparkSession, f"{path}/ensemble"))
        DefaultParamsReader.getAndSetParams(model, metadata)
        model._resetUid(metadata["uid"])
        return model
