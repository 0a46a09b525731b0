"""Classifiers on the nine message features: factories, fit-or-load and scoring.

Models are written with MLlib's writers, each time as a new version that is published once
it is complete.  They are reused whenever their folder has a published version; a refit
publishes a new one.  Scoring applies every model in one pass
over the features (each model writes its own prediction column) and turns the
columns into rows, so several models never mean several scans.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (LinearSVC, LinearSVCModel, LogisticRegression,
                                       LogisticRegressionModel, MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier, NaiveBayes, NaiveBayesModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import MinMaxScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import list_names
from ..sources import versions
from .features import FEATURES, VectorTable, clip_negative

LABEL = "label"
PREDICTION = "prediction"

LOADERS = {
    "PipelineModel": PipelineModel,
    "RandomForestClassificationModel": RandomForestClassificationModel,
    "LogisticRegressionModel": LogisticRegressionModel,
    "MultilayerPerceptronClassificationModel": MultilayerPerceptronClassificationModel,
    "LinearSVCModel": LinearSVCModel,
    "NaiveBayesModel": NaiveBayesModel,
    "MinMaxScalerModel": MinMaxScalerModel,
    "VectorTable": VectorTable,
}


def random_forest(seed: int = 42) -> RandomForestClassifier:
    """200 trees; otherwise MLlib defaults (depth 5, 32 bins, gini)."""
    return RandomForestClassifier(labelCol=LABEL, featuresCol=FEATURES, predictionCol=PREDICTION,
                                  numTrees=200, seed=seed)


def logistic_regression() -> LogisticRegression:
    """MLlib defaults: no regularisation, 100 iterations, threshold 0.5."""
    return LogisticRegression(labelCol=LABEL, featuresCol=FEATURES, predictionCol=PREDICTION)


def perceptron(n_features: int, n_classes: int, seed: int = 42) -> MultilayerPerceptronClassifier:
    """Hidden layers 18, 36 and 6; input and output sizes follow the data."""
    return MultilayerPerceptronClassifier(labelCol=LABEL, featuresCol=FEATURES,
                                          predictionCol=PREDICTION,
                                          layers=[n_features, 18, 36, 6, n_classes], seed=seed)


def linear_svc() -> LinearSVC:
    """Regularisation 1.0, tolerance 1e-3."""
    return LinearSVC(labelCol=LABEL, featuresCol=FEATURES, predictionCol=PREDICTION,
                     regParam=1.0, tol=1e-3)


def naive_bayes(features_col: str = FEATURES) -> NaiveBayes:
    """Multinomial, smoothing 1.0 (features must be non-negative)."""
    return NaiveBayes(labelCol=LABEL, featuresCol=features_col, predictionCol=PREDICTION)


def save_model(model, path: str) -> None:
    """Write a fitted model to `path`, in place of the one that is in use there."""
    version = versions.new_version(path)
    model.save(version)
    versions.publish(SparkSession.active(), version)


def load_model(path: str, kind: str):
    """The model that was saved last in `path`."""
    return LOADERS[kind].load(versions.current(SparkSession.active(), path))


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether `path` holds a model that was saved in full."""
    return versions.current(spark, path) is not None


def is_pipeline(path: str) -> bool:
    """Whether the model saved last in `path` is an MLlib pipeline."""
    spark = SparkSession.active()
    return "stages" in list_names(spark, versions.current(spark, path))


def fit_or_load(spark: SparkSession, estimator: Estimator, df: DataFrame, path: str, kind: str,
                refit: bool = False):
    """Load the model stored at `path`; fit it on `df` and store it when absent or on refit."""
    if not refit and is_stored(spark, path):
        return load_model(path, kind)
    model = estimator.fit(df)
    save_model(model, path)
    return model


CLIPPED = "clipped"


def score(models: Mapping[str, Model], features: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row and model: model, keep..., prediction (no voting)."""
    out = features
    if any(m.getFeaturesCol() == CLIPPED for m in models.values()):
        out = out.withColumn(CLIPPED, clip_negative(FEATURES))
    cols = []
    for i, (name, model) in enumerate(models.items()):
        m = model.copy()
        col = f"_p{i}"
        m.setPredictionCol(col)
        if m.hasParam("probabilityCol"):
            m.setProbabilityCol("")
        if m.hasParam("rawPredictionCol"):
            m.setRawPredictionCol("")
        out = m.transform(out)
        cols.append((name, col))
    pairs = F.array(*[F.struct(F.lit(n).alias("model"), F.col(c).alias(PREDICTION)) for n, c in cols])
    return (out.select(*keep, F.explode(pairs).alias("_s"))
            .select(F.col("_s.model").alias("model"), *keep, F.col("_s." + PREDICTION).alias(PREDICTION)))


def probabilities(models: Mapping[str, Model], features: DataFrame, keep: list[str], label: int = 1) -> DataFrame:
    """One row per input row and model: model, keep..., probability that the row has `label`."""
    def scored(name: str, model: Model) -> DataFrame:
        m = model.copy()
        m.setRawPredictionCol("")
        found = F.get(vector_to_array(m.getProbabilityCol()), F.lit(label))  # none for a label never trained on
        return m.transform(features).select(F.lit(name).alias("model"), *keep,
                                            F.coalesce(found, F.lit(0.0)).alias("probability"))

    return reduce(DataFrame.union, [scored(*item) for item in models.items()])
