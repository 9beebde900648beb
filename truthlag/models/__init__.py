"""Classifier inference, training and evaluation. Features are an array of doubles."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from truthlag.config import ModelConfig
from truthlag.models.external import FileModel, ServiceModel
from truthlag.models.linear import load_models
from truthlag.schemas import FEATURES
from truthlag.sources.topics import read_source


class Model(Protocol):
    """Interface for models that predict a class from the ``features`` column."""

    def prediction(self) -> Column: ...


def open_model(
    spark: SparkSession, config: ModelConfig, features: Sequence[str] = FEATURES
) -> Model:
    """Load the configured classifier for the given features, ready for use on every executor."""
    if config.file:
        return FileModel(spark, config.file, features)
    if config.url:
        return ServiceModel(spark, config.url, features=features)
    weights = read_source(spark, config.weights)
    return load_models(weights, [config.name], len(features))[config.name]


def predict(df: DataFrame, model: Model, column: str = "prediction") -> DataFrame:
    """Add the predicted class as a string column. The model receives only ``features``."""
    return df.withColumn(column, model.prediction())
