"""Linear multi-class models, shipped to the executors as literals in the query plan."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.functions.constants import nested_literal, literal_df, let
from truthlag.schemas import FEATURES
from truthlag.session import collect_at_most

# About 10 MB of weights. Larger models belong in a model file or behind a model service.
MAX_CLASSES = 100_000

_COEFFICIENTS_TYPE = "array<array<double>>"
_MODEL_SCHEMA = f"classes array<string>, coefficients {_COEFFICIENTS_TYPE}"
_MAX_SCORES_PER_CHUNK = 4_000_000


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Linear classifier on unscaled features, with an intercept and a weight vector per class.

    Ties are broken in favour of the earlier class.
    """

    classes: tuple[str, ...]
    intercepts: np.ndarray
    weights: np.ndarray

    @property
    def coefficients(self) -> list[list[float]]:
        """One list per class, containing its weights followed by its intercept."""
        return np.column_stack([self.weights, self.intercepts]).tolist()

    def predict(self, features: ArrayLike) -> np.ndarray:
        """Predict a class for each matrix row. This also lets the model serve as a model file."""
        num_chunks = 1 + len(features) * len(self.classes) // _MAX_SCORES_PER_CHUNK
        scores = map(self._score, np.array_split(np.asarray(features), num_chunks))
        indexes = np.concatenate([chunk.argmax(axis=1) for chunk in scores])
        return np.array(self.classes, dtype=object)[indexes]

    def prediction(self) -> Column:
        """Return the predicted class for the ``features`` column."""
        return F.get(
            nested_literal(self.classes, "array<string>"), argmax_score(self.scores())
        )

    def scores(self) -> Column:
        """Return an array of per-class scores for the ``features`` column."""
        return _compute_scores(nested_literal(self.coefficients, _COEFFICIENTS_TYPE))

    def _score(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights.T + self.intercepts


def argmax_score(scores: Column) -> Column:
    """Return the zero-based index of the first maximum score, ignoring nulls."""
    return let(
        scores, lambda arr: (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
    )


def prediction_by_key(key: Column, models: Mapping[int, LinearModel]) -> Column:
    """Predict each row's class using the model selected by ``key``."""
    model_index = (
        F.array_position(
            nested_literal(list(models), "array<bigint>"), key.cast("bigint")
        )
        - 1
    )
    model_lookup = nested_literal(
        list(map(_model_to_row, models.values())), f"array<struct<{_MODEL_SCHEMA}>>"
    )
    model = F.get(model_lookup, model_index.cast("int"))
    return F.get(model["classes"], argmax_score(_compute_scores(model["coefficients"])))


def score_with_models(df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Score with every model, returning one row per input row and model.

    Adds the ``model_name``, ``classes``, ``scores`` and ``prediction`` columns.
    """
    model_rows = [
        {"model_name": name, **_model_to_row(model)} for name, model in models.items()
    ]
    return (
        df.select(
            "*",
            F.inline(
                nested_literal(
                    model_rows, f"array<struct<model_name string, {_MODEL_SCHEMA}>>"
                )
            ),
        )
        .withColumn("scores", _compute_scores(F.col("coefficients")))
        .withColumn("prediction", F.get("classes", argmax_score(F.col("scores"))))
        .drop("coefficients")
    )


def load_models(
    weights: DataFrame, names: Sequence[str] = (), num_features: int = len(FEATURES)
) -> dict[str, LinearModel]:
    """Load the named models (all by default) from a weights table, raising if one is missing.

    Rows without a finite intercept and one finite weight per feature are ignored. Class labels may
    be numbers or strings; integer labels sort first, in numeric order.
    """
    is_finite = (
        "forall(array_append(weights, intercept), value -> abs(value) < double('inf'))"
    )
    valid_weights = weights.filter(f"size(weights) = {num_features} and {is_finite}")
    selected_weights = (
        valid_weights.filter(F.col("model_name").isin(*names))
        if names
        else valid_weights
    )
    by_model = defaultdict(dict)
    for row in collect_at_most(
        selected_weights, MAX_CLASSES, "rows of weights; use a model file or service"
    ):
        by_model[row.model_name][str(row.class_label)] = row
    if missing := [name for name in names if name not in by_model]:
        raise LookupError(f"no usable weights for model {', '.join(missing)}")
    models = {}
    for name, by_class in sorted(by_model.items()):
        rows = [by_class[label] for label in sorted(by_class, key=_class_sort_key)]
        models[name] = LinearModel(
            tuple(str(row.class_label) for row in rows),
            np.array([row.intercept for row in rows]),
            np.array([row.weights for row in rows]),
        )
    return models


def weights_table(spark: SparkSession, name: str, model: LinearModel) -> DataFrame:
    """Convert a model to a weights table for ``load_models``, with class labels as strings."""
    rows = [
        {
            "model_name": name,
            "class_label": label,
            "intercept": intercept,
            "weights": weights,
        }
        for label, (*weights, intercept) in zip(model.classes, model.coefficients)
    ]
    schema = (
        "model_name string, class_label string, intercept double, weights array<double>"
    )
    return literal_df(spark, rows, schema)


def save_model(
    spark: SparkSession, name: str, model: LinearModel, folder: str
) -> LinearModel:
    """Write a model as Parquet and return the reloaded copy. Fails if ``folder`` exists."""
    table = weights_table(spark, name, model)
    table.write.parquet(folder, mode="errorifexists")
    stored = spark.read.schema(table.schema).parquet(folder)
    return load_models(stored, [name], model.weights.shape[1])[name]


def _compute_scores(coefficients: Column) -> Column:
    features = F.col("features")

    def score_class(class_coefficients: Column) -> Column:
        products = F.transform(features, lambda value, i: class_coefficients[i] * value)
        dot_product = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        return dot_product + F.element_at(class_coefficients, -1)

    return F.transform(coefficients, score_class)


def _model_to_row(model: LinearModel) -> dict[str, Sequence]:
    return {"classes": model.classes, "coefficients": model.coefficients}


def _class_sort_key(label: str) -> tuple[float, str]:
    return (int(label) if re.fullmatch("-?[0-9]{1,18}", label) else np.inf), label
