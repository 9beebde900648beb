"""Standardise features by their mean and population standard deviation."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truthlag.models.linear import LinearModel


@dataclass(frozen=True, eq=False)
class Scaling:
    """Standard scaler fitted on ``count`` rows.

    Computes ``(feature - mean) * factor``. Constant features get a factor of 0.
    """

    count: int
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Scaling":
        first_row = df.select("features").first()
        feature_indexes = range(len(first_row.features) if first_row else 0)
        agg_exprs = (
            f"{name}(features[{i}])"
            for name in ("avg", "stddev_pop")
            for i in feature_indexes
        )
        count, *values = df.selectExpr("count(*)", *agg_exprs).first()
        summary = np.array(values, dtype=float).reshape(2, len(feature_indexes))
        means, stddevs = np.nan_to_num(summary, posinf=0, neginf=0)
        has_variance = stddevs > np.abs(means) * 1e-14
        return cls(
            count,
            means,
            np.divide(1, stddevs, out=np.zeros_like(means), where=has_variance),
        )

    def apply(self, features: np.ndarray) -> np.ndarray:
        return (features - self.means) * self.factors

    def column(self) -> Column:
        """Return the standardised ``features`` column."""
        indexed_params = enumerate(zip(self.means.tolist(), self.factors.tolist()))
        scaled_exprs = (
            f"(features[{i}] - {mean!r}D) * {factor!r}D"
            for i, (mean, factor) in indexed_params
        )
        return F.expr(f"array({', '.join(scaled_exprs)})").cast("array<double>")

    def for_raw_features(self, model: LinearModel) -> LinearModel:
        """Convert a model fitted on standardised features to give the same scores on raw ones."""
        weights = model.weights * self.factors
        return LinearModel(
            model.classes, model.intercepts - weights @ self.means, weights
        )
