"""Temperature scaling: calibrate a model's probabilities by fitting one factor on its scores."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from truthlag.functions.constants import literal_df
from truthlag.models.linear import LinearModel
from truthlag.models.passes import (
    class_indexes,
    feature_matrix,
    log_softmax,
    sum_over_rows,
)
from truthlag.session import cached

# Log-spaced factors from 0.01 to 100, centred on 1. The first pass evaluates all of them.
_FACTOR_GRID = np.logspace(-2, 2, 17)
_TOLERANCE = 1e-7
_MAX_PASSES = 60


def calibrate(pairs: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return each model's optimal scaling ``factor`` and its log loss before and after scaling.

    ``pairs`` holds pair counts with ``features``; each model ignores classes it does not know.
    The loss is convex in the factor, so a grid search brackets the optimum and a few Newton steps
    find it. All models share each pass over the data.
    """
    with cached(pairs.select("features", "true_label", "pairs")) as df:
        grid_sums = _evaluate_factors(
            df, models, {name: _FACTOR_GRID for name in models}
        )
        searches = {
            name: _NewtonSearch(sums)
            for name, sums in grid_sums.items()
            if sums[0, 0] > 0
        }
        for _ in range(_MAX_PASSES):
            trials = {
                name: [search.factor]
                for name, search in searches.items()
                if not search.done
            }
            for name, sums in _evaluate_factors(df, models, trials).items():
                searches[name].advance(*sums[0])
    if not all(search.done for search in searches.values()):
        raise ArithmeticError(f"calibration did not converge in {_MAX_PASSES} passes")
    report = [
        {"model_name": name, **search.result()} for name, search in searches.items()
    ]
    schema = "model_name string, pairs bigint, factor double, loss_before double, loss_after double"
    return literal_df(pairs.sparkSession, report, schema)


class _NewtonSearch:
    """Finds the root of the loss gradient by Newton's method, falling back to bisection."""

    def __init__(self, grid_sums: np.ndarray) -> None:
        counts, losses, gradients, _ = grid_sums.T
        self._pairs = counts[0]
        self._loss_at_one = losses[len(_FACTOR_GRID) // 2]
        self.done = gradients[0] >= 0 or not gradients[-1] > 0
        if self.done:
            endpoint = 0 if gradients[0] >= 0 else -1
            self.factor = _FACTOR_GRID[endpoint]
            self._loss = losses[endpoint]
        else:
            upper = np.argmax(gradients > 0)
            self._low = _FACTOR_GRID[upper - 1]
            self._high = _FACTOR_GRID[upper]
            self.factor = np.interp(
                0, gradients[upper - 1 : upper + 1], [self._low, self._high]
            )

    def advance(self, _: float, loss: float, gradient: float, hessian: float) -> None:
        self._loss = loss
        self._low, self._high = (
            (self._low, self.factor) if gradient > 0 else (self.factor, self._high)
        )
        next_factor = self.factor - gradient / hessian if hessian > 0 else np.inf
        if not self._low <= next_factor <= self._high:
            next_factor = (self._low + self._high) / 2
        self.done = abs(next_factor - self.factor) <= _TOLERANCE * self.factor
        self.factor = next_factor

    def result(self) -> dict[str, float]:
        return {
            "pairs": int(self._pairs),
            "factor": self.factor,
            "loss_before": self._loss_at_one / self._pairs,
            "loss_after": min(self._loss, self._loss_at_one) / self._pairs,
        }


def _evaluate_factors(
    df: DataFrame, models: Mapping[str, LinearModel], trials: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Sum the pair count, loss, gradient and Hessian for each model and trial factor."""
    if not trials:
        return {}

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [
                _compute_batch_loss_sums(batch, models[name], factors)
                for name, factors in trials.items()
            ]
        )

    shape = (*np.shape(list(trials.values())), 4)
    return dict(zip(trials, sum_over_rows(df, sum_batch, shape)))


def _compute_batch_loss_sums(
    batch: pa.RecordBatch, model: LinearModel, factors: np.ndarray
) -> list[list[float]]:
    label_indexes = class_indexes(batch["true_label"], model.classes)
    is_known = label_indexes >= 0
    weights = batch["pairs"].to_numpy()[is_known].astype(float)
    scores = (
        feature_matrix(batch["features"])[is_known] @ model.weights.T + model.intercepts
    )
    true_class_index = np.arange(len(scores)), label_indexes[is_known]
    margins = scores - scores[true_class_index][:, None]
    sums = []
    for factor in factors:
        log_probs = log_softmax(factor * margins)
        probs = np.exp(log_probs)
        gradient = (probs * margins).sum(axis=1)
        hessian = (probs * (margins - gradient[:, None]) ** 2).sum(axis=1)
        loss = -log_probs[true_class_index]
        sums.append(
            [weights.sum(), weights @ loss, weights @ gradient, weights @ hessian]
        )
    return sums
