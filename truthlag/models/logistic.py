"""Multinomial logistic regression with an L2 penalty, and cross-validation of that penalty.

Examples have ``features`` and a ``true_label``. The penalty applies to the weights of standardised
features. Newton's method needs about ten passes over the data, shared by all folds and penalties.
The Hessian is quadratic in the number of classes, so exceeding ``MAX_LOGISTIC_CLASSES`` raises an
error; a discriminant model has no such limit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.functions.constants import literal_df
from truthlag.models.linear import MAX_CLASSES, LinearModel
from truthlag.models.passes import (
    class_indexes,
    feature_matrix,
    log_softmax,
    sum_over_rows,
)
from truthlag.models.scaling import Scaling
from truthlag.session import cached, collect_at_most

MAX_LOGISTIC_CLASSES = 128

_MAX_PASSES = 100
_TOLERANCE = 1e-15
_NO_FOLD = -1


@dataclass(frozen=True)
class _FitTask:
    """One model to fit: its penalty, its held-out fold and the classes in its training folds."""

    penalty: float
    held_out: int
    classes: tuple[str, ...]


def fit_logistic(examples: DataFrame, penalty: float) -> LinearModel | None:
    """Fit on all examples and return a model for unscaled features, or None for empty input."""
    with cached(
        examples.select("features", "true_label", F.lit(0).alias("fold"))
    ) as df:
        classes = _classes_by_fold(df).get(0)
        if not classes:
            return None
        task = _FitTask(penalty, _NO_FOLD, tuple(sorted(classes)))
        return _fit(df, [task])[task]


def cross_validate(examples: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Compute the mean ``log_loss`` per penalty and ``fold``, training on the other folds.

    Only examples whose class appears in the training folds are scored; ``held_out`` counts them.
    """
    with cached(examples.select("features", "true_label", "fold")) as df:
        fold_classes = _classes_by_fold(df)
        train_classes = {
            fold: tuple(
                sorted(
                    set().union(
                        *(fold_classes[other] for other in fold_classes.keys() - {fold})
                    )
                )
            )
            for fold in sorted(fold_classes)
        }
        tasks = [
            _FitTask(penalty, fold, train_classes[fold])
            for penalty in penalties
            for fold in train_classes
        ]
        models = _fit(df, [task for task in tasks if task.classes])

        def compute_held_out_losses(batch: pa.RecordBatch) -> np.ndarray:
            return np.array(
                [_held_out_loss(batch, task, models.get(task)) for task in tasks]
            )

        sums = sum_over_rows(df, compute_held_out_losses, (len(tasks), 2))
    report = [
        {
            "penalty": task.penalty,
            "fold": task.held_out,
            "held_out": int(count),
            "log_loss": loss / count if count else None,
        }
        for task, (count, loss) in zip(tasks, sums.tolist())
    ]
    schema = "penalty double, fold int, held_out bigint, log_loss double"
    return literal_df(examples.sparkSession, report, schema)


def _classes_by_fold(df: DataFrame) -> dict[int, set[str]]:
    distinct_labels = df.select("fold", "true_label").distinct()
    fold_classes = {}
    for fold, label in collect_at_most(
        distinct_labels, MAX_CLASSES, "classes to learn"
    ):
        fold_classes.setdefault(fold, set()).add(label)
    return fold_classes


def _held_out_loss(
    batch: pa.RecordBatch, task: _FitTask, model: LinearModel | None
) -> list[float]:
    if model is None:
        return [0, 0]
    label_indexes = class_indexes(batch["true_label"], model.classes)
    test_mask = (batch["fold"].to_numpy() == task.held_out) & (label_indexes >= 0)
    scores = (
        feature_matrix(batch["features"])[test_mask] @ model.weights.T
        + model.intercepts
    )
    return [
        len(scores),
        -log_softmax(scores)[np.arange(len(scores)), label_indexes[test_mask]].sum(),
    ]


def _fit(df: DataFrame, tasks: list[_FitTask]) -> dict[_FitTask, LinearModel]:
    if any(task.penalty <= 0 for task in tasks):
        raise ValueError("the penalty must be positive")
    if any(len(task.classes) > MAX_LOGISTIC_CLASSES for task in tasks):
        raise ValueError(
            f"logistic regression takes at most {MAX_LOGISTIC_CLASSES} classes"
        )
    scaling = Scaling.of(df)
    fitted = _fit_by_newton(df, scaling, tasks)
    return {task: scaling.for_raw_features(model) for task, model in fitted.items()}


class _NewtonOptimizer:
    """Newton's method for one fit task, halving the step whenever the objective increases."""

    def __init__(self, task: _FitTask, features: int) -> None:
        self.task = task
        self.trial = self.best = np.zeros(len(task.classes) * (features + 1))
        self.objective = np.inf
        self.done = False
        self._ridge = np.tile([task.penalty] * features + [0.0], len(task.classes))

    def derivatives(self, batch: pa.RecordBatch, design: np.ndarray) -> np.ndarray:
        """Return a batch's count, loss, gradient and Hessian at the trial point, as one vector."""
        train_mask = batch["fold"].to_numpy() != self.task.held_out
        design, num_classes, num_terms = (
            design[train_mask],
            len(self.task.classes),
            design.shape[1],
        )
        targets = np.eye(num_classes)[
            class_indexes(batch["true_label"], self.task.classes)[train_mask]
        ]
        log_probs = log_softmax(design @ self.trial.reshape(num_classes, num_terms).T)
        probs = np.exp(log_probs)
        weighted_design = (probs[:, :, None] * design[:, None, :]).reshape(
            -1, self.trial.size
        )
        block_mask = np.kron(np.eye(num_classes), np.ones((num_terms, num_terms)))
        hessian = (
            np.tile(weighted_design.T @ design, num_classes) * block_mask
            - weighted_design.T @ weighted_design
        )
        gradient = (probs - targets).T @ design
        loss = -(log_probs * targets).sum()
        return np.concatenate([[len(design), loss], gradient.ravel(), hessian.ravel()])

    def advance(self, sums: np.ndarray) -> None:
        size = self.trial.size
        (loss,), gradient, hessian = np.split(sums[1:] / sums[0], [1, 1 + size])
        objective = loss + self._ridge @ self.trial**2 / 2
        if objective > self.objective + 1e-12:
            self.trial = (self.trial + self.best) / 2
            return
        gradient = gradient + self._ridge * self.trial
        hessian = hessian.reshape(size, size) + np.diag(self._ridge)
        step = np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0]
        self.best, self.objective, self.trial = self.trial, objective, self.trial - step
        self.done = (gradient @ step) ** 2 < _TOLERANCE

    def model(self) -> LinearModel:
        coefficients = self.trial.reshape(len(self.task.classes), -1)
        return LinearModel(self.task.classes, coefficients[:, -1], coefficients[:, :-1])


def _fit_by_newton(
    df: DataFrame, scaling: Scaling, tasks: list[_FitTask]
) -> dict[_FitTask, LinearModel]:
    optimizers = [_NewtonOptimizer(task, len(scaling.means)) for task in tasks]
    for _ in range(_MAX_PASSES):
        active = [optimizer for optimizer in optimizers if not optimizer.done]
        if not active:
            return {optimizer.task: optimizer.model() for optimizer in optimizers}
        _run_newton_pass(df, scaling, active)
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_PASSES} passes"
    )


def _run_newton_pass(
    df: DataFrame, scaling: Scaling, optimizers: list[_NewtonOptimizer]
) -> None:
    def compute_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        features = scaling.apply(feature_matrix(batch["features"]))
        design = np.column_stack([features, np.ones(len(features))])
        return np.concatenate(
            [optimizer.derivatives(batch, design) for optimizer in optimizers]
        )

    end_offsets = np.cumsum(
        [2 + optimizer.trial.size + optimizer.trial.size**2 for optimizer in optimizers]
    )
    sums = sum_over_rows(df, compute_derivatives, (end_offsets[-1],))
    for optimizer, optimizer_sums in zip(optimizers, np.split(sums, end_offsets)):
        optimizer.advance(optimizer_sums)
