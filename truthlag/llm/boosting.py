"""Histogram-based gradient boosting with logistic loss, for training sets of bounded size.

MLlib's booster runs one job per tree level, so scheduling overhead dominates on data this small.
"""

from dataclasses import dataclass

import numpy as np

from truthlag.llm.trees import Ensemble, Split

_BINS = 64
_L2_PENALTY = 2.0
_MIN_SPLIT_GAIN = 1.0


@dataclass(frozen=True)
class Booster:
    """Newton boosting with ``trees`` rounds, maximum tree ``depth`` and learning ``rate``.

    Each tree uses a random fraction (``share``) of the features, so no single feature dominates.
    It trains on all misclassified rows and a reweighted sample of the rest (Ke et al., 2017).
    """

    trees: int = 80
    depth: int = 6
    rate: float = 0.3
    share: float = 0.6
    seed: int = 0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> Ensemble:
        """Fit a model that predicts the log odds of a true label, given one row per example."""
        if labels.all() or not labels.any():
            raise ValueError("training needs examples of both labels")
        columns = np.ascontiguousarray(features.T)
        quantiles = np.arange(_BINS - 1) / (_BINS - 1)
        edges = np.quantile(columns, quantiles, axis=1, method="lower").T
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, columns)], np.uint8
        )
        rng = np.random.default_rng(self.seed)
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(self.trees):
            predicted = 1 / (1 + np.exp(-margins))
            sample_probs = np.clip(np.abs(labels - predicted) * 2, 0.02, 1)
            row_ids = np.flatnonzero(rng.random(len(sample_probs)) < sample_probs)
            derivatives = (
                np.array([labels - predicted, predicted * (1 - predicted)])
                / sample_probs
            )
            feature_ids = rng.permutation(len(columns))[
                : max(1, round(self.share * len(columns)))
            ]
            grower = _TreeGrower(
                binned[feature_ids],
                edges[feature_ids],
                feature_ids,
                derivatives,
                self.rate,
            )
            trees.append(grower.grow(row_ids, self.depth))
            margins += Ensemble((trees[-1],)).scores(columns)
        return Ensemble(tuple(trees))


@dataclass(frozen=True)
class _TreeGrower:
    """Grows one tree from binned features and each row's negative gradient and Hessian."""

    binned: np.ndarray
    edges: np.ndarray
    features: np.ndarray
    derivatives: np.ndarray
    rate: float

    def grow(self, row_ids: np.ndarray, depth: int) -> Split | float:
        bins = self.binned[:, row_ids]
        derivatives = self.derivatives[:, row_ids]
        neg_gradient, hessian = totals = derivatives.sum(axis=1)
        if depth:
            histograms = [
                [np.bincount(col, values, _BINS) for col in bins]
                for values in derivatives
            ]
            left_sums = np.cumsum(histograms, axis=2)[:, :, :-1]
            gains = (
                _leaf_gain(*left_sums)
                + _leaf_gain(*(totals[:, None, None] - left_sums))
                - _leaf_gain(*totals)
            )
            best_feature, best_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[best_feature, best_bin] > _MIN_SPLIT_GAIN:
                is_left = bins[best_feature] <= best_bin
                children = (
                    self.grow(row_ids[mask], depth - 1) for mask in (is_left, ~is_left)
                )
                return Split(
                    int(self.features[best_feature]),
                    float(self.edges[best_feature, best_bin]),
                    *children
                )
        return float(self.rate * neg_gradient / (hessian + _L2_PENALTY))


def _leaf_gain(neg_gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return neg_gradient**2 / (hessian + _L2_PENALTY)
