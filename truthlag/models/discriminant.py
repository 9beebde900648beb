"""Linear discriminant analysis (LDA), which fits a linear classifier in a single pass.

The sufficient statistics are per-class counts and means and one pooled scatter matrix. They merge
exactly, so they can be aggregated across tasks and batches, and a new class just adds an entry.
Examples have ``features``, a ``true_label`` and optionally a ``weight``.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truthlag.models.linear import MAX_CLASSES, LinearModel
from truthlag.models.passes import feature_matrix
from truthlag.session import ship_package

# The 99.9th percentile of the chi-squared distribution with 13 degrees of freedom.
NOVELTY_THRESHOLD = 34.53

_NEAREST_CLASS_SCHEMA = "nearest_class string, squared_distance double"
_CLASS_MOMENTS_SCHEMA = (
    "group bigint, true_label string, count double,"
    " mean array<double>, scatter array<array<double>>"
)


@dataclass
class Moments:
    """The total weight and mean of each class, and the pooled within-class scatter matrix."""

    counts: dict[str, float] = field(default_factory=dict)
    means: dict[str, np.ndarray] = field(default_factory=dict)
    scatter: np.ndarray | float = 0.0

    @np.errstate(over="ignore", invalid="ignore")
    def add(self, other: "Moments") -> None:
        self.scatter = self.scatter + other.scatter
        for label, count in other.counts.items():
            prev_count = self.counts.get(label, 0.0)
            mean = other.means[label]
            delta = self.means.get(label, mean) - mean
            self.counts[label] = prev_count + count
            self.means[label] = mean + delta * prev_count / (prev_count + count)
            self.scatter += (
                np.outer(delta, delta) * prev_count * count / (prev_count + count)
            )

    def fade(self, decay_factor: float) -> None:
        """Multiply the weight of all examples seen so far by ``decay_factor``."""
        decayed_counts = {
            label: count * decay_factor for label, count in self.counts.items()
        }
        self.counts = {
            label: count for label, count in decayed_counts.items() if count > 0
        }
        self.means = {label: self.means[label] for label in self.counts}
        self.scatter = self.scatter * decay_factor

    @np.errstate(over="ignore", invalid="ignore")
    def classifier(self) -> LinearModel | None:
        """Return the LDA model, or ``None`` if there are no examples.

        The covariance is shrunk toward each feature's overall variance with the weight of one
        example per feature, which keeps it invertible for small samples. A feature that is
        constant, or so large that its variance overflows, gets zero weight.
        """
        if not self.counts:
            return None
        classes, counts, means = self._as_arrays()
        priors = counts / counts.sum()
        variances = (
            np.diag(self.scatter) / counts.sum()
            + priors @ (means - priors @ means) ** 2
        )
        num_features = len(variances)
        whitening = _compute_whitening_matrix(
            (self.scatter + num_features * np.diag(variances))
            / (counts.sum() + num_features)
        )
        weights = means @ whitening.T @ whitening
        intercepts = (
            np.log(counts) - np.log(counts.sum()) - (weights * means).sum(axis=1) / 2
        )
        return LinearModel(classes, intercepts, weights)

    def pooled_whitening(self) -> np.ndarray | None:
        """Return the pooled covariance's whitening matrix, or ``None`` if undefined or singular."""
        degrees_of_freedom = sum(self.counts.values()) - len(self.counts)
        if degrees_of_freedom < 1:
            return None
        whitening = _compute_whitening_matrix(self.scatter / degrees_of_freedom)
        return (
            whitening
            if degrees_of_freedom >= len(whitening) == len(self.scatter)
            else None
        )

    def _as_arrays(self) -> tuple[tuple[str, ...], np.ndarray, np.ndarray]:
        classes = tuple(sorted(self.counts))
        counts = np.array([self.counts[label] for label in classes])
        return classes, counts, np.array([self.means[label] for label in classes])


def compute_group_moments(examples: DataFrame, group: Column) -> dict[int, Moments]:
    """Compute the moments of each group of examples in a single pass.

    Each task centres its data before summing squares, so large feature offsets lose no precision.
    """
    ship_package(examples.sparkSession)
    weight = F.col("weight") if "weight" in examples.columns else F.lit(1.0)
    df = examples.select(
        group.cast("bigint"), "true_label", weight.cast("double"), "features"
    )
    weighted = df.toDF("group", "true_label", "weight", "features").where("weight > 0")
    partials = weighted.mapInArrow(_compute_partition_moments, _CLASS_MOMENTS_SCHEMA)
    totals = partials.groupBy("group", "true_label").applyInArrow(
        _merge_moments, _CLASS_MOMENTS_SCHEMA
    )
    moments_by_group = defaultdict(Moments)
    for row in totals.toLocalIterator():
        moments_by_group[row.group].add(_moments_from_row(row.asDict()))
        if len(moments_by_group[row.group].counts) > MAX_CLASSES:
            raise ValueError(f"more than {MAX_CLASSES:,} classes to learn")
    return dict(moments_by_group)


def moments(examples: DataFrame) -> Moments:
    return compute_group_moments(examples, F.lit(0)).get(0, Moments())


def fit_discriminant(examples: DataFrame) -> LinearModel | None:
    return moments(examples).classifier()


def score_novelty(
    samples: DataFrame, examples: DataFrame, threshold: float = NOVELTY_THRESHOLD
) -> DataFrame:
    """Add each sample's ``nearest_class``, ``squared_distance`` (Mahalanobis) and ``novel`` flag.

    All three are null if the examples' pooled covariance is undefined or singular.
    """
    training_moments = moments(examples)
    whitening = training_moments.pooled_whitening()
    nearest = F.lit(None).cast(f"struct<{_NEAREST_CLASS_SCHEMA}>")
    if whitening is not None:
        ship_package(samples.sparkSession)
        nearest = _nearest_mean(training_moments.means, whitening)
    scored = samples.withColumn("nearest", nearest).select(
        *samples.columns, "nearest.*"
    )
    return scored.withColumn("novel", F.col("squared_distance") > threshold)


def _nearest_mean(means: dict[str, np.ndarray], whitening: np.ndarray) -> Column:
    classes = sorted(means)

    @F.arrow_udf(_NEAREST_CLASS_SCHEMA)
    def find_nearest_class(features: pa.Array) -> pa.Array:
        points = feature_matrix(features) @ whitening.T
        nearest = np.zeros(len(points), int)
        min_distances = np.full(len(points), np.inf)
        for i, label in enumerate(classes):
            distances = ((points - whitening @ means[label]) ** 2).sum(axis=1)
            nearest = np.where(distances < min_distances, i, nearest)
            min_distances = np.fmin(distances, min_distances)
        return pa.StructArray.from_arrays(
            [pa.array(classes).take(nearest), pa.array(min_distances)],
            ["nearest_class", "squared_distance"],
        )

    return find_nearest_class("features")


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return a whitening matrix with as many rows as the correlation matrix's numerical rank."""
    variances = np.diag(covariance)
    is_valid = np.isfinite(variances) & (variances > 0)
    stddevs = np.sqrt(variances[is_valid])
    correlation = covariance[np.ix_(is_valid, is_valid)] / stddevs / stddevs[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    nonzero = (
        eigenvalues
        > eigenvalues.max(initial=0) * correlation.size * np.finfo(float).eps
    )
    whitening = np.zeros((nonzero.sum(), len(covariance)))
    whitening[:, is_valid] = (
        eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
    ).T / stddevs
    return whitening


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(Moments)
    for batch in batches:
        points = feature_matrix(batch["features"])
        weights = batch["weight"].to_numpy()
        keys = batch.select(["group", "true_label"]).to_pandas()
        for (group, label), indexes in keys.groupby(
            ["group", "true_label"]
        ).indices.items():
            totals[group, label].add(
                _compute_class_moments(label, points[indexes], weights[indexes])
            )
    if totals:
        yield pa.RecordBatch.from_pylist(
            [_moments_to_row(*key, total) for key, total in totals.items()]
        )


@np.errstate(over="ignore", invalid="ignore")
def _compute_class_moments(
    label: str, points: np.ndarray, weights: np.ndarray
) -> Moments:
    """Compute the weighted moments of one class.

    Averaging offsets from the first point gives a constant feature a scatter of exactly 0.
    """
    mean = points[0] + np.average(points - points[0], axis=0, weights=weights)
    centred = points - mean
    return Moments(
        {label: float(weights.sum())}, {label: mean}, centred.T * weights @ centred
    )


def _merge_moments(parts: pa.Table) -> pa.Table:
    rows, total = parts.to_pylist(), Moments()
    for row in rows:
        total.add(_moments_from_row(row))
    return pa.Table.from_pylist(
        [_moments_to_row(rows[0]["group"], rows[0]["true_label"], total)]
    )


def _moments_to_row(group: int, label: str, class_moments: Moments) -> dict:
    return {
        "group": group,
        "true_label": label,
        "count": class_moments.counts[label],
        "mean": class_moments.means[label].tolist(),
        "scatter": class_moments.scatter.tolist(),
    }


def _moments_from_row(row: dict) -> Moments:
    label = row["true_label"]
    return Moments(
        {label: row["count"]}, {label: np.array(row["mean"])}, np.array(row["scatter"])
    )
