"""Identify a model's failure modes by clustering its misclassified samples."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.config import JoinRule
from truthlag.functions.constants import nested_literal
from truthlag.functions.counting import is_correct
from truthlag.models.linear import LinearModel, argmax_score
from truthlag.models.scaling import Scaling
from truthlag.operators.feedback import count_pairs
from truthlag.operators.slots import duplicate_salt
from truthlag.session import cached, materialize, materialize_as_parquet

_MAX_STEPS = 500

# K-means has converged when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def find_misclassified(
    scored: DataFrame, labels: DataFrame, join_config: JoinRule = JoinRule()
) -> DataFrame:
    """Return the scored samples whose prediction differs from at least one matched label."""
    salted = materialize_as_parquet(scored).select("*", duplicate_salt())
    keep_cols = ["prediction", "salt"]
    incorrect_pairs = count_pairs(salted, labels, keep_cols, join_config).filter(
        ~is_correct()
    )
    return salted.join(
        incorrect_pairs, ["id", "time_stamp", *keep_cols], "left_semi"
    ).drop("salt")


def cluster_samples(
    samples: DataFrame, num_clusters: int = 4, seed: int = 0, starts: int = 6
) -> DataFrame:
    """Replace ``features`` by a ``cluster_id`` and the ``squared_distance`` to that cluster's mean.

    Runs k-means on the standardised features of all samples. It only finds a local optimum, so the
    best of ``starts`` runs is used. Rows are first repartitioned and sorted by their hash, which
    makes initialisation independent of the input partitioning.
    """
    row_hash = F.xxhash64(*samples.columns)
    num_partitions = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples = materialize(
        samples.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)
    )
    scaling = Scaling.of(samples)
    points = samples.withColumn("features", scaling.column())
    feature_indexes = range(len(scaling.means))
    centroids = np.zeros((1, len(feature_indexes)))
    if num_clusters > 1 and scaling.factors.any():
        centroids = _fit_best_centroids(
            points, num_clusters, range(seed, seed + starts)
        )

    nearest_centroid_model = LinearModel(
        ("",) * len(centroids), -(centroids**2).sum(axis=1) / 2, centroids
    )
    assigned = points.withColumn(
        "cluster_id", argmax_score(nearest_centroid_model.scores())
    )
    mean_expr = F.array(*(F.avg(F.col("features")[i]) for i in feature_indexes))
    means = dict(assigned.groupBy("cluster_id").agg(mean_expr).collect())
    mean_lookup = nested_literal(
        [means.get(i) for i in range(len(centroids))], "array<array<double>>"
    )
    distance_expr = " + ".join(
        ["0D", *(f"pow(features[{i}] - mean[{i}], 2)" for i in feature_indexes)]
    )
    return (
        assigned.withColumn("mean", F.get(mean_lookup, "cluster_id"))
        .withColumn("squared_distance", F.expr(distance_expr))
        .drop("features", "mean")
    )


def _fit_best_centroids(
    points: DataFrame, num_clusters: int, seeds: range
) -> np.ndarray:
    with cached(
        points.select(array_to_vector(F.col("features")).alias("features"))
    ) as vectors:
        estimators = [
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=_MAX_STEPS,
                tol=_CONVERGENCE_TOLERANCE,
            )
            for seed in seeds
        ]
        with ThreadPoolExecutor() as pool:
            models = list(
                pool.map(lambda estimator: estimator.fit(vectors), estimators)
            )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_STEPS:
        raise ArithmeticError(f"k-means did not settle in {_MAX_STEPS} steps")
    return np.array(best_model.clusterCenters())
