"""Confusion matrix statistics: confidence intervals, averages, significance tests and estimates."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truthlag.functions.metrics import metric_column
from truthlag.operators.metrics import class_counts, overall_metrics
from truthlag.session import ship_package

Z_95 = 1.96

_DRAWS_PER_CHUNK = 100


def accuracy_and_kappa(
    cells: DataFrame, keys: Sequence[str], z: float = Z_95
) -> DataFrame:
    """Compute overall accuracy and Cohen's kappa with unclipped normal confidence intervals."""
    metrics = overall_metrics(
        cells,
        keys,
        accuracy="Overall_ACC",
        accuracy_se="SE",
        kappa="Kappa",
        kappa_se="Kappa_SE",
    )

    def with_interval(name: str) -> list[Column]:
        value = F.col(name)
        margin = z * F.col(f"{name}_se")
        return [
            value,
            (value - margin).alias(f"{name}_low"),
            (value + margin).alias(f"{name}_high"),
        ]

    return metrics.select(
        *keys, "n", *with_interval("accuracy"), *with_interval("kappa")
    )


def class_averages(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute macro, weighted and micro precision, recall and F1. Undefined values count as 0."""
    methods = {
        "macro": lambda name: F.avg(F.zeroifnull(metric_column(name))),
        "weighted": lambda name: F.sum(
            F.zeroifnull(metric_column(name)) * metric_column("PRE")
        ),
        "micro": lambda name: metric_column(f"{name}_Micro"),
    }
    rows = (
        F.struct(
            F.lit(method).alias("averaging"),
            F.max("classes").alias("classes"),
            *(average(name).alias(name.lower()) for name in ("PPV", "TPR", "F1")),
        )
        for method, average in methods.items()
    )
    averages = (
        class_counts(cells, keys).groupBy(*keys).agg(F.array(*rows).alias("rows"))
    )
    return averages.select(*keys, F.inline("rows"))


def compare_to_majority_baseline(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a one-sided binomial test of each non-empty matrix against its no-information rate."""
    metrics = overall_metrics(cells, keys, no_information_rate="NIR", p_value="PValue")
    return metrics.where("n > 0").drop("classes")


def fit_aickin_alpha(
    cells: DataFrame, keys: Sequence[str], steps: int = 100
) -> DataFrame:
    """Estimate Aickin's alpha, the fraction of outcomes correct for cause rather than by chance.

    The fixed-point iteration needs only each matrix's class marginals, so it runs on one row per
    matrix, vectorized over each batch. Alpha stops updating once it is not between 0 and 1.
    """
    ship_package(cells.sparkSession)

    @F.arrow_udf("double")
    def alpha(accuracy: pa.Array, marginals: pa.Array) -> pa.Array:
        columns = (
            accuracy,
            pc.list_parent_indices(marginals),
            *marginals.flatten().flatten(),
        )
        alphas = _aickin_alphas(*(column.to_numpy() for column in columns), steps)
        return pa.array(alphas, mask=~np.isfinite(alphas))

    marginals = F.struct(
        metric_column("TOPR").alias("predicted"), metric_column("PRE").alias("actual")
    )
    matrices = (
        class_counts(cells, keys)
        .groupBy(*keys)
        .agg(
            F.max("total").alias("n"),
            metric_column("Overall_ACC").alias("accuracy"),
            F.sort_array(F.collect_list(marginals)).alias("shares"),
        )
    )
    return matrices.select(*keys, "n", alpha("accuracy", "shares").alias("alpha"))


def macro_f1_intervals(
    cells: DataFrame,
    keys: Sequence[str],
    draws: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each matrix's macro F1 with a percentile bootstrap interval.

    Resampling a matrix's outcomes is the same as a multinomial draw over its cells, so the cost
    depends on the number of cells and not on the number of outcomes.
    """
    ship_package(cells.sparkSession)

    @F.pandas_udf("macro_f1 double, f1_low double, f1_high double")
    def bootstrap(matrices: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        intervals = (
            _macro_f1_interval(pd.DataFrame(list(matrix)), draws, level, matrix_seed)
            for matrix, matrix_seed in zip(matrices, seeds)
        )
        return pd.DataFrame(intervals, columns=["macro_f1", "f1_low", "f1_high"])

    entries = F.expr("sort_array(collect_list(struct(actual, predicted, n))) as cells")
    matrices = cells.where("n > 0").groupBy(*keys).agg(F.sum("n").alias("n"), entries)
    matrix_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)
    intervals = matrices.withColumn("interval", bootstrap("cells", matrix_seed))
    return intervals.select(*keys, "n", "interval.*")


@np.errstate(all="ignore")
def _aickin_alphas(
    accuracy: np.ndarray,
    owner: np.ndarray,
    predicted: np.ndarray,
    actual: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Return one alpha per matrix. ``owner`` maps each class's marginals to its matrix index."""
    alpha = np.zeros_like(accuracy)
    is_active = np.ones_like(accuracy, dtype=bool)
    hard_predicted, hard_actual = predicted, actual
    for _ in range(steps):
        chance = np.bincount(owner, hard_predicted * hard_actual, len(accuracy))
        alpha = np.where(is_active, (accuracy - chance) / (1 - chance), alpha)
        is_active &= (alpha > 0) & (alpha < 1)
        chance_weight = (1 - alpha)[owner]
        causal_weight = (alpha / chance)[owner]
        hard_predicted = predicted / (chance_weight + causal_weight * hard_actual)
        hard_actual = actual / (chance_weight + causal_weight * hard_predicted)
    return alpha


def _macro_f1_interval(
    cells: pd.DataFrame, draws: int, level: float, seed: int
) -> tuple[float, float, float]:
    codes, classes = pd.factorize(pd.concat([cells["actual"], cells["predicted"]]))
    actual, predicted = codes.reshape(2, -1)
    counts = cells["n"].to_numpy()

    def macro_f1(matrices: np.ndarray) -> np.ndarray:
        tp, class_totals = np.zeros((2, len(classes), len(matrices)))
        np.add.at(tp, actual[actual == predicted], matrices.T[actual == predicted])
        np.add.at(class_totals, actual, matrices.T)
        np.add.at(class_totals, predicted, matrices.T)
        return (2 * tp / np.maximum(class_totals, 1)).sum(axis=0) / (
            class_totals > 0
        ).sum(axis=0)

    rng = np.random.default_rng(seed)
    chunk_sizes = np.diff([*range(0, draws, _DRAWS_PER_CHUNK), draws])
    resampled = [
        macro_f1(rng.multinomial(counts.sum(), counts / counts.sum(), size))
        for size in chunk_sizes
    ]
    low, high = np.quantile(
        np.concatenate(resampled), [(1 - level) / 2, (1 + level) / 2]
    )
    return macro_f1(counts[np.newaxis])[0], low, high
