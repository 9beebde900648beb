"""Minimum covariance determinant (MCD) estimates for any number of groups at once.

A group's estimate is the mean and covariance of its most concentrated subset of points. It is
found by concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic initial
estimates, and then reweighted. The identity matrix is added to every covariance, as in the
regularised MCD (Boudt et al., 2020), so a one-unit deviation in a coordinate is never an outlier
and a near-constant coordinate does not make the matrix singular.

Each step aggregates all points into fixed-size sums, so no group is ever collected or sorted,
regardless of its size.
"""

import math
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truthlag.llm.documents import broadcast_if_small
from truthlag.session import materialize_as_parquet

_SHELLS_PER_DOUBLING = 8
_MEDIAN_GRID = 16
_REWEIGHTING_LEVEL = 0.975


def fit_robust_covariance(
    points: DataFrame, dimensions: int, support: float = 0.6, tolerance: float = 0.01
) -> DataFrame:
    """Fit and materialize a ``centre`` and ``precision`` per ``group`` of finite vectors ``x``.

    ``support`` is the fraction of each group assumed to be inliers. Each initial estimate is
    refined while a step reduces its log-determinant (bounded below by 0) by more than
    ``tolerance``. Points tied at the support boundary split the remaining weight.
    """
    if not (0.5 <= support < 1 and tolerance > 0):
        raise ValueError(
            "the support must lie in [0.5, 1) and the tolerance must be positive"
        )
    fits = materialize_as_parquet(_initial_estimates(points, dimensions))
    while not (unconverged := fits.filter("moving")).isEmpty():
        updated = _concentration_step(
            with_distances(points, unconverged, dimensions), dimensions, support
        )
        improvement = F.col("earlier") - F.col("log_det")
        updated = updated.withColumn("moving", improvement > tolerance).drop("earlier")
        fits = materialize_as_parquet(fits.filter("not moving").unionByName(updated))

    rank_window = Window.partitionBy("group").orderBy("log_det", "start")
    best_fits = materialize_as_parquet(
        fits.withColumn("place", F.row_number().over(rank_window)).filter("place = 1")
    )
    cutoff = chi_squared_quantile(_REWEIGHTING_LEVEL, dimensions)
    inliers = with_distances(points, best_fits, dimensions).filter(
        F.col("distance") <= cutoff
    )
    sums = inliers.groupBy("group").agg(_sum_terms(_moment_exprs(dimensions)))
    return materialize_as_parquet(
        _estimates_from_sums(sums, dimensions, _REWEIGHTING_LEVEL)
    )


def with_distances(
    points: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Add each point's squared Mahalanobis ``distance`` under its group's materialized estimate."""
    terms = (
        f"{1 + (i != j)} * precision[{i}][{j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in _pairs(dimensions)
    )
    lookup = broadcast_if_small(estimates, F.lit(dimensions * (dimensions + 1)))
    return points.join(lookup, "group").withColumn(
        "distance", F.expr(" + ".join(terms))
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, x, result = dof / 2, value / 2, 0.0
    for k in count():
        term = math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        result += term
        if k > x and term < 1e-17:
            return result


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Build two initial estimates: the medians with identity precision, and the sample estimate.

    Values are rounded to a grid to bound the state of the median aggregation.
    """
    medians = (
        F.median(F.rint(F.col("x")[i] * _MEDIAN_GRID)) / _MEDIAN_GRID
        for i in range(dimensions)
    )
    sums = points.groupBy("group").agg(
        _sum_terms(_moment_exprs(dimensions)), F.array(*medians).alias("mid")
    )
    identity = _matrix_expr(
        [[f"{int(i == j)}d" for j in range(dimensions)] for i in range(dimensions)]
    )
    median_estimate = f"struct(0 as start, mid as centre, {identity} as precision)"
    return _estimates_from_sums(sums, dimensions).selectExpr(
        "group",
        f"inline(array({median_estimate}, struct(1 as start, centre, precision)))",
        "double('infinity') as log_det",
        "true as moving",
    )


def _concentration_step(
    distances: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Re-estimate from the nearest points, aggregated into narrow log-scale distance buckets."""
    fit_keys = ["group", "start", "earlier"]
    bucket = F.floor(F.log2(F.col("distance") + 2.0**-6) * _SHELLS_PER_DOUBLING)
    moments = _moment_exprs(dimensions)
    buckets = (
        distances.withColumnRenamed("log_det", "earlier")
        .groupBy(*fit_keys, bucket.alias("shell"))
        .agg(_sum_terms(moments))
    )
    size = F.col("sums")[0]
    fit_window = Window.partitionBy(*fit_keys)
    remaining = support * F.sum(size).over(fit_window) - (
        F.sum(size).over(fit_window.orderBy("shell")) - size
    )
    weighted = buckets.withColumn(
        "weight", F.least(remaining / size, F.lit(1.0))
    ).filter("weight > 0")
    sums = weighted.groupBy(*fit_keys).agg(
        _sum_terms([f"weight * sums[{k}]" for k in range(len(moments))])
    )
    return _estimates_from_sums(sums, dimensions, support)


def _estimates_from_sums(
    sums: DataFrame, dimensions: int, fraction: float | None = None
) -> DataFrame:
    """Convert moment ``sums`` to estimates.

    If given, ``fraction`` sets the consistency correction for a normal distribution truncated to
    that fraction of its points.
    """
    correction = 1.0
    if fraction:
        correction = fraction / _chi_squared_cdf(
            chi_squared_quantile(fraction, dimensions), dimensions + 2
        )
    means = [f"sums[{1 + i}] / sums[0]" for i in range(dimensions)]
    cells = [[""] * dimensions for _ in range(dimensions)]
    for k, (i, j) in enumerate(_pairs(dimensions), 1 + dimensions):
        covariance = f"sums[{k}] / sums[0] - {means[i]} * {means[j]}"
        cells[i][j] = cells[j][i] = f"{correction}d * ({covariance}) + {int(i == j)}"
    inverse_expr = f"""
        aggregate(
          sequence(0, {dimensions - 1}),
          named_struct('precision', {_matrix_expr(cells)}, 'log_det', 0d),
          (m, k) -> named_struct(
            'precision', transform(m.precision, (line, i) -> transform(line, (cell, j) -> case
              when i = k then if(j = k, 1, cell) / line[k]
              when j = k then -cell / m.precision[k][k]
              else cell - line[k] * m.precision[k][j] / m.precision[k][k] end)),
            'log_det', m.log_det + ln(m.precision[k][k])))"""
    centre = f"array({', '.join(means)}) as centre"
    return sums.selectExpr("*", centre, f"inline(array({inverse_expr}))").drop("sums")


def _pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _moment_exprs(dimensions: int) -> list[str]:
    products = [f"x[{i}] * x[{j}]" for i, j in _pairs(dimensions)]
    return ["1d", *(f"x[{i}]" for i in range(dimensions)), *products]


def _sum_terms(terms: list[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias("sums")


def _matrix_expr(cells: list[list[str]]) -> str:
    return "array(" + ", ".join(f"array({', '.join(row)})" for row in cells) + ")"
