"""Per-group sketches, merged in two stages so that a large group does not overload one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TASKS_PER_MERGE = 1000

# A KLL sketch is exact up to this many values, with a rank error within 0.1% above that.
QUANTILE_SKETCH_SIZE = 4000
_QUANTILE_POINTS = 1000


def partial_sketches(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Compute partial SQL aggregates per group and 1,000 input tasks, for the caller to merge.

    Each task emits one sketch per group in its partition. With hundreds of thousands of tasks and
    few groups, a single-stage merge would take longer than the scan.
    """
    task_bucket = F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE} as _tasks")
    return df.groupBy(*keys, task_bucket).agg(*map(F.expr, agg_exprs)).drop("_tasks")


def merged_quantiles_sql(sketch_col: str, probabilities: Sequence[float]) -> str:
    """Build the SQL aggregate that merges KLL sketches and returns an array of quantiles."""
    merged = f"kll_merge_agg_double({sketch_col}, {QUANTILE_SKETCH_SIZE})"
    ranks = ", ".join(f"{p}D" for p in probabilities)
    return f"kll_sketch_get_quantile_double({merged}, array({ranks}))"


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Estimate quantiles of pre-aggregated rows, with exact total weight ``n`` and ``max_value``.

    Spark's quantile sketch does not support weights, so one sketch is built per distinct weight
    and evenly spaced quantiles of those few sketches are merged. The rank error is below 0.2%.
    """
    partials = partial_sketches(
        df,
        [*keys, weight],
        f"sum({weight}) as mass",
        f"max({value}) as max_value",
        f"kll_sketch_agg_double({value}, {QUANTILE_SKETCH_SIZE}) as sketch",
    )
    grid = [i / _QUANTILE_POINTS for i in range(1, _QUANTILE_POINTS + 1)]
    sketches = partials.groupBy(*keys, weight).agg(
        F.expr("sum(mass) as mass"),
        F.expr("max(max_value) as max_value"),
        F.expr(f"{merged_quantiles_sql('sketch', grid)} as points"),
    )
    points = sketches.selectExpr(
        *keys, "mass", "max_value", "posexplode(points) as (at, point)"
    )
    group_window = Window.partitionBy(*keys)
    rank = F.sum("mass").over(group_window.orderBy("point")) / F.sum("mass").over(
        group_window
    )
    quantiles = (
        f"min(if(rank >= {p}, point, null)) as {name}"
        for name, p in probabilities.items()
    )
    agg_exprs = (
        "sum(if(at = 0, mass, 0)) as n",
        *quantiles,
        "max(max_value) as max_value",
    )
    return points.withColumn("rank", rank).groupBy(*keys).agg(*map(F.expr, agg_exprs))
