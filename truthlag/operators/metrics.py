"""Confusion matrix metrics, computed as formulas over per-class counts from a single aggregation.

All functions take cells that are unique per matrix, and ``keys``, the columns that identify a
matrix. No group is larger than one matrix, regardless of the number of outcomes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from truthlag.functions.metrics import (
    CLASS_METRICS,
    check_metrics,
    formula,
    metric_column,
)
from truthlag.operators.matrices import WINDOW_KEYS, decode_matrices, explode_matrices
from truthlag.operators.records import decode


def class_counts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per matrix and ``class_key`` that occurs in it as actual or predicted.

    Each row has ``tp``, ``fp``, ``fn``, ``tn``, the matrix's ``total`` and number of ``classes``,
    and the per-class aggregates needed for entropies and association measures. Spark prunes those
    that are not used downstream.
    """
    matrix_window = f"partition by {', '.join(keys)}"
    with_marginals = cells.selectExpr(
        "*",
        f"sum(n) over ({matrix_window}) as matrix_total",
        f"try_divide(sum(n) over ({matrix_window}, actual), sum(n) over ({matrix_window})) as row_share",
        f"sum(n) over ({matrix_window}, predicted) as column_total",
    )
    classes = "if(predicted is null, null, array(actual, predicted))"
    exploded = with_marginals.selectExpr(
        "*",
        "row_share * column_total as expected",
        f"posexplode_outer({classes}) as (side, class_key)",
    )
    counts = exploded.groupBy(*keys, "class_key").agg(
        *(F.expr(f"{sql} as {name}") for name, sql in _CLASS_SUMS.items())
    )
    return counts.selectExpr(
        "*",
        f"sum(tp + fn) over ({matrix_window}) as total",
        f"count(class_key) over ({matrix_window}) as classes",
    ).withColumn("tn", F.expr("total - tp - fp - fn"))


# Each cell appears twice: as side 0 in its actual class's row, and as side 1 in its predicted
# class's column. Cells missing from a row contribute their expected count to chi-squared.
_CLASS_SUMS = {
    "tp": "sum(if(side = 0 and actual = predicted, n, 0))",
    "fn": "sum(if(side = 0 and actual != predicted, n, 0))",
    "fp": "sum(if(side = 1 and actual != predicted, n, 0))",
    "error_bits": "sum(if(actual != predicted and n > 1, n * log2(n), 0))",
    "row_bits": "sum(if(side = 0 and n > 1, n * log2(n), 0))",
    "row_squares": "sum(if(side = 0, double(n) * n, 0))",
    "row_peak": "max(if(side = 0, n, 0))",
    "column_peak": "max(if(side = 1, n, 0))",
    "row_chi_squared": (
        "sum(if(side = 0 and expected > 0, pow(n - expected, 2) / expected, 0))"
        " + max(if(side = 0, row_share, 0 * row_share))"
        " * (max(matrix_total) - sum(if(side = 0, column_total, 0)))"
    ),
}


def class_metrics(cells: DataFrame, keys: Sequence[str], **columns: str) -> DataFrame:
    """Return one row per matrix and class, with a column for each ``column="METRIC"``."""
    metric_cols = (
        metric_column(name).alias(column) for column, name in columns.items()
    )
    return class_counts(cells, keys).select(*keys, "class_key", *metric_cols)


def overall_metrics(cells: DataFrame, keys: Sequence[str], **columns: str) -> DataFrame:
    """Return ``n``, ``correct``, ``classes`` and each ``column="METRIC"`` per matrix."""
    metric_cols = (
        metric_column(name).alias(column) for column, name in columns.items()
    )
    count_cols = map(
        F.expr, ("max(total) as n", "sum(tp) as correct", "max(classes) as classes")
    )
    return class_counts(cells, keys).groupBy(*keys).agg(*count_cols, *metric_cols)


def metrics_as_maps(
    cells: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """One row per matrix and one map column per metric, null for a matrix without cells.

    A per-class metric maps classes to values. An overall metric has one entry under its own name.
    """
    check_metrics(metrics)

    def build_metric_map(name: str) -> Column:
        if name in CLASS_METRICS:
            entry_sql = (
                f"if(class_key is null, null, struct(class_key, {formula(name)}))"
            )
            map_sql = f"map_from_entries(sort_array(collect_list({entry_sql})))"
        else:
            map_sql = f"map('{name}', {formula(name)})"
        return F.expr(f"if(count(class_key) = 0, null, {map_sql}) as `{name}`")

    return class_counts(cells, keys).groupBy(*keys).agg(*map(build_metric_map, metrics))


def metrics_as_rows(
    cells: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return one row per matrix, ``metric`` and ``class_key``, with its ``metric_value``."""
    unpivoted = metrics_as_maps(cells, keys, metrics).unpivot(
        list(keys), list(metrics), "metric", "values"
    )
    return unpivoted.selectExpr(
        *keys, "metric", "explode(values) as (class_key, metric_value)"
    )


def message_metrics(messages: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute metric maps separately for each matrix message, including invalid ones.

    Messages are shuffled once, and all later steps are partition-local. Not every source provides
    message ids, so duplicates are distinguished by their position in the partition.
    """
    sharded = messages.withColumn(
        "shard", F.xxhash64("message_id", "payload")
    ).repartition("shard")
    indexed = sharded.withColumn("position", F.monotonically_increasing_id())
    cells = explode_matrices(decode_matrices(indexed), keep_empty=True)
    keys = ["shard", "position", "message_id", *WINDOW_KEYS]
    return metrics_as_maps(cells, keys, metrics).drop("shard", "position")


def decode_class_metrics(messages: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Parse published per-class metrics into lowercase columns, one row per message and class."""
    schema = StructType(
        [
            StructField("message_id", LongType()),
            *(StructField(key, TimestampType()) for key in WINDOW_KEYS),
            *(
                StructField(name, MapType(StringType(), DoubleType()))
                for name in metrics
            ),
        ]
    )
    by_class = decode(messages, schema).withColumn(
        "class_key", F.explode(F.map_keys(metrics[0]))
    )
    metric_cols = (
        F.try_element_at(name, "class_key").alias(name.lower()) for name in metrics
    )
    return by_class.select("message_id", *WINDOW_KEYS, "class_key", *metric_cols)
