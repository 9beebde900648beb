"""Parallel running aggregates (prefix scans) that avoid shuffling a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truthlag.functions.times import DAY, window_start
from truthlag.session import cached, materialize


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value_sql: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add the running sum, minimum or maximum of ``value_sql``, grouped by ``keys``.

    The ``order_by`` columns must not be null, and tied rows get the same result. A plain window
    would sort each group in a single task. Instead, rows are split into consecutive blocks that
    are scanned in parallel. Each block is seeded with one extra row holding the aggregate of the
    preceding blocks; only those rows, one per block, are shuffled to a single task.
    ``block`` must be non-decreasing in the sort order and defaults to equal-sized ranges.
    """
    with_blocks = (
        assign_range_blocks(df, order_by)
        if block is None
        else df.withColumn("block", block)
    )
    with_values = with_blocks.withColumn(name, F.expr(value_sql))
    block_totals = with_values.groupBy(*keys, "block").agg(agg_func(name).alias(name))
    block_window = Window.partitionBy(*keys).orderBy("block")
    prefix_agg = agg_func(name).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seeded = with_values.unionByName(
        block_totals.withColumn(name, prefix_agg), allowMissingColumns=True
    )
    if block is None:
        seeded = seeded.repartitionById(
            max(with_blocks.rdd.getNumPartitions(), 1), "block"
        )
    running_agg = agg_func(name).over(
        Window.partitionBy(*keys, "block").orderBy(*order_by)
    )
    return seeded.withColumn(name, running_agg).filter(F.isnotnull(order_by[0]))


def with_running_window_sum(df: DataFrame, name: str, value_sql: str) -> DataFrame:
    """Add the running sum of ``value_sql`` to a DataFrame with one row per ``window_start``."""
    day = window_start("window_start", DAY)
    return with_running_aggregate(
        df, name, F.sum, value_sql, ["window_start"], block=day
    )


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly, even for skewed values, and add the partition id as ``block``.

    Spark samples the range boundaries, so the result is materialized to keep them fixed on retries.
    """
    with cached(df):
        partitioned = df.repartitionByRange(*order_by)
        return materialize(partitioned.withColumn("block", F.spark_partition_id()))
