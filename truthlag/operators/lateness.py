"""Measure the late data a watermark would drop, based on the arrival order of stored messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.functions.constants import single_row_df
from truthlag.functions.counting import total, sum_where
from truthlag.functions.times import (
    SECOND,
    to_micros,
    micros_between,
    window_end,
    window_start,
)
from truthlag.operators.matrices import matrix_total
from truthlag.operators.records import with_column_evaluated_once, drop_incomplete
from truthlag.operators.scans import with_running_aggregate

ARRIVAL_ORDER = ("arrived_at", "message_id")


def sweep_allowances(
    records: DataFrame, topics: Sequence[str], allowance_seconds: Sequence[int]
) -> DataFrame:
    """Count late records per ``topic`` and allowance, against the topic's running max timestamp."""
    arrivals = records.select("topic", *ARRIVAL_ORDER, "time_stamp")
    with_max_time = with_running_aggregate(
        arrivals, "newest", F.max, "time_stamp", ARRIVAL_ORDER, keys=["topic"]
    )
    lags = with_max_time.select(
        "topic", micros_between("time_stamp", "newest").alias("lag")
    )

    # A placeholder row with a null lag keeps a topic in the report even if it has no records.
    placeholders = single_row_df(records.sparkSession).select(
        F.explode(F.lit(list(topics))), F.lit(None)
    )
    late_count_exprs = (
        f"struct({allowance} as allowance_seconds,"
        f" count_if(lag > {to_micros(allowance * SECOND)}) as late_records)"
        for allowance in allowance_seconds
    )
    counts = (
        lags.union(placeholders)
        .groupBy("topic")
        .agg(
            F.expr("count(lag) as records"),
            F.expr(f"array({', '.join(late_count_exprs)}) as late"),
        )
        .selectExpr("topic", "records", "inline(late)")
    )
    late_share = F.try_divide("late_records", "records").alias("late_share")
    return counts.select(
        "topic", "allowance_seconds", "records", "late_records", late_share
    )


def measure_late_matrix_loss(matrices: DataFrame, width: timedelta) -> DataFrame:
    """Count, per merged window, the decoded partial matrices arriving after a later window opens."""
    totals = with_column_evaluated_once(matrices, "n", matrix_total())
    messages = drop_incomplete(totals.select(*ARRIVAL_ORDER, "window_start", "n"))
    with_max_time = with_running_aggregate(
        messages, "newest", F.max, "window_start", ARRIVAL_ORDER
    )
    is_late = F.col("newest") >= window_end("window_start", width)
    window_counts = (
        with_max_time.select(
            window_start("window_start", width), "n", is_late.alias("lost")
        )
        .groupBy("window_start")
        .agg(
            F.count("*").alias("messages"),
            total("n").alias("total"),
            F.count_if("lost").alias("lost_messages"),
            sum_where(F.col("lost"), "n").alias("lost_total"),
        )
    )
    return window_counts.withColumn("lost_share", F.try_divide("lost_total", "total"))
