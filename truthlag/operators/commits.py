"""Reconcile the batch ledger with the outcomes written by each batch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.functions.counting import total, sum_where
from truthlag.functions.times import MINUTE, shift_timestamp, window_end, window_start
from truthlag.operators.scans import with_running_window_sum
from truthlag.session import materialize
from truthlag.sources.ledger import is_committed


def batch_ranges(outcomes: DataFrame, window_size: timedelta = MINUTE) -> DataFrame:
    """Return the ``outcome_rows`` count and window-aligned time range of each ``batch_id``."""
    return outcomes.groupBy("batch_id").agg(
        F.count("*").alias("outcome_rows"),
        window_start(F.min("time_stamp"), window_size).alias("true_start"),
        window_end(F.max("time_stamp"), window_size).alias("true_end"),
    )


def filter_uncommitted(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose ``batch_id`` is not committed in the ledger."""
    return batches.join(ledger.filter(is_committed()), "batch_id", "left_anti")


def audit_ledger(
    outcomes: DataFrame, ledger: DataFrame, window_size: timedelta = MINUTE
) -> DataFrame:
    """Return batches where ledger and outcomes disagree, each with its most severe ``finding``."""
    recorded = ledger.withColumn("recorded", F.lit(True))
    finding = (
        F.when(F.col("recorded").isNull(), "unrecorded")
        .when(~is_committed(), "incomplete")
        .when(F.col("true_start").isNull(), "no_outcomes")
        .when(
            F.expr("start_time != true_start or end_time != true_end"), "range_differs"
        )
    )
    batches = batch_ranges(outcomes, window_size).join(recorded, "batch_id", "full")
    return batches.select(
        "batch_id",
        finding.alias("finding"),
        F.zeroifnull("outcome_rows").alias("outcome_rows"),
        "true_start",
        "true_end",
    ).filter(F.col("finding").isNotNull())


def repair_ledger(
    outcomes: DataFrame, ledger: DataFrame, window_size: timedelta = MINUTE
) -> DataFrame:
    """Backfill missing ledger ranges from the outcomes and report the ``action`` for each batch.

    Committed rows are never modified. A pending row is marked 'removed' if it has outcomes but all
    of their timestamps are null.
    """
    recorded = ledger.withColumn("recorded", F.lit(True))
    batches = batch_ranges(outcomes, window_size).join(recorded, "batch_id", "full")
    is_unchanged = is_committed() | F.col("outcome_rows").isNull()
    action = (
        F.when(is_unchanged, "kept")
        .when(F.isnull("true_start"), "removed")
        .when(F.col("recorded"), "updated")
        .otherwise("inserted")
    )
    return batches.filter(F.col("recorded") | F.isnotnull("true_start")).select(
        "batch_id",
        F.when(is_unchanged, F.col("start_time"))
        .otherwise(F.col("true_start"))
        .alias("start_time"),
        F.when(is_unchanged, F.col("end_time"))
        .otherwise(F.col("true_end"))
        .alias("end_time"),
        action.alias("action"),
    )


def commit_status(
    outcomes: DataFrame, ledger: DataFrame, window_size: timedelta = MINUTE
) -> DataFrame:
    """Count each window's uncommitted outcomes and the committed ranges that cover it.

    Coverage is a running sum of +1 where a range begins and -1 where it ends, so each range needs
    only two rows regardless of its length.
    """
    committed = ledger.filter(is_committed())
    outcome_counts = (
        outcomes.filter(F.col("time_stamp").isNotNull())
        .groupBy("batch_id", window_start("time_stamp", window_size))
        .agg(F.count("*").alias("n"))
        .join(committed, "batch_id", "left")
        .select("window_start", "n", F.col("start_time").isNull().alias("pending"))
    )
    aligned_ranges = committed.select(
        window_end(
            shift_timestamp("start_time", -timedelta(microseconds=1)), window_size
        ).alias("first"),
        window_start("end_time", window_size).alias("beyond"),
    )
    coverage_deltas = aligned_ranges.filter("first < beyond").select(
        F.stack(F.lit(2), "first", F.lit(1), "beyond", F.lit(-1)).alias(
            "window_start", "change"
        )
    )
    windows = (
        outcome_counts.unionByName(coverage_deltas, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            total("n").alias("outcome_rows"),
            sum_where(F.col("pending"), "n").alias("pending_rows"),
            F.count_if("pending").alias("pending_batches"),
            total("change").alias("change"),
        )
    )
    with_coverage = with_running_window_sum(
        materialize(windows), "covering_batches", "change"
    )
    with_outcomes = with_coverage.filter("outcome_rows > 0").drop("change", "block")
    return with_outcomes.withColumn("complete", F.col("pending_rows") == 0)
