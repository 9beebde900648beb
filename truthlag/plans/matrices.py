"""Queries that build, merge, reshape and summarize confusion matrices."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from truthlag.functions.times import (
    ROLLUP_WIDTHS,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    check_widths,
    width_minutes,
)
from truthlag.jobs.loads import CellTable, apply_loads
from truthlag.operators.confusions import top_misclassifications, group_confused_classes
from truthlag.operators.matrices import (
    CELL_KEYS,
    WINDOW_KEYS,
    roll_up_windows,
    encode_matrices,
    merge_cells,
    message_cells,
    nest_cells,
    fill_missing_cells,
)
from truthlag.plans import inputs
from truthlag.session import materialize, work_folder, work_sink
from truthlag.sources.tables import read_table
from truthlag.sources.topics import write_batch


def matrix_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one confusion matrix per minute of outcomes, as the nested map that consumers read."""
    return nest_cells(inputs.outcome_cells(spark, data_dir, MINUTE), WINDOW_KEYS)


def cascade_cells(
    spark: SparkSession, data_dir: str, widths: Sequence[timedelta] = ROLLUP_WIDTHS
) -> DataFrame:
    """Roll up confusion matrix cells to nested window widths in one pass over the outcomes."""
    check_widths(widths)
    cells = roll_up_windows(inputs.outcome_cells(spark, data_dir, widths[0]), widths)
    return cells.select(width_minutes(), "*")


def square_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad each 5-minute matrix to a square and add row-normalized values for heat maps."""
    cells = inputs.outcome_cells(spark, data_dir, FIVE_MINUTES)
    row_total = F.sum("n").over(Window.partitionBy("window_start", "actual"))
    dense_cells = fill_missing_cells(cells, ["window_start"], square=True)
    return dense_cells.withColumn("row_share", F.try_divide("n", row_total))


def unpack_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all partial and rollup matrix messages into one table of cells."""
    partials, rollups = (
        read_table(spark, data_dir, table).withColumn("topic", F.lit(topic))
        for topic, table in (
            ("matrices", "matrix_messages"),
            ("rollups", "rollup_messages"),
        )
    )
    return message_cells(partials.union(rollups)).select(
        "topic", "message_id", *WINDOW_KEYS, *CELL_KEYS, "n"
    )


def merge_minute_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each minute's partial matrices into one message, and return the merged cells."""
    cells = message_cells(read_table(spark, data_dir, "matrix_messages")).filter(
        "n > 0"
    )
    merged = materialize(merge_cells(cells, MINUTE, messages=F.count("*")))
    write_batch(encode_matrices(merged), work_sink(spark, "minute-matrices", "text"))
    return merged


def upsert_late_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert partial matrices in hourly loads into a table of 15-minute cells, and return it."""
    table = CellTable(spark, work_folder(spark, "cells"))
    apply_loads(read_table(spark, data_dir, "matrix_messages"), table)
    return table.cells()


def top_confusions(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most frequent misclassifications per 15-minute window."""
    cells = inputs.merged_cells(spark, data_dir, QUARTER_HOUR)
    return top_misclassifications(cells, ["window_start"], count)


def confusion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the classes that are confused with each other, directly or transitively, per hour."""
    return group_confused_classes(
        inputs.merged_cells(spark, data_dir, HOUR), ["window_start"]
    )
