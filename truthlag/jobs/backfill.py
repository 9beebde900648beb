"""Batch backfill of the monitor's outputs from historical data."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from truthlag.config import BackfillConfig, Table
from truthlag.functions.times import width_minutes, window_end, window_start
from truthlag.models import open_model, predict
from truthlag.operators.feedback import join_labels
from truthlag.operators.matrices import (
    WINDOW_KEYS,
    roll_up_windows,
    count_cells,
    nest_cells,
    explode_matrices,
)
from truthlag.operators.metrics import metrics_as_maps, overall_metrics
from truthlag.operators.records import valid_outcomes, valid_labels, valid_samples
from truthlag.schemas import OUTCOME
from truthlag.sources.keyed_table import KeyedTable
from truthlag.sources.topics import read_messages

_MATRIX_SCHEMA = "confusion_matrix map<string, map<string, bigint>>, total bigint"


class HistoryTables(NamedTuple):
    """The backfill output tables, each keyed by window."""

    outcomes: KeyedTable
    matrices: KeyedTable
    metrics: KeyedTable


def open_history_tables(spark: SparkSession, config: BackfillConfig) -> HistoryTables:
    """Open the backfill output tables with compaction disabled.

    Backfills rarely overlap, so compaction would rewrite history without reclaiming space.
    """

    def open_table(table: Table, columns_ddl: str) -> KeyedTable:
        schema = f"window_start timestamp, window_end timestamp, {columns_ddl}"
        return KeyedTable(
            spark, table.path, schema, WINDOW_KEYS, table.format, max_changes=None
        )

    metrics_ddl = ", ".join(
        f"`{name}` map<string, double>" for name in config.metric_names
    )
    return HistoryTables(
        open_table(config.outcomes, OUTCOME.toDDL()),
        open_table(config.matrices, _MATRIX_SCHEMA),
        open_table(config.metrics, metrics_ddl),
    )


def backfill(spark: SparkSession, config: BackfillConfig) -> DataFrame:
    """Upsert outcomes, then matrices and metrics for every width; return a summary per window.

    No records are dropped as late. A run overwrites only the windows in which it has sample-label
    pairs. Each step reads the previous step's output, so messages are decoded and joined only once.
    """
    tables = open_history_tables(spark, config)
    min_width = config.widths[0]
    samples = valid_samples(read_messages(spark, config.samples), config.features)
    labels = valid_labels(read_messages(spark, config.labels))
    predictions = predict(samples, open_model(spark, config.model, config.features))
    pairs = join_labels(predictions, labels, config.join)
    outcomes = tables.outcomes.upsert(
        pairs.select(
            "*",
            window_start("time_stamp", min_width),
            window_end("time_stamp", min_width),
        )
    )

    cell_counts = roll_up_windows(
        count_cells(valid_outcomes(outcomes), min_width), config.widths
    )
    matrices = tables.matrices.upsert(nest_cells(cell_counts, WINDOW_KEYS))
    cells = explode_matrices(
        matrices.selectExpr(*WINDOW_KEYS, "confusion_matrix as matrix")
    )
    tables.metrics.upsert(metrics_as_maps(cells, WINDOW_KEYS, config.metric_names))

    summary = overall_metrics(cells, WINDOW_KEYS, accuracy="Overall_ACC")
    return summary.withColumnRenamed("n", "pairs").select(width_minutes(), "*")
