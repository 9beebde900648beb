"""Additional windowed aggregations. Each window is appended once and then evicted from state."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from truthlag.config import (
    NO_LATENESS,
    RECORD_LATENESS,
    JoinRule,
    Lateness,
    Sink,
    Trigger,
)
from truthlag.functions.metrics import check_metrics, metric_column
from truthlag.functions.times import (
    ROLLUP_WIDTHS,
    enclosing_windows,
    sliding_windows,
    width_minutes,
)
from truthlag.models import Model
from truthlag.operators.feedback import join_labels
from truthlag.operators.matrices import (
    CELL_KEYS,
    WINDOW_KEYS,
    matrix_diagonal,
    matrix_total,
)
from truthlag.operators.metrics import class_counts
from truthlag.operators.records import (
    LABEL_COLUMNS,
    OUTCOME_COLUMNS,
    with_column_evaluated_once,
    valid_outcomes,
    outcome_records,
)
from truthlag.sources.topics import for_each_batch, publish_batch
from truthlag.streaming.event_time import (
    filter_and_watermark,
    group_by_existing_window,
    group_by_tumbling_window,
)
from truthlag.streaming.stages import label_stream, matrix_stream, sample_stream


def publish_multi_window_metrics(
    outcomes: DataFrame,
    sink: Sink,
    widths: Sequence[timedelta] = ROLLUP_WIDTHS,
    metrics: Sequence[str] = ("F1",),
    lateness: Lateness = RECORD_LATENESS,
    trigger: Trigger | None = None,
) -> DataStreamWriter:
    """Publish per-class counts and metrics for several window widths, reading the stream once."""
    check_metrics(metrics)
    watermarked = filter_and_watermark(
        outcome_records(outcomes), OUTCOME_COLUMNS, lateness
    )
    windowed = watermarked.select("*", enclosing_windows("time_stamp", widths))
    cells = group_by_existing_window(windowed, *CELL_KEYS).agg(F.expr("count(*) as n"))
    keys = ["width_minutes", "window_start"]

    def publish_closed_windows(batch: DataFrame, batch_id: int) -> None:
        counts = class_counts(batch.select("*", width_minutes()), keys)
        metric_columns = (metric_column(name).alias(name.lower()) for name in metrics)
        publish_batch(
            counts.select(*keys, "class_key", "tp", "fp", "fn", *metric_columns),
            sink,
            batch_id,
        )

    return for_each_batch(cells.drop("event_time"), publish_closed_windows, trigger)


def sliding_accuracy(
    messages: DataFrame,
    width: timedelta,
    slide: timedelta,
    lateness: Lateness = NO_LATENESS,
) -> DataFrame:
    """Compute accuracy over sliding windows of a stream of confusion matrix messages.

    Each matrix is reduced to its total and correct counts before being exploded into its windows.
    """
    totals = {"n": matrix_total(), "correct": matrix_diagonal()}
    matrices = matrix_stream(messages, lateness).withColumns(totals)
    windowed = matrices.select(
        "event_time", *totals, sliding_windows("window_start", width, slide)
    )
    sums = group_by_existing_window(windowed).agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    return sums.filter("n > 0").selectExpr(
        *WINDOW_KEYS, "n", "correct", "correct / n as accuracy"
    )


def deduplicated_cells(
    sample_messages: DataFrame,
    label_messages: DataFrame,
    model: Model,
    width: timedelta,
    join_config: JoinRule = JoinRule(),
    lateness: Lateness = RECORD_LATENESS,
) -> DataFrame:
    """Compute confusion matrix cells from deduplicated samples and labels.

    A duplicate has the same event time as its original. It is either found in state or dropped as
    late by the watermark, so state can be evicted without letting a duplicate through.
    """
    hashed_messages = sample_messages.withColumn(
        "digest", F.expr("unhex(sha2(payload, 256))")
    )
    scored = with_column_evaluated_once(
        sample_stream(hashed_messages, lateness), "prediction", model.prediction()
    )
    pairs = join_labels(
        _deduplicate(scored, "digest", "id", "time_stamp", "prediction"),
        _deduplicate(label_stream(label_messages, lateness), *LABEL_COLUMNS),
        join_config,
    )
    cells = group_by_tumbling_window(valid_outcomes(pairs), width, *CELL_KEYS).agg(
        F.expr("count(*) as n")
    )
    return cells.drop("window")


def _deduplicate(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by grouping, which unlike ``dropDuplicates`` combines rows before the shuffle."""
    return df.groupBy(*columns, "event_time").count().drop("count")
