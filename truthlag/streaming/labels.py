"""Label stream monitoring: new classes, late labels and missing labels."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from truthlag.config import RECORD_LATENESS, JoinRule, Lateness, Sink, Trigger
from truthlag.functions.times import MINUTE, shift_timestamp, window_start
from truthlag.operators.feedback import join_labels
from truthlag.operators.records import LABEL_COLUMNS, valid_labels
from truthlag.session import cached
from truthlag.sources.keyed_table import KeyedTable
from truthlag.sources.topics import for_each_batch, publish_batch, read_published
from truthlag.streaming.event_time import group_by_tumbling_window

log = logging.getLogger(__name__)

NEW_CLASS_NOTICE_SCHEMA = (
    "true_label string, message_id bigint, arrived_at timestamp, time_stamp timestamp,"
    " known_to_model boolean"
)
ROUTED_LABEL_SCHEMA = "message_id bigint, id string, true_label string, time_stamp timestamp, threshold timestamp"

_MAX_EVENT_TIME_SCHEMA = "slot timestamp, newest timestamp"
_MAX_BROADCAST_SLOTS = 200_000


def find_unlabelled_samples(
    scored: DataFrame, labels: DataFrame, join_config: JoinRule = JoinRule()
) -> DataFrame:
    """Return samples with no matching label, emitting each once the watermark rules out a match.

    Labels are first grouped into tumbling windows as wide as the join bound. A sample that matches
    any label in a window also matches the earliest or the latest, so only those two are joined.
    This limits the matches per sample to a few, regardless of how many labels share its id.
    """
    width = max(join_config.bound, timedelta.resolution)
    boundary_times = F.expr(
        "array_distinct(array(min(time_stamp), max(time_stamp))) as ends"
    )
    windows = group_by_tumbling_window(labels, width, "id").agg(boundary_times)
    boundary_labels = windows.withColumn(
        "event_time", F.window_time("window")
    ).selectExpr("id", "event_time", "explode(ends) as time_stamp")
    joined = join_labels(
        scored, boundary_labels, replace(join_config, hot_label_ids=()), "left", width
    )
    return joined.filter("label_time_stamp is null").select(*scored.columns)


def publish_new_class_notices(
    messages: DataFrame,
    known_classes: Sequence[str],
    sink: Sink,
    trigger: Trigger | None = None,
) -> DataStreamWriter:
    """Append a notice to a file sink for the first arrival of each true label.

    The published notices are the only deduplication state, so a restart produces no duplicates.
    Spark's built-in deduplication would shuffle all labels of a class to one task, and would keep
    an arbitrary row rather than the first.
    """
    if not sink.folder:
        raise ValueError("notices are read back, so their sink must be files")

    def publish_notices(labels: DataFrame, batch_id: int) -> None:
        first_arrival = F.min(F.struct("arrived_at", "message_id", "time_stamp")).alias(
            "first"
        )
        published = read_published(labels.sparkSession, sink, NEW_CLASS_NOTICE_SCHEMA)
        new_classes = (
            labels.groupBy("true_label")
            .agg(first_arrival)
            .join(published, "true_label", "left_anti")
        )
        is_known = F.col("true_label").isin(*known_classes).alias("known_to_model")
        detail_columns = "first.message_id", "first.arrived_at", "first.time_stamp"
        with cached(
            new_classes.select("true_label", *detail_columns, is_known)
        ) as notices:
            if notices.count():
                publish_batch(notices, sink, batch_id)

    return for_each_batch(valid_labels(messages), publish_notices, trigger)


def log_late_labels(batch_id: int, count: int) -> None:
    log.info("batch %d: %d late labels", batch_id, count)


def route_late_labels(
    messages: DataFrame,
    on_time_sink: Sink,
    late_sink: Sink,
    state_path: str,
    lateness: Lateness = RECORD_LATENESS,
    report: Callable[[int, int], None] = log_late_labels,
    trigger: Trigger | None = None,
) -> DataStreamWriter:
    """Route labels past the allowed lateness to a side output; a watermark would drop them.

    A label's ``threshold`` is the maximum event time seen in earlier one-minute arrival slots,
    minus the allowed lateness. Using slots makes the routing independent of micro-batch
    boundaries. The maximum event time as of the last two slots is stored in ``state_path``.
    """

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        state_table = KeyedTable(
            batch.sparkSession, state_path, _MAX_EVENT_TIME_SCHEMA, ["slot"]
        )
        if state_table.has_applied(batch_id):
            return
        slot = window_start("arrived_at", MINUTE).alias("slot")
        with (
            cached(batch.select(slot, "message_id", *LABEL_COLUMNS)) as labels,
            cached(_get_max_event_time_by_slot(labels, state_table.read())) as slots,
        ):
            thresholds = slots.select(
                "slot",
                shift_timestamp("before", -lateness.allowance).alias("threshold"),
            )
            if slots.count() <= _MAX_BROADCAST_SLOTS:
                thresholds = F.broadcast(thresholds)
            joined = labels.join(thresholds, "slot").drop("slot")
            is_late = F.coalesce(F.col("time_stamp") < F.col("threshold"), F.lit(False))
            publish_batch(joined.filter(~is_late), on_time_sink, batch_id)
            publish_batch(joined.filter(is_late), late_sink, batch_id)
            report(batch_id, joined.filter(is_late).count())
            state_table.replace(slots.orderBy(F.desc("slot")).limit(2), batch_id)

    return for_each_batch(valid_labels(messages), route_batch, trigger)


def _get_max_event_time_by_slot(
    labels: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Return each arrival slot's running maximum event time and the maximum ``before`` it."""
    event_times = labels.select(
        "slot", F.col("time_stamp").alias("newest")
    ).unionByName(previous_state)
    slots = event_times.groupBy("slot").agg(F.max("newest").alias("newest"))
    window_spec = Window.orderBy("slot")
    return slots.select(
        "slot",
        F.max("newest").over(window_spec).alias("newest"),
        F.max("newest")
        .over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
    )
