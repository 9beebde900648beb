"""Watermarks, heartbeats and event-time windows.

A window closes only when a later record arrives, so the last windows of an idle topic would stay
open. Heartbeats prevent this. A heartbeat is a record with a timestamp and a flag, such as
``{"heartbeat": true, "time_stamp": "2025-06-01 03:00:00"}``. It advances the watermark and is then
dropped. Other incomplete records are dropped first, so they cannot advance the watermark.

Spark's initial watermark is the Unix epoch, which is also the time reported by a reset clock. The
watermark is therefore defined on a separate ``event_time`` column, clamped to at least 1 ms after
the epoch. That column only controls state eviction; results use the original timestamps.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from truthlag.config import Lateness
from truthlag.functions.parsing import parse_json
from truthlag.functions.times import interval, window_end, window_start
from truthlag.operators.matrices import WINDOW_KEYS
from truthlag.operators.records import all_not_null

# The maximum message timestamp. A heartbeat with this value permanently ends the stream.
MAX_EVENT_TIME = "9999-12-31T23:59:59-18:00"

# Name of the boolean JSON field and column that flag a heartbeat.
HEARTBEAT = "heartbeat"


def build_heartbeat_payload(time_field: str, timestamp: Column) -> Column:
    """Build a heartbeat ``payload`` for a topic whose event time is in ``time_field``."""
    return F.to_json(
        F.struct(F.lit(True).alias(HEARTBEAT), timestamp.alias(time_field))
    ).alias("payload")


def mark_heartbeats(messages: DataFrame) -> DataFrame:
    """Add the heartbeat flag column, parsing only the few payloads that contain the field name."""
    is_heartbeat = parse_json("payload", f"{HEARTBEAT} boolean")[HEARTBEAT]
    return messages.withColumn(
        HEARTBEAT, F.when(F.col("payload").contains(HEARTBEAT), is_heartbeat)
    )


def filter_and_watermark(
    records: DataFrame,
    required_cols: Sequence[str],
    lateness: Lateness,
    time_col: str = "time_stamp",
) -> DataFrame:
    """Keep records with non-null required columns and set a watermark that heartbeats also advance."""
    is_complete = all_not_null([name for name in required_cols if name != time_col])
    is_heartbeat = F.col(HEARTBEAT) if HEARTBEAT in records.columns else F.lit(False)
    watermarked = (
        records.filter(f"{time_col} is not null")
        .filter(is_complete | is_heartbeat)
        .withColumn("event_time", _clamp_after_epoch(time_col))
        .withWatermark("event_time", interval(lateness.allowance))
    )
    # Filter through a generator to block predicate pushdown. The optimizer would push a plain
    # filter, and any it infers later, below the watermark, so heartbeats would never advance it.
    record_array = F.when(
        is_complete, F.array(F.struct(*records.drop(HEARTBEAT).columns))
    )
    return watermarked.select(F.inline(record_array), "event_time")


def group_by_tumbling_window(
    records: DataFrame, width: timedelta, *keys: str, time_col: str = "time_stamp"
) -> GroupedData:
    """Group watermarked records by tumbling window. Each group is emitted and evicted on close."""
    event_window = F.window("event_time", interval(width))
    return records.groupBy(
        event_window, window_start(time_col, width), window_end(time_col, width), *keys
    )


def group_by_existing_window(records: DataFrame, *keys: str) -> GroupedData:
    """Like ``group_by_tumbling_window``, for watermarked records that already have window bounds.

    This lets windows of different widths share one scan and one state store. Like ``F.window``,
    it preserves the ``event_time`` metadata that Spark uses to identify the watermark column.
    """
    metadata = records.schema["event_time"].metadata
    windowed = records.withColumn("event_time", _clamp_after_epoch("window_end"))
    return windowed.withMetadata("event_time", metadata).groupBy(
        "event_time", *WINDOW_KEYS, *keys
    )


def _clamp_after_epoch(time_col: str) -> Column:
    return F.expr(f"greatest({time_col}, timestamp_millis(1))")
