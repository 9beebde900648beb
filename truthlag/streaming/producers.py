"""Per-producer aggregations of the outcome stream: a running confusion matrix and error alarms."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from truthlag.config import RECORD_LATENESS, Lateness, Sink, Trigger
from truthlag.functions.times import MINUTE
from truthlag.operators.matrices import CELL_KEYS
from truthlag.operators.records import OUTCOME_COLUMNS, valid_outcomes, outcome_records
from truthlag.session import cached
from truthlag.sources.keyed_table import KeyedTable
from truthlag.sources.topics import for_each_batch, publish_batch, skip_batch
from truthlag.streaming.event_time import filter_and_watermark, group_by_tumbling_window

ALARM_SCHEMA = "producer_id bigint, window_start timestamp, level bigint, n bigint"

_RUNNING_MATRIX_SCHEMA = (
    "producer_id bigint, actual string, predicted string, n bigint,"
    " first_time timestamp, last_time timestamp"
)
_ALARM_LEVEL_SCHEMA = "producer_id bigint, level bigint, n bigint"


def get_running_matrix_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table written by ``maintain_running_matrix``. It is safe to read at any time."""
    return KeyedTable(
        spark, folder, _RUNNING_MATRIX_SCHEMA, ["producer_id", *CELL_KEYS]
    )


def maintain_running_matrix(
    outcomes: DataFrame, folder: str, trigger: Trigger | None = None
) -> DataStreamWriter:
    """Maintain each producer's all-time confusion matrix, upserting only the changed cells."""
    cells = (
        valid_outcomes(outcomes)
        .groupBy("producer_id", *CELL_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.min("time_stamp").alias("first_time"),
            F.max("time_stamp").alias("last_time"),
        )
    )

    def upsert(changed_cells: DataFrame, batch_id: int) -> None:
        table = get_running_matrix_table(changed_cells.sparkSession, folder)
        if table.has_applied(batch_id):
            skip_batch(changed_cells)
        else:
            table.upsert(changed_cells, batch_id)

    return for_each_batch(cells, upsert, trigger, output_mode="update")


@dataclass(frozen=True)
class AlarmRule:
    """CUSUM alarm settings. Errors raise the level and correct predictions lower it, down to 0."""

    per_wrong: int = 3
    per_correct: int = -1
    threshold: int = 12
    window: timedelta = MINUTE


def raise_error_alarms(
    outcomes: DataFrame,
    sink: Sink,
    state_path: str,
    rule: AlarmRule = AlarmRule(),
    lateness: Lateness = RECORD_LATENESS,
    trigger: Trigger | None = None,
) -> DataStreamWriter:
    """Append an alarm whenever a producer's level reaches the threshold, and reset the level.

    The level must be updated in event-time order, so outcomes are pre-aggregated by producer and
    window. The sequential step then sees one row per closed window, regardless of the producer's
    volume. Levels are saved to ``state_path`` after the alarms are published, so a replayed batch
    produces the same alarms.
    """
    watermarked = filter_and_watermark(
        outcome_records(outcomes), [*OUTCOME_COLUMNS, "producer_id"], lateness
    )
    windows = group_by_tumbling_window(watermarked, rule.window, "producer_id").agg(
        F.expr(
            f"sum(if(actual = predicted, {rule.per_correct}, {rule.per_wrong})) as change"
        ),
        F.expr("count(*) as outcomes"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state_table = KeyedTable(
            batch.sparkSession, state_path, _ALARM_LEVEL_SCHEMA, ["producer_id"]
        )
        if state_table.has_applied(batch_id):
            skip_batch(batch)
            return
        with cached(
            _compute_alarm_levels(batch, state_table.read(), rule.threshold)
        ) as levels:
            if levels.count():
                publish_batch(
                    levels.select("producer_id", F.inline("alarms")), sink, batch_id
                )
                state_table.upsert(levels, batch_id)

    closed_windows = windows.select("producer_id", "window_start", "change", "outcomes")
    return for_each_batch(closed_windows, process_batch, trigger)


def _compute_alarm_levels(
    windows: DataFrame, previous_state: DataFrame, threshold: int
) -> DataFrame:
    """Return each producer's ``level`` and ``n`` after its windows, and any ``alarms`` raised."""
    level_sql = "greatest(0L, so_far.level + step.change)"
    count_sql = "so_far.n + step.outcomes"
    empty_alarms_sql = (
        "cast(array() as array<struct<window_start timestamp, level bigint, n bigint>>)"
    )
    alarm_sql = f"struct(step.window_start, {level_sql} as level, {count_sql} as n)"
    cusum_sql = f"""
        aggregate(
          steps,
          struct(nvl(level, 0L) as level, nvl(n, 0L) as n, {empty_alarms_sql} as alarms),
          (so_far, step) -> if(
            {level_sql} >= {threshold},
            struct(0L as level, 0L as n, array_append(so_far.alarms, {alarm_sql}) as alarms),
            struct({level_sql} as level, {count_sql} as n, so_far.alarms)))"""
    steps = F.expr(
        "sort_array(collect_list(struct(window_start, change, outcomes))) as steps"
    )
    histories = (
        windows.groupBy("producer_id")
        .agg(steps)
        .join(previous_state, "producer_id", "left")
    )
    return histories.selectExpr("producer_id", f"inline(array({cusum_sql}))")
