"""Incremental hourly loads of partial matrices into a cell table. Late data updates old windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.functions.constants import single_row_df
from truthlag.functions.times import HOUR, QUARTER_HOUR, window_start
from truthlag.operators.matrices import CELL_KEYS, merge_cells, message_cells
from truthlag.session import collect_at_most, materialize
from truthlag.sources.keyed_table import KeyedTable

_KEYS = ["window_start", *CELL_KEYS]
_ROW_SCHEMA = (
    "hour bigint, window_start timestamp, actual string, predicted string, n bigint,"
    " loads bigint, last_load timestamp"
)
_MAX_LOADS = 1_000_000


class CellTable(KeyedTable):
    """Merged matrix cells and their load history, stored together so both commit atomically.

    Rows with a null ``hour`` are the merged cells. The other rows hold that hour's contribution to
    a cell or, if the cell keys are null, the number of messages applied for that hour.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, _ROW_SCHEMA, ["hour", *_KEYS])

    def cells(self) -> DataFrame:
        return self.read().filter("hour is null").drop("hour")

    def loads(self) -> DataFrame:
        """Return each applied ``load`` with its ``messages`` count."""
        load_records = self.read().filter("window_start is null")
        return load_records.selectExpr(
            "timestamp_micros(hour) as load", "n as messages"
        )


def apply_loads(
    messages: DataFrame, table: CellTable, width: timedelta = QUARTER_HOUR
) -> int:
    """Merge each pending arrival hour into the table in order, and return the number of loads.

    ``messages`` may cover any hours, but must cover each from its start. A skipped hour is applied
    when it appears in the input, and an hour with new messages adds only the delta. Each load
    commits one atomic version, so the next run resumes after an interruption. All pending messages
    are decoded and aggregated in one pass, and each load rewrites only the cells it affects.
    """
    hour = F.unix_micros(window_start("arrived_at", HOUR)).alias("hour")
    applied_loads = table.loads().selectExpr("unix_micros(load) as hour", "messages")
    hourly_counts = messages.groupBy(hour).count().join(applied_loads, "hour", "left")
    pending_hours = hourly_counts.filter("count > nvl(messages, 0)").select(
        "hour", "count"
    )
    pending_loads = dict(
        collect_at_most(pending_hours, _MAX_LOADS, "hourly loads at once")
    )
    if not pending_loads:
        return 0

    recent_messages = messages.filter(
        f"arrived_at >= timestamp_micros({min(pending_loads)})"
    ).select("*", hour)
    cells = message_cells(
        recent_messages.filter(F.col("hour").isin(*pending_loads))
    ).filter("n > 0")
    previous_counts = table.read().selectExpr("hour", *_KEYS, "n as earlier")
    hourly_cells = merge_cells(cells, width, by=["hour"]).join(
        previous_counts, ["hour", *_KEYS], "left"
    )
    pending_cells = materialize(hourly_cells.filter("n > nvl(earlier, 0)"))
    min_window_by_hour = dict(
        pending_cells.groupBy("hour")
        .agg(F.unix_micros(F.min("window_start")))
        .collect()
    )
    for start, count in sorted(pending_loads.items()):
        updates = pending_cells.filter(F.col("hour") == start)
        existing = table.cells().filter(
            f"window_start >= timestamp_micros({min_window_by_hour.get(start, start)})"
        )
        load_record = single_row_df(messages.sparkSession).selectExpr(
            f"{start}L as hour", f"{count}L as n"
        )
        changes = _changed_cells(existing, updates).unionByName(
            updates, allowMissingColumns=True
        )
        table.upsert(changes.unionByName(load_record, allowMissingColumns=True))
    return len(pending_loads)


def _changed_cells(existing: DataFrame, updates: DataFrame) -> DataFrame:
    delta_exprs = "n - nvl(earlier, 0)", "bigint(earlier is null)"
    deltas = updates.selectExpr(*_KEYS, *delta_exprs, "timestamp_micros(hour)", "true")
    combined = existing.selectExpr("*", "false as is_new").union(deltas)
    aggs = (
        "sum(n) as n",
        "sum(loads) as loads",
        "max(last_load) as last_load",
        "any(is_new) as hit",
    )
    return combined.groupBy(*_KEYS).agg(*map(F.expr, aggs)).filter("hit")
