"""Replay historical data through streaming jobs with bounded state and no data loss."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from truthlag.config import STATE_STORES, ReplayConfig, Sink, Source
from truthlag.functions.parsing import parse_json, parse_time
from truthlag.functions.times import shift_timestamp
from truthlag.operators.records import with_column_evaluated_once
from truthlag.session import UNSORTED_WRITES, settings, work_folder
from truthlag.sources.files import SharedPath
from truthlag.sources.topics import read_source
from truthlag.streaming.event_time import (
    MAX_EVENT_TIME,
    HEARTBEAT,
    build_heartbeat_payload,
)
from truthlag.streaming.running import (
    NO_DATA_MICRO_BATCHES,
    STATE_PARTITIONS,
    StageRunner,
)

# Watermarks cannot distinguish timestamps at or before the epoch, so those must share a slice.
_MIN_BOUNDARY_MS = 1000

# Idle stages without a trigger would otherwise list their input a hundred times a second, and
# checkpoints that only last for one run do not need checksum files.
_LOW_OVERHEAD_SPARK_CONF = {
    "spark.sql.streaming.pollingDelay": "50ms",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
}


class Replay:
    """Replays recorded topics as streams, with one micro-batch per time slice.

    ``order`` names the timestamp to slice by: a column or, failing that, a JSON payload field.
    When slicing by event time, no record is late, regardless of producer clock skew, and stages
    evict state between slices. When slicing by ``arrived_at``, stages see the same out-of-order
    data as they would have live. Slices have roughly equal row counts unless ``boundaries`` is
    given. ``lead_times`` sets how far ahead of the others a topic arrives. The topics must have
    the same columns, and are copied to the shared folder once.
    """

    def __init__(
        self,
        topics: Mapping[str, DataFrame],
        order: str,
        config: ReplayConfig = ReplayConfig(),
        lead_times: Mapping[str, timedelta] | None = None,
        boundaries: Sequence[datetime] = (),
    ) -> None:
        first_df = next(iter(topics.values()))
        self.spark = first_df.sparkSession
        self._schema = first_df.schema
        self._order = order
        self.folder = work_folder(self.spark, "replay")
        self._root = SharedPath(self.spark, self.folder)
        self.sources = {
            name: Source("parquet", {"path": f"{self.folder}/released/*/topic={name}"})
            for name in topics
        }
        num_partitions = config.partitions or self.spark.sparkContext.defaultParallelism
        self._settings = {
            STATE_PARTITIONS: num_partitions,
            **STATE_STORES[config.state_store],
        }

        timeline = _build_replay_timeline(topics, order, lead_times or {})
        boundaries_ms = [round(boundary.timestamp() * 1000) for boundary in boundaries]
        boundaries_ms = sorted(
            boundaries_ms
            or _compute_slice_boundaries(topics, timeline, config, num_partitions)
        )
        self.slices = self._write_slices(timeline, boundaries_ms, num_partitions)
        self._released = 0

    def stream(self, topic: str) -> DataFrame:
        """Stream a topic's rows, followed by a final heartbeat if the replay is closed."""
        df = read_source(
            self.spark, self.sources[topic], self._schema.toDDL(), streaming=True
        )
        end_marker_dir = self._root / "end"
        end_time = F.col("value")
        end_marker_dir.make_folder()
        typed_columns = [
            end_time.cast("timestamp").alias(self._order),
            F.lit(True).alias(HEARTBEAT),
        ]
        columns = (
            typed_columns
            if self._order in df.columns
            else [build_heartbeat_payload(self._order, end_time)]
        )
        heartbeat = self.spark.readStream.text(end_marker_dir.uri).select(*columns)
        return df.unionByName(heartbeat, allowMissingColumns=True)

    def sink(self, name: str) -> Sink:
        """Return a Parquet sink in the replay's working folder."""
        return Sink("parquet", {"path": f"{self.folder}/{name}"})

    @contextmanager
    def running(self, runner: StageRunner) -> Iterator[StageRunner]:
        """Apply the state store settings, stop the stages on exit, and fail on dropped late rows."""
        with settings(self.spark, self._settings | _LOW_OVERHEAD_SPARK_CONF), runner:
            yield runner
        if runner.dropped_as_late:
            raise RuntimeError(
                f"rows were dropped as late: {dict(runner.dropped_as_late)}"
            )

    def feed(self, runner: StageRunner, num_slices: int | None = None) -> None:
        """Release ``num_slices`` slices (default: all), waiting for the first stage after each.

        Downstream stages run asynchronously, as they do live.
        """
        for slice_id in self.slices[self._released :][:num_slices]:
            partition_dir = f"slice={slice_id}"
            (self._root / "waiting" / partition_dir).rename(
                self._root / "released" / partition_dir
            )
            self._released += 1
            runner.start()
            runner.catch_up(runner.names[0])

    def run(self, writer: DataStreamWriter, close: bool = True) -> None:
        """Replay all slices through one stage. ``close`` is only needed if it buffers output."""
        options = {"stage": {NO_DATA_MICRO_BATCHES: close}}
        runner = StageRunner(
            self.spark, f"{self.folder}/checkpoints", {"stage": writer}, options
        )
        with self.running(runner):
            self.feed(runner)
            if close:
                (self._root / "end.txt").write_bytes(MAX_EVENT_TIME.encode())
                (self._root / "end.txt").rename(self._root / "end" / "end.txt")
            runner.catch_up()

    def _write_slices(
        self, timeline: DataFrame, boundaries_ms: list[int], num_files: int
    ) -> list[int]:
        """Write ``num_files`` files per slice and topic, one per task. Return non-empty slice ids."""
        slice_ids = range(len(boundaries_ms) + 1)
        staging_dir = self._root / "waiting"
        sliced = timeline.withColumn(
            "slice", F.expr(_build_slice_index_sql(boundaries_ms))
        ).drop("_time")
        partition_id = F.col("slice") * num_files + F.pmod(
            F.hash(*self._schema.names), F.lit(num_files)
        )
        writer = sliced.repartitionById(len(slice_ids) * num_files, partition_id).write
        with settings(self.spark, UNSORTED_WRITES):
            writer.partitionBy("slice", "topic").parquet(staging_dir.uri)
        (self._root / "released").make_folder()
        written = set(staging_dir.children())
        return [slice_id for slice_id in slice_ids if f"slice={slice_id}" in written]


def _build_replay_timeline(
    topics: Mapping[str, DataFrame], order: str, lead_times: Mapping[str, timedelta]
) -> DataFrame:
    """Union all topics, tagging each row with its ``topic`` and replay timestamp ``_time``."""
    topic_dfs = []
    for name, df in topics.items():
        timestamp = F.col(order)
        if order not in df.columns:
            df = with_column_evaluated_once(
                df, "_time", parse_json("payload", f"{order} string")[order]
            )
            timestamp = parse_time(F.col("_time"))
        shifted = with_column_evaluated_once(
            df, "_time", shift_timestamp(timestamp, -lead_times.get(name, timedelta(0)))
        )
        topic_dfs.append(shifted.withColumn("topic", F.lit(name)))
    return reduce(DataFrame.unionByName, topic_dfs)


def _compute_slice_boundaries(
    topics: Mapping[str, DataFrame],
    timeline: DataFrame,
    config: ReplayConfig,
    num_partitions: int,
) -> set[int]:
    """Return boundaries, in epoch milliseconds, that split the rows roughly evenly.

    Arrival times are used where available to avoid parsing payloads.
    """
    unparsed = reduce(DataFrame.unionByName, topics.values())
    min_slices = math.ceil(
        unparsed.count() / (num_partitions * config.rows_per_partition)
    )
    num_slices = max(config.slices, min_slices)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    for df, time_column in ((unparsed, "arrived_at"), (timeline, "_time")):
        if probabilities and time_column in df.columns:
            quantiles_expr = F.percentile_approx(
                F.unix_millis(time_column), probabilities, 100 * num_slices
            )
            if quantiles := df.select(quantiles_expr).first()[0]:
                return {max(quantile, _MIN_BOUNDARY_MS) for quantile in quantiles}
    return set()


def _build_slice_index_sql(boundaries_ms: Sequence[int], offset: int = 0) -> str:
    """Build SQL that counts the boundaries up to ``_time`` by binary search (0 if it is null)."""
    if not boundaries_ms:
        return str(offset)
    mid = len(boundaries_ms) // 2
    lower_sql = _build_slice_index_sql(boundaries_ms[:mid], offset)
    upper_sql = _build_slice_index_sql(boundaries_ms[mid + 1 :], offset + mid + 1)
    return (
        f"if(_time >= timestamp_millis({boundaries_ms[mid]}), {upper_sql}, {lower_sql})"
    )
