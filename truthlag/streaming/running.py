"""Run multiple streaming queries as a single job that fails and stops as a unit."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from truthlag.session import settings

log = logging.getLogger(__name__)

# The number of state partitions is fixed when a query first starts.
STATE_PARTITIONS = "spark.sql.shuffle.partitions"

# Whether a watermark advance triggers a micro-batch without new input. Only needed for windows.
NO_DATA_MICRO_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

_POLL_SECONDS = 0.2
_REPORT_SECONDS = 30


class StageFailure(RuntimeError):
    """Raised when a stage terminates with an error."""


class StageRunner:
    """Runs named stages in data flow order, each with its own checkpoint under ``checkpoint_dir``.

    ``options`` holds per-stage Spark settings, and ``terminating_stages`` names the stages with a
    self-terminating trigger. When used as a context manager, it always stops all stages on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        writers: Mapping[str, DataStreamWriter],
        options: Mapping[str, Mapping[str, object]] | None = None,
        terminating_stages: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.checkpoints = checkpoint_dir
        self.names = tuple(writers)
        self.queries: dict[str, StreamingQuery] = {}
        self.dropped_as_late: Counter[str] = Counter()
        self._writers = {
            name: writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
            for name, writer in writers.items()
        }
        self._options = options or {}
        self._ending = terminating_stages
        self._reported_batch: dict[str, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def stop(self, grace_seconds: float = 0) -> None:
        """Stop all stages. A batch still running after the grace period is rerun on restart."""
        deadline = time.monotonic() + grace_seconds
        for query in list(self.queries.values()):
            while time.monotonic() < deadline and query.status["isTriggerActive"]:
                time.sleep(_POLL_SECONDS)
            query.stop()

    def run(self, grace_seconds: float = 25) -> None:
        """Run the stages on their triggers until one stops or fails, or the process is terminated.

        A stage with a self-terminating trigger completes before the next stage starts.
        """
        try:
            queries = []
            for name in self.names:
                if name in self._ending:
                    self._wait(name, self._start(name).awaitTermination)
                else:
                    queries.append(self._start(name))
            next_report = time.monotonic()
            while queries and all(query.isActive for query in queries):
                if time.monotonic() >= next_report:
                    self._report_late_rows(*self.queries)
                    next_report += _REPORT_SECONDS
                time.sleep(_POLL_SECONDS)
            self._raise_if_failed()
        finally:
            self.stop(grace_seconds)

    def run_once(self, *names: str) -> None:
        """Run the named stages (default: all) sequentially over the available data.

        Each stage then terminates without waiting for its trigger, which suits scheduled jobs.
        """
        with self:
            for name in names or self._writers:
                self._writers[name].trigger(availableNow=True)
                self._wait(name, self._start(name).awaitTermination)

    def start(self) -> None:
        """Start the stages that have not been started yet."""
        for name in self.names:
            if name not in self.queries:
                self._start(name)

    def catch_up(self, *names: str) -> None:
        """Block until the named stages (default: all) are started and idle. They keep running."""
        for name in names or self._writers:
            query = self.queries.get(name) or self._start(name)
            self._wait(name, query.processAllAvailable)

    def _start(self, name: str) -> StreamingQuery:
        with settings(self.spark, self._options.get(name, {})):
            self.queries[name] = self._writers[name].start()
        return self.queries[name]

    def _wait(self, name: str, wait_fn: Callable[[], object]) -> None:
        try:
            wait_fn()
        except StreamingQueryException:
            self._raise_if_failed()
            raise
        self._report_late_rows(name)

    def _raise_if_failed(self) -> None:
        for name, query in self.queries.items():
            if error := query.exception():
                log.error("stage %s failed, stopping all stages: %s", name, error)
                raise StageFailure(f"stage {name} failed") from error

    def _report_late_rows(self, *names: str) -> None:
        for name in names:
            for progress in self.queries[name].recentProgress:
                batch_id = progress.batchId
                num_dropped = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                if num_dropped and batch_id > self._reported_batch.get(name, -1):
                    log.warning(
                        "stage %s dropped %d late rows in batch %d",
                        name,
                        num_dropped,
                        batch_id,
                    )
                    self.dropped_as_late[name] += num_dropped
                    self._reported_batch[name] = batch_id
