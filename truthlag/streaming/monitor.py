"""The end-to-end monitoring pipeline: streaming queries connected by topics.

    samples ─ score ─┐                               ┌─ merged matrices ─ metrics
                     ├─ outcomes ─ partial matrices ─┤
    labels ──────────┘                 └─ ledger     └─ the same for each further level

Every intermediate topic is available to other consumers, and every query has its own trigger and
checkpoint. Partial matrices that other deployments write to the same topic are merged as well.
"""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from truthlag.config import MonitorConfig
from truthlag.functions.constants import single_row_df
from truthlag.operators.records import decode
from truthlag.schemas import OUTCOME
from truthlag.sources.topics import read_sink_stream, publish_batch
from truthlag.streaming import stages
from truthlag.streaming.event_time import MAX_EVENT_TIME, build_heartbeat_payload
from truthlag.streaming.running import (
    NO_DATA_MICRO_BATCHES,
    STATE_PARTITIONS,
    StageRunner,
)


class Monitor(StageRunner):
    """Runs all configured stages via ``run`` or ``run_once``, resuming from their checkpoints."""

    def __init__(self, spark: SparkSession, config: MonitorConfig) -> None:
        stored_outcomes = decode(read_sink_stream(spark, config.outcomes.sink), OUTCOME)
        writers = {
            "outcomes": stages.store_outcomes(
                stages.read_outcomes(spark, config), config.outcomes
            ),
            "matrices": stages.publish_matrices(stored_outcomes, config.matrices),
        }
        triggers = {
            "outcomes": config.outcomes.trigger,
            "matrices": config.matrices.trigger,
        }
        options = {"outcomes": {NO_DATA_MICRO_BATCHES: False}}
        for level in config.levels:
            width = f"{level.merge.window.total_seconds():.10g}s"
            merge_stage = f"merge-{width}"
            metrics_stage = f"metrics-{width}"
            partial = read_sink_stream(spark, config.matrices.sink)
            merged = read_sink_stream(spark, level.merge.sink)
            cells_path = f"{config.checkpoints}/cells-{width}"
            writers[merge_stage] = stages.merge_matrices(
                partial, level.merge, cells_path
            )
            writers[metrics_stage] = stages.publish_metrics(merged, level.metrics)
            triggers |= {
                merge_stage: level.merge.trigger,
                metrics_stage: level.metrics.trigger,
            }
            if level.merge.partitions:
                options[merge_stage] = options[metrics_stage] = {
                    STATE_PARTITIONS: level.merge.partitions
                }
        terminating_stages = [
            name for name, trigger in triggers.items() if trigger and trigger.ends
        ]
        super().__init__(
            spark, config.checkpoints, writers, options, terminating_stages
        )
        self._partial_matrices = config.matrices.sink

    def close_windows(self, cutoff: str = MAX_EVENT_TIME) -> None:
        """Publish the windows that end by ``cutoff``, once the input is idle.

        Outcomes that arrive for those windows afterwards are treated as late.
        """
        is_running = any(query.isActive for query in self.queries.values())
        process_available = self.catch_up if is_running else self.run_once
        process_available(*self.names[:2])
        heartbeat = single_row_df(self.spark).select(
            build_heartbeat_payload("window_start", F.lit(cutoff))
        )
        publish_batch(
            heartbeat, self._partial_matrices, f"heartbeat-{uuid.uuid4().hex}"
        )
        process_available(*self.names[2:])
