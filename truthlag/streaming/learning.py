"""Online learning from the feedback stream, with test-then-train evaluation of each window."""

import json
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from truthlag.config import RECORD_LATENESS, JoinRule, Lateness, Sink, Trigger
from truthlag.functions.constants import single_row_df
from truthlag.functions.counting import is_correct
from truthlag.functions.times import QUARTER_HOUR, to_micros, window_start
from truthlag.models import predict
from truthlag.models.discriminant import Moments, compute_group_moments
from truthlag.models.linear import LinearModel, prediction_by_key
from truthlag.operators.feedback import join_labels
from truthlag.session import collect_at_most
from truthlag.sources.keyed_table import KeyedTable
from truthlag.sources.topics import (
    get_batch_path,
    for_each_batch,
    publish_batch,
    read_published,
    skip_batch,
)
from truthlag.streaming.stages import label_stream, sample_stream

_PAIR_SCHEMA = "window bigint, at bigint, features array<double>, true_label string"
_RESULT_SCHEMA = (
    "window_start timestamp, pairs bigint, live_correct bigint, online_correct bigint"
)
_BEFORE_ALL, _AFTER_ALL = -(2**62), 2**62
_MAX_WINDOWS = 1_000_000
_WINDOWS_PER_CHUNK = 200


@dataclass
class _Progress:
    """Learner state saved after each batch. Timestamps are microseconds since the epoch."""

    model: LinearModel
    moments: Moments = field(default_factory=Moments)
    examples: float = 0.0
    learned_until: int = _BEFORE_ALL
    newest_by_open_batch: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "_Progress":
        state = json.loads(text)
        model = state.pop("model")
        moments = state.pop("moments")
        means = {label: np.array(mean) for label, mean in moments["means"].items()}
        intercepts = np.array(model["intercepts"])
        weights = np.array(model["weights"])
        return cls(
            LinearModel(tuple(model["classes"]), intercepts, weights),
            Moments(moments["counts"], means, np.array(moments["scatter"])),
            **state,
        )


@dataclass
class OnlineLearner:
    """Test-then-train evaluation of a linear model initialised from the deployed model.

    Sample-label pairs are buffered in ``folder`` until their window closes, including the allowed
    lateness. The model is evaluated on each window before that window is added to its class
    moments, which decay by a factor of ``memory`` per window. The learned weights replace the
    deployed weights after ``warm_up`` pairs. Because moments are additive, the windows closed by
    a batch share their scans of the pairs.
    """

    spark: SparkSession
    deployed: LinearModel
    folder: str
    width: timedelta = QUARTER_HOUR
    memory: float = 0.8
    warm_up: int = 40
    join: JoinRule = JoinRule()
    lateness: Lateness = RECORD_LATENESS

    def writer(
        self,
        sample_messages: DataFrame,
        label_messages: DataFrame,
        trigger: Trigger | None = None,
    ) -> DataStreamWriter:
        samples = sample_stream(sample_messages, self.lateness)
        labels = label_stream(label_messages, self.lateness)
        pairs = join_labels(samples, labels, self.join).select(
            F.unix_micros(window_start("time_stamp", self.width)).alias("window"),
            F.unix_micros("time_stamp").alias("at"),
            "features",
            "true_label",
        )
        return for_each_batch(pairs, self._take_batch, trigger)

    def finish(self) -> None:
        """Flush the remaining windows once the stream has permanently ended."""
        progress = self._load()
        self._learn(progress, _AFTER_ALL)
        self._save(progress, None)

    def model(self) -> LinearModel:
        """Return the model as of the last saved batch."""
        return self._load().model

    def results(self) -> DataFrame:
        """Return the pair count and each model's correct prediction count per closed window."""
        return read_published(self.spark, self._sink("results"), _RESULT_SCHEMA)

    def _take_batch(self, pairs: DataFrame, batch_id: int) -> None:
        if self._saved().has_applied(batch_id):
            skip_batch(pairs)
            return
        progress = self._load()
        publish_batch(pairs, self._sink("pairs"), batch_id)
        max_event_time = self._read_pairs([batch_id]).agg(F.max("at")).first()[0]
        if max_event_time is not None:
            progress.newest_by_open_batch[str(batch_id)] = max_event_time
            watermark = max_event_time - to_micros(
                self.join.bound + self.lateness.allowance
            )
            self._learn(progress, watermark - watermark % to_micros(self.width))
        self._save(progress, batch_id)

    def _learn(self, progress: _Progress, cutoff: int) -> None:
        """Evaluate and then train on the unprocessed windows before ``cutoff``."""
        open_batches = progress.newest_by_open_batch
        if cutoff <= progress.learned_until or not open_batches:
            return
        is_ready = F.col("window").between(progress.learned_until, cutoff - 1)
        ready_pairs = self._read_pairs(list(open_batches)).filter(is_ready)
        windows = sorted(
            collect_at_most(
                ready_pairs.select("window").distinct(), _MAX_WINDOWS, "windows"
            )
        )
        for chunk in batched((row.window for row in windows), _WINDOWS_PER_CHUNK):
            pairs = ready_pairs.filter(F.col("window").between(chunk[0], chunk[-1]))
            models = self._models_before_each_window(progress, pairs)
            publish_batch(self._test(pairs, models), self._sink("results"), chunk[0])
        progress.learned_until = cutoff
        progress.newest_by_open_batch = {
            batch_id: ts for batch_id, ts in open_batches.items() if ts >= cutoff
        }

    def _models_before_each_window(
        self, progress: _Progress, pairs: DataFrame
    ) -> dict[int, LinearModel]:
        """Train on the windows in order and return the model as of the start of each."""
        models = {}
        for window, moments in sorted(
            compute_group_moments(pairs, F.col("window")).items()
        ):
            models[window] = progress.model
            progress.moments.fade(self.memory)
            progress.moments.add(moments)
            progress.examples += sum(moments.counts.values())
            if progress.examples >= self.warm_up:
                progress.model = progress.moments.classifier()
        return models

    def _test(self, pairs: DataFrame, models: dict[int, LinearModel]) -> DataFrame:
        online_prediction = prediction_by_key(F.col("window"), models)
        scored = predict(pairs, self.deployed).withColumn("online", online_prediction)
        return scored.groupBy(F.timestamp_micros("window").alias("window_start")).agg(
            F.count("*").alias("pairs"),
            F.count_if(is_correct()).alias("live_correct"),
            F.count_if(is_correct("online")).alias("online_correct"),
        )

    def _sink(self, name: str) -> Sink:
        return Sink("parquet", {"path": f"{self.folder}/{name}"})

    def _read_pairs(self, batch_ids: list[int | str]) -> DataFrame:
        paths = (
            get_batch_path(self._sink("pairs"), batch_id) for batch_id in batch_ids
        )
        return self.spark.read.schema(_PAIR_SCHEMA).parquet(*paths)

    def _saved(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/progress", "progress string", [])

    def _load(self) -> _Progress:
        row = self._saved().read().first()
        return _Progress.from_json(row.progress) if row else _Progress(self.deployed)

    def _save(self, progress: _Progress, batch_id: int | None) -> None:
        progress_df = single_row_df(self.spark).select(
            F.lit(progress.to_json()).alias("progress")
        )
        self._saved().replace(progress_df, batch_id)
