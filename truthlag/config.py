"""Job configuration as frozen dataclasses, loaded from JSON and validated on construction."""

import dataclasses
import json
import os
import re
import types
import typing
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from typing import Any, TypeVar

from truthlag.functions.chance import check_probability
from truthlag.functions.metrics import DEFAULT_METRICS, check_metrics
from truthlag.functions.times import (
    ROLLUP_WIDTHS,
    FIVE_MINUTES,
    MINUTE,
    check_widths,
    parse_duration,
)
from truthlag.schemas import FEATURES

# Maximum event-time delay between a sample and its label for the two to be joined.
MAX_LABEL_DELAY = timedelta(seconds=10)

TABLE_FORMATS = frozenset({"json", "orc", "parquet"})
FILE_FORMATS = TABLE_FORMATS | {"csv", "text"}

OUTPUT_MODES = ("append", "update", "complete")
TRIGGER_KINDS = ("processing_time", "available_now", "once")

# Spark options per state store. RocksDB uses local disk: slower, but not limited by heap size.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_PROVIDER_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
STATE_STORES = {
    "heap": {
        f"{_STATE_STORE_PREFIX}.providerClass": f"{_PROVIDER_PACKAGE}.HDFSBackedStateStoreProvider"
    },
    "rocksdb": {
        f"{_STATE_STORE_PREFIX}.providerClass": f"{_PROVIDER_PACKAGE}.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    },
}

Settings = TypeVar("Settings")


class ConfigError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


def _check_choice(setting: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ConfigError(
            f"unknown {setting} {value!r}; choose from {', '.join(choices)}"
        )


@dataclass(frozen=True)
class SessionConfig:
    """Spark session settings: a ``master`` URL or Spark Connect ``remote``, plus Spark options."""

    name: str = "truthlag"
    master: str | None = None
    remote: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.master and self.remote:
            raise ConfigError("give either master or remote, not both")

    def require_classic(self) -> None:
        """Reject Spark Connect, whose clients cannot rename files to publish them atomically."""
        if self.remote:
            raise ConfigError(
                "this job needs a master or spark-submit, not a remote session"
            )


@dataclass(frozen=True)
class Source:
    """A Spark source. Options, such as per-trigger rate limits, are passed to Spark unchanged.

    ``partitions`` repartitions a source with too few partitions before it is decoded.
    """

    format: str
    options: dict = field(default_factory=dict)
    partitions: int | None = None


@dataclass(frozen=True)
class Sink:
    """A Spark sink. ``read_options`` apply when the downstream stage reads its output."""

    format: str
    options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format in FILE_FORMATS and "path" not in self.options:
            raise ConfigError(f"a {self.format} sink needs the option 'path'")
        if self.format == "kafka" and "topic" not in self.options:
            raise ConfigError("a kafka sink needs the option 'topic'")

    @property
    def folder(self) -> str | None:
        """The output path of a file sink, or None for other sinks."""
        return self.options["path"] if self.format in FILE_FORMATS else None

    def as_source(self) -> Source:
        """Return a source config that reads the messages written to this sink."""
        options = dict(self.options)
        if self.folder:
            options["recursiveFileLookup"] = "true"
        if self.format == "kafka":
            options.update(subscribe=options.pop("topic"), startingOffsets="earliest")
        return Source(self.format, {**options, **self.read_options})


@dataclass(frozen=True)
class Table:
    """Path and file format of a table that supports upserts by key."""

    path: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in TABLE_FORMATS:
            raise ConfigError(
                f"a table's format must be one of {', '.join(sorted(TABLE_FORMATS))}"
            )


@dataclass(frozen=True)
class Lateness:
    """How far a record may lag behind the latest event time: clock skew plus network delay."""

    base: timedelta
    network_delay: timedelta = timedelta(0)

    @property
    def allowance(self) -> timedelta:
        return self.base + self.network_delay


RECORD_LATENESS = Lateness(timedelta(seconds=30), timedelta(seconds=10))
NO_LATENESS = Lateness(timedelta(0))


@dataclass(frozen=True)
class Intake:
    """Source and allowed lateness for a stream of sample or label messages."""

    source: Source
    lateness: Lateness = RECORD_LATENESS


@dataclass(frozen=True)
class JoinRule:
    """Maximum label delay and hot keys for the sample-label join.

    A device that repeatedly sends the same message skews the join toward one key. The ids listed
    here are salted across ``salts`` join keys. Buffered records are stored in state under those
    keys, so the salting settings must not change while a stream uses the same checkpoint.
    """

    bound: timedelta = MAX_LABEL_DELAY
    hot_sample_ids: tuple[str, ...] = ()
    hot_label_ids: tuple[str, ...] = ()
    salts: int = 32

    def __post_init__(self) -> None:
        if self.bound < timedelta(0) or self.salts < 1:
            raise ConfigError(
                "the bound must not be negative, and salts must be positive"
            )


@dataclass(frozen=True)
class ModelConfig:
    """The classifier: ``name`` in a ``weights`` table, a pickled ``file`` or a service ``url``."""

    weights: Source | None = None
    name: str = "live"
    file: str | None = None
    url: str | None = None

    def __post_init__(self) -> None:
        if (
            sum(source is not None for source in (self.weights, self.file, self.url))
            != 1
        ):
            raise ConfigError("give exactly one of weights, file and url")


@dataclass(frozen=True)
class Trigger:
    """A stage's micro-batch trigger. Without one, each batch starts as soon as possible.

    ``processing_time`` fires every ``interval``; in JSON, a bare duration is shorthand for it.
    ``available_now`` processes all available data and stops; ``once`` does so in a single batch.
    """

    kind: str = "processing_time"
    interval: timedelta | None = None

    def __post_init__(self) -> None:
        _check_choice("trigger kind", self.kind, TRIGGER_KINDS)
        if self.ends != (self.interval is None):
            raise ConfigError(
                "a processing_time trigger needs an interval, and no other has one"
            )

    @property
    def ends(self) -> bool:
        return self.kind != "processing_time"


@dataclass(frozen=True)
class OutcomeStage:
    """Stage that writes each prediction with its true label."""

    sink: Sink
    trigger: Trigger | None = Trigger(interval=timedelta(seconds=10))


@dataclass(frozen=True)
class MatrixStage:
    """Stage that publishes each batch's partial matrices and commits the batch to the ledger."""

    sink: Sink
    ledger: str
    window: timedelta = MINUTE
    trigger: Trigger | None = Trigger(interval=timedelta(seconds=60))


@dataclass(frozen=True)
class MergeStage:
    """Stage that merges partial matrices into one matrix per longer window.

    With ``output_mode`` append, a window is emitted once, when it closes. After each batch, update
    mode emits the updated windows and complete mode emits all windows. Without ``lateness``, or in
    complete mode, windows never close and no record is considered late.
    The state is small, so this stage needs far fewer ``partitions`` than the session sets for the
    join.
    """

    sink: Sink
    window: timedelta = FIVE_MINUTES
    lateness: Lateness | None = NO_LATENESS
    trigger: Trigger | None = Trigger(interval=timedelta(seconds=70))
    partitions: int | None = None
    output_mode: str = "append"

    def __post_init__(self) -> None:
        _check_choice("output mode", self.output_mode, OUTPUT_MODES)
        if self.output_mode == "append" and self.lateness is None:
            raise ConfigError(
                "without a lateness no window closes, so append publishes nothing"
            )


@dataclass(frozen=True)
class MetricStage:
    """Stage that publishes the selected metrics for each merged matrix."""

    sink: Sink
    names: tuple[str, ...] = DEFAULT_METRICS
    trigger: Trigger | None = Trigger(interval=timedelta(seconds=70))

    def __post_init__(self) -> None:
        check_metrics(self.names)


@dataclass(frozen=True)
class Level:
    """The merge and metric stages for one window width."""

    merge: MergeStage
    metrics: MetricStage


@dataclass(frozen=True)
class MonitorConfig:
    """Streaming monitor configuration; ``checkpoints`` is the stages' checkpoint location."""

    model: ModelConfig
    samples: Intake
    labels: Intake
    outcomes: OutcomeStage
    matrices: MatrixStage
    levels: tuple[Level, ...]
    checkpoints: str
    features: tuple[str, ...] = FEATURES
    join: JoinRule = JoinRule()
    session: SessionConfig = field(default_factory=SessionConfig)

    def __post_init__(self) -> None:
        if not self.levels:
            raise ConfigError("there must be at least one level")
        check_widths(
            [self.matrices.window, *(level.merge.window for level in self.levels)]
        )
        _check_features(self.features)
        self.session.require_classic()


@dataclass(frozen=True)
class BackfillConfig:
    """Configuration for a batch backfill over historical data."""

    model: ModelConfig
    samples: Source
    labels: Source
    outcomes: Table
    matrices: Table
    metrics: Table
    widths: tuple[timedelta, ...] = ROLLUP_WIDTHS
    metric_names: tuple[str, ...] = DEFAULT_METRICS
    features: tuple[str, ...] = FEATURES
    join: JoinRule = JoinRule()
    session: SessionConfig = field(default_factory=SessionConfig)

    def __post_init__(self) -> None:
        check_widths(self.widths)
        check_metrics(self.metric_names)
        _check_features(self.features)
        self.session.require_classic()


@dataclass(frozen=True)
class ReplayConfig:
    """Tuning for replaying stored topics as streams. These settings do not affect results.

    A replay runs at least ``slices`` micro-batches, adding more as needed to limit each partition
    to about ``rows_per_partition`` rows per batch. ``partitions`` defaults to one per core.
    """

    slices: int = 2
    rows_per_partition: int = 250_000
    partitions: int | None = None
    state_store: str = "heap"

    def __post_init__(self) -> None:
        _check_choice("state store", self.state_store, STATE_STORES)
        if min(self.slices, self.rows_per_partition, self.partitions or 1) < 1:
            raise ConfigError("slices, rows and partitions must be positive")


@dataclass(frozen=True)
class ReportConfig:
    """The metrics to report in long format (``long``) and as map columns (``maps``)."""

    long: tuple[str, ...] = DEFAULT_METRICS
    maps: tuple[str, ...] = DEFAULT_METRICS

    def __post_init__(self) -> None:
        check_metrics(self.long)
        check_metrics(self.maps)


@dataclass(frozen=True)
class Faults:
    """Fault injection settings: the probability of dropping a field and the maximum clock skew."""

    loss: float = 0.0
    skew_seconds: int = 0
    seed: int = 0

    def __post_init__(self) -> None:
        check_probability(self.loss)


@dataclass(frozen=True)
class SendConfig:
    """Configuration for sending labelled CSV ``files`` to the monitor as samples and labels."""

    files: str
    samples: Sink
    labels: Sink
    unlabelled_files: Sink = field(default_factory=lambda: Sink("console"))
    separator: str = ","
    target: str = "target"
    faults: Faults = Faults()
    session: SessionConfig = field(default_factory=SessionConfig)

    def __post_init__(self) -> None:
        self.session.require_classic()


def load(
    config_class: type[Settings],
    path: str | Path,
    variables: Mapping[str, str] = os.environ,
) -> Settings:
    """Load a config from a JSON file, substituting ``${variable}`` placeholders in its strings.

    Variables default to the environment, which keeps paths and secrets out of the file.
    """

    def resolve_variable(match: re.Match) -> str:
        if match[1] not in variables:
            raise ConfigError(f"{path} needs the variable {match[1]}")
        return json.dumps(variables[match[1]])[1:-1]

    text = re.sub(
        r"\$\{(\w+)\}", resolve_variable, Path(path).read_text(encoding="utf-8")
    )
    return parse(config_class, json.loads(text))


def parse(
    config_class: type[Settings], document: Any, key_path: str = "config"
) -> Settings:
    """Build a config from decoded JSON. Errors report the setting's path under ``key_path``."""
    if not isinstance(document, dict):
        raise ConfigError(f"{key_path} must be an object")
    fields = {spec.name: spec for spec in dataclasses.fields(config_class)}
    if unknown := sorted(document.keys() - fields.keys()):
        raise ConfigError(f"{key_path} has unknown settings: {', '.join(unknown)}")
    required = (
        name
        for name, spec in fields.items()
        if spec.default is dataclasses.MISSING
        and spec.default_factory is dataclasses.MISSING
    )
    if missing := [name for name in required if name not in document]:
        raise ConfigError(f"{key_path} lacks settings: {', '.join(missing)}")
    values = {
        name: _convert(fields[name].type, value, f"{key_path}.{name}")
        for name, value in document.items()
    }
    try:
        return config_class(**values)
    except ValueError as error:
        raise ConfigError(f"{key_path}: {error}") from error


def _check_features(names: tuple[str, ...]) -> None:
    if not names or len({*names, "id", "time_stamp"}) < len(names) + 2:
        raise ConfigError("features need distinct names other than id and time_stamp")


def _convert(field_type: Any, value: Any, key_path: str) -> Any:
    if isinstance(field_type, types.UnionType):
        return (
            None
            if value is None
            else _convert(typing.get_args(field_type)[0], value, key_path)
        )
    if field_type is Trigger and not isinstance(value, dict):
        value = {"interval": value}
    if dataclasses.is_dataclass(field_type):
        return parse(field_type, value, key_path)
    if typing.get_origin(field_type) is tuple:
        items = _convert(list, value, key_path)
        return tuple(
            _convert(typing.get_args(field_type)[0], item, key_path) for item in items
        )
    if field_type is timedelta:
        try:
            return parse_duration(str(value))
        except ValueError as error:
            raise ConfigError(f"{key_path}: {error}") from error
    if not isinstance(value, int | float if field_type is float else field_type):
        raise ConfigError(f"{key_path} must be of type {field_type.__name__}")
    return value
