"""Streaming jobs that complement the monitor, each replaying the stored topics to completion.

``replay`` sets the number of micro-batches the input is split into and does not affect results.
"""

from pyspark.sql import DataFrame, SparkSession

from truthlag.config import ReplayConfig
from truthlag.functions.times import FIVE_MINUTES, MINUTE, QUARTER_HOUR
from truthlag.plans import inputs
from truthlag.plans.inputs import FEEDBACK_TABLES
from truthlag.plans.monitor import SCORED_COLUMNS
from truthlag.sources.topics import read_published, write_stream
from truthlag.streaming import labels, producers, stages, windows
from truthlag.streaming.learning import OnlineLearner
from truthlag.streaming.replay import Replay

_CASCADE_SCHEMA = (
    "width_minutes int, window_start timestamp, class_key string,"
    " tp bigint, fp bigint, fn bigint, f1 double"
)


def stream_cascade_metrics(
    spark: SparkSession, data_dir: str, replay: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Compute per-class counts and F1 over 1-, 5- and 15-minute windows of one outcome stream."""
    replayer = inputs.build_replay(spark, data_dir, ["outcomes"], "time_stamp", replay)
    sink = replayer.sink("cascade")
    replayer.run(
        windows.publish_multi_window_metrics(replayer.stream("outcomes"), sink)
    )
    return read_published(spark, sink, _CASCADE_SCHEMA)


def stream_sliding_accuracy(
    spark: SparkSession, data_dir: str, replay: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Compute accuracy from streamed partial matrices over 15-minute windows sliding by a minute."""
    replayer = inputs.build_replay(
        spark, data_dir, ["matrix_messages"], "window_start", replay
    )
    accuracy = windows.sliding_accuracy(
        replayer.stream("matrix_messages"), QUARTER_HOUR, MINUTE
    )
    return _run_append_stream(replayer, accuracy)


def stream_deduplicated_cells(
    spark: SparkSession, data_dir: str, replay: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Compute 5-minute confusion matrix cells after deduplicating resent messages."""
    replayer = inputs.build_replay(
        spark, data_dir, FEEDBACK_TABLES, "time_stamp", replay
    )
    streams = map(replayer.stream, FEEDBACK_TABLES)
    model = inputs.model(spark, data_dir)
    join_rule = inputs.load_salted_rule(spark, data_dir)
    cells = windows.deduplicated_cells(*streams, model, FIVE_MINUTES, join_rule)
    return _run_append_stream(replayer, cells.drop("window_end"))


def stream_unlabelled_samples(
    spark: SparkSession, data_dir: str, replay: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Return the scored samples whose label did not arrive in time, for follow-up."""
    replayer = inputs.build_replay(
        spark, data_dir, FEEDBACK_TABLES, "time_stamp", replay
    )
    sample_messages, label_messages = map(replayer.stream, FEEDBACK_TABLES)
    unlabelled = labels.find_unlabelled_samples(
        stages.scored_stream(sample_messages, inputs.model(spark, data_dir)),
        stages.label_stream(label_messages),
        inputs.load_salted_rule(spark, data_dir),
    )
    return _run_append_stream(replayer, unlabelled.select(*SCORED_COLUMNS))


def stream_new_classes(
    spark: SparkSession, data_dir: str, replay: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Report each true label on first arrival, and whether it is a class of the live model."""
    replayer = inputs.build_replay(
        spark, data_dir, ["label_messages"], "arrived_at", replay
    )
    known_classes = inputs.model(spark, data_dir).classes
    sink = replayer.sink("notices")
    writer = labels.publish_new_class_notices(
        replayer.stream("label_messages"), known_classes, sink
    )
    replayer.run(writer, close=False)
    return read_published(spark, sink, labels.NEW_CLASS_NOTICE_SCHEMA)


def stream_late_labels(
    spark: SparkSession, data_dir: str, replay: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Route on-time and late labels to separate sinks, and return the late labels."""
    replayer = inputs.build_replay(
        spark, data_dir, ["label_messages"], "arrived_at", replay
    )
    on_time_sink = replayer.sink("timely")
    late_sink = replayer.sink("late")
    state_dir = f"{replayer.folder}/state"
    writer = labels.route_late_labels(
        replayer.stream("label_messages"), on_time_sink, late_sink, state_dir
    )
    replayer.run(writer, close=False)
    return read_published(spark, late_sink, labels.ROUTED_LABEL_SCHEMA)


def stream_running_matrix(
    spark: SparkSession, data_dir: str, replay: ReplayConfig = ReplayConfig(slices=3)
) -> DataFrame:
    """Maintain a cumulative confusion matrix per producer and return the final table."""
    replayer = inputs.build_replay(spark, data_dir, ["outcomes"], "time_stamp", replay)
    table_dir = f"{replayer.folder}/cells"
    replayer.run(
        producers.maintain_running_matrix(replayer.stream("outcomes"), table_dir),
        close=False,
    )
    return producers.get_running_matrix_table(spark, table_dir).read()


def stream_error_alarms(
    spark: SparkSession, data_dir: str, replay: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Return the alarms raised when a producer's errors accumulate over successive minutes."""
    replayer = inputs.build_replay(spark, data_dir, ["outcomes"], "time_stamp", replay)
    sink = replayer.sink("alarms")
    state_dir = f"{replayer.folder}/levels"
    replayer.run(
        producers.raise_error_alarms(replayer.stream("outcomes"), sink, state_dir)
    )
    return read_published(spark, sink, producers.ALARM_SCHEMA)


def online_learning(
    spark: SparkSession, data_dir: str, replay: ReplayConfig = ReplayConfig()
) -> DataFrame:
    """Compare the live model in each 15-minute window with one trained on all earlier windows."""
    replayer = inputs.build_replay(
        spark, data_dir, FEEDBACK_TABLES, "time_stamp", replay
    )
    learner = OnlineLearner(
        spark,
        inputs.model(spark, data_dir),
        f"{replayer.folder}/learner",
        join=inputs.load_salted_rule(spark, data_dir),
    )
    replayer.run(learner.writer(*map(replayer.stream, FEEDBACK_TABLES)), close=False)
    learner.finish()
    return learner.results()


def _run_append_stream(replayer: Replay, df: DataFrame) -> DataFrame:
    sink = replayer.sink("rows")
    replayer.run(write_stream(df, sink))
    return read_published(replayer.spark, sink, df.schema.toDDL())
