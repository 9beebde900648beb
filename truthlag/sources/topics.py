"""Readers and writers for JSON message topics, backed by a broker or a directory of files.

Internally, messages use the ``truthlag.schemas.MESSAGES_DDL`` schema, with the JSON string in
``payload``. In broker and text sources and sinks, that column is named ``value``.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from truthlag import schemas
from truthlag.config import FILE_FORMATS, Sink, Source, Trigger
from truthlag.functions.constants import empty_df
from truthlag.functions.times import interval
from truthlag.sources.files import SharedPath

_VALUE_FORMATS = frozenset({"kafka", "text"})
_OFFSET_BITS = 48


def read_source(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read a configured source as a batch or streaming DataFrame."""
    reader = (spark.readStream if streaming else spark.read).options(**source.options)
    df = reader.load(format=source.format, schema=schema)
    return df.repartition(source.partitions) if source.partitions else df


def read_messages(
    spark: SparkSession, source: Source, streaming: bool = False
) -> DataFrame:
    """Read messages from a source. Columns missing from the source are null."""
    needs_schema = source.format in FILE_FORMATS - _VALUE_FORMATS
    schema = schemas.MESSAGES_DDL if needs_schema else None
    return to_messages(read_source(spark, source, schema, streaming))


def to_messages(records: DataFrame) -> DataFrame:
    """Convert broker records or text lines to the message schema."""
    if "payload" in records.columns:
        return records
    message_id, arrived_at = F.lit(None), F.lit(None)
    if {"partition", "offset"} <= set(records.columns):
        message_id = F.shiftleft(
            F.col("partition").cast("bigint"), _OFFSET_BITS
        ) + F.col("offset")
    if "timestamp" in records.columns:
        arrived_at = F.col("timestamp")
    return records.select(
        message_id.cast("bigint").alias("message_id"),
        F.lit(None).cast("bigint").alias("producer_id"),
        arrived_at.cast("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def read_sink_stream(spark: SparkSession, sink: Sink) -> DataFrame:
    """Stream messages from an upstream stage's sink, even if nothing has been written yet."""
    if sink.folder:
        SharedPath(spark, sink.folder).make_folder()
    return read_messages(spark, sink.as_source(), streaming=True)


def read_published(
    spark: SparkSession, sink: Sink, schema: str | None = None
) -> DataFrame:
    """Read a sink's current contents with the given schema, or as messages by default."""
    if sink.folder and not SharedPath(spark, sink.folder).exists():
        return empty_df(spark, schema or schemas.MESSAGES_DDL)
    source = sink.as_source()
    return (
        read_source(spark, source, schema) if schema else read_messages(spark, source)
    )


def read_batch(spark: SparkSession, sink: Sink, batch_id: int | str) -> DataFrame:
    """Read the messages that one batch published to a file sink."""
    options = {**sink.options, "path": get_batch_path(sink, batch_id)}
    return read_published(spark, replace(sink, options=options))


def write_batch(df: DataFrame, sink: Sink) -> None:
    """Append rows to a sink."""
    writer = (
        _format_for_sink(df, sink).write.format(sink.format).options(**sink.options)
    )
    writer.mode("append").save()


def write_stream(
    df: DataFrame,
    sink: Sink,
    trigger: Trigger | None = None,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a stream writer for a sink. The caller sets the checkpoint location and starts it."""
    writer = _create_stream_writer(_format_for_sink(df, sink), trigger, output_mode)
    return writer.format(sink.format).options(**sink.options)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger | None = None,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. A micro-batch may be reprocessed after a failure."""
    return _create_stream_writer(df, trigger, output_mode).foreachBatch(process_batch)


def publish_batch(df: DataFrame, sink: Sink, batch_id: int | str) -> None:
    """Write one batch to a sink, idempotently where the sink allows it.

    File sinks get one atomically committed directory per batch. Broker writes cannot be rolled
    back, so delivery is at-least-once if a batch fails mid-write.
    """
    if not sink.folder:
        write_batch(df, sink)
        return
    batch_dir = SharedPath(df.sparkSession, get_batch_path(sink, batch_id))
    if batch_dir.exists():
        skip_batch(df)
        return
    options = {key: value for key, value in sink.options.items() if key != "path"}
    writer = _format_for_sink(df, sink).write.format(sink.format).options(**options)
    batch_dir.create_atomically(writer.save)


def get_batch_path(sink: Sink, batch_id: int | str) -> str:
    return f"{sink.folder}/batch-{batch_id}"


def skip_batch(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink so stateful operators still commit state."""
    batch_df.write.format("noop").mode("append").save()


def _create_stream_writer(
    df: DataFrame, trigger: Trigger | None, output_mode: str
) -> DataStreamWriter:
    writer = df.writeStream.outputMode(output_mode)
    match trigger:
        case Trigger("processing_time", trigger_interval):
            return writer.trigger(processingTime=interval(trigger_interval))
        case Trigger("available_now"):
            return writer.trigger(availableNow=True)
        case Trigger("once"):
            return writer.trigger(once=True)
    return writer


def _format_for_sink(df: DataFrame, sink: Sink) -> DataFrame:
    if sink.format not in _VALUE_FORMATS:
        return df
    value = F.col("payload") if "payload" in df.columns else F.to_json(F.struct("*"))
    return df.select(value.alias("value"))
