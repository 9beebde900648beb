"""Ingestion jobs that validate stored messages and publish datasets as messages."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from truthlag.config import Faults, SendConfig, Sink
from truthlag.functions.parsing import quoted
from truthlag.operators.datasets import file_headers, split_into_messages
from truthlag.operators.records import validate_messages
from truthlag.session import UNSORTED_WRITES, cached, settings, materialize_as_parquet
from truthlag.sources.lines import read_lines
from truthlag.sources.topics import write_batch

log = logging.getLogger(__name__)

_ENVELOPE_COLUMNS = ("message_id", "producer_id", "arrived_at")
_QUARANTINE_COLUMNS = ("message_id", "reason", "bad_fields", "payload")


class ValidatedTopic(NamedTuple):
    """A topic's valid records, and its quarantined messages with payload and rejection reason."""

    clean: DataFrame
    quarantine: DataFrame


def validate_topic(
    messages: DataFrame, schema: StructType, folder: str
) -> ValidatedTopic:
    """Split a topic into the ``table=clean`` and ``table=quarantine`` partitions of a new folder.

    A single partitioned write produces both, so messages are decoded once without caching.
    """
    validated = validate_messages(messages, schema).withColumns(
        {
            "table": F.expr("if(reason is null, 'clean', 'quarantine')"),
            "payload": F.expr("if(reason is null, null, payload)"),
        }
    )
    with settings(messages.sparkSession, UNSORTED_WRITES):
        validated.write.partitionBy("table").parquet(folder)
    stored = messages.sparkSession.read.schema(validated.schema).parquet(folder)
    return ValidatedTopic(
        stored.filter("`table` = 'clean'").select(
            *_ENVELOPE_COLUMNS, *map(quoted, schema.names)
        ),
        stored.filter("`table` = 'quarantine'").select(*_QUARANTINE_COLUMNS),
    )


def send_files(
    spark: SparkSession, config: SendConfig, now: datetime | None = None
) -> DataFrame:
    """Publish CSV lines as a live device would, timestamping labels with the device's clock."""
    return send_dataset(
        read_lines(spark, config.files),
        config.samples,
        config.labels,
        config.unlabelled_files,
        config.separator,
        config.target,
        config.faults,
        now,
        label_now=True,
    )


def send_dataset(
    lines: DataFrame,
    samples: Sink,
    labels: Sink,
    unlabelled_files: Sink,
    separator: str = ",",
    target: str = "target",
    faults: Faults = Faults(),
    now: datetime | None = None,
    label_now: bool = False,
) -> DataFrame:
    """Write a sample and a label message for each line of the labelled files, and return them.

    Files without the target column are skipped and reported to the ``unlabelled_files`` sink.
    """
    unlabelled_headers = file_headers(lines, separator).filter(
        ~F.array_contains("names", target)
    )
    with cached(unlabelled_headers.select("file_id", "header")) as skipped_files:
        if skipped_count := skipped_files.count():
            log.warning(
                "%d files have no column %r and were not sent", skipped_count, target
            )
            write_batch(skipped_files, unlabelled_files)
    messages = materialize_as_parquet(
        split_into_messages(lines, separator, target, faults, now, label_now)
    )
    write_batch(messages.select(F.col("sample_payload").alias("payload")), samples)
    write_batch(messages.select(F.col("label_payload").alias("payload")), labels)
    return messages
