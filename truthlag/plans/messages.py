"""Queries that decode, validate and encode the monitor's input and output messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.config import Sink
from truthlag.functions.parsing import class_key, quoted
from truthlag.functions.times import QUARTER_HOUR, window_start
from truthlag.jobs.intake import validate_topic
from truthlag.operators.faults import add_clock_skew
from truthlag.operators.records import count_defects, decode, encode
from truthlag.plans import inputs
from truthlag.schemas import LABEL, RAW_OUTCOME, SAMPLE
from truthlag.session import work_folder, work_sink
from truthlag.sources.tables import read_table
from truthlag.sources.topics import read_published, write_batch


def decode_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode sample messages to 15 columns. Malformed data becomes null; features stay strings."""
    decoded = decode(read_table(spark, data_dir, "sample_messages"), SAMPLE)
    fields = (
        f"{quoted(name)} as {name.lower().replace('.', '_')}" for name in SAMPLE.names
    )
    return decoded.selectExpr("message_id", *fields)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both topics into valid and quarantine tables, and return the quarantined messages."""
    quarantines = []
    for topic, table, schema in zip(
        inputs.TOPIC_NAMES, inputs.FEEDBACK_TABLES, (SAMPLE, LABEL)
    ):
        messages = read_table(spark, data_dir, table)
        folder = work_folder(spark, topic)
        quarantine = validate_topic(messages, schema, folder).quarantine
        quarantines.append(quarantine.select(F.lit(topic).alias("topic"), "*"))
    return DataFrame.union(*quarantines)


def field_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and non-numeric values per producer and sample field."""
    return count_defects(
        read_table(spark, data_dir, "sample_messages"), SAMPLE, by="producer_id"
    )


def encode_outcomes(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Write every outcome as a JSON message to a table sink, then read it back and decode it."""
    sink = sink or work_sink(spark, "outcome-messages")
    outcomes = read_table(spark, data_dir, "outcomes")
    write_batch(outcomes.select("batch_id", encode(*RAW_OUTCOME.names)), sink)
    stored = read_published(spark, sink, "batch_id bigint, payload string")
    return decode(stored, RAW_OUTCOME).select(*stored.columns, *RAW_OUTCOME.names)


def class_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw predictions per 15-minute window by class key, or by error reason if invalid."""
    raw = F.col("prediction")
    is_finite = F.abs(raw) < float("inf")
    reason = (
        F.when(raw.isNull(), "null")
        .when(is_finite, "out_of_range")
        .otherwise("not_finite")
    )
    key = F.coalesce(class_key(raw), reason).alias("class_key")
    outcomes = read_table(spark, data_dir, "outcomes").filter(
        F.col("time_stamp").isNotNull()
    )
    return outcomes.groupBy(window_start("time_stamp", QUARTER_HOUR), key).agg(
        F.count("*").alias("n"),
        F.count_if(is_finite & (raw != F.rint(raw))).alias("fractional"),
    )


def skew_event_times(
    spark: SparkSession, data_dir: str, seconds: int = 15, seed: int = 0
) -> DataFrame:
    """Return valid samples and labels with random clock skew added to their event times."""
    records = inputs.union_topics(spark, data_dir).drop("arrived_at")
    skewed_time = add_clock_skew("time_stamp", ["topic", "message_id"], seconds, seed)
    return records.withColumn("skewed_time", skewed_time)
