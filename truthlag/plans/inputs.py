"""Validated inputs shared by the built-in queries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from truthlag.config import JoinRule, ReplayConfig
from truthlag.models import predict
from truthlag.models.linear import LinearModel, load_models
from truthlag.operators.datasets import usable_rows
from truthlag.operators.feedback import count_pairs
from truthlag.operators.matrices import count_cells, merge_cells, message_cells
from truthlag.operators.records import (
    valid_outcomes,
    decode,
    valid_labels,
    valid_samples,
)
from truthlag.operators.slots import salt_hot_ids
from truthlag.schemas import LABEL
from truthlag.session import materialize_as_parquet
from truthlag.sources.tables import read_table
from truthlag.streaming.replay import Replay

LIVE, CANDIDATE = "live", "candidate"
TOPIC_NAMES = ("samples", "labels")
FEEDBACK_TABLES = ("sample_messages", "label_messages")


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_samples(read_table(spark, data_dir, "sample_messages"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_labels(read_table(spark, data_dir, "label_messages"))


def union_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union valid samples and labels on their common columns, tagged by ``topic``."""
    common_cols = "message_id", "arrived_at", "id", "time_stamp"
    samples_df, labels_df = (
        read_records(spark, data_dir).select(F.lit(topic).alias("topic"), *common_cols)
        for topic, read_records in zip(TOPIC_NAMES, (samples, labels))
    )
    return samples_df.union(labels_df)


def read_models(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, LinearModel]:
    return load_models(read_table(spark, data_dir, "model_weights"), names)


def model(spark: SparkSession, data_dir: str, name: str = LIVE) -> LinearModel:
    return read_models(spark, data_dir, name)[name]


def scored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict(samples(spark, data_dir), model(spark, data_dir))


def materialize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the valid samples so that a query that reuses them decodes them only once."""
    return materialize_as_parquet(
        samples(spark, data_dir).drop("producer_id", "arrived_at")
    )


def examples(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return a dataset folder's usable rows, with the target as ``true_label``."""
    rows = usable_rows(read_table(spark, data_dir, "dataset_lines"), folder)
    return rows.withColumn("true_label", F.col("target"))


def outcome_cells(
    spark: SparkSession, data_dir: str, width: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    return count_cells(
        valid_outcomes(read_table(spark, data_dir, "outcomes")), width, by
    )


def merged_cells(spark: SparkSession, data_dir: str, width: timedelta) -> DataFrame:
    return merge_cells(
        message_cells(read_table(spark, data_dir, "matrix_messages")), width
    )


def rollup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup matrix cells, partitioned by message id to avoid later shuffles on it."""
    messages = read_table(spark, data_dir, "rollup_messages", spread=False)
    return message_cells(messages.repartition("message_id"))


def pairs_with_features(
    spark: SparkSession, data_dir: str, records: DataFrame
) -> DataFrame:
    """Count the sample-label pairs for the valid samples in ``records``, keeping their features."""
    return count_pairs(
        records,
        labels(spark, data_dir),
        ["features"],
        load_salted_rule(spark, data_dir),
    )


def build_replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    order: str,
    config: ReplayConfig,
) -> Replay:
    return Replay(
        {table: read_table(spark, data_dir, table) for table in tables}, order, config
    )


def load_salted_rule(
    spark: SparkSession, data_dir: str, rule: JoinRule = JoinRule()
) -> JoinRule:
    return salt_rule_from_messages(
        rule, *(read_table(spark, data_dir, table) for table in FEEDBACK_TABLES)
    )


def salt_rule_from_messages(
    rule: JoinRule, sample_messages: DataFrame, label_messages: DataFrame
) -> JoinRule:
    """Detect hot ids in one pass over all messages and return a join config that salts them."""
    key_schema = StructType([LABEL["id"], LABEL["time_stamp"]])
    num_partitions = int(
        sample_messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    records = decode(sample_messages, key_schema), decode(label_messages, key_schema)
    return salt_hot_ids(rule, *records, tasks=max(rule.salts, num_partitions))
