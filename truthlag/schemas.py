"""Schemas for the JSON messages and stored tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Default feature names as they appear in message payloads, in the order that models expect.
FEATURES = (
    "Alcohol",
    "Malic.acid",
    "Ash",
    "Acl",
    "Mg",
    "Phenols",
    "Flavanoids",
    "Nonflavanoid.phenols",
    "Proanth",
    "Color.int",
    "Hue",
    "OD",
    "Proline",
)


def sample_schema(features: Sequence[str]) -> StructType:
    return StructType(
        [
            StructField("id", StringType()),
            *(StructField(feature, StringType()) for feature in features),
            StructField("time_stamp", TimestampType()),
        ]
    )


SAMPLE = sample_schema(FEATURES)

LABEL = StructType(
    [
        StructField("id", StringType()),
        StructField("true_label", StringType()),
        StructField("time_stamp", TimestampType()),
    ]
)

# An outcome whose prediction is a class label, as written by the monitor.
OUTCOME = StructType(
    [
        StructField("time_stamp", TimestampType()),
        StructField("prediction", StringType()),
        StructField("true_label", StringType()),
    ]
)

# An outcome whose prediction is a model's raw numeric output.
RAW_OUTCOME = StructType(
    [
        StructField("time_stamp", TimestampType()),
        StructField("prediction", FloatType()),
        StructField("true_label", StringType()),
    ]
)

# The matrix is read as a string because producers send either a JSON object or an encoded string.
MATRIX = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("confusion_matrix", StringType()),
    ]
)

MESSAGES_DDL = (
    "message_id bigint, producer_id bigint, arrived_at timestamp, payload string"
)
OUTCOMES_DDL = "batch_id bigint, producer_id bigint, time_stamp timestamp, prediction float, true_label string"
LEDGER_DDL = "batch_id bigint, start_time timestamp, end_time timestamp"
MODEL_WEIGHTS_DDL = (
    "model_name string, class_label int, intercept double, weights array<double>"
)
DATASET_LINES_DDL = "file_id bigint, line_no bigint, folder string, line_text string"
