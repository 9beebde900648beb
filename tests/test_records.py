"""Test message decoding, validation and encoding. The malformed payloads are synthetic."""

import json
import math
import re
from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from tests.builders import (
    SAMPLE_FEATURE_VALUES,
    timestamp_at,
    make_df,
    label_payload,
    make_messages_df,
    sample,
)
from tests.compare import assert_rows_equal, collect_rows
from truthlag.functions.parsing import class_key, is_numeric, parse_time, quoted
from truthlag.jobs.intake import validate_topic
from truthlag.operators.records import decode, drop_incomplete, encode, valid_samples
from truthlag.plans.messages import encode_outcomes
from truthlag.schemas import LABEL, SAMPLE
from truthlag.sources.tables import read_table

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def assert_column_function(spark, data_type, function, expected):
    df = make_df(spark, f"value {data_type}", ([value] for value in expected))
    assert_rows_equal(df.select("value", function(F.col("value"))), expected.items())


def test_is_numeric_accepts_only_finite_decimals(spark):
    short_strings = [
        "".join(chars)
        for length in range(5)
        for chars in product("1.e+- d", repeat=length)
    ]
    edge_cases = [
        "NaN",
        "inf",
        "Infinity",
        "0x1p3",
        "1_0",
        "1,5",
        "\t1",
        "1\n",
        "\u0661",
        "1e400",
    ]
    expected = {
        text: bool(NUMBER_PATTERN.fullmatch(text)) and math.isfinite(float(text))
        for text in [*short_strings, *edge_cases, "1e-400", "-1.5E+10"]
    }
    assert_column_function(spark, "string", is_numeric, expected)


def test_parse_time_requires_full_date_and_time(spark):
    valid_cases = {
        "2025-06-01 00:00:01": timestamp_at(1),
        "2025-06-01T00:00:01.5Z": timestamp_at(1.5),
        "2025-06-01 02:00:00.000001+02:00": timestamp_at(1e-6),
        "2025-05-31T23:30:00-00:30": timestamp_at(0),
        "2024-02-29 00:00:00": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        "2025-06-01",
        "2025-06-01 00:00",
        "2025-6-1 0:0:1",
        " 2025-06-01 00:00:01",
        "2025-06-01 00:00:01\n",
        "2025-06-01 00:00:01.",
        "2025-06-01 00:00:01.1234567",
        "2025-06-01 00:00:01 UTC",
        "2025-06-01 00:00:01+25:00",
        "2025-06-01 24:00:00",
        "2025-06-01 23:59:60",
        "2025-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "1748736000",
        "now",
    ]
    assert_column_function(
        spark, "string", parse_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_raw_predictions_are_truncated_toward_zero(spark):
    valid_cases = {
        1.2: "1",
        1.7: "1",
        -0.4: "0",
        -0.0: "0",
        -2.5: "-2",
        2.0**31 - 1: "2147483647",
    }
    invalid_cases = dict.fromkeys(
        [None, math.nan, math.inf, -math.inf, 2.0**31, -(2.0**31)]
    )
    assert_column_function(spark, "double", class_key, valid_cases | invalid_cases)


def test_truncated_payload_decodes_to_all_nulls(spark):
    payload = sample("a", timestamp_at(0), Ash=2.5, note={"nested": [1, "}"]})
    decoded = decode(
        make_messages_df(spark, (payload[:end] for end in range(len(payload)))), SAMPLE
    )
    assert_rows_equal(
        decoded.select(*map(quoted, SAMPLE.names)).distinct(), [[None] * len(SAMPLE)]
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        label_payload("a", "1", "yesterday"),
        '{"ID": "b", "true_label": 007, "time_stamp": "2025-06-01 00:00:00", "more": [1]}',
        label_payload("c", None, timestamp_at(0)),
        label_payload("", True, timestamp_at(0)),
    ]
    assert_rows_equal(
        decode(make_messages_df(spark, payloads), LABEL).select(*LABEL.names),
        [
            ("a", "1", None),
            (None, "7", timestamp_at(0)),
            ("c", None, timestamp_at(0)),
            ("", "true", timestamp_at(0)),
        ],
    )


def test_null_filter_handles_dotted_column_names(spark):
    payloads = [
        sample("whole", timestamp_at(0)),
        sample("lacking", timestamp_at(0), **{"Malic.acid": None}),
    ]
    assert_rows_equal(
        drop_incomplete(decode(make_messages_df(spark, payloads), SAMPLE))[["id"]],
        [["whole"]],
    )


def test_features_follow_model_order_regardless_of_payload_order(spark):
    reversed_payload = json.dumps(
        dict(reversed(json.loads(sample("a", timestamp_at(0))).items()))
    )
    assert_rows_equal(
        valid_samples(make_messages_df(spark, [reversed_payload]))[["features"]],
        [[SAMPLE_FEATURE_VALUES]],
    )


def test_encode_omits_nulls_and_truncates_timestamps_to_milliseconds(spark):
    df = make_df(spark, "time timestamp, text string", [(timestamp_at(1.234999), None)])
    assert_rows_equal(df.select(encode("*")), [['{"time":"2025-06-01T00:00:01.234Z"}']])


def test_outcomes_round_trip_through_json(spark, odd_dir):
    outcomes = read_table(spark, odd_dir, "outcomes").drop("producer_id")
    expected = [
        (
            batch_id,
            time and time.replace(microsecond=time.microsecond // 1000 * 1000),
            *rest,
        )
        for batch_id, time, *rest in collect_rows(outcomes)
    ]
    result = encode_outcomes(spark, odd_dir)
    assert_rows_equal(result.drop("payload"), expected, tolerance=0)
    for _, payload, *values in collect_rows(result):
        non_null_columns = [
            name for name, value in zip(result.columns[2:], values) if value is not None
        ]
        assert list(json.loads(payload)) == non_null_columns


def test_validation_routes_each_message_to_exactly_one_table(spark, tmp_path):
    payloads = [
        sample("a", timestamp_at(0)),
        "{",
        sample("b", "never", Hue="n/a"),
        sample("c", timestamp_at(0), Proline="", Ash="12,7"),
    ]
    valid_df, quarantine_df = validate_topic(
        make_messages_df(spark, payloads), SAMPLE, str(tmp_path / "samples")
    )
    assert_rows_equal(
        valid_df.select("message_id", "id", "`Malic.acid`"), [(0, "a", "1.78")]
    )
    assert_rows_equal(
        quarantine_df,
        [
            (1, "undecodable", ",".join(SAMPLE.names), payloads[1]),
            (2, "missing_field", "Hue,time_stamp", payloads[2]),
            (3, "not_numeric", "Ash,Proline", payloads[3]),
        ],
    )
