"""Test splitting and salting stored topics for replay, and the full monitor with custom config."""

import json
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, timestamp_at, label_payload, sample
from tests.compare import assert_rows_equal
from truthlag.config import Table
from truthlag.operators.records import decode
from truthlag.plans import inputs
from truthlag.plans.catalogue import queries
from truthlag.schemas import MESSAGES_DDL


def write_topic(folder, table_name, message_times, make_payload):
    rows = (
        (
            message_id,
            1,
            timestamp_at(second),
            make_payload(message_id, timestamp_at(second)),
        )
        for message_id, second in message_times
    )
    pq.write_table(
        make_arrow_table(MESSAGES_DDL, rows), folder / f"{table_name}.parquet"
    )


def test_hot_key_in_stored_topics_is_detected_and_pair_counts_are_preserved(
    spark, tmp_path
):
    def make_sample_payload(message_id, time):
        return (
            sample(message_id, time)
            if message_id % 3
            else sample(0, timestamp_at(0), Hue=str(message_id))
        )

    write_topic(tmp_path, "sample_messages", enumerate(range(300)), make_sample_payload)
    write_topic(
        tmp_path,
        "label_messages",
        [(0, 5), (1, 5)],
        lambda id, time: label_payload(id, "1", time),
    )
    data_dir = str(tmp_path)
    assert inputs.load_salted_rule(spark, data_dir).hot_sample_ids == ("0",)
    pairs = inputs.pairs_with_features(spark, data_dir, inputs.samples(spark, data_dir))
    assert_rows_equal(pairs.groupBy("id").sum("pairs"), [("0", 100), ("1", 1)])
