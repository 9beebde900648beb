"""Test the label join, count-only variants and as-of join against brute force on skewed keys."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at, make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.odd_rows import EPOCH
from tests.shuffles import count_shuffled_rows
from truthlag.config import JoinRule
from truthlag.functions.times import MINUTE, SECOND
from truthlag.operators import feedback
from truthlag.operators.asof import asof_join
from truthlag.operators.feedback import count_labels, count_pairs, join_labels
from truthlag.operators.matrices import count_cells
from truthlag.operators.records import valid_outcomes
from truthlag.operators.slots import salt_hot_ids
from truthlag.session import settings

SAMPLES_SCHEMA = "message_id bigint, id string, time_stamp timestamp, prediction string"
LABELS_SCHEMA = "message_id bigint, id string, time_stamp timestamp, true_label string"
JOIN_CONFIGS = [
    JoinRule(),
    JoinRule(0 * SECOND),
    JoinRule(75 * SECOND),
    JoinRule(hot_sample_ids=("a",), salts=3),
    JoinRule(hot_sample_ids=("a", "b"), hot_label_ids=("a", "A"), salts=4),
]


def generate_boundary_records(seed):
    """Generate records before and after the epoch, many a microsecond from a time slot boundary."""
    rng = random.Random(seed)

    def generate_timestamp():
        seconds = rng.randrange(-100, 100, 5)
        microseconds = rng.choice((-1, 0, 0, 1))
        return EPOCH + timedelta(seconds=seconds, microseconds=microseconds)

    return [
        (message_id, rng.choice("aaabA"), generate_timestamp(), rng.choice("123"))
        for message_id in range(150)
    ]


def brute_force_join(bound):
    return [
        (sample, label)
        for sample in generate_boundary_records(1)
        for label in generate_boundary_records(2)
        if sample[1] == label[1] and sample[2] <= label[2] <= sample[2] + bound
    ]


@pytest.fixture
def records(spark):
    return make_df(spark, SAMPLES_SCHEMA, generate_boundary_records(1)), make_df(
        spark, LABELS_SCHEMA, generate_boundary_records(2)
    )


@pytest.mark.parametrize("rule", JOIN_CONFIGS)
def test_join_returns_each_pair_once(records, rule):
    expected = [(sample[0], label[0]) for sample, label in brute_force_join(rule.bound)]
    assert_rows_equal(
        join_labels(*records, rule).select("message_id", "label_message_id"), expected
    )


@pytest.mark.parametrize("rule", JOIN_CONFIGS)
def test_count_pairs_matches_brute_force(records, rule):
    counts = Counter(
        (*sample[1:], label[3]) for sample, label in brute_force_join(rule.bound)
    )
    result = count_pairs(*records, ["prediction"], rule)
    assert_rows_equal(result, [(*key, count) for key, count in counts.items()])


def test_count_pairs_and_join_produce_same_cells(records):
    pairs = valid_outcomes(count_pairs(*records, keep=["prediction"]))
    expected_df = count_cells(valid_outcomes(join_labels(*records)), MINUTE)
    assert_rows_equal(
        count_cells(pairs, MINUTE, weight="pairs"), collect_rows(expected_df)
    )


def test_counts_billions_of_pairs_without_materializing_them(spark):
    num_rows = 100_000
    records = spark.range(num_rows).selectExpr(
        "timestamp_micros(id) as time_stamp", "'stuck' as id"
    )
    pairs = count_pairs(records, records.selectExpr("*", "'1' as true_label"))
    assert_rows_equal(
        pairs.selectExpr("sum(pairs)"), [[num_rows * (num_rows + 1) // 2]]
    )


def make_hot_key_records(spark):
    """Build records for one id, with distinct timestamps in one time slot and null message ids."""
    time_exprs = "timestamp_millis(id * 10) as time_stamp", "id * 10000 as at"
    return spark.range(2900).selectExpr(
        *time_exprs, "'stuck' as id", "bigint(null) as message_id"
    )


def max_partition_share(df, partition_col):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        sizes = Counter(row[0] for row in df.select(partition_col, "*").collect())
    return max(sizes.values()) / sizes.total()


def test_hot_key_is_distributed_across_partitions(spark):
    samples = make_hot_key_records(spark)
    partition_id = F.spark_partition_id()
    labels = samples.withColumn("true_label", F.lit("1"))
    assert (
        max_partition_share(
            count_labels(samples, labels, {"labels": 10 * SECOND}), partition_id
        )
        < 0.3
    )
    left_df, right_df = (
        samples.selectExpr("id", "at", f"at as {name}") for name in ("probe", "mark")
    )
    assert max_partition_share(asof_join(left_df, right_df), partition_id) < 0.3
    join_keys = feedback._join_keys(
        "at", JoinRule(hot_sample_ids=("stuck",)), samples, labels
    )
    assert max_partition_share(samples, join_keys["_sample_salt"][0]) < 0.1


def test_labels_outside_join_bound_add_no_rows(spark):
    samples = make_hot_key_records(spark).filter("at < 2000000")
    labels = (
        make_hot_key_records(spark)
        .filter("at > 15000000")
        .selectExpr("*", "string(at) as true_label")
    )
    assert count_labels(samples, labels, {"labels": 10 * SECOND}).count() == 200


def test_count_labels_handles_multiple_bounds_in_dense_and_sparse_blocks(spark):
    rng = random.Random(4)

    def generate_record(message_id):
        tenths = rng.choice(
            (-1, 0, 3, 10, rng.randrange(-80, 80), rng.randrange(-80, 80))
        )
        time = EPOCH + timedelta(
            microseconds=tenths * 100_000 + rng.choice((-1, 0, 1, 50_000))
        )
        return (
            message_id,
            rng.choice(("a", "b", str(message_id % 60))),
            time,
            rng.choice("123"),
        )

    samples, labels = (
        [generate_record(message_id) for message_id in range(400)] for _ in range(2)
    )
    bounds = {
        f"within_{ms}": timedelta(milliseconds=ms) for ms in (0, 50, 300, 1000, 2050)
    }
    expected = []
    for (id, time), copies in Counter(sample[1:3] for sample in samples).items():
        candidates = [(label[3], label[2] - time) for label in labels if label[1] == id]
        matches = [
            (name, delay)
            for name, delay in candidates
            if 0 * SECOND <= delay <= max(bounds.values())
        ]
        min_delay_us = min(
            (delay // timedelta.resolution for _, delay in matches), default=-1
        )
        for true_label in {None, *dict(matches)}:
            delays = [delay for name, delay in matches if name == true_label]
            counts = (
                sum(delay <= bound for delay in delays) for bound in bounds.values()
            )
            expected.append((id, time, copies, min_delay_us, true_label, *counts))
    result = count_labels(
        make_df(spark, SAMPLES_SCHEMA, samples),
        make_df(spark, LABELS_SCHEMA, labels),
        bounds,
    )
    columns = (
        "id",
        "time_stamp",
        "copies",
        "if(wait_us <= 2050000, wait_us, -1)",
        "true_label",
    )
    assert_rows_equal(result.selectExpr(*columns, *bounds), expected)


def test_additional_bounds_do_not_increase_shuffled_rows(spark):
    ids = spark.range(500).selectExpr("string(id) as id", "id + 400 as second")
    samples = ids.selectExpr("id", "timestamp_seconds(second) as time_stamp")
    labels = ids.selectExpr(
        "id", "timestamp_seconds(second + 7) as time_stamp", "'1' true_label"
    )
    single_bound_count, multi_bound_count = (
        count_shuffled_rows(
            count_labels(samples, labels, {f"within_{n}": n * SECOND for n in seconds})
        )
        for seconds in ([300], [1, 5, 10, 30, 60, 300])
    )
    assert 0 < single_bound_count == multi_bound_count


def test_asof_join_finds_nearest_matches_across_any_number_of_slots(spark):
    rng = random.Random(3)

    def generate_rows(count, ids):
        return [(rng.choice(ids), rng.randrange(-90, 90) * 10**7) for _ in range(count)]

    left_rows = generate_rows(200, "aabc")
    right_rows = generate_rows(40, "aaaabd")
    expected = [
        (
            id,
            time,
            copies,
            max(
                (
                    right_time
                    for right_id, right_time in right_rows
                    if right_id == id and right_time <= time
                ),
                default=None,
            ),
            min(
                (
                    right_time
                    for right_id, right_time in right_rows
                    if right_id == id and right_time >= time
                ),
                default=None,
            ),
        )
        for (id, time), copies in Counter(left_rows).items()
    ]
    result = asof_join(
        make_df(spark, "id string, at bigint", left_rows).selectExpr("*", "1 as probe"),
        make_df(spark, "id string, at bigint", right_rows).selectExpr(
            "*", "at as mark"
        ),
    )
    assert_rows_equal(result, expected)


def test_hot_key_salt_count_is_limited_by_other_topic(spark):
    def make_topic_df(**counts_by_id):
        rows = [
            (id, timestamp_at(0))
            for id, count in counts_by_id.items()
            for _ in range(count)
        ]
        rows += [
            ("reused", timestamp_at(60 * minute)) for minute in range(600 - len(rows))
        ]
        return make_df(spark, "id string, time_stamp timestamp", rows)

    join_config = salt_hot_ids(
        JoinRule(), make_topic_df(stuck=200), make_topic_df(stuck=1, echo=50), tasks=40
    )
    assert join_config == JoinRule(
        hot_sample_ids=("stuck",), hot_label_ids=("echo",), salts=40
    )
    assert (
        salt_hot_ids(
            JoinRule(), make_topic_df(stuck=200), make_topic_df(stuck=200), tasks=40
        ).salts
        == 3
    )


def test_rejects_negative_bounds(records):
    with pytest.raises(ValueError, match="negative"):
        JoinRule(-SECOND)
    with pytest.raises(ValueError, match="negative"):
        count_labels(*records, {"labels": -SECOND})
