"""Test that sketches, sampling and fault injection stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.compare import to_pandas, assert_rows_equal, collect_rows, select
from truthlag.functions.times import HOUR, MINUTE
from truthlag.operators import profiles, sketches
from truthlag.operators.faults import inject_nulls, add_clock_skew
from truthlag.plans import datasets, feedback, messages, traffic
from truthlag.schemas import FEATURES

BOTH_TOPICS_SQL = """
    SELECT 'samples' topic, message_id, id, time_stamp FROM valid_samples
    UNION ALL SELECT 'labels', message_id, id, time_stamp FROM valid_labels"""


@pytest.fixture(autouse=True)
def several_merge_groups(monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 3)


def assert_quantile(values, estimate, quantile, rank_error):
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def assert_binomial(count, trials, p):
    assert abs(count - trials * p) <= 5 * math.sqrt(trials * p * (1 - p)) + 3


def test_distinct_count_is_exact_at_low_cardinality(spark, odd_dir):
    exact = select(
        odd_dir,
        """SELECT width, time_bucket(to_minutes(width), time_stamp), count(*), count(DISTINCT id)
           FROM valid_samples, (VALUES (1), (5), (15)) widths(width) GROUP BY ALL""",
    )
    expected = [
        (width, start.to_pydatetime(), *rest) for width, start, *rest in exact.values
    ]
    assert_rows_equal(traffic.approx_distinct_samples(spark, odd_dir), expected)


def test_high_cardinality_distinct_count_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    records = spark.range(200_000).selectExpr(
        "timestamp_seconds(id div 1000) as time_stamp", "string(id % 70000) as id"
    )

    def estimate_hourly_distinct_ids(df):
        result = profiles.distinct_ids(df, [MINUTE, HOUR]).where("width_minutes = 60")
        return result.first().distinct_ids

    estimate = estimate_hourly_distinct_ids(records)
    assert estimate == pytest.approx(70_000, rel=0.05)
    assert (
        estimate_hourly_distinct_ids(
            records.union(records.limit(50_000)).repartition(3)
        )
        == estimate
    )


def test_frequent_ids_per_topic(spark, odd_dir):
    records = select(odd_dir, BOTH_TOPICS_SQL)
    expected = [
        (topic, id, count, len(topic_records))
        for topic, topic_records in records.groupby("topic")
        for id, count in topic_records.id.value_counts().items()
        if count >= max(5, len(topic_records) / 1000)
    ]
    assert_rows_equal(traffic.approx_frequent_ids(spark, odd_dir), expected)


def test_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "case when id % 1000 = 0 then 'enough' when id % 2500 = 1 then 'rare' else string(id) end"
    records = spark.range(300_000).selectExpr("'samples' as topic", f"{id_expr} as id")
    [(_, id, occurrences, total)] = collect_rows(
        profiles.frequent_ids(records, "topic")
    )
    assert (id, total) == ("enough", 300_000) and 300 <= occurrences <= 450


def test_feature_quantiles(spark, supplied_dir):
    samples = select(supplied_dir, "SELECT time_stamp, features FROM valid_samples")
    windows = samples.groupby(samples.time_stamp.dt.floor("15min")).features.apply(
        np.stack
    )
    result = to_pandas(traffic.approx_feature_quantiles(spark, supplied_dir))
    assert len(result) == len(windows) * len(FEATURES)
    for row in result.itertuples():
        values = windows[row.window_start][:, FEATURES.index(row.feature)]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_quantile(values, estimate, quantile, 0.01)


def test_feature_quantiles_when_input_exceeds_sketch_capacity(spark):
    samples = spark.range(200_000).selectExpr(
        "timestamp_seconds(0) as time_stamp",
        "array_repeat(id / 200000, 13) as features",
    )
    for row in profiles.feature_quantiles(samples, HOUR).collect():
        assert (row.p05, row.p50, row.p95) == pytest.approx(
            (0.05, 0.5, 0.95), abs=0.002
        )


def test_label_delay_quantiles(spark, odd_dir):
    delays = select(
        odd_dir,
        """SELECT s.message_id, s.time_stamp, min(epoch_us(l.time_stamp - s.time_stamp)) / 1e6 delay
           FROM valid_samples s JOIN valid_labels l ON s.id = l.id AND l.time_stamp >= s.time_stamp
           GROUP BY ALL""",
    )
    windows = delays.groupby(delays.time_stamp.dt.floor("15min")).delay
    result = to_pandas(feedback.approx_label_delay_quantiles(spark, odd_dir))
    assert len(result) == len(windows)
    for row in result.itertuples():
        values = windows.get_group(row.window_start)
        assert (row.n, row.max_seconds) == (len(values), values.max())
        assert values.min() <= row.p50 <= row.p90 <= row.p99 <= row.max_seconds
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_quantile(values, estimate, quantile, 0.005)


@pytest.mark.parametrize("fraction", [0.1, 1.0])
def test_sampled_accuracy(spark, supplied_dir, fraction):
    accuracy_by_id = select(
        supplied_dir,
        """SELECT date_trunc('hour', time_stamp) t, id, avg((prediction = true_label)::INT) accuracy
           FROM live_pairs GROUP BY ALL""",
    )
    result = to_pandas(feedback.sampled_accuracy(spark, supplied_dir, fraction))
    result_by_window = result.set_index("window_start")
    for start, accuracies in accuracy_by_id.groupby("t").accuracy:
        sample_size = result_by_window.sampled_ids.get(start, 0)
        assert_binomial(sample_size, len(accuracies), fraction)
        if sample_size:
            tolerance = 3 * math.sqrt((1 - fraction) / sample_size) + 1e-9
            assert (
                abs(result_by_window.accuracy[start] - accuracies.mean()) <= tolerance
            )


def test_clock_skew_is_uniform_and_preserves_other_columns(spark, supplied_dir):
    result = to_pandas(messages.skew_event_times(spark, supplied_dir))
    records = select(supplied_dir, BOTH_TOPICS_SQL)
    assert len(result.merge(records)) == len(result) == len(records)
    for _, topic_records in result.groupby("topic"):
        skew_counts = (
            (topic_records.skewed_time - topic_records.time_stamp)
            .dt.total_seconds()
            .value_counts()
        )
        assert sorted(skew_counts.index) == list(range(-15, 15))
        for count in skew_counts:
            assert_binomial(count, len(topic_records), 1 / 30)


def test_null_injection_is_independent_per_field_and_preserves_other_values(
    spark, supplied_dir
):
    def extract_fields(lines):
        sorted_lines = lines.sort_values(["file_id", "line_no"])
        return pd.DataFrame(
            [*row.features, row.target] for row in sorted_lines.itertuples()
        )

    lines = select(
        supplied_dir, "SELECT file_id, line_no, texts features, target FROM data_lines"
    )
    before = extract_fields(lines)
    after = extract_fields(to_pandas(datasets.degrade_fields(spark, supplied_dir)))
    assert (after.isna() | (after == before)).all(axis=None)
    is_nulled = before.notna() & after.isna()
    is_complete = before.notna().all(axis=1)
    for field in before:
        assert_binomial(is_nulled[field].sum(), before[field].count(), 0.1)
    assert_binomial(
        (~is_nulled[is_complete].any(axis=1)).sum(), is_complete.sum(), 0.9**14
    )


def test_fault_injection_depends_on_seed_but_not_partitioning(spark):
    input_df = spark.range(300).selectExpr(
        "id", "'text' as field", "timestamp_seconds(id) as time"
    )

    def collect_with_faults(df, seed):
        nulled_df = inject_nulls(df, ["field"], ["id"], 0.5, seed)
        return set(
            collect_rows(
                nulled_df.withColumn("time", add_clock_skew("time", ["id"], 15, seed))
            )
        )

    assert (
        collect_with_faults(input_df, 1)
        == collect_with_faults(input_df.repartition(5), 1)
        != collect_with_faults(input_df, 2)
    )


@pytest.mark.parametrize("probability", [-0.1, 1.1, math.nan])
def test_rejects_invalid_probabilities(spark, probability):
    with pytest.raises(ValueError, match="probability"):
        inject_nulls(spark.range(1), ["id"], ["id"], probability)
