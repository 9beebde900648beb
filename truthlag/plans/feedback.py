"""Queries on the join of stored samples and labels: matches, unmatched records and late data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.config import MAX_LABEL_DELAY, JoinRule
from truthlag.functions.times import FIVE_MINUTES, HOUR, QUARTER_HOUR, micros_between
from truthlag.operators import coverage, lateness
from truthlag.operators.feedback import join_labels
from truthlag.operators.matrices import decode_matrices
from truthlag.operators.records import sample_records
from truthlag.plans import inputs
from truthlag.sources.tables import read_table


def feedback_join(
    spark: SparkSession, data_dir: str, bound: timedelta = MAX_LABEL_DELAY
) -> DataFrame:
    """Return every matched sample-label pair, with both message ids and the label delay."""
    samples = inputs.samples(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    rule = inputs.load_salted_rule(spark, data_dir, JoinRule(bound))
    return join_labels(samples, labels, rule).select(
        F.col("message_id").alias("sample_message_id"),
        "label_message_id",
        "id",
        "time_stamp",
        "true_label",
        micros_between("time_stamp", "label_time_stamp").alias("delay_us"),
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label coverage per 5-minute window, with the reasons samples are excluded."""
    samples = inputs.samples(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return coverage.coverage_by_window(samples, labels, FIVE_MINUTES)


def approx_label_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from a sample to its first label, per 15-minute window."""
    samples = inputs.samples(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return coverage.label_delays(samples, labels, QUARTER_HOUR)


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid labels not counted in any confusion matrix, each with the reason."""
    records = sample_records(read_table(spark, data_dir, "sample_messages"))
    return coverage.find_unmatched_labels(records, inputs.labels(spark, data_dir))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with more than one distinct true label."""
    return coverage.label_conflicts(inputs.labels(spark, data_dir))


def corrected_accuracy(
    spark: SparkSession, data_dir: str, patience: timedelta = HOUR
) -> DataFrame:
    """Recompute accuracy per 15-minute window, including late and corrected labels."""
    scored = inputs.scored_samples(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return coverage.accuracy_on_final_labels(scored, labels, QUARTER_HOUR, patience)


def join_bound_sweep(
    spark: SparkSession, data_dir: str, seconds: Sequence[int] = (1, 5, 10, 30, 60, 300)
) -> DataFrame:
    """Compute coverage and accuracy for each candidate time bound of the label join."""
    scored = inputs.scored_samples(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return coverage.sweep_bounds(scored, labels, seconds)


def sampled_accuracy(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate hourly accuracy from a random sample of ids."""
    scored = inputs.scored_samples(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return coverage.accuracy_of_sampled_ids(scored, labels, HOUR, fraction, seed)


def producer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each producer's funnel from messages to correct predictions with the fleet's."""
    messages = read_table(spark, data_dir, "sample_messages", spread=False)
    scored = inputs.scored_samples(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return coverage.score_producers(messages, scored, labels)


def lateness_sweep(
    spark: SparkSession,
    data_dir: str,
    seconds: Sequence[int] = (0, 10, 30, 40, 60, 300, 1800),
) -> DataFrame:
    """Count the samples and labels that could be dropped at each allowed lateness."""
    return lateness.sweep_allowances(
        inputs.union_topics(spark, data_dir), inputs.TOPIC_NAMES, seconds
    )


def late_matrix_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the potential data loss per 5-minute matrix when merging with no allowed lateness."""
    matrices = decode_matrices(read_table(spark, data_dir, "matrix_messages"))
    return lateness.measure_late_matrix_loss(matrices, FIVE_MINUTES)
