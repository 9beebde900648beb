"""Label coverage and delay metrics, and their effect on accuracy.

``samples`` and ``labels`` are valid records; ``scored`` samples also have a ``prediction``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truthlag.config import MAX_LABEL_DELAY
from truthlag.functions.chance import check_probability, uniform
from truthlag.functions.counting import is_correct, total, sum_where
from truthlag.functions.times import SECOND, to_micros, window_start
from truthlag.operators.asof import asof_join
from truthlag.operators.feedback import count_labels, count_pairs
from truthlag.operators.records import LABEL_COLUMNS, SAMPLE_COLUMNS, all_not_null
from truthlag.operators.sketches import weighted_quantiles
from truthlag.operators.slots import duplicate_salt
from truthlag.session import materialize, materialize_as_parquet

# Sentinel that sorts after every real timestamp, for samples that have an id but are invalid.
_NEVER = 2**63 - 1


def coverage_by_window(
    samples: DataFrame,
    labels: DataFrame,
    window_size: timedelta,
    max_delay: timedelta = MAX_LABEL_DELAY,
) -> DataFrame:
    """Count each window's samples by status: matched, late label, early label or unlabelled."""
    statuses = {
        "matched": f"after - at <= {to_micros(max_delay)}",
        "label_late": f"after - at > {to_micros(max_delay)}",
        "label_early": "after is null and before is not null",
        "unlabelled": "after is null and before is null",
    }
    nearest_labels = asof_join(_to_probes(samples), _to_marks(labels))
    counts = nearest_labels.groupBy(
        window_start(F.timestamp_micros("at"), window_size)
    ).agg(
        F.expr("sum(probe) as samples"),
        *(
            F.expr(f"sum(if({condition}, probe, 0)) as {name}")
            for name, condition in statuses.items()
        ),
    )
    return counts.withColumn("coverage", F.expr("matched / samples"))


def label_delays(
    samples: DataFrame, labels: DataFrame, window_size: timedelta
) -> DataFrame:
    """Compute per-window percentiles of the seconds to a sample's first label, with no cutoff."""
    labelled = asof_join(_to_probes(samples), _to_marks(labels)).filter(
        "after is not null"
    )
    delays = labelled.select(
        window_start(F.timestamp_micros("at"), window_size),
        F.expr(f"(after - at) / {to_micros(SECOND)} as seconds"),
        "probe",
    )
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = weighted_quantiles(delays, ["window_start"], "seconds", "probe", levels)
    return quantiles.withColumnRenamed("max_value", "max_seconds")


def find_unmatched_labels(
    sample_records: DataFrame, labels: DataFrame, max_delay: timedelta = MAX_LABEL_DELAY
) -> DataFrame:
    """Return the unmatched labels, with the ``reason`` and the time gap to the nearest sample.

    ``sample_records`` includes invalid samples, since they explain why some labels are unmatched.
    """
    labels = materialize_as_parquet(labels.select("message_id", *LABEL_COLUMNS)).select(
        "*", duplicate_salt()
    )
    probes = labels.selectExpr("id", "unix_micros(time_stamp) as at", "salt as probe")
    sample_time_us = F.when(
        all_not_null(SAMPLE_COLUMNS), F.unix_micros("time_stamp")
    ).otherwise(_NEVER)
    samples = sample_records.filter("id is not null").select(
        "id", sample_time_us.alias("at")
    )
    reasons = (
        asof_join(
            probes, samples.selectExpr("*", "at as mark"), combine=_distinct_values
        )
        .filter(f"before is null or at - before > {to_micros(max_delay)}")
        .selectExpr(
            "id",
            "timestamp_micros(at) as time_stamp",
            f"""case when before is not null then 'too_late'
                     when after < {_NEVER} then 'too_early'
                     when after = {_NEVER} then 'sample_invalid'
                     else 'no_sample' end as reason""",
            f"at - coalesce(before, nullif(after, {_NEVER})) as gap_us",
            "explode_outer(probe) as salt",
        )
    )
    unmatched = labels.join(reasons, ["id", "time_stamp", "salt"])
    return unmatched.select("message_id", *LABEL_COLUMNS, "reason", "gap_us")


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Return the ids with conflicting labels, along with their majority and latest labels."""
    label_counts = labels.groupBy("id", "true_label").agg(
        F.count("*").alias("votes"),
        F.min("time_stamp").alias("first_time"),
        F.max(F.struct("time_stamp", "message_id")).alias("latest"),
    )
    stats_by_id = label_counts.groupBy("id").agg(
        F.sum("votes").alias("messages"),
        F.count("*").alias("distinct_labels"),
        F.min_by("true_label", F.struct(-F.col("votes"), "true_label")).alias(
            "majority_label"
        ),
        F.max_by("true_label", "latest").alias("latest_label"),
        F.min("first_time").alias("first_time"),
        F.max("latest.time_stamp").alias("last_time"),
    )
    return stats_by_id.filter("distinct_labels > 1")


def accuracy_on_final_labels(
    scored: DataFrame, labels: DataFrame, window_size: timedelta, max_delay: timedelta
) -> DataFrame:
    """Compute accuracy on deduplicated samples, using the latest label within ``max_delay``."""
    deadlines = scored.selectExpr(
        "id",
        f"unix_micros(time_stamp) + {to_micros(max_delay)} as at",
        "struct(message_id, prediction) as probe",
    )
    marks = _to_marks(labels, "struct(time_stamp, message_id, true_label)")
    with_final_labels = asof_join(deadlines, marks, combine=F.min).selectExpr(
        f"timestamp_micros(at - {to_micros(max_delay)}) as time_stamp",
        "probe.prediction",
        "if(before.time_stamp >= time_stamp, before.true_label, null) as true_label",
    )
    counts = with_final_labels.groupBy(window_start("time_stamp", window_size)).agg(
        F.count("*").alias("samples"),
        F.count("true_label").alias("labelled"),
        F.count_if(is_correct()).alias("correct"),
    )
    return counts.withColumn("accuracy", F.try_divide("correct", "labelled"))


def sweep_bounds(
    scored: DataFrame, labels: DataFrame, bounds_seconds: Sequence[int]
) -> DataFrame:
    """Compute the pair count, coverage and accuracy for each time bound in a single pass."""
    bounds = {f"within_{bound}": bound * SECOND for bound in bounds_seconds}
    counts = count_labels(scored, labels, bounds, keep=["prediction"])

    def build_summary_expr(bound: int) -> str:
        pairs = f"nvl(sum(copies * within_{bound}), 0)"
        correct = f"sum(if(prediction = true_label, copies * within_{bound}, 0))"
        is_matched = f"true_label is null and wait_us <= {to_micros(bound * SECOND)}"
        matched = f"nvl(sum(if({is_matched}, copies, 0)), 0)"
        return f"""struct(
            {bound} as bound_seconds,
            {pairs} as pairs,
            {matched} as matched_samples,
            try_divide({matched}, sum(if(true_label is null, copies, 0))) as coverage,
            try_divide({correct}, {pairs}) as accuracy)"""

    summaries = counts.selectExpr(
        f"array({', '.join(map(build_summary_expr, bounds_seconds))}) as summaries"
    )
    return summaries.select(F.inline("summaries"))


def accuracy_of_sampled_ids(
    scored: DataFrame,
    labels: DataFrame,
    window_size: timedelta,
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Compute each window's mean per-id accuracy over a random sample of ids.

    Both inputs are filtered on the same hash before any shuffle, so a sampled id keeps all its
    pairs. Sampling them independently would keep only the square of the fraction.
    """
    check_probability(fraction)
    is_sampled = uniform(seed, "id") < fraction
    pairs = count_pairs(
        scored.filter(is_sampled), labels.filter(is_sampled), keep=["prediction"]
    )
    accuracy_by_id = pairs.groupBy(window_start("time_stamp", window_size), "id").agg(
        (sum_where(is_correct(), "pairs") / F.sum("pairs")).alias("accuracy")
    )
    return accuracy_by_id.groupBy("window_start").agg(
        F.count("*").alias("sampled_ids"), F.avg("accuracy").alias("accuracy")
    )


def score_producers(
    messages: DataFrame,
    scored: DataFrame,
    labels: DataFrame,
    max_delay: timedelta = MAX_LABEL_DELAY,
) -> DataFrame:
    """Compute each producer's funnel from sample messages to pairs, and its accuracy.

    ``z_score`` is the producer's accuracy minus the accuracy over all pairs, in standard errors.
    """
    counts = count_labels(
        scored, labels, {"labels": max_delay}, keep=["producer_id", "prediction"]
    )
    step_counts = counts.selectExpr(
        "producer_id",
        "if(true_label is null, copies, 0) as valid_samples",
        f"if(true_label is null and wait_us <= {to_micros(max_delay)}, copies, 0) as matched_samples",
        "copies * labels as pairs",
        "if(prediction = true_label, copies * labels, 0) as correct",
    )
    message_counts = messages.selectExpr("producer_id", "1 as messages")
    step_counts = message_counts.unionByName(step_counts, allowMissingColumns=True)
    totals = (total(step).alias(step) for step in step_counts.columns[1:])
    funnel = materialize(step_counts.groupBy("producer_id").agg(*totals))
    overall_accuracy = F.lit(
        funnel.selectExpr("try_divide(sum(correct), sum(pairs))").first()[0]
    )
    accuracy = F.try_divide("correct", "pairs")
    z_score = F.try_divide(
        accuracy - overall_accuracy,
        F.sqrt(F.try_divide(overall_accuracy * (1 - overall_accuracy), "pairs")),
    )
    return funnel.withColumns({"accuracy": accuracy, "z_score": z_score}).drop(
        "correct"
    )


def _distinct_values(column: str) -> Column:
    return F.when(F.count(column) > 0, F.collect_set(column))


def _to_probes(records: DataFrame) -> DataFrame:
    """Build as-of join probes that sum to the record count for each id and timestamp."""
    return records.selectExpr("id", "unix_micros(time_stamp) as at", "1 as probe")


def _to_marks(
    records: DataFrame, mark_expr: str = "unix_micros(time_stamp)"
) -> DataFrame:
    return records.selectExpr(
        "id", "unix_micros(time_stamp) as at", f"{mark_expr} as mark"
    )
