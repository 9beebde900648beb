"""Early-warning metrics computed from samples alone, before any labels arrive."""

from pyspark.sql import DataFrame, SparkSession

from truthlag.functions.times import ROLLUP_WIDTHS, QUARTER_HOUR
from truthlag.models.discriminant import score_novelty
from truthlag.models.evaluation import estimate_class_priors
from truthlag.operators import profiles
from truthlag.plans import inputs


def approx_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples and approximate distinct ids over 1-, 5- and 15-minute windows.

    A difference between the two counts indicates resent messages or reused ids.
    """
    return profiles.distinct_ids(inputs.samples(spark, data_dir), ROLLUP_WIDTHS)


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck or heavily reused ids in both topics, which would fan out the label join."""
    return profiles.frequent_ids(inputs.union_topics(spark, data_dir), by="topic")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range and approximate percentiles per 15-minute window."""
    return profiles.feature_quantiles(inputs.samples(spark, data_dir), QUARTER_HOUR)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training set per 15-minute window."""
    training = inputs.examples(spark, data_dir, "train")
    return profiles.drift_from_baseline(
        inputs.samples(spark, data_dir), training, QUARTER_HOUR
    )


def novel_sample_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag samples unlike any training class, which may indicate a new class or a faulty sensor."""
    samples = inputs.samples(spark, data_dir).select("message_id", "features")
    return score_novelty(samples, inputs.examples(spark, data_dir, "train")).drop(
        "features"
    )


def estimate_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate class priors per 15 minutes from predictions and the validation confusion matrix."""
    samples = inputs.samples(spark, data_dir)
    validation = inputs.examples(spark, data_dir, "val")
    return estimate_class_priors(
        samples, validation, inputs.model(spark, data_dir), QUARTER_HOUR
    )
