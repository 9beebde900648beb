"""Queries for scoring, comparing, diagnosing and training classifiers."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.functions.times import HOUR, QUARTER_HOUR, to_micros
from truthlag.models import evaluation, predict
from truthlag.models.calibration import calibrate
from truthlag.models.discriminant import fit_discriminant
from truthlag.models.external import FileModel, write_model_file
from truthlag.models.linear import LinearModel, save_model
from truthlag.models.logistic import cross_validate, fit_logistic
from truthlag.models.mistakes import cluster_samples, find_misclassified
from truthlag.operators.datasets import (
    LINE_KEYS,
    parse_dataset_rows,
    with_numeric_features,
)
from truthlag.operators.feedback import count_pairs
from truthlag.operators.profiles import feature_means
from truthlag.plans import inputs
from truthlag.plans.inputs import CANDIDATE, LIVE
from truthlag.session import materialize, work_folder
from truthlag.sources.tables import read_table


def score_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's prediction and decision margin for every valid sample."""
    samples = inputs.samples(spark, data_dir).select("message_id", "features")
    return evaluation.decision_margins(
        samples, inputs.read_models(spark, data_dir)
    ).drop("features")


def score_with_model_file(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Score the dataset with a pickled classifier, defaulting to an export of the candidate."""
    if location is None:
        location = f"{work_folder(spark, CANDIDATE)}.pickle"
        write_model_file(spark, inputs.model(spark, data_dir, CANDIDATE), location)
    dataset = with_numeric_features(
        parse_dataset_rows(read_table(spark, data_dir, "dataset_lines"))
    )
    return predict(dataset, FileModel(spark, location)).select(
        *LINE_KEYS, "prediction", "target"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models on the same labelled traffic in each 15-minute window."""
    samples = inputs.samples(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return evaluation.rank_models(
        samples, labels, inputs.read_models(spark, data_dir), QUARTER_HOUR
    )


def candidate_vs_live_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate and live models with McNemar's test for each true class."""
    models = inputs.read_models(spark, data_dir, LIVE, CANDIDATE)
    predictions = {name: model.prediction() for name, model in models.items()}
    scored = inputs.samples(spark, data_dir).withColumns(predictions)
    pairs = count_pairs(scored, inputs.labels(spark, data_dir), keep=list(predictions))
    return evaluation.mcnemar_by_class(pairs, LIVE, CANDIDATE)


def validate_models_on_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class validation metrics, the baseline for its live metrics."""
    validation = inputs.examples(spark, data_dir, "val")
    return evaluation.class_reports(validation, inputs.read_models(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's accuracy with one feature at a time replaced by its mean."""
    model = inputs.model(spark, data_dir)
    samples = inputs.materialize_samples(spark, data_dir)
    pairs = inputs.pairs_with_features(spark, data_dir, samples)
    return evaluation.ablate_features(pairs, model, feature_means(samples))


def degradation_impact(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (0, 1, 5, 10, 20, 50),
    seed: int = 0,
) -> DataFrame:
    """Evaluate dropping versus imputation on a validation set with randomly missing features."""
    model = inputs.model(spark, data_dir)
    validation = inputs.examples(spark, data_dir, "val")
    return evaluation.evaluate_missing_features(
        validation, model, LINE_KEYS, percents, seed
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score scaling that best calibrates each model's probabilities on live feedback."""
    pairs = inputs.pairs_with_features(spark, data_dir, inputs.samples(spark, data_dir))
    return calibrate(pairs, inputs.read_models(spark, data_dir))


def cluster_misclassified(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster the samples misclassified by the live model."""
    scored = inputs.scored_samples(spark, data_dir).drop("producer_id", "arrived_at")
    misclassified = find_misclassified(scored, inputs.labels(spark, data_dir))
    return cluster_samples(misclassified.select("message_id", "features"), clusters)


def train_linear_classifier(
    spark: SparkSession,
    data_dir: str,
    penalty: float | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Fit a linear model on the training set, save it, and score the validation set.

    Uses single-pass discriminant analysis, or logistic regression if ``penalty`` is set.
    """
    training = inputs.examples(spark, data_dir, "train")
    model = (
        fit_discriminant(training)
        if penalty is None
        else fit_logistic(training, penalty)
    )
    prediction = _save_and_predict(spark, model, "trained", folder)
    validation = inputs.examples(spark, data_dir, "val")
    return validation.select(*LINE_KEYS, "target", prediction.alias("prediction"))


def cross_validate_penalty(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.0001, 0.01, 1.0),
    folds: int = 3,
) -> DataFrame:
    """Return logistic regression's held-out log loss on the training set, per penalty and fold."""
    training = inputs.examples(spark, data_dir, "train")
    return cross_validate(
        training.withColumn("fold", F.pmod("line_no", folds)), penalties
    )


def retrain_on_feedback(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 6, 1, 1, 30, tzinfo=UTC),
    half_life: timedelta = HOUR,
    folder: str | None = None,
) -> DataFrame:
    """Fit and save a model on labelled samples before the cutoff, then score the later samples.

    To account for drift, training weights decay exponentially with age, halving every ``half_life``.
    """
    live_model = inputs.model(spark, data_dir)
    samples = inputs.materialize_samples(spark, data_dir)
    before_cutoff = F.col("time_stamp") < cutoff
    pairs = materialize(
        inputs.pairs_with_features(spark, data_dir, samples.filter(before_cutoff))
    )
    latest_micros = pairs.select(F.max(F.unix_micros("time_stamp"))).first()[0]
    half_lives = (F.lit(latest_micros) - F.unix_micros("time_stamp")) / to_micros(
        half_life
    )
    model = fit_discriminant(
        pairs.withColumn("weight", F.col("pairs") * F.pow(0.5, half_lives))
    )
    prediction = _save_and_predict(spark, model, "retrained", folder)
    return samples.filter(~before_cutoff).select(
        "message_id",
        live_model.prediction().alias("live_prediction"),
        prediction.alias("new_prediction"),
    )


def _save_and_predict(
    spark: SparkSession, model: LinearModel | None, name: str, folder: str | None
) -> Column:
    """Save the model and return the saved copy's prediction column (null if no model was fit)."""
    if model is None:
        return F.lit(None).cast("string")
    folder = folder or work_folder(spark, f"{name}-model")
    return save_model(spark, name, model, folder).prediction()
