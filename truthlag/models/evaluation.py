"""Evaluate models on labelled data. ``pairs`` holds sample-label pair counts with ``features``."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truthlag.functions.chance import check_probability, uniform
from truthlag.functions.constants import nested_literal, single_row_df
from truthlag.functions.counting import is_correct, total, sum_where
from truthlag.functions.times import window_start
from truthlag.models import Model, predict
from truthlag.models.linear import LinearModel, argmax_score, score_with_models
from truthlag.operators.feedback import count_pairs
from truthlag.operators.metrics import class_metrics
from truthlag.operators.profiles import feature_means, feature_name
from truthlag.schemas import FEATURES
from truthlag.session import collect_at_most, materialize, ship_package

# The 95th percentile of the chi-squared distribution with one degree of freedom.
MCNEMAR_CRITICAL = 3.841

_MAX_CONFUSION_CELLS = 1_000_000


def decision_margins(
    samples: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return the top two classes and the ``margin`` between them for each sample and model."""
    scored = score_with_models(samples, models).withColumn(
        "first", argmax_score(F.col("scores"))
    )
    other_scores = F.transform(
        "scores", lambda score, i: F.when(i != F.col("first"), score)
    )
    return scored.withColumn("others", other_scores).select(
        *samples.columns,
        "model_name",
        "prediction",
        F.array_max("scores").alias("top_score"),
        F.get("classes", argmax_score(F.col("others"))).alias("runner_up"),
        (F.array_max("scores") - F.array_max("others")).alias("margin"),
    )


def rank_models(
    samples: DataFrame,
    labels: DataFrame,
    models: Mapping[str, Model],
    window_size: timedelta,
) -> DataFrame:
    """Return each model's accuracy on the same pairs and its rank (``place``) per window."""
    predictions = F.array(*(model.prediction() for model in models.values()))
    pairs = count_pairs(
        samples.withColumn("predictions", predictions), labels, ["predictions"]
    )
    prediction_map = F.map_from_arrays(
        nested_literal(list(models), "array<string>"), "predictions"
    )
    results = (
        pairs.select("*", F.explode(prediction_map).alias("model_name", "prediction"))
        .groupBy(window_start("time_stamp", window_size), "model_name")
        .agg(
            F.sum("pairs").alias("pairs"),
            sum_where(is_correct(), "pairs").alias("correct"),
        )
    )
    rank = F.rank().over(Window.partitionBy("window_start").orderBy(F.desc("correct")))
    return results.withColumns(
        {"accuracy": F.col("correct") / F.col("pairs"), "place": rank}
    )


def mcnemar_by_class(pairs: DataFrame, column_a: str, column_b: str) -> DataFrame:
    """Run McNemar's test between two prediction columns for each true label."""
    a_correct = is_correct(column_a)
    b_correct = is_correct(column_b)
    counts = pairs.groupBy("true_label").agg(
        sum_where(a_correct & b_correct, "pairs").alias("both_right"),
        sum_where(a_correct & ~b_correct, "pairs").alias(f"only_{column_a}"),
        sum_where(~a_correct & b_correct, "pairs").alias(f"only_{column_b}"),
        sum_where(~a_correct & ~b_correct, "pairs").alias("both_wrong"),
    )
    only_a = F.col(f"only_{column_a}")
    only_b = F.col(f"only_{column_b}")
    statistic = F.try_divide(F.pow(only_a - only_b, 2), only_a + only_b)
    winner = F.when(only_a > only_b, column_a).otherwise(column_b)
    verdict = F.when(statistic > MCNEMAR_CRITICAL, winner).otherwise("undecided")
    return counts.withColumns({"statistic": statistic, "verdict": verdict})


def class_reports(examples: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Compute totals, recall, precision and F1 against ``true_label`` per model and class."""
    grouped = score_with_models(examples, models).groupBy(
        "model_name", "true_label", "prediction"
    )
    cells = grouped.count().toDF("model_name", "actual", "predicted", "n")
    count_metrics = {"actual_total": "P", "predicted_total": "TOP", "tp": "TP"}
    report = class_metrics(
        cells, ["model_name"], **count_metrics, tpr="TPR", ppv="PPV", f1="F1"
    )
    return report.withColumns(
        {name: F.col(name).cast("bigint") for name in count_metrics}
    )


def ablate_features(
    pairs: DataFrame,
    model: Model,
    fill_values: Sequence[float],
    names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Measure how predictions and accuracy change when each feature in turn is imputed."""
    positions = F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))).alias("position")
    variants = predict(pairs, model).select("*", positions)
    ablated = _impute_features(
        variants, fill_values, [f"position = {i}" for i in range(len(names))]
    )
    scored = predict(ablated, model, "ablated").drop("features")
    all_features = single_row_df(pairs.sparkSession).select(positions)
    metrics = (
        scored.unionByName(all_features, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            total("pairs").alias("pairs"),
            sum_where(F.col("prediction") != F.col("ablated"), "pairs").alias(
                "changed"
            ),
            _accuracy("prediction").alias("accuracy"),
            _accuracy("ablated").alias("ablated_accuracy"),
        )
    )
    return metrics.select(feature_name(names), *metrics.columns[1:])


def evaluate_missing_features(
    examples: DataFrame,
    model: Model,
    keys: Sequence[str],
    missing_percents: Sequence[int],
    seed: int = 0,
    names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return the complete row count and mean-imputed accuracy per simulated missing-value rate."""
    for percent in missing_percents:
        check_probability(percent / 100)
    examples = materialize(examples.select(*keys, "features", "true_label"))
    draws = F.array(*(uniform(seed, *keys, F.lit(i)) * 100 for i in range(len(names))))
    percent_column = F.explode(F.lit(list(missing_percents)))
    variants = examples.withColumn("draws", draws).withColumn("percent", percent_column)
    is_missing = [f"draws[{i}] < percent" for i in range(len(names))]
    scored = predict(
        _impute_features(variants, feature_means(examples, names), is_missing), model
    )
    all_percents = single_row_df(examples.sparkSession).select(
        percent_column.alias("percent")
    )
    return (
        scored.unionByName(all_percents, allowMissingColumns=True)
        .groupBy(F.expr("percent as loss_percent"))
        .agg(
            F.expr("count(true_label) as n"),
            F.expr("count_if(array_min(draws) >= percent) as kept"),
            F.expr("avg(int(prediction = true_label)) as filled_accuracy"),
        )
    )


def estimate_class_priors(
    samples: DataFrame,
    examples: DataFrame,
    model: LinearModel,
    window_size: timedelta,
    iterations: int = 30,
) -> DataFrame:
    """Estimate each window's class priors from unlabelled samples by expectation maximisation.

    The model's confusion matrix on the labelled ``examples``, with add-one smoothing, gives
    P(prediction | true class). The estimate is the class distribution that maximises the
    likelihood of the window's predictions.
    """
    ship_package(samples.sparkSession)
    num_classes = len(model.classes)
    classes = nested_literal(model.classes, "array<string>")
    predicted_index = argmax_score(model.scores()).alias("place")
    true_index = (F.array_position(classes, F.col("true_label")) - 1).alias("truth")
    confusion_counts = (
        examples.groupBy(true_index, predicted_index).count().where("truth >= 0")
    )
    cells = collect_at_most(confusion_counts, _MAX_CONFUSION_CELLS, "confusion cells")
    actual, predicted, counts = np.array(cells, dtype=np.int64).reshape(-1, 3).T
    row_totals = np.bincount(actual, counts, num_classes) + num_classes

    def estimate_priors(prediction_counts: np.ndarray) -> list[dict]:
        counts_pdf = pd.DataFrame(list(prediction_counts))
        observed = np.bincount(counts_pdf["place"], counts_pdf["count"], num_classes)
        observed, priors = observed / observed.sum(), np.full(
            num_classes, 1 / num_classes
        )
        for _ in range(iterations):
            rates = priors / row_totals
            lift = observed / (
                np.bincount(predicted, counts * rates[actual], num_classes)
                + rates.sum()
            )
            priors = rates * (
                np.bincount(actual, counts * lift[predicted], num_classes) + lift.sum()
            )
        return [
            {"predicted_share": q, "estimated_share": p}
            for q, p in zip(observed, priors)
        ]

    @F.pandas_udf("array<struct<predicted_share double, estimated_share double>>")
    def estimate_priors_udf(windows: pd.Series) -> pd.Series:
        return windows.map(estimate_priors)

    windows = (
        samples.groupBy(window_start("time_stamp", window_size), predicted_index)
        .count()
        .groupBy("window_start")
        .agg(F.collect_list(F.struct("place", "count")).alias("seen"))
    )
    shares = windows.select(
        "*", F.posexplode(estimate_priors_udf("seen")).alias("place", "shares")
    )
    return shares.select(
        "window_start", F.get(classes, "place").alias("class_key"), "shares.*"
    )


def _accuracy(prediction_column: str) -> Column:
    return F.try_divide(
        sum_where(is_correct(prediction_column), "pairs"), F.sum("pairs")
    )


def _impute_features(
    df: DataFrame, fill_values: Sequence[float], conditions: Sequence[str]
) -> DataFrame:
    """Replace each feature with its fill value where its SQL condition is true."""
    expressions = (
        f"if({condition}, double('{fill_value!r}'), features[{i}])"
        for i, (condition, fill_value) in enumerate(zip(conditions, fill_values))
    )
    return df.withColumn("features", F.expr(f"array({', '.join(expressions)})"))
