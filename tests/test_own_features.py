"""Test feature reports with a custom feature set."""

import numpy as np
import pytest

from tests.builders import timestamp_at, make_df
from tests.compare import assert_rows_equal
from truthlag.functions.times import MINUTE
from truthlag.models.evaluation import ablate_features, evaluate_missing_features
from truthlag.models.linear import LinearModel
from truthlag.operators.profiles import (
    drift_from_baseline,
    feature_means,
    feature_quantiles,
)

FEATURE_NAMES = ("petal.width", "height")
PETAL_WIDTH_MODEL = LinearModel(
    ("narrow", "wide"), np.array([2.5, 0.0]), np.eye(2, len(FEATURE_NAMES), -1)
)


@pytest.fixture
def samples(spark):
    schema = "id int, time_stamp timestamp, features array<double>, true_label string, pairs long"
    rows = [
        (1, timestamp_at(0), [1.0, 10.0], "narrow", 1),
        (2, timestamp_at(1), [3.0, 30.0], "wide", 1),
    ]
    return make_df(spark, schema, rows)


def test_profiles_and_drift(samples):
    profiles = feature_quantiles(samples, MINUTE, FEATURE_NAMES).select(
        "feature", "max_value"
    )
    assert_rows_equal(profiles, zip(FEATURE_NAMES, (3.0, 30.0)))
    drift = drift_from_baseline(
        samples, samples.filter("id = 1"), MINUTE, FEATURE_NAMES
    )
    assert_rows_equal(
        drift.select("feature", "mean_value", "ks"),
        zip(FEATURE_NAMES, (2.0, 20.0), (0.5, 0.5)),
    )


def test_ablation_and_missing_feature_evaluation(samples):
    ablation_df = ablate_features(
        samples, PETAL_WIDTH_MODEL, feature_means(samples, FEATURE_NAMES), FEATURE_NAMES
    )
    assert_rows_equal(
        ablation_df.select("feature", "ablated_accuracy"),
        zip(FEATURE_NAMES, (0.5, 1.0)),
    )
    evaluation_df = evaluate_missing_features(
        samples, PETAL_WIDTH_MODEL, ["id"], [0, 100], names=FEATURE_NAMES
    )
    assert_rows_equal(evaluation_df, [(0, 2, 2, 1.0), (100, 2, 0, 0.5)])
