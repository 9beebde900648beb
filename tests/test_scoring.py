"""Tests for scoring with linear, pickled and remote models."""

import json
import shutil
import sys
from urllib.error import HTTPError

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.errors import AnalysisException, PythonException

from tests.builders import ALCOHOL_MODEL, make_df
from tests.compare import assert_rows_equal, collect_rows
from truthlag.config import ModelConfig
from truthlag.models import open_model, predict
from truthlag.models.evaluation import decision_margins
from truthlag.models.external import ServiceModel
from truthlag.models.linear import LinearModel, load_models, save_model
from truthlag.plans.models import compare_models, retrain_on_feedback
from truthlag.schemas import FEATURES, MODEL_WEIGHTS_DDL

POINTS = np.random.default_rng(1).normal(size=(50, len(FEATURES))) * 3

# Python workers cannot import the tests, so pickle the test doubles below by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HueRegressor:
    def predict(self, features):
        assert tuple(features.columns) == FEATURES
        return features["Hue"]


class FakeScoringService:
    """Fails once per given HTTP status, then predicts 1 if the first feature is positive, else 0."""

    def __init__(self, *statuses, short_by=0):
        self.statuses = list(statuses)
        self.short_by = short_by

    def __call__(self, url, body, timeout):
        if self.statuses:
            raise HTTPError(url, self.statuses.pop(0), "refused", None, None)
        rows = json.loads(body)["dataframe_split"]["data"]
        assert len(rows) <= 4
        return json.dumps(
            {"predictions": [int(row[0] > 0) for row in rows[self.short_by :]]}
        )


@pytest.fixture
def points(spark):
    return make_df(
        spark, "number bigint, features array<double>", enumerate(POINTS.tolist())
    )


def remote(spark, service):
    return ServiceModel(
        spark, "http://model.invalid", 4, first_pause=0, transport=service
    )


@pytest.mark.parametrize("size", [3, 40])
def test_linear_scores_match_matrix_product(points, size):
    coefficients = np.random.default_rng(2).normal(size=(size, len(FEATURES) + 1))
    model = LinearModel(
        tuple(map(str, range(size))), coefficients[:, 0], coefficients[:, 1:]
    )
    expected = []
    for row_id, scores in enumerate(POINTS @ model.weights.T + model.intercepts):
        best, runner_up = np.argsort(-scores)[:2]
        margin = scores[best] - scores[runner_up]
        expected.append((row_id, str(best), scores[best], str(runner_up), margin))
    assert_rows_equal(
        decision_margins(points, {"m": model}).drop("features", "model_name"), expected
    )
    assert_rows_equal(
        predict(points, model).drop("features"), [row[:2] for row in expected]
    )


def test_load_models_raises_without_valid_weights(spark):
    weights_df = make_df(spark, MODEL_WEIGHTS_DDL, [("live", 1, 0.0, [1.0, 2.0])])
    with pytest.raises(LookupError, match="live"):
        load_models(weights_df, ["live"])


def test_save_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    saved = save_model(spark, "new", ALCOHOL_MODEL, str(tmp_path / "model"))
    assert (saved.classes, saved.coefficients) == (
        ALCOHOL_MODEL.classes,
        ALCOHOL_MODEL.coefficients,
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, "newer", ALCOHOL_MODEL, str(tmp_path / "model"))


def test_scoring_many_classes_uses_no_python_udf(points, capsys):
    model = LinearModel(
        tuple(map(str, range(40))), np.zeros(40), np.ones((40, len(FEATURES)))
    )
    predict(decision_margins(points, {"m": model}), model).explain()
    assert "Python" not in capsys.readouterr().out


def test_compare_models_includes_retrained_model(spark, odd_dir, tmp_path):
    data_dir = shutil.copytree(odd_dir, tmp_path / "tables")
    retrain_on_feedback(spark, odd_dir, folder=str(tmp_path / "model"))
    for file in (tmp_path / "model").glob("*.parquet"):
        shutil.copy(file, data_dir / "model_weights.parquet")
    model_names = collect_rows(
        compare_models(spark, str(data_dir)).select("model_name")
    )
    assert {("live",), ("retrained",)} <= set(model_names)


def test_pickled_model_receives_only_feature_columns(spark, points, tmp_path):
    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(HueRegressor()))
    model = open_model(spark, ModelConfig(file=str(tmp_path / "model.pkl")))
    expected = (str(int(hue)) for hue in POINTS[:, FEATURES.index("Hue")])
    assert_rows_equal(predict(points, model).drop("features"), enumerate(expected))


def test_service_model_batches_requests_and_retries_transient_errors(spark, points):
    result = predict(points, remote(spark, FakeScoringService(503, 429))).drop(
        "features"
    )
    assert_rows_equal(result, enumerate(str(int(value > 0)) for value in POINTS[:, 0]))


@pytest.mark.parametrize(
    ("service", "message"),
    [
        (FakeScoringService(400), "400"),
        (FakeScoringService(*[503] * 4), "503"),
        (FakeScoringService(short_by=1), "3 classes for 4"),
    ],
)
def test_service_failure_raises_instead_of_leaving_samples_unscored(
    spark, points, service, message
):
    with pytest.raises(PythonException, match=message):
        collect_rows(predict(points.coalesce(1), remote(spark, service)))
