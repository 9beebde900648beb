"""Check trained models on held-out data and against NumPy reference implementations."""

import math
from datetime import datetime

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import to_pandas, assert_rows_equal, collect_rows, select
from truthlag.models import calibration, logistic, mistakes
from truthlag.models.discriminant import fit_discriminant, score_novelty
from truthlag.models.logistic import fit_logistic
from truthlag.models.mistakes import cluster_samples
from truthlag.plans import inputs, models, streams, traffic
from truthlag.schemas import FEATURES

EXAMPLES_SCHEMA = "features array<double>, true_label string"


def load_dataset(data_dir, folder):
    rows = select(data_dir, f"SELECT * FROM usable_rows WHERE folder = '{folder}'")
    return rows, np.stack(rows.features)


def standardise(points):
    return (points - points.mean(axis=0)) / points.std(axis=0)


def log_softmax(scores):
    return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)


def predict_classes(model, points):
    return np.array(model.classes)[
        (points @ model.weights.T + model.intercepts).argmax(axis=1)
    ]


def fit_gradient_descent(design, targets, penalty):
    """Fit logistic weights by gradient descent with momentum; the last design column is the intercept."""
    weights = velocity = np.zeros((design.shape[1], targets.shape[1]))
    ridge = np.append(np.full(design.shape[1] - 1, penalty), 0)[:, None]
    for _ in range(3000):
        errors = np.exp(log_softmax(design @ weights)) - targets
        velocity = 0.95 * velocity - 0.3 * (
            design.T @ errors / len(design) + ridge * weights
        )
        weights = weights + velocity
    return weights


@pytest.mark.parametrize("penalty", [None, 0.01])
def test_trained_model_meets_validation_accuracy_threshold(
    spark, supplied_dir, tmp_path, penalty
):
    model_dir = str(tmp_path / "model")
    result = to_pandas(
        models.train_linear_classifier(spark, supplied_dir, penalty, model_dir)
    )
    rows, _ = load_dataset(supplied_dir, "val")
    assert len(result.merge(rows)) == len(result) == len(rows)
    assert (result.prediction == result.target).mean() >= 0.87
    saved_df = spark.read.parquet(model_dir).selectExpr("class_label", "size(weights)")
    assert_rows_equal(saved_df, [(label, len(FEATURES)) for label in "123"])


def test_cross_validation_loss_matches_reference_per_fold(spark, supplied_dir):
    rows, points = load_dataset(supplied_dir, "train")
    design = np.column_stack([standardise(points), np.ones(len(points))])
    targets = rows.target.to_numpy()[:, None] == rows.target.unique()
    expected = []
    for penalty in (0.0001, 0.01, 1.0):
        for fold in range(3):
            held_out = (rows.line_no % 3 == fold).to_numpy()
            weights = fit_gradient_descent(
                design[~held_out], targets[~held_out], penalty
            )
            loss = -log_softmax(design[held_out] @ weights)[targets[held_out]].mean()
            expected.append((penalty, fold, int(held_out.sum()), loss))
    assert_rows_equal(
        models.cross_validate_penalty(spark, supplied_dir), expected, tolerance=1e-7
    )


def make_blobs(spark, classes, features, offset=0.0):
    rng = np.random.default_rng(1)
    labels = np.arange(300) % classes
    points = rng.normal(size=(300, features))
    points += rng.normal(size=(classes, features))[labels]
    points[:, 0] += offset
    return (
        points,
        labels,
        make_df(
            spark, EXAMPLES_SCHEMA, zip(points.tolist(), map("{:02}".format, labels))
        ),
    )


def test_logistic_regression_supports_arbitrary_class_and_feature_counts(spark):
    points, labels, examples = make_blobs(spark, classes=30, features=4)
    design = np.column_stack([standardise(points), np.ones(len(points))])
    expected = fit_gradient_descent(design, np.eye(30)[labels], 0.5)[
        :-1
    ].T / points.std(axis=0)
    assert np.allclose(
        fit_logistic(examples.coalesce(1), 0.5).weights, expected, atol=1e-6
    )


def test_novelty_score_is_translation_invariant(spark):
    def compute_distances(offset):
        examples = make_blobs(spark, 3, len(FEATURES), offset)[2]
        return score_novelty(examples, examples).select(
            "nearest_class", "squared_distance"
        )

    assert_rows_equal(
        compute_distances(1e6), collect_rows(compute_distances(0)), tolerance=1e-6
    )


def test_collinear_feature_makes_covariance_singular(spark):
    collinear_expr = "array_append(features, features[0] / 3 - features[1]) as features"
    examples = make_blobs(spark, 3, 5, offset=1000)[2].selectExpr(
        collinear_expr, "true_label"
    )
    assert set(collect_rows(score_novelty(examples, examples).select("novel"))) == {
        (None,)
    }


def test_fit_raises_when_iteration_limit_is_reached(spark, monkeypatch):
    examples = make_blobs(spark, 3, 4)[2].selectExpr("*", "1L as pairs").coalesce(1)
    for module, limit_name, fit in (
        (logistic, "_MAX_PASSES", lambda: fit_logistic(examples, 0.1)),
        (mistakes, "_MAX_STEPS", lambda: cluster_samples(examples, starts=1)),
        (
            calibration,
            "_MAX_PASSES",
            lambda: calibration.calibrate(examples, {"m": fit_discriminant(examples)}),
        ),
    ):
        monkeypatch.setattr(module, limit_name, 1)
        with pytest.raises(ArithmeticError):
            fit()


def test_training_handles_constant_features_and_extreme_outlier(spark):
    rows = [
        ([value] + [7.0] * 12, "low" if value < 5 else "high") for value in range(10)
    ]
    examples = make_df(
        spark, EXAMPLES_SCHEMA, [*rows, ([0.0] + [7.0] * 11 + [1e300], "low")]
    )
    test_points = np.array([[0.0] + [7.0] * 12, [9.0] + [7.0] * 12])
    assert list(predict_classes(fit_discriminant(examples), test_points)) == [
        "low",
        "high",
    ]
    assert set(
        collect_rows(score_novelty(examples, examples).drop(*examples.columns))
    ) == {(None,) * 3}


def test_fit_returns_none_for_empty_input(spark):
    empty_df = make_df(spark, EXAMPLES_SCHEMA, [([0.0] * 13, "1")]).limit(0)
    assert fit_discriminant(empty_df) is None and fit_logistic(empty_df, 0.1) is None


def test_retrained_model_outperforms_live_model_on_later_traffic(spark, supplied_dir):
    result = to_pandas(models.retrain_on_feedback(spark, supplied_dir))
    samples = select(supplied_dir, "SELECT message_id, time_stamp FROM valid_samples")
    later_samples = samples[samples.time_stamp >= datetime(2025, 6, 1, 1, 30)]
    assert sorted(result.message_id) == sorted(later_samples.message_id)
    pairs = select(
        supplied_dir, "SELECT message_id, prediction, true_label FROM live_pairs"
    )
    pairs = pairs.merge(result)
    assert (pairs.live_prediction == pairs.prediction).all()
    is_correct = pairs[["live_prediction", "new_prediction"]].eq(
        pairs.true_label, axis=0
    )
    live_accuracy, new_accuracy = is_correct.mean()
    assert new_accuracy >= live_accuracy + 0.05


def test_online_model_outperforms_live_model(spark, supplied_dir):
    result = to_pandas(streams.online_learning(spark, supplied_dir)).sort_values(
        "window_start"
    )
    live_counts = select(
        supplied_dir,
        """SELECT time_bucket(INTERVAL 15 MINUTE, time_stamp) window_start, count(*) pairs,
                  count(*) FILTER (prediction = true_label) live_correct
           FROM live_pairs GROUP BY ALL""",
    )
    assert len(result.merge(live_counts)) == len(result) == len(live_counts)
    assert result.online_correct.iloc[0] == result.live_correct.iloc[0]
    assert (
        result.online_correct.sum()
        >= result.live_correct.sum() + 0.03 * result.pairs.sum()
    )


def test_calibration_minimises_log_loss(spark, odd_dir):
    pairs = select(odd_dir, "SELECT features, true_label FROM live_pairs")
    result = to_pandas(models.calibrate_scores(spark, odd_dir)).set_index("model_name")
    assert sorted(result.index) == ["candidate", "live", "previous", "tied"]
    assert result.factor["tied"] == 0.01
    for name, model in inputs.read_models(spark, odd_dir, *result.index).items():
        valid_pairs, row = pairs[pairs.true_label.isin(model.classes)], result.loc[name]
        scores = np.stack(valid_pairs.features) @ model.weights.T + model.intercepts
        targets = valid_pairs.true_label.to_numpy()[:, None] == np.array(
            model.classes, dtype=object
        )
        loss_before, loss_left, loss_after, loss_right = (
            -log_softmax(factor * scores)[targets].mean()
            for factor in (1, row.factor * 0.9999, row.factor, row.factor * 1.0001)
        )
        assert row.pairs == len(valid_pairs) and loss_after <= min(
            loss_left, loss_right
        )
        assert (row.loss_before, row.loss_after) == pytest.approx(
            (loss_before, loss_after)
        )


def test_novelty_score_is_minimum_squared_mahalanobis_distance(spark, odd_dir):
    rows, points = load_dataset(odd_dir, "train")
    means = {
        label: points[rows.target == label].mean(axis=0)
        for label in sorted(set(rows.target))
    }
    deviations = points - np.stack(rows.target.map(means.get))
    precision = np.linalg.inv(deviations.T @ deviations / (len(points) - len(means)))
    expected = []
    for message_id, point in select(
        odd_dir, "SELECT message_id, features FROM valid_samples"
    ).values:
        distance, label = min(
            ((point - m) @ precision @ (point - m), c) for c, m in means.items()
        )
        expected.append((message_id, label, distance, bool(distance > 34.53)))
    assert_rows_equal(traffic.novel_sample_scores(spark, odd_dir), expected)


def test_class_mix_matches_expectation_maximisation(spark, odd_dir):
    model, (rows, points) = inputs.model(spark, odd_dir), load_dataset(odd_dir, "val")

    def count_predictions(points):
        return (predict_classes(model, points)[:, None] == np.array(model.classes)).sum(
            axis=0
        )

    confusion_matrix = np.array(
        [count_predictions(points[rows.target == label]) + 1 for label in model.classes]
    )
    confusion_matrix = confusion_matrix / confusion_matrix.sum(axis=1, keepdims=True)
    samples = select(odd_dir, "SELECT time_stamp, features FROM valid_samples")
    expected = []
    for start, window in samples.groupby(samples.time_stamp.dt.floor("15min")):
        observed, priors = count_predictions(np.stack(window.features)) / len(
            window
        ), np.full(3, 1 / 3)
        for _ in range(30):
            priors = priors * (
                confusion_matrix @ (observed / (priors @ confusion_matrix))
            )
        expected += [
            (start.to_pydatetime(), *row)
            for row in zip(model.classes, observed, priors)
        ]
    assert_rows_equal(traffic.estimate_class_mix(spark, odd_dir), expected)


def test_missing_feature_impact_matches_simulation(spark, supplied_dir):
    model, (rows, points) = inputs.model(spark, supplied_dir), load_dataset(
        supplied_dir, "val"
    )
    result = collect_rows(models.degradation_impact(spark, supplied_dir))
    assert sorted(row[0] for row in result) == [0, 1, 5, 10, 20, 50]
    tiled_points = np.tile(points, (40, 1))
    targets = np.tile(rows.target, 40)
    draws = np.random.default_rng(1).uniform(0, 100, tiled_points.shape)
    for missing_pct, n, n_complete, accuracy in result:
        p_complete = (1 - missing_pct / 100) ** len(FEATURES)
        assert n == len(rows) and abs(n_complete - n * p_complete) <= 5 * math.sqrt(
            n * p_complete * (1 - p_complete)
        )
        imputed = np.where(draws < missing_pct, points.mean(axis=0), tiled_points)
        tolerance = 2 / math.sqrt(n) if missing_pct else 1e-12
        assert (
            abs(accuracy - (predict_classes(model, imputed) == targets).mean())
            <= tolerance
        )


def min_inertia(points, n_clusters):
    rng, inertias = np.random.default_rng(1), []
    for _ in range(30):
        centroids = rng.choice(points, n_clusters, replace=False)
        for _ in range(20):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == i].mean(axis=0) for i in set(assignments)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_misclassified_sample_clustering_is_near_optimal(spark, supplied_dir):
    misclassified = select(
        supplied_dir,
        "SELECT DISTINCT message_id, features FROM live_pairs WHERE prediction <> true_label",
    )
    result = to_pandas(models.cluster_misclassified(spark, supplied_dir))
    rows = misclassified.merge(result)
    assert len(rows) == len(misclassified) == len(result)
    points = standardise(np.stack(rows.features))
    centroids = np.array([points[rows.cluster_id == i].mean(axis=0) for i in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        rows.squared_distance, distances[np.arange(len(rows)), rows.cluster_id]
    )
    assert (distances.argmin(axis=1) == rows.cluster_id).mean() >= 0.95
    assert rows.squared_distance.sum() <= 1.05 * min_inertia(points, 4)


def test_clustering_is_independent_of_partitioning(spark):
    samples = make_blobs(spark, 9, 3)[2]
    single_partition_df, multi_partition_df = (
        cluster_samples(samples.repartition(n), starts=1) for n in (1, 5)
    )
    assert_rows_equal(single_partition_df, collect_rows(multi_partition_df))


def test_clustering_isolates_single_outlier_among_many_samples(spark):
    features_expr = "array(id % 3 * 1D, rand(1)) || array_repeat(if(id = 77, 1e6, 0D), 11) as features"
    result = to_pandas(
        cluster_samples(spark.range(100_000).selectExpr("id", features_expr))
    )
    assert [77] in result.groupby("cluster_id").id.apply(list).tolist()


@pytest.mark.parametrize("count", [0, 3])
def test_clustering_handles_fewer_distinct_samples_than_clusters(spark, count):
    samples = spark.range(count).selectExpr("id", "array_repeat(2.5D, 13) as features")
    assert_rows_equal(
        cluster_samples(samples), [(sample_id, 0, 0.0) for sample_id in range(count)]
    )
