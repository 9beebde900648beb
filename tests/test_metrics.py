import json

import pytest

from tests import textbook
from tests.builders import timestamp_at, cells, matrix_payload, make_messages_df
from tests.compare import assert_rows_equal, select
from truthlag.functions.metrics import DEFAULT_METRICS
from truthlag.operators.metrics import class_metrics, message_metrics, metrics_as_maps
from truthlag.plans.metrics import metric_catalogue, metrics_long


def test_class_metrics_match_hand_computed_values(spark):
    matrices = {
        "one class": {"1": {"1": 5}},
        "all wrong": {"1": {"2": 3}},
        "two classes": {"1": {"1": 3, "2": 1}, "2": {"2": 4}},
        "only predicted": {"1": {"1": 3, "3": 2}},
        "only actual": {"1": {"1": 3}, "3": {"1": 2}},
        "shifted": {"1": {"2": 1}, "2": {"3": 2}},
        "full": {"1": {"1": 10, "2": 1}, "2": {"1": 1, "2": 10}},
    }
    columns = {name.lower(): name for name in DEFAULT_METRICS}
    expected = [
        ("one class", "1", 1.0, 1.0, None, 0.0),
        ("all wrong", "1", 0.0, None, None, 0.0),
        ("all wrong", "2", 0.0, None, None, 0.0),
        ("two classes", "1", 0.875, 0.8660, None, 0.4011),
        ("two classes", "2", 0.875, 0.8944, None, 0.3522),
        ("only predicted", "1", 0.6, 0.7746, None, 0.5),
        ("only predicted", "3", 0.6, None, None, 0.0),
        ("only actual", "1", 0.6, 0.7746, None, 0.5),
        ("only actual", "3", 0.6, None, None, 0.0),
        ("shifted", "1", 0.6667, None, None, 0.0),
        ("shifted", "2", 0.0, 0.0, None, 0.4591),
        ("shifted", "3", 0.3333, None, None, 0.0),
        ("full", "1", 0.9091, 0.9091, 1.1027, 0.4054),
        ("full", "2", 0.9091, 0.9091, 1.1027, 0.4054),
    ]
    assert_rows_equal(
        class_metrics(cells(spark, matrices), ["name"], **columns), expected, 1e-4
    )


def test_all_metrics_match_reference_implementation(spark, odd_dir):
    outcomes = select(
        odd_dir, "SELECT date_trunc('hour', time_stamp) t, * FROM counted_outcomes"
    )
    expected = [
        (start.to_pydatetime(), *row)
        for start, window in outcomes.groupby("t")
        for row in textbook.all_metrics(
            window.value_counts(["actual", "predicted"]).to_dict()
        )
    ]
    assert_rows_equal(metric_catalogue(spark, odd_dir).drop("window_end"), expected)


def test_large_counts_do_not_overflow(spark):
    large_counts = {
        "1": {"1": 3 * 10**12, "2": 10**12},
        "2": {"1": 10**12, "2": 3 * 10**12},
    }
    result = metrics_as_maps(
        cells(spark, {"m": large_counts}), ["name"], ["MCC", "Kappa", "V"]
    )
    assert_rows_equal(result, [("m", {"1": 0.5, "2": 0.5}, {"Kappa": 0.5}, {"V": 0.5})])


def test_duplicate_messages_with_null_ids_each_produce_one_row(spark):
    payloads = [matrix_payload(timestamp_at(0), {"1": {"1": 2}})] * 3 + [
        matrix_payload(timestamp_at(0), {}),
        None,
    ]
    null_id_df = make_messages_df(spark, payloads).selectExpr(
        "bigint(null) as message_id", "payload"
    )
    result = message_metrics(null_id_df, ["TP", "Overall_ACC"]).select(
        "TP", "Overall_ACC"
    )
    assert_rows_equal(
        result, [({"1": 2.0}, {"Overall_ACC": 1.0})] * 3 + [(None, None)] * 2
    )


@pytest.mark.parametrize("names", [["ACC", "acc"], [], ["G", "G"], ["covariance"]])
def test_rejects_invalid_metric_names_before_reading_data(spark, tmp_path, names):
    (tmp_path / "reports.json").write_text(json.dumps({"long": names}))
    with pytest.raises(ValueError, match="metric"):
        metrics_long(spark, "nowhere", tmp_path / "reports.json")
