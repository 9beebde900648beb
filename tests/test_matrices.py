import json
import random
from collections import Counter

import pytest

from tests.builders import (
    timestamp_at,
    cells,
    make_df,
    matrix_payload,
    make_messages_df,
)
from tests.compare import assert_rows_equal, collect_rows
from truthlag.functions.times import FIVE_MINUTES, MINUTE
from truthlag.operators.confusions import group_confused_classes
from truthlag.operators.matrices import (
    CELL_KEYS,
    roll_up_windows,
    count_cells,
    encode_matrices,
    merge_cells,
    message_cells,
    fill_missing_cells,
)
from truthlag.plans.matrices import cascade_cells

OUTCOMES_SCHEMA = (
    "batch_id bigint, time_stamp timestamp, actual string, predicted string"
)


def test_merged_cells_are_independent_of_batching(spark):
    rng = random.Random(1)
    events = [
        (rng.randrange(900), *rng.choices(["1", "2", ""], k=2)) for _ in range(400)
    ]
    outcomes = [
        (rng.randrange(7), timestamp_at(second), *cell) for second, *cell in events
    ]
    batch_cells = count_cells(
        make_df(spark, OUTCOMES_SCHEMA, outcomes), MINUTE, by=["batch_id"]
    )
    messages = encode_matrices(batch_cells, by=["batch_id"]).select("payload")
    counts = Counter((second // 300 * 300, *cell) for second, *cell in events)
    assert_rows_equal(
        merge_cells(message_cells(messages), FIVE_MINUTES),
        [
            (timestamp_at(start), timestamp_at(start + 300), *cell, n)
            for (start, *cell), n in counts.items()
        ],
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    outcomes = make_df(
        spark,
        OUTCOMES_SCHEMA,
        [(0, timestamp_at(300 - 1e-6), "1", "1"), (0, timestamp_at(300), "1", "1")],
    )
    result = roll_up_windows(
        count_cells(outcomes, MINUTE), [MINUTE, FIVE_MINUTES]
    ).drop(*CELL_KEYS)
    bounds = [(240, 300), (300, 360), (0, 300), (300, 600)]
    assert_rows_equal(
        result, [(timestamp_at(start), timestamp_at(end), 1) for start, end in bounds]
    )


@pytest.mark.parametrize("minutes", [[], [0], [-1, 5], [2, 5], [5, 1], [5, 5]])
def test_rejects_invalid_rollup_widths(spark, minutes):
    with pytest.raises(ValueError, match="width"):
        cascade_cells(spark, "nowhere", [count * MINUTE for count in minutes])


def test_nested_and_string_encoded_matrices_decode_to_same_cells(spark):
    counts = {"1": {"1": 3.0, "2": None}, "2": {"2": 0}, "3": {}}
    messages = make_messages_df(
        spark,
        [
            matrix_payload(timestamp_at(0), counts),
            matrix_payload(timestamp_at(0), json.dumps(counts)),
        ],
    )
    expected = [("1", "1", 3), ("1", "2", 0), ("2", "2", 0)]
    assert_rows_equal(message_cells(messages).select(*CELL_KEYS, "n"), expected * 2)


def test_drops_matrix_with_any_invalid_entry(spark):
    invalid_counts = [
        {"2": count} for count in (-1, 0.5, 10**9 + 1, "3", "", True, [1], {})
    ]
    payloads = [
        matrix_payload(timestamp_at(0), {"1": {"1": 1}, "2": row})
        for row in [*invalid_counts, None, 1, "", [1]]
    ]
    assert collect_rows(message_cells(make_messages_df(spark, payloads))) == []


def test_missing_cells_are_zero_filled_per_matrix(spark):
    sparse_df = cells(
        spark, {"new class": {"1": {"1": 3}, "3": {"1": 2}}, "other": {"9": {"9": 1}}}
    )
    input_cells = [
        ("new class", "1", "1", 3),
        ("new class", "3", "1", 2),
        ("other", "9", "9", 1),
    ]
    assert_rows_equal(fill_missing_cells(sparse_df, ["name"]), input_cells)
    zero_cells = [("new class", "1", "3", 0), ("new class", "3", "3", 0)]
    assert_rows_equal(
        fill_missing_cells(sparse_df, ["name"], square=True), input_cells + zero_cells
    )


def test_confused_classes_are_grouped_transitively_across_long_chains(spark):
    chain_edges = {f"{i:03}": {f"{i + 1:03}": 2} for i in range(99)}
    weak_edges = {"rare": {"000": 1}, "large": {"large": 1000, "000": 20}}
    result = group_confused_classes(
        cells(spark, {"m": chain_edges | weak_edges}), ["name"]
    )
    component_rows = [("m", f"{i:03}", "000", 100) for i in range(100)]
    assert_rows_equal(
        result, [*component_rows, ("m", "rare", "rare", 1), ("m", "large", "large", 1)]
    )
