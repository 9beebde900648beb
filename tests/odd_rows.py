"""Synthetic edge-case rows for every table. Many are intentionally malformed."""

import json
import math
import random
from datetime import datetime, timedelta

from tests.builders import (
    SAMPLE_FEATURE_VALUES,
    timestamp_at,
    label_payload,
    matrix_payload,
    sample,
)
from truthlag.schemas import FEATURES

EPOCH = datetime(1970, 1, 1)
EDGE_CASE_TIMESTAMPS = (
    EPOCH,
    EPOCH - timedelta(seconds=4),
    EPOCH - timedelta(microseconds=1),
    EPOCH - timedelta(minutes=7),
    datetime(1901, 12, 13, 20, 45, 52),
    datetime(2106, 2, 7, 6, 28, 15),
)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = (
    "",
    " 2",
    "02",
    "null",
    'a"b\\',
    "e\u0301",
    "\u00e9",
    "\uff5e",
    "\U0001f377",
)
INVALID_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    "{}",
    "plain words",
)


def build_edge_case_rows() -> dict[str, list[tuple]]:
    samples, labels = _feedback_payloads()
    return {
        "sample_messages": _to_message_rows(samples),
        "label_messages": _to_message_rows(labels),
        "matrix_messages": _to_message_rows(_matrix_payloads()),
        "rollup_messages": _to_message_rows(_matrix_payloads()),
        "outcomes": _outcome_rows(),
        "batch_ledger": _ledger_rows(),
        "model_weights": _weight_rows(),
        "dataset_lines": _dataset_line_rows(),
    }


def _to_message_rows(payloads: list[str | None]) -> list[tuple]:
    """Build message rows with tied arrival times and IDs in reverse arrival order."""
    return [
        (10**9 - i, (None, 1, -7)[i % 3], timestamp_at(i // 4 * 20 + 7000), payload)
        for i, payload in enumerate([*INVALID_PAYLOADS, *payloads])
    ]


def _feedback_payloads() -> tuple[list[str], list[str]]:
    rng = random.Random(1)
    samples = [
        sample("stuck", timestamp_at(rng.randrange(200)), Hue=str(hue / 9))
        for hue in range(60)
    ]
    labels = [
        label_payload("stuck", rng.choice("1234"), timestamp_at(rng.randrange(400)))
        for _ in range(40)
    ]
    samples += [sample("copied", timestamp_at(299))] * 25
    labels += [label_payload("copied", "2", timestamp_at(301))] * 10 + [
        label_payload("copied", "3", timestamp_at(301))
    ]
    for delay in (-1e-6, 0, 1, 10, 10 + 1e-6, 300, 3600, 3600 + 1e-6, 400_000):
        samples.append(sample(f"after {delay}", timestamp_at(595)))
        labels.append(label_payload(f"after {delay}", "3", timestamp_at(595 + delay)))
    for text in EDGE_CASE_STRINGS:
        samples.append(sample(text, timestamp_at(900)))
        labels += [
            label_payload(text, text, timestamp_at(902)),
            label_payload("disputed", text, timestamp_at(903)),
        ]
    for value in (
        " 1.5 ",
        "+.5",
        "5.",
        "1E2",
        "1e400",
        "NaN",
        "1d",
        "0x1p3",
        "",
        "\t1",
        2,
        None,
    ):
        samples.append(sample(f"ash {value}", timestamp_at(1000), Ash=value))
        labels.append(label_payload(f"ash {value}", 1, timestamp_at(1001)))
    for timestamp in (
        "2025-06-01T02:20:00+02:00",
        "2025-06-01T00:20:00.5Z",
        "2025-02-30 00:00:00",
        5,
    ):
        samples.append(sample("zoned", timestamp))
        labels.append(label_payload("zoned", "2", timestamp))
    for timestamp in EDGE_CASE_TIMESTAMPS:
        samples.append(sample("reset", timestamp))
        labels += [
            label_payload("reset", "3", timestamp + timedelta(seconds=delay))
            for delay in (0, 7, 12)
        ]
    return [*samples, f"[{samples[0]}]"], [*labels, f"[{labels[0]}]"]


def _matrix_payloads() -> list[str]:
    chain = {f"c{i}": {f"c{i}": 5, f"c{i + 1}": 3} for i in range(12)}
    valid_matrices = [
        {"1": {"1": 5}},
        {"1": {"2": 3}},
        {"1": {"1": 0, "2": None}},
        {"1": {"1": 10**9, "2": 7}, "2": {"1": 10**9 - 1, "2": 10**9}},
        {"1": {"1": 3.0}, "without cells": {}},
        {
            row_label: {col_label: 2 for col_label in EDGE_CASE_STRINGS[-3:]}
            for row_label in EDGE_CASE_STRINGS
        },
        chain,
        json.dumps(chain),
    ]
    invalid_matrices = [None, {}, [], "", "words", 3, {"1": None}, {"1": 2}, {"1": [1]}]
    invalid_matrices += [
        {"1": {"1": 4, "2": count}, "2": {"2": 1}}
        for count in (-1, 0.5, 10**9 + 1, "3", "", "NaN", True, [], {})
    ]
    return [
        *(
            matrix_payload(timestamp_at(20_000 + 450 * i), counts)
            for i, counts in enumerate(valid_matrices)
        ),
        *(
            matrix_payload(timestamp_at(30), counts)
            for counts in valid_matrices[:3] + invalid_matrices
        ),
        *(
            matrix_payload(timestamp, {"1": {"1": 2, "2": 1}})
            for timestamp in (None, *EDGE_CASE_TIMESTAMPS)
        ),
    ]


def _outcome_rows() -> list[tuple]:
    raw_predictions = (
        None,
        math.nan,
        math.inf,
        -math.inf,
        2.0**31,
        -(2.0**31),
        -0.0,
        -0.4,
        1.2,
        1.7,
        -1.5,
    )
    return [
        *(
            (-1, None, timestamp_at(60), prediction, "1")
            for prediction in raw_predictions
        ),
        *((-2, 7, timestamp_at(300), 2.0, text) for text in (None, *EDGE_CASE_STRINGS)),
        *[(-3, 7, None, 1.0, "1"), (-4, 7, None, 1.0, "1"), (-5, 7, None, 1.0, "1")],
        *(
            (-6, -7, timestamp, 1.0, actual)
            for timestamp in EDGE_CASE_TIMESTAMPS
            for actual in "12222"
        ),
        *[(-7, 8, timestamp_at(30_000), 3.0, "3")] * 6,
    ]


def _ledger_rows() -> list[tuple]:
    return [
        (-1, None, timestamp_at(120)),
        (-2, timestamp_at(360), timestamp_at(300)),
        (-3, None, None),
        (-4, timestamp_at(30), timestamp_at(270)),
        (-8, datetime(1900, 1, 1), datetime(2200, 1, 1)),
        (-9, timestamp_at(0), None),
    ]


def _weight_rows() -> list[tuple]:
    zero_weights = [0.0] * len(FEATURES)
    return [
        ("tied", 10, 1.0, zero_weights),
        ("tied", 2, 1.0, zero_weights),
        ("lone", -1, 0.0, zero_weights),
        ("live", 7, 1e9, zero_weights[1:]),
        ("live", 8, math.inf, zero_weights),
        ("live", 9, 1e9, [math.nan, *zero_weights[1:]]),
        ("live", 10, 1e9, [None, *zero_weights[1:]]),
    ]


def _dataset_line_rows() -> list[tuple]:
    header = ",".join(FEATURES)
    row = ",".join(map(str, SAMPLE_FEATURE_VALUES))
    files = [
        [
            f" target,{header},target\r",
            f"9,{row},2\t",
            "",
            f"target,{header},target",
            f"9,{row}",
        ],
        [
            f"{header},target,id",
            f"{row},3,a,surplus",
            f"{row}, 3,",
            "1,2",
            f"n/a,{row}",
            ",,,",
        ],
        [header, row],
        [f"{header},target"],
    ]
    lines = [
        (-file_no, line_no, ("train", "val")[file_no % 2], text)
        for file_no, texts in enumerate([*files, *reversed(files)], 1)
        for line_no, text in enumerate(texts, 1)
    ]
    return [*lines, (-2, 10**7, "train", f"{row},1,far"), (-99, 2, "val", f"{row},1")]
