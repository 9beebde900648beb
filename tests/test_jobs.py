"""Test that batch jobs are resumable and idempotent."""

import pytest

from tests.builders import (
    ALCOHOL_MODEL,
    FileTopic,
    timestamp_at,
    make_df,
    label_payload,
    matrix_payload,
    sample,
)
from tests.compare import assert_rows_equal
from truthlag import schemas
from truthlag.config import BackfillConfig, ModelConfig, Source, Table
from truthlag.functions.times import FIVE_MINUTES, MINUTE
from truthlag.jobs.backfill import backfill, open_history_tables
from truthlag.jobs.loads import CellTable, apply_loads
from truthlag.jobs.recovery import open_outbox, publish_uncommitted, update_ledger
from truthlag.models.linear import save_model
from truthlag.operators.matrices import CELL_KEYS, message_cells
from truthlag.sources.ledger import CommitLedger

COMMITTED = [
    (1, timestamp_at(0), timestamp_at(60)),
    (2, timestamp_at(0), timestamp_at(120)),
    (3, timestamp_at(60), timestamp_at(120)),
]


@pytest.fixture
def outcomes(spark):
    batch_times = [
        (1, timestamp_at(5)),
        (2, timestamp_at(10)),
        (2, timestamp_at(70)),
        (3, timestamp_at(80)),
        (4, None),
    ]
    return make_df(
        spark,
        schemas.OUTCOMES_DDL,
        ((batch_id, 1, time, 1.7, "2") for batch_id, time in batch_times),
    )


@pytest.fixture
def ledger(spark, tmp_path):
    commit_ledger = CommitLedger(spark, str(tmp_path / "ledger"))
    commit_ledger.replace(
        make_df(
            spark,
            schemas.LEDGER_DDL,
            [COMMITTED[0], (2, timestamp_at(0), None), (4, None, None)],
        )
    )
    return commit_ledger


def test_ledger_update_is_idempotent(outcomes, ledger):
    for actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        expected = [(*row, action) for row, action in zip(COMMITTED, actions)]
        assert_rows_equal(update_ledger(outcomes, ledger), expected)
        assert_rows_equal(ledger.read(), COMMITTED)


def test_ledger_update_writes_only_changed_rows(spark, outcomes, ledger, tmp_path):
    update_ledger(outcomes, ledger)
    (changes_path,) = tmp_path.rglob("*-1")
    assert_rows_equal(
        spark.read.parquet(str(changes_path)).select("batch_id"), [[2], [3], [4]]
    )


def test_recovery_replaces_stale_messages_and_is_idempotent(
    spark, outcomes, ledger, tmp_path
):
    outbox = open_outbox(spark, str(tmp_path / "outbox"))
    stale_message = (2, matrix_payload(timestamp_at(600), {"9": {"9": 9}}))
    outbox.upsert(make_df(spark, "batch_id bigint, payload string", [stale_message]))
    for _ in range(2):
        publish_uncommitted(outcomes, ledger, outbox)
        assert outbox.version == 1
    assert_rows_equal(
        message_cells(outbox.read()).select(
            "batch_id", "window_start", *CELL_KEYS, "n"
        ),
        [
            (2, timestamp_at(0), "2", "1", 1),
            (2, timestamp_at(60), "2", "1", 1),
            (3, timestamp_at(60), "2", "1", 1),
        ],
    )
    assert_rows_equal(ledger.read(), COMMITTED)


def test_recovery_does_not_commit_when_publish_fails(
    spark, outcomes, ledger, monkeypatch
):
    def fail_upsert(_):
        raise OSError("made-up failure")

    outbox = open_outbox(spark, "unused")
    monkeypatch.setattr(outbox, "upsert", fail_upsert)
    with pytest.raises(OSError):
        publish_uncommitted(outcomes, ledger, outbox)
    assert ledger.version == 0


def test_loads_resume_without_double_counting(spark, tmp_path):
    matrices = [
        {"1": {"1": 1}},
        {"1": {"1": 2, "2": 0}},
        {"2": {"2": 4}},
        {"1": {"1": 8}},
    ]
    rows = [
        (
            hour,
            1,
            timestamp_at(3600 * hour + 5),
            matrix_payload(timestamp_at(60), matrix),
        )
        for hour, matrix in enumerate(matrices)
    ]
    messages = make_df(spark, schemas.MESSAGES_DDL, rows)
    table = CellTable(spark, str(tmp_path))
    assert apply_loads(messages.filter("message_id = 0"), table) == 1
    assert apply_loads(messages, table) == 3
    assert apply_loads(messages, table) == 0
    expected = [
        (timestamp_at(0), "1", "1", 11, 3, timestamp_at(3 * 3600)),
        (timestamp_at(0), "2", "2", 4, 1, timestamp_at(2 * 3600)),
    ]
    assert_rows_equal(table.cells(), expected)


def make_arrivals_df(spark, seconds):
    rows = [
        (
            second,
            1,
            timestamp_at(second),
            matrix_payload(timestamp_at(0), {"1": {"1": 1}}),
        )
        for second in seconds
    ]
    return make_df(spark, schemas.MESSAGES_DDL, rows)


def test_skipped_and_partially_loaded_hours_are_completed_on_next_run(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))
    assert apply_loads(make_arrivals_df(spark, [0, 7200]), table) == 2
    assert apply_loads(make_arrivals_df(spark, [0, 3600, 7200, 9000]), table) == 2
    assert_rows_equal(
        table.cells(), [(timestamp_at(0), "1", "1", 4, 3, timestamp_at(7200))]
    )
    assert_rows_equal(
        table.loads(),
        [(timestamp_at(0), 1), (timestamp_at(3600), 1), (timestamp_at(7200), 2)],
    )


def test_backlog_loads_are_committed_separately(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))
    seconds = range(0, 13 * 3600, 3600)
    assert (
        apply_loads(make_arrivals_df(spark, seconds), table) == 13 == table.version + 1
    )
    assert_rows_equal(table.loads(), [(timestamp_at(second), 1) for second in seconds])


def test_backfill_overwrites_only_affected_windows(spark, tmp_path):
    save_model(spark, "live", ALCOHOL_MODEL, str(tmp_path / "model"))

    def run_backfill(true_label, seconds):
        samples, labels = (
            FileTopic(tmp_path / f"{name}{true_label}") for name in ("s", "l")
        )
        samples.send(
            *(sample("a", timestamp_at(second), Alcohol="12") for second in seconds)
        )
        labels.send(
            *(
                label_payload("a", true_label, timestamp_at(second + 1))
                for second in seconds
            )
        )
        config = BackfillConfig(
            ModelConfig(Source("parquet", {"path": str(tmp_path / "model")})),
            samples.source,
            labels.source,
            *(
                Table(str(tmp_path / format), format)
                for format in ("parquet", "orc", "json")
            ),
            widths=(MINUTE, FIVE_MINUTES),
            metric_names=("TPR",),
        )
        backfill(spark, config)
        return open_history_tables(spark, config)

    run_backfill("1", [0, 600])
    tables = run_backfill("2", [600])
    outcomes = tables.outcomes.read().select(*schemas.OUTCOME.names)
    assert_rows_equal(
        outcomes, [(timestamp_at(0), "1", "1"), (timestamp_at(600), "1", "2")]
    )
    unchanged_windows = [
        (timestamp_at(0), timestamp_at(60)),
        (timestamp_at(0), timestamp_at(300)),
    ]
    overwritten_windows = [
        (timestamp_at(600), timestamp_at(660)),
        (timestamp_at(600), timestamp_at(900)),
    ]
    assert_rows_equal(
        tables.matrices.read(),
        [(*window, {"1": {"1": 1}}, 1) for window in unchanged_windows]
        + [(*window, {"2": {"1": 1}}, 1) for window in overwritten_windows],
    )
    assert_rows_equal(
        tables.metrics.read(),
        [(*window, {"1": 1.0}) for window in unchanged_windows]
        + [(*window, {"1": None, "2": 0.0}) for window in overwritten_windows],
    )
