"""Test deletion of stored outcomes that are past their retention period."""

from datetime import UTC

import pyarrow.parquet as pq
import pytest

from tests.builders import timestamp_at, make_df
from tests.compare import assert_rows_equal
from truthlag import schemas
from truthlag.jobs.retention import OutcomeStore
from truthlag.sources.files import SharedPath

NOW = timestamp_at(1800).replace(tzinfo=UTC)
EXPIRED_ROWS = [
    (1, 7, timestamp_at(-1e-6), 1.0, "1"),
    (1, None, timestamp_at(-9000), None, None),
]
RETAINED_ROWS = [(1, 7, timestamp_at(0), 1.0, "1")] * 2 + [
    (1, 7, None, float("nan"), "")
]
PENDING_ROWS = [
    (2, 7, timestamp_at(-9000), 2.0, "2"),
    (3, 7, timestamp_at(-9000), 3.0, "3"),
]


@pytest.fixture
def ledger(spark):
    return make_df(
        spark,
        schemas.LEDGER_DDL,
        [(1, timestamp_at(0), timestamp_at(60)), (2, timestamp_at(0), None)],
    )


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "with space"


@pytest.fixture
def store(spark, folder):
    outcome_store = OutcomeStore(spark, str(folder))
    outcome_store.append(
        make_df(
            spark, schemas.OUTCOMES_DDL, EXPIRED_ROWS + RETAINED_ROWS + PENDING_ROWS
        ).coalesce(1)
    )
    return outcome_store


def count_rows_per_file(folder):
    return {
        file: pq.read_metadata(file).num_rows
        for file in folder.glob("data/*/*.parquet")
    }


def test_expire_rewrites_only_affected_files_and_is_idempotent(
    spark, folder, store, ledger
):
    affected_files = count_rows_per_file(folder).keys()
    store.append(make_df(spark, schemas.OUTCOMES_DDL, PENDING_ROWS).coalesce(1))
    files_before = count_rows_per_file(folder).keys()
    store.expire(ledger, NOW)
    assert_rows_equal(store.read(), RETAINED_ROWS + PENDING_ROWS * 2)
    assert files_before - count_rows_per_file(folder).keys() == affected_files
    assert sum(count_rows_per_file(folder).values()) == len(
        RETAINED_ROWS + PENDING_ROWS * 2
    )

    paths_before_rerun = set(folder.rglob("*"))
    store.expire(ledger, NOW)
    assert set(folder.rglob("*")) == paths_before_rerun


def test_expire_loses_no_data_when_rename_or_delete_fails(
    spark, folder, store, ledger, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("made-up stop")

    for method_name, remaining_expired_rows in (
        ("rename", EXPIRED_ROWS),
        ("remove_file", []),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up stop"
        ):
            patch.setattr(SharedPath, method_name, raise_os_error)
            store.expire(ledger, NOW)
        assert_rows_equal(
            OutcomeStore(spark, str(folder)).read(),
            remaining_expired_rows + RETAINED_ROWS + PENDING_ROWS,
        )
    store.expire(ledger, NOW)
    assert sum(count_rows_per_file(folder).values()) == len(
        RETAINED_ROWS + PENDING_ROWS
    )


def test_obsolete_files_from_previous_run_are_reported_but_not_deleted(
    spark, folder, store, ledger
):
    [original_file], reopened_store = count_rows_per_file(folder), OutcomeStore(
        spark, str(folder)
    )
    reopened_store.expire(ledger, NOW)
    assert_rows_equal(reopened_store.read(), RETAINED_ROWS + PENDING_ROWS)
    assert original_file.exists() and reopened_store.leftovers() == [
        f"file:{original_file}"
    ]
