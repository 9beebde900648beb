"""Batch ledger audit, recovery and retention queries. They modify a stored copy, not the input."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from truthlag.jobs.recovery import open_outbox, publish_uncommitted, update_ledger
from truthlag.jobs.retention import RETENTION, OutcomeStore
from truthlag.operators.commits import audit_ledger, commit_status
from truthlag.operators.matrices import CELL_KEYS, WINDOW_KEYS, message_cells
from truthlag.session import work_folder
from truthlag.sources.ledger import CommitLedger
from truthlag.sources.tables import read_table

CLEAN_UP_TIME = datetime(2025, 6, 1, 3, tzinfo=UTC)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches for which the ledger does not match the delivered outcomes."""
    outcomes = read_table(spark, data_dir, "outcomes")
    return audit_ledger(outcomes, read_table(spark, data_dir, "batch_ledger"))


def window_commit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each 1-minute window is fully published or has uncommitted batches."""
    outcomes = read_table(spark, data_dir, "outcomes")
    return commit_status(outcomes, read_table(spark, data_dir, "batch_ledger"))


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the time range of each delivered but uncommitted batch and return the ledger."""
    return update_ledger(
        read_table(spark, data_dir, "outcomes"), _create_stored_ledger(spark, data_dir)
    )


def resume_uncommitted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and commit the batches that a crash left pending; return the published cells."""
    outbox = open_outbox(spark, work_folder(spark, "outbox"))
    outcomes = read_table(spark, data_dir, "outcomes")
    publish_uncommitted(outcomes, _create_stored_ledger(spark, data_dir), outbox)
    return message_cells(outbox.read()).select(
        "batch_id", *WINDOW_KEYS, *CELL_KEYS, "n"
    )


def expire_stored_outcomes(
    spark: SparkSession,
    data_dir: str,
    now: datetime = CLEAN_UP_TIME,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Store the outcomes and delete the published ones past their retention; return the rest."""
    store = OutcomeStore(spark, work_folder(spark, "outcomes"))
    store.append(read_table(spark, data_dir, "outcomes"))
    store.expire(read_table(spark, data_dir, "batch_ledger"), now, retention)
    return store.read()


def _create_stored_ledger(spark: SparkSession, data_dir: str) -> CommitLedger:
    ledger = CommitLedger(spark, work_folder(spark, "ledger"))
    ledger.replace(read_table(spark, data_dir, "batch_ledger"))
    return ledger
