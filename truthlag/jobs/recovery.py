"""Crash recovery for the matrix stage, using its stored outcomes and commit ledger."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.functions.times import MINUTE
from truthlag.operators.commits import repair_ledger, filter_uncommitted
from truthlag.operators.matrices import CELL_KEYS, count_cells, encode_matrices
from truthlag.operators.records import drop_incomplete, outcome_records
from truthlag.session import cached, materialize
from truthlag.sources.keyed_table import KeyedTable
from truthlag.sources.ledger import CommitLedger


def open_outbox(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the matrix outbox, keyed by batch. Republishing a batch replaces all its messages."""
    return KeyedTable(spark, folder, "batch_id bigint, payload string", ["batch_id"])


def update_ledger(
    outcomes: DataFrame, ledger: CommitLedger, width: timedelta = MINUTE
) -> DataFrame:
    """Commit the missing ranges of delivered batches; return each ledger row with its action."""
    repaired = materialize(repair_ledger(outcomes, ledger.read(), width))
    changes = repaired.filter("action != 'kept'")
    is_removed = F.col("action") == "removed"
    if not changes.isEmpty():
        ledger.upsert(changes, removes=is_removed)
    return repaired.filter(~is_removed)


def publish_uncommitted(
    outcomes: DataFrame,
    ledger: CommitLedger,
    outbox: KeyedTable,
    width: timedelta = MINUTE,
) -> None:
    """Publish the matrices of all uncommitted batches in one job, then commit the batches.

    A failure between the two steps leaves the batches uncommitted, and the next run overwrites
    their messages. Outcomes are aggregated once, before the join with the ledger, so a large batch
    does not become a hot join key.
    """
    counts = materialize(count_cells(outcome_records(outcomes), width, by=["batch_id"]))
    cells = drop_incomplete(counts, ["window_start", *CELL_KEYS])
    with cached(
        encode_matrices(filter_uncommitted(cells, ledger.read()), by=["batch_id"])
    ) as pending:
        if pending.count():
            outbox.upsert(pending)
    update_ledger(counts.withColumnRenamed("window_start", "time_stamp"), ledger, width)
