"""The batch ledger, a commit log of published micro-batches and the windows they affected."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from truthlag import schemas
from truthlag.sources.keyed_table import KeyedTable, is_replay


def is_committed() -> Column:
    """Return a predicate for committed ledger rows, which have non-null start and end times."""
    return F.col("start_time").isNotNull() & F.col("end_time").isNotNull()


class CommitLedger(KeyedTable):
    """The persisted ledger of a streaming query, with one row per ``batch_id``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, schemas.LEDGER_DDL, ["batch_id"])

    def has_committed(self, batch_id: int) -> bool:
        """Return whether the batch is a replay of the last committed batch."""
        last_id = (
            self.read()
            .filter(is_committed())
            .selectExpr("nvl(max(batch_id), -1)")
            .first()[0]
        )
        return is_replay(batch_id, last_id, self._folder.uri)
