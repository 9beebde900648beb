"""Retention for stored outcomes: delete expired rows unless they are needed for recovery."""

import logging
import uuid
from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag import schemas
from truthlag.functions.constants import literal_df, empty_df
from truthlag.operators.commits import filter_uncommitted
from truthlag.sources.files import SharedPath
from truthlag.sources.keyed_table import KeyedTable
from truthlag.sources.ledger import is_committed

log = logging.getLogger(__name__)

RETENTION = timedelta(minutes=30)


class OutcomeStore:
    """Single-writer Parquet store for outcomes, with a manifest of live files.

    Files are written first, then added to or removed from the manifest atomically, and deleted
    last. If a job fails at any point, every retained outcome is still readable exactly once.

    An instance only deletes files that it wrote. Expired files from earlier runs are still removed
    from the manifest, and ``leftovers`` lists them for external cleanup.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._data = SharedPath(spark, folder) / "data"
        self._listed = KeyedTable(spark, f"{folder}/files", "file string", ["file"])
        self._written: dict[str, SharedPath] = {}

    def read(self) -> DataFrame:
        """Return a snapshot of the current outcomes, valid until the next cleanup."""
        return self._scan(self._live_files())

    def append(self, outcomes: DataFrame) -> None:
        self._commit(self._write(outcomes))

    def expire(
        self, ledger: DataFrame, now: datetime, retention: timedelta = RETENTION
    ) -> None:
        """Delete outcomes of committed batches with a timestamp before ``now - retention``.

        Outcomes with a null timestamp or in a pending batch are always retained. Only files that
        contain an expired outcome are rewritten, so the operation is idempotent.
        """
        if retention < timedelta(0):
            raise ValueError("the retention must not be negative")
        is_old = F.col("time_stamp") < F.lit(now - retention)
        live_files = self._live_files()
        file = F.substring_index(F.input_file_name(), "/", -2).alias("file")
        old_batches = (
            self._scan(live_files).filter(is_old).select(file, "batch_id").distinct()
        )
        expired = old_batches.join(
            ledger.filter(is_committed()), "batch_id", "left_semi"
        )
        if affected_files := {
            row.file for row in expired.select("file").distinct().collect()
        }:
            df = self._scan(affected_files)
            recent = df.filter(~is_old | F.isnull("time_stamp"))
            new_files = self._write(
                recent.unionByName(filter_uncommitted(df.filter(is_old), ledger))
            )
            self._commit(new_files, affected_files)
            live_files = live_files - affected_files | new_files
        if unowned_files := affected_files - self._written.keys():
            log.warning(
                "%d expired files of earlier runs stay in %s",
                len(unowned_files),
                self._data.uri,
            )
        for name in self._written.keys() - live_files:
            self._written[name].remove_file()
            del self._written[name]

    def leftovers(self) -> list[str]:
        """Return the URIs of orphan files: those removed from the manifest or never committed."""
        all_files = {
            name
            for write_id in self._data.children()
            for name in self._files_of(write_id)
        }
        return sorted(
            f"{self._data.uri}/{name}" for name in all_files - self._live_files()
        )

    def _live_files(self) -> set[str]:
        return {row.file for row in self._listed.read().collect()}

    def _scan(self, files: Collection[str]) -> DataFrame:
        if not files:
            return empty_df(self._spark, schemas.OUTCOMES_DDL)
        paths = (f"{self._data.uri}/{name}" for name in sorted(files))
        return self._spark.read.schema(schemas.OUTCOMES_DDL).parquet(*paths)

    def _write(self, outcomes: DataFrame) -> set[str]:
        write_id = uuid.uuid4().hex
        outcomes.to(self._scan(()).schema).write.parquet((self._data / write_id).uri)
        files = self._files_of(write_id)
        self._written |= {name: self._data / name for name in files}
        return files

    def _files_of(self, write_id: str) -> set[str]:
        names = (self._data / write_id).children()
        return {f"{write_id}/{name}" for name in names if name.endswith(".parquet")}

    def _commit(self, added: Collection[str], removed: Collection[str] = ()) -> None:
        rows = [
            {"file": name, "retired": name in removed} for name in (*added, *removed)
        ]
        changes = literal_df(self._spark, rows, "file string, retired boolean")
        self._listed.upsert(changes, removes=F.col("retired"))
