"""Upserts on plain files, for deployments without a table format that supports MERGE."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from truthlag.functions.constants import empty_df
from truthlag.sources.files import SharedPath

_VERSION_FOLDER = re.compile(r"(snapshot|changes)-(\d+)")
_METADATA_SCHEMA = "_version bigint, _removed boolean"
_VERSIONS_PER_DIRECTORY = (100**3, 100**2, 100)
_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def is_replay(batch_id: int, last_applied: int, location: str) -> bool:
    """Return whether a micro-batch was already applied. Spark replays only the latest batch.

    An older id means that the query lost its checkpoint and restarted from batch 0. This raises
    an error, because skipping those batches would silently drop new data.
    """
    if batch_id < last_applied:
        raise RuntimeError(
            f"{location} has seen batch {last_applied}, but the query is at batch {batch_id};"
            " restore the query's checkpoint or give it a new location"
        )
    return batch_id == last_applied


class KeyedTable:
    """A single-writer, merge-on-read table, stored as a snapshot plus versioned change sets.

    An upsert writes only the changed rows, and reads return the latest version of each key.
    Versions are committed atomically, so readers and restarted jobs never see a partial write.
    A job that uses its batch or load id as the version can detect what it has already applied.
    If ``max_changes`` is set, the table is compacted into a new snapshot after that many change
    sets. Files are never deleted: versions older than the latest snapshot are simply ignored.
    Versions are stored in nested directories with a fan-out of 100, so the cost of finding the
    latest one does not grow with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        format: str = "parquet",
        max_changes: int | None = 16,
    ) -> None:
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._schema = schema
        self._keys = list(keys)
        self._format = format
        self._max_changes = max_changes

    @property
    def version(self) -> int:
        """The latest version, or -1 if nothing has been written."""
        return max(self._live_folders(), default=-1)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a micro-batch was already applied, assuming versions are batch ids."""
        return is_replay(batch_id, self.version, self._folder.uri)

    def read(self) -> DataFrame:
        paths = list(self._live_folders().values())
        if not paths:
            return empty_df(self._spark, self._schema)
        df = self._scan(paths)
        if len(paths) > 1:
            df = self._not_superseded(df, by=self._scan(paths[1:]))
        return _get_active_records(df)

    def upsert(
        self, df: DataFrame, version: int | None = None, removes: Column | None = None
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same keys, and return them as stored.

        Rows matching ``removes`` are written as tombstones that delete their key instead.
        """
        version_paths = self._live_folders()
        version = self._next_version(version_paths, version)
        changes_path = self._write("changes", df, version, removes)
        if self._max_changes and len(version_paths) >= self._max_changes:
            self._write("snapshot", self.read(), version)
        return _get_active_records(self._scan([changes_path]))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        self._write("snapshot", df, self._next_version(self._live_folders(), version))

    def _live_folders(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and later change sets, by ascending version."""
        version_paths = {}
        for version, kind, path in _list_versions_descending(self._folder):
            version_paths[version] = path
            if kind == "snapshot":
                break
        return dict(reversed(version_paths.items()))

    def _next_version(
        self, version_paths: dict[int, str], requested: int | None
    ) -> int:
        latest = max(version_paths, default=-1)
        if requested is not None and requested <= latest:
            raise ValueError(
                f"{self._folder.uri} is at version {latest}, not before {requested}"
            )
        return latest + 1 if requested is None else requested

    def _write(
        self, kind: str, df: DataFrame, version: int, removes: Column | None = None
    ) -> str:
        is_removed = F.lit(False) if removes is None else removes
        metadata = {"_version": F.lit(version), "_removed": is_removed}
        conformed = df.withColumns(metadata).to(
            StructType.fromDDL(f"{self._schema}, {_METADATA_SCHEMA}")
        )
        writer = conformed.write.format(self._format)
        subdir = "/".join(str(version // size) for size in _VERSIONS_PER_DIRECTORY)
        version_dir = self._folder / f"{subdir}/{kind}-{version}"
        version_dir.create_atomically(
            writer.option("timestampFormat", _JSON_TIME_FORMAT).save
        )
        return version_dir.uri

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.load(
            paths, self._format, f"{self._schema}, {_METADATA_SCHEMA}"
        )

    def _not_superseded(self, df: DataFrame, by: DataFrame) -> DataFrame:
        """Drop rows whose key has a newer version in ``by``.

        Uses an anti join against one row per changed key, which Spark can split if a key is skewed.
        """
        key = F.struct(*self._keys)
        latest_versions = by.groupBy(key.alias("_key")).agg(
            F.expr("max(_version) as _newest")
        )
        return df.join(
            latest_versions,
            [key == F.col("_key"), F.expr("_version < _newest")],
            "left_anti",
        )


def _get_active_records(df: DataFrame) -> DataFrame:
    return df.filter("_removed is not true").drop("_version", "_removed")


def _list_versions_descending(folder: SharedPath) -> Iterator[tuple[int, str, str]]:
    """Yield ``(version, kind, path)`` tuples, latest first, listing subdirectories lazily."""
    names = folder.children()
    for subdir in sorted(filter(str.isdigit, names), key=int, reverse=True):
        yield from _list_versions_descending(folder / subdir)
    matches = filter(None, map(_VERSION_FOLDER.fullmatch, names))
    versions = (
        (int(match[2]), match[1], f"{folder.uri}/{match[0]}") for match in matches
    )
    yield from sorted(versions, reverse=True)
