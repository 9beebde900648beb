"""File operations missing from the DataFrame API, for any file system that Spark can access."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system, resolved with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
        self._conf = spark._jsc.hadoopConfiguration()
        path = self._hadoop.Path(location)
        self._system = path.getFileSystem(self._conf)
        self._path = self._system.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.uri}/{child}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: "SharedPath") -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def remove_file(self) -> None:
        """Delete this file. Callers must only delete files that they wrote."""
        if not self._system.delete(self._path, False) and self.exists():
            raise OSError(f"cannot delete {self.uri}")

    def copy(self, target: "SharedPath") -> None:
        self._hadoop.FileUtil.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            False,
            self._conf,
        )

    def write_bytes(self, content: bytes) -> None:
        """Write a new file. Fail without overwriting if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_atomically(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a hidden staging directory, then atomically rename it to this path.

        Readers see all of the files or none, and a failed attempt leaves no visible output.
        """
        parent = self.uri.rpartition("/")[0]
        staging_dir = SharedPath(self._spark, f"{parent}/_staging/{uuid.uuid4().hex}")
        write_fn(staging_dir.uri)
        staging_dir.rename(self)
