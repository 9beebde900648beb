import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.builders import make_arrow_table
from tests.odd_rows import build_edge_case_rows
from truthlag.config import SessionConfig
from truthlag.session import build_session
from truthlag.sources.tables import TABLES

# Tests run many tiny jobs, so fast JIT compilation matters more than fully optimized code.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Tests also write thousands of small files, and by default Hadoop forks several processes per file.
_LOCAL_FS_OPTIONS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with an unusual UTC offset to catch results that depend on the time zone."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        **_LOCAL_FS_OPTIONS,
    }
    session = build_session(SessionConfig("tests", "local[*]", options=options))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied_dir(data_root: Path) -> str:
    """Return the path of a dataset large enough to validate estimates and trained models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Copy the smallest dataset, adding a part file of edge-case rows to each table."""
    source_dir = data_root / "sf0.001"
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in build_edge_case_rows().items():
        base_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = make_arrow_table(TABLES[name], rows).select(
            base_table.column_names
        )
        _write_parts(folder / f"{name}.parquet", base_table, edge_case_table)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(supplied_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset in which every table except ``model_weights`` is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(f"{supplied_dir}/{name}.parquet")
        _write_parts(
            folder / f"{name}.parquet", table if name == "model_weights" else table[:0]
        )
    return str(folder)


def _write_parts(folder: Path, *parts: pa.Table) -> None:
    folder.mkdir()
    for index, part in enumerate(parts):
        pq.write_table(part, folder / f"part-{index}.parquet")
