"""Helpers for Spark sessions, the shared working directory, checkpointing and caching."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from truthlag.config import SessionConfig, Sink
from truthlag.sources.files import SharedPath

# Lets a task write several partitions concurrently instead of sorting its rows first.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": 16}

DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_contexts_with_package = weakref.WeakSet()


def build_session(config: SessionConfig = SessionConfig()) -> SparkSession:
    """Get or create a session on the configured cluster, or the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(config.name)
    if config.remote:
        builder = builder.remote(config.remote)
    elif config.master:
        builder = builder.master(config.master)
    return builder.config(map={**DEFAULT_OPTIONS, **config.options}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="truthlag-")).as_uri()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def work_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared directory for one job run's tables and checkpoints."""
    return f"{shared_folder(spark).rstrip('/')}/truthlag/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that readers of wide rows can prune columns."""
    spark = rows.sparkSession
    path = work_folder(spark, "stored")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as a model's classes. Raise if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and always unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Override the session configuration and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, including those that start later."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = SharedPath(spark, f"{work_folder(spark, 'package')}.zip")
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.uri)
    _contexts_with_package.add(sc)


def work_sink(spark: SparkSession, job_name: str, format: str = "parquet") -> Sink:
    """Return a file sink config that points to a new working directory."""
    return Sink(format, {"path": work_folder(spark, job_name)})
