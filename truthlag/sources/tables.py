"""Readers for a deployment's tables, each a Parquet file or directory under one data directory."""

from dataclasses import replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from truthlag import schemas
from truthlag.config import Source
from truthlag.sources.topics import read_messages

TABLES = {
    "sample_messages": schemas.MESSAGES_DDL,
    "label_messages": schemas.MESSAGES_DDL,
    "matrix_messages": schemas.MESSAGES_DDL,
    "rollup_messages": schemas.MESSAGES_DDL,
    "outcomes": schemas.OUTCOMES_DDL,
    "batch_ledger": schemas.LEDGER_DDL,
    "model_weights": schemas.MODEL_WEIGHTS_DDL,
    "dataset_lines": schemas.DATASET_LINES_DDL,
}

_TEXT_SCHEMAS = (schemas.MESSAGES_DDL, schemas.DATASET_LINES_DDL)
_MAX_TASKS_PER_FILE = 16


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read a table with its declared schema. ``spread`` repartitions text tables for decoding."""
    df = spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    if name == "model_weights":
        return _read_with_string_labels(df)
    return (
        repartition_for_decoding(df) if spread and TABLES[name] in _TEXT_SCHEMAS else df
    )


def get_table_source(data_dir: str, name: str) -> Source:
    """Return a source config for batch or streaming reads of a stored table."""
    # A streaming file source accepts a single file only as a glob pattern, hence the braces.
    return Source("parquet", {"path": f"{data_dir}/{{{name}}}.parquet"})


def repartition_for_decoding(df: DataFrame) -> DataFrame:
    """Repartition a single-file text table, which might otherwise be decoded by just one task.

    Decoding text costs far more than shuffling it. Multi-file tables are returned unchanged.
    """
    num_partitions = _get_decoding_partition_count(df)
    return df.repartition(num_partitions, *df.columns[:2]) if num_partitions else df


def with_decoding_partitions(spark: SparkSession, source: Source) -> Source:
    """Set the decoding partition count on a single-file message source, unless already set."""
    num_partitions = source.partitions or _get_decoding_partition_count(
        read_messages(spark, source)
    )
    return replace(source, partitions=num_partitions)


def _get_decoding_partition_count(df: DataFrame) -> int | None:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(shuffle_partitions, _MAX_TASKS_PER_FILE)
        if len(df.inputFiles()) == 1
        else None
    )


def _read_with_string_labels(weights: DataFrame) -> DataFrame:
    """Read the few weight files separately, since ``class_label`` may be numeric or a string."""
    columns = "model_name", "string(class_label) as class_label", "intercept", "weights"
    file_dfs = [
        weights.sparkSession.read.parquet(unquote(uri)) for uri in weights.inputFiles()
    ]
    return reduce(
        DataFrame.union, (df.selectExpr(*columns) for df in file_dfs or [weights])
    )
