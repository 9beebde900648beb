"""Queries that load labelled CSV files and generate test traffic from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.functions.parsing import parse_numbers
from truthlag.jobs.intake import send_dataset
from truthlag.operators.datasets import LINE_KEYS, parse_dataset_rows
from truthlag.operators.faults import inject_nulls
from truthlag.session import work_sink
from truthlag.sources.tables import read_table
from truthlag.sources.topics import read_published, write_batch


def read_dataset_files(
    spark: SparkSession, data_dir: str, separator: str = ","
) -> DataFrame:
    """Write all data rows to one table of string fields, flagging those ``usable`` for training."""
    rows = parse_dataset_rows(read_table(spark, data_dir, "dataset_lines"), separator)
    is_usable = (
        parse_numbers(F.col("features")).isNotNull() & F.col("target").isNotNull()
    )
    flagged = rows.withColumn("usable", is_usable)
    sink = work_sink(spark, "dataset-rows")
    write_batch(flagged, sink)
    return read_published(spark, sink, flagged.schema.toDDL())


def dataset_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each labelled row into a sample message and its matching label message."""
    return send_dataset(
        read_table(spark, data_dir, "dataset_lines"),
        samples=work_sink(spark, "sample-messages", "text"),
        labels=work_sink(spark, "label-messages", "text"),
        unlabelled_files=work_sink(spark, "unlabelled-files", "json"),
    ).drop("folder")


def degrade_fields(
    spark: SparkSession, data_dir: str, probability: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all data rows with each feature and the target randomly set to null."""
    rows = parse_dataset_rows(read_table(spark, data_dir, "dataset_lines"))
    fields = ["features", "target"]
    return inject_nulls(
        rows.select(*LINE_KEYS, *fields), fields, LINE_KEYS, probability, seed
    )
