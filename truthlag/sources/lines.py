"""Read text files as numbered lines, the format in which dataset operators expect CSV input."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from truthlag.session import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under a path as lines with the ``truthlag.schemas.DATASET_LINES_DDL`` schema.

    ``file_id`` is a hash of the file path and ``folder`` is the parent directory name. Large files
    are read in multiple splits: lines are numbered within each split, then offset by the total
    line count of the preceding splits.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path as file",
            "_metadata.file_block_start as split",
            "monotonically_increasing_id() as position",
            "value as line_text",
        )
    )
    split_stats = lines.groupBy("file", "split").agg(
        F.count("*").alias("length"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("length").over(Window.partitionBy("file").orderBy("split"))
    offsets = split_stats.select(
        "file", "split", (cumulative_lines - F.col("last")).alias("shift")
    )
    return lines.join(offsets, ["file", "split"]).selectExpr(
        "xxhash64(file) as file_id",
        "position + shift as line_no",
        "split_part(file, '/', -2) as folder",
        "line_text",
    )
