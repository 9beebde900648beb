"""Corpus table schemas and reader. Each table is a Parquet file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from truthlag.sources.tables import repartition_for_decoding

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_for_decoding(
        spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    )
