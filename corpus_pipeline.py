"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask and mix.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages process texts without truncation, treat a null id, language or source as a regular
value, and return empty output for empty input. The first four preserve all input columns,
regardless of their names.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.llm.decontamination import drop_contaminated, find_overlaps
from truthlag.llm.mixing import mix_sources, assign_cyclic_weights
from truthlag.llm.near_duplicates import drop_near_duplicates
from truthlag.llm.privacy import redact_personal_data
from truthlag.llm.quality import drop_low_quality
from truthlag.llm.queries import SOURCE_WEIGHTS
from truthlag.llm.tables import read_table
from truthlag.session import build_session, materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source.

    Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates. Null and empty texts never match and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the words that disclose it in each text, without dropping rows.

    Null texts stay null, duplicate rows are masked identically, and ``n_chars`` is recomputed.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks to train on, with ``slot`` and ``position`` defining their order.

    Null and empty texts produce no chunks, and duplicate rows are counted once.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).texts(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
