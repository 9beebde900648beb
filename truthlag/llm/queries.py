"""Predefined reports on a stored corpus. Each query takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.llm import text as T
from truthlag.llm.decontamination import find_overlaps
from truthlag.llm.minhash import MinHashConfig
from truthlag.llm.mixing import mix_sources, assign_cyclic_weights
from truthlag.llm.near_duplicates import find_near_duplicates
from truthlag.llm.passages import remove_duplicate_passages
from truthlag.llm.privacy import ENTITY_TYPES, find_personal_data
from truthlag.llm.quality import evaluate_quality
from truthlag.llm.tables import read_table

NEAR_DUPLICATE_MATCHING = MinHashConfig(percent=85)
SOURCE_WEIGHTS = (5, 2, 1)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the fixed rules and outlier check."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 3).alias("distance"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's entity counts by type, entity span digest and redaction spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_entities(entity_type: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == entity_type)
        return F.size(matching_spans).cast("bigint").alias(f"n_{entity_type}")

    entity_spans = F.filter("spans", lambda span: span["kind"].isin(*ENTITY_TYPES))
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_entities, ENTITY_TYPES),
        F.sha2(serialize_spans(entity_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_overlaps(docs, items).select(
        "doc.doc_id",
        "n_words",
        T.total_span_length("ranges").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", sorted_item_ids), 256).alias("items_sha256"),
        (F.size("ranges") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    usage = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()
    return usage.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component and whether deduplication keeps it."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_MATCHING
    )
    return components.select("doc.doc_id", "n_shingles", "component_id", "kept")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report each text and its removed spans."""
    return remove_duplicate_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        (F.size("spans") > 0).alias("has_repeats"),
        "n_cut_words",
        "spans",
    )
