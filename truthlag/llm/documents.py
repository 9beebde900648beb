"""Helpers for joining operator results back to their source rows.

Operators work on narrow rows keyed by ``doc`` to avoid shuffling document text.
A document is a ``doc_id`` and a ``text``, either of which may be null. Rows that match on both are
the same document and share its result; rows that match only on the id are different documents.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.functions.counting import total
from truthlag.session import settings, materialize_as_parquet

# Broadcast threshold in values (keys, numbers or words): a few tens of megabytes in memory.
MAX_BROADCAST_VALUES = 500_000

_MATERIALIZATION_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def materialization_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark for a sequence of steps that each materialize their result.

    Spark deletes shuffle files when a step ends instead of waiting for garbage collection, and
    avoids sorting by using a shuffled hash join when one side has only small partitions.
    """
    return settings(spark, _MATERIALIZATION_OPTIONS)


def document_key() -> Column:
    """Build the ``doc`` join key. Keys sort by id, and equality holds even for null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Count a materialized DataFrame and mark it for broadcast if small; otherwise it is shuffled.

    ``values_per_row`` gives the number of values in each row and defaults to 1.
    """
    num_values = df.select(
        total(F.lit(1) if values_per_row is None else values_per_row)
    ).first()[0]
    return F.broadcast(df) if num_values <= MAX_BROADCAST_VALUES else df


def prepare_skew_join(aggregated: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Prepare an aggregate for a join with a DataFrame whose keys may be skewed.

    Spark splits a hot key only if both sides are shuffled for the join, and an aggregate on the
    same key is not. It is therefore materialized, or rebalanced if its row count has a known bound.
    In either case, a small aggregate is broadcast.
    """
    if max_rows is None:
        return broadcast_if_small(materialize_as_parquet(aggregated))
    return aggregated.hint(
        "broadcast" if max_rows <= MAX_BROADCAST_VALUES else "rebalance"
    )


def find_duplicates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the rows with duplicate keys, along with their ``count`` and any extra aggregates.

    Unlike a window over the keys, this never needs all rows of a hot key in one task. The number
    of duplicate keys grows with the corpus, so they are not marked for broadcast.
    """
    groups = df.groupBy(*keys).agg(F.count("*").alias("count"), *aggregates)
    return df.join(materialize_as_parquet(groups.filter("count > 1")), list(keys))


def find_later_occurrences(
    df: DataFrame, keys: Sequence[str], order: Column
) -> DataFrame:
    """Return the rows after each key's first occurrence, with its ``order`` value as ``first``."""
    return find_duplicates(df, keys, F.min(order).alias("first")).filter(
        order != F.col("first")
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with a materialized table on ``doc``, preserving all columns."""
    keys = broadcast_if_small(excluded.select("doc"))
    return _pack_rows(docs).join(keys, "doc", "left_anti").select("row.*")


def select_unique_documents(docs: DataFrame, included: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with a materialized table, returning one full row per ``doc``."""
    matched = _pack_rows(docs).join(
        broadcast_if_small(included.select("doc")), "doc", "left_semi"
    )
    return matched.dropDuplicates(["doc"]).select("row.*")


def with_findings(docs: DataFrame, findings: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed from a left join with ``findings``, which are null for unmatched rows.

    Expressions reference the original columns as ``row.name`` to avoid name collisions. A new
    column replaces any existing column of the same name.
    """
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return (
        _pack_rows(docs)
        .join(findings, "doc", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), F.struct("*").alias("row"))
