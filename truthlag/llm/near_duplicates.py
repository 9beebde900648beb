"""Cluster near-duplicate documents and keep one representative per cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.llm.documents import broadcast_if_small, select_unique_documents, without
from truthlag.llm.minhash import MinHashConfig
from truthlag.llm.similarity import group_similar
from truthlag.session import materialize_as_parquet


def find_near_duplicates(
    docs: DataFrame, matching: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Each connected component
    of near-duplicates is identified by its lowest document id, and that document is kept.

    Null and empty texts have no shingles and form singleton components. Null ids sort first, and
    ties on id are broken by text hash. Duplicate rows are preserved and get the same result. Other
    columns are ignored. Empty input returns no rows.
    """
    clusters = group_similar(docs, _tokenize_document, matching)
    representatives = broadcast_if_small(clusters.grouped.select("node", "first"))
    first_doc = F.coalesce("first.doc", "doc")
    return clusters.units.join(representatives, "node", "left").select(
        "doc",
        F.col("size").cast("bigint").alias("n_shingles"),
        first_doc["doc_id"].alias("component_id"),
        (first_doc == F.col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one unmodified row for each component found by ``find_near_duplicates``.

    Rows with no words are always kept.
    """
    clustered = group_similar(docs, _tokenize_document, matching).grouped
    is_first = (F.col("doc") == F.col("first.doc")).alias("is_first")
    duplicates = materialize_as_parquet(
        clustered.groupBy("doc", is_first).count().filter("count > 1 or not is_first")
    )
    return without(docs, duplicates).union(
        select_unique_documents(docs, duplicates.filter("is_first"))
    )


def _tokenize_document(text: bytes) -> list[tuple[int, list[bytes]]]:
    return [(0, text.split())]
