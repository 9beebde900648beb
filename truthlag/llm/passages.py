"""Deduplicate passages across a corpus, keeping the first occurrence of each.

Lines of any length are bucketed by MinHash LSH, verified by exact Jaccard similarity and clustered
into connected components. A single edit can push a short line below the similarity threshold, so
each block of adjacent short lines is also compared as a whole. Paragraph-level similarity misses
passages embedded in a longer paragraph, so those are detected by exact substring matching.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.llm import text as T
from truthlag.llm.batches import map_texts, materialize_mapped, texts_with
from truthlag.llm.documents import (
    broadcast_if_small,
    prepare_skew_join,
    find_later_occurrences,
    find_duplicates,
    materialization_settings,
    with_findings,
)
from truthlag.llm.minhash import MinHashConfig, window_hashes, word_hashes
from truthlag.llm.similarity import group_similar
from truthlag.llm.verbatim import find_duplicate_windows
from truthlag.session import materialize_as_parquet

PARAGRAPH_MINHASH_CONFIG = MinHashConfig(bins=96, miss=1e-3)


def find_duplicate_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    matching: MinHashConfig = PARAGRAPH_MINHASH_CONFIG,
) -> DataFrame:
    """Return lines of at least ``min_words`` that are transitive near-duplicates of an earlier line.

    Each row has a ``doc``, a word range and the ``first`` occurrence in its component.
    """
    duplicates = _find_duplicate_lines(
        _cluster_passages(docs, min_words, matching)
    ).filter(f"end - start >= {min_words}")
    return duplicates.select("doc", "start", "end", "first")


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = 50,
    matching: MinHashConfig = PARAGRAPH_MINHASH_CONFIG,
) -> DataFrame:
    """Remove duplicate passages from ``text``, and add their original ``spans`` and ``n_cut_words``.

    A line is short if it has fewer than ``min_words`` words. The following are removed:

    - paragraphs returned by ``find_duplicate_paragraphs``;
    - adjacent short lines that total at least ``min_words`` and each have an earlier near-duplicate;
    - in a block of short lines totalling at least ``min_words``, the lines that share a shingle
      with an earlier near-duplicate of the block;
    - any ``min_words`` consecutive words that occur earlier.

    "Earlier" means in a document with a lower id (nulls first) or earlier in the same document.
    Words are split on ASCII whitespace and compared ignoring ASCII case. Whitespace around a
    removed span is preserved.

    Null and empty texts are unchanged. Duplicate rows count as one document and get the same result.
    Other columns are preserved unless they collide with the new ones. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    clustered = _cluster_passages(docs, min_words, matching)
    is_long = F.expr("end - start") >= min_words
    merged_ranges = T.merge_spans(F.collect_list(F.struct("start", "end"))).alias(
        "ranges"
    )
    with materialization_settings(docs.sparkSession):
        duplicate_lines = materialize_as_parquet(
            _find_duplicate_lines(clustered).select("doc", "start", "end")
        )
        short_line_runs = (
            duplicate_lines.filter(~is_long)
            .groupBy("doc")
            .agg(merged_ranges)
            .select("doc", F.inline("ranges"))
        )
        block_duplicates = _find_duplicates_in_blocks(
            docs, clustered.filter(is_long), matching.shingle_words
        )
        duplicates = (
            duplicate_lines.union(short_line_runs)
            .filter(is_long)
            .union(block_duplicates)
        )
        duplicates = duplicates.union(find_duplicate_windows(docs, min_words))
        ranges_by_doc = broadcast_if_small(
            materialize_as_parquet(duplicates.groupBy("doc").agg(merged_ranges)),
            F.size("ranges"),
        )
    ranges = T.coalesce_array("ranges")
    spans = T.word_ranges_to_spans(F.col("row.text"), ranges)
    annotated_docs = with_findings(
        docs, ranges_by_doc, spans=spans, n_cut_words=T.total_span_length(ranges)
    )
    return annotated_docs.withColumn(
        "text", T.replace_spans(F.col("text"), F.col("spans"))
    )


def _cluster_passages(
    docs: DataFrame, min_words: int, matching: MinHashConfig
) -> DataFrame:
    """Return the lines and blocks that have a near-duplicate, each with its ``component`` key."""
    clustered = group_similar(
        docs, partial(_split_passages, min_words=min_words), matching
    ).grouped
    start = F.greatest("start", F.bitwise_not("start"))
    return clustered.select(
        "doc",
        start.alias("start"),
        (start + F.expr("end - start")).alias("end"),
        F.expr("start < 0").alias("is_block"),
        F.col("first").alias("component"),
        "original",
    )


def _find_duplicate_lines(passages: DataFrame) -> DataFrame:
    return find_later_occurrences(
        passages.filter("not is_block"), ["component"], F.struct("doc", "start")
    )


def _find_duplicates_in_blocks(
    docs: DataFrame, passages: DataFrame, length: int
) -> DataFrame:
    """Return lines that share a shingle with an earlier member, in components that contain a block.

    A block may include lines unique to its document, such as a heading, which must be preserved.
    A member with the same shingle set as an earlier one is a full duplicate and adds no shingles,
    so only the first member per set is compared, and only if its component has another set.
    """
    block_components = prepare_skew_join(
        passages.filter("is_block").select("component").distinct()
    )
    members = passages.join(block_components, "component")
    location = F.struct("doc", "start", "end")
    component_key = F.xxhash64("component").alias("component")
    representatives = materialize_as_parquet(
        members.groupBy(component_key, "original").agg(F.min(location).alias("first"))
    )
    full_duplicates = members.join(
        representatives.drop("component"), "original"
    ).filter(location != F.col("first"))
    candidates = find_duplicates(representatives, ["component"]).select(
        "first.*", "component"
    )
    schema = "start int, end int, member int, component bigint, shingle bigint"
    shingle_fn = partial(_extract_shingles, length=length)
    shingles = materialize_mapped(
        map_texts(texts_with(docs, candidates), shingle_fn, schema, "wanted")
    )
    duplicate_shingles = find_later_occurrences(
        shingles, ["component", "shingle"], F.struct("doc", "member")
    )
    range_cols = "doc", "start", "end"
    return materialize_as_parquet(
        duplicate_shingles.select(*range_cols)
        .union(full_duplicates.select(*range_cols))
        .distinct()
    )


def _split_passages(text: bytes, min_words: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each non-blank line, and each block of adjacent short lines with at least ``min_words``.

    A block's offset is encoded as ``~start`` to distinguish it from its first line.
    """
    start, block = 0, []
    for words in map(bytes.split, [*text.split(b"\n"), b""]):
        if 0 < len(words) < min_words:
            block += words
        else:
            if len(block) >= min_words:
                yield ~(start - len(block)), block
            block = []
        if words:
            yield start, words
        start += len(words)


def _extract_shingles(
    texts: list[bytes], wanted: pa.Array, length: int
) -> Iterator[list]:
    """Yield the shingles in the ``wanted`` ranges, each with its range expanded to line boundaries."""
    chunks = []
    for row_index, (text, members) in enumerate(zip(texts, wanted.to_pylist())):
        words = text.split()
        line_offsets = np.cumsum(
            [0, *(len(line.split()) for line in text.split(b"\n"))]
        )
        for member in members:
            member_words = words[member["start"] : member["end"]]
            window_size = min(length, len(member_words))
            hashes = window_hashes(word_hashes(member_words), window_size).view(
                np.int64
            )
            positions = member["start"] + np.arange(len(hashes))
            starts = line_offsets[line_offsets.searchsorted(positions, "right") - 1]
            ends = line_offsets[line_offsets.searchsorted(positions + window_size)]
            row_indices, *keys = (
                np.full(len(positions), n)
                for n in (row_index, member["start"], member["component"])
            )
            chunks.append((row_indices, starts, ends, *keys, hashes))
    yield [np.concatenate(column) for column in zip(*chunks)]
