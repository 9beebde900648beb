"""Find duplicate word windows in a corpus without shuffling every window.

A window's anchor is the minimum hash of its half-length n-grams, so identical windows have the
same anchor, and consecutive windows form runs that share one (minimizers; Roberts et al., 2004).
Only runs are shuffled. A run with a unique anchor contains no duplicates, and a run identical to an
earlier one contains only duplicates. Only the few remaining runs are compared window by window.

Every table here scales with the corpus word count, so none is broadcast. Both sides of each join
are materialized, which lets Spark split the skewed join key of a very common passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.llm.batches import map_texts, materialize_mapped, texts_with
from truthlag.llm.minhash import run_start_mask, window_hashes, word_hashes
from truthlag.session import materialize_as_parquet

_RANGE_SCHEMA = "start int, end int, anchor bigint, digest bigint"
_CONTENT_KEYS = ["anchor", "digest"]
_POSITION_SQL = "struct(doc, start, end)"


def find_duplicate_windows(docs: DataFrame, length: int) -> DataFrame:
    """Return ranges (``doc``, ``start``, ``end``) that cover exactly the duplicate windows.

    Each window has ``length`` words. The first occurrence, ordered by ``doc`` and ``start``, is
    not counted as a duplicate.
    """
    all_runs = materialize_mapped(
        map_texts(docs, partial(_extract_anchor_runs, length=length), _RANGE_SCHEMA)
    )
    runs = materialize_as_parquet(_filter_shared_anchors(all_runs))
    distinct_runs = materialize_as_parquet(_aggregate_occurrences(runs))
    candidates = texts_with(
        docs, _filter_shared_anchors(distinct_runs).select("first.*")
    )
    windows = materialize_mapped(
        map_texts(
            candidates,
            partial(_extract_windows, length=length),
            _RANGE_SCHEMA,
            "wanted",
        )
    )
    duplicates = materialize_as_parquet(
        _aggregate_occurrences(windows).filter("count > 1")
    )
    return _exclude_first_occurrences(runs, distinct_runs.filter("count > 1")).union(
        _exclude_first_occurrences(windows, duplicates)
    )


def _filter_shared_anchors(ranges: DataFrame) -> DataFrame:
    shared_anchors = materialize_as_parquet(
        ranges.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return ranges.join(shared_anchors, "anchor", "left_semi")


def _aggregate_occurrences(ranges: DataFrame) -> DataFrame:
    first = F.expr(f"min({_POSITION_SQL}) as first")
    count = F.count("*").alias("count")
    return ranges.groupBy(*_CONTENT_KEYS).agg(first, count)


def _exclude_first_occurrences(ranges: DataFrame, occurrences: DataFrame) -> DataFrame:
    duplicates = ranges.join(occurrences, _CONTENT_KEYS).filter(
        f"{_POSITION_SQL} != first"
    )
    return duplicates.select("doc", "start", "end")


def _fingerprint_windows(
    words: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's anchor and digest, and the window indexes at which runs start.

    A run ends when its anchor leaves the sliding window, even if the next anchor has the same
    hash, so a run never contains the same window twice.
    """
    lag = length // 2
    ngram_hashes = window_hashes(word_hashes(words), length - lag)
    anchors, covered = ngram_hashes, 0
    while covered < lag:
        step = min(covered + 1, lag - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    head = ngram_hashes[: len(anchors)]
    tail = ngram_hashes[lag:]
    digests = (head ^ (head >> 29)) * (tail | 1) + tail
    digests ^= digests >> 32
    is_run_start = run_start_mask(anchors)
    is_run_start[1:] |= head[:-1] == anchors[:-1]
    return anchors.view(np.int64), digests.view(np.int64), np.flatnonzero(is_run_start)


def _extract_anchor_runs(texts: list[bytes], length: int) -> Iterator[list]:
    chunks = []
    for row_index, words in enumerate(map(bytes.split, texts)):
        if len(words) >= length:
            anchors, digests, starts = _fingerprint_windows(words, length)
            ends = np.append(starts[1:], len(anchors)) + length - 1
            run_digests = np.add.reduceat(digests, starts)
            chunks.append(
                (
                    np.full(len(starts), row_index),
                    starts,
                    ends,
                    anchors[starts],
                    run_digests,
                )
            )
    if chunks:
        yield [np.concatenate(column) for column in zip(*chunks)]


def _extract_windows(
    texts: list[bytes], wanted: pa.Array, length: int
) -> Iterator[list]:
    chunks = []
    for row_index, (text, runs) in enumerate(zip(texts, wanted.to_pylist())):
        anchors, digests, _ = _fingerprint_windows(text.split(), length)
        starts = np.concatenate(
            [np.arange(run["start"], run["end"] - length + 1) for run in runs]
        )
        chunks.append(
            (
                np.full(len(starts), row_index),
                starts,
                starts + length,
                anchors[starts],
                digests[starts],
            )
        )
    yield [np.concatenate(column) for column in zip(*chunks)]
