"""Detect benchmark contamination in training data and remove the affected spans or documents.

The benchmark's hashed word n-grams are broadcast. Documents are scanned map-side, and only
matches that have been verified word by word are shuffled.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.functions.counting import total
from truthlag.llm import text as T
from truthlag.llm.documents import (
    broadcast_if_small,
    document_key,
    with_findings,
    without,
)
from truthlag.session import materialize_as_parquet

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``n_words``, the matched word ``ranges`` and the matched ``item_ids`` per ``doc``.

    Matching ignores ASCII case and punctuation. A match is any ``ngram_size`` consecutive words of
    a benchmark item (``item_id``, ``text``), or the entire item if it is shorter. An n-gram index
    larger than ``broadcast_bytes`` is split into blocks, with one document scan per block.

    Null and empty texts have no words and match nothing. Items with a null id still match but are
    omitted from ``item_ids``. Duplicate rows count once, extra columns are ignored, and an empty
    benchmark returns every document with no matches.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    index = materialize_as_parquet(_benchmark_ngrams(benchmark, ngram_size))
    row_bytes = F.octet_length(F.concat_ws("", "ngram")) + 16 * F.size("ngram")
    index_bytes = index.select(total(row_bytes + 8 * F.size("item_ids") + 64)).first()[
        0
    ]
    num_blocks = max(1, math.ceil(index_bytes / broadcast_bytes))
    tokens = docs.select(
        document_key(), T.split_words(T.ascii_lower("text"), SEPARATORS).alias("words")
    )

    matches = None
    for block in range(num_blocks):
        block_matches = _scan(
            tokens, index.filter(F.pmod("hash", F.lit(num_blocks)) == block)
        )
        # Materialize earlier matches to release their block before the next one is broadcast.
        matches = (
            block_matches
            if matches is None
            else materialize_as_parquet(matches.filter(F.isnotnull("range"))).union(
                block_matches
            )
        )
    return matches.groupBy("doc").agg(
        F.max("n_words").alias("n_words"),
        T.merge_spans(F.collect_set("range")).alias("ranges"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop the rows matched by ``find_overlaps``, leaving the rest unchanged."""
    return without(
        docs,
        materialize_as_parquet(overlaps.filter(F.size("ranges") > 0).select("doc")),
    )


def remove_contaminated_spans(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Remove matched words from ``text`` and add their original ``spans``, keeping every row."""
    contaminated = materialize_as_parquet(
        overlaps.filter(F.size("ranges") > 0).select("doc", "ranges")
    )
    spans = T.word_ranges_to_spans(
        T.ascii_lower("row.text"), T.coalesce_array("ranges"), SEPARATORS
    )
    annotated = with_findings(
        docs, broadcast_if_small(contaminated, F.size("ranges")), spans=spans
    )
    return annotated.withColumn("text", T.replace_spans(F.col("text"), F.col("spans")))


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        "item_id", T.split_words(T.ascii_lower("text"), SEPARATORS).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), ngram_size).alias("ngram"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64("ngram"))
    )


def _scan(tokens: DataFrame, index: DataFrame) -> DataFrame:
    """Return the verified n-gram matches, with at least one row per document.

    Candidate n-gram lengths are looked up by first word, so short items need no extra passes.
    """
    lengths_by_first_word = index.groupBy(
        F.xxhash64(F.col("ngram")[0]).alias("opening")
    ).agg(F.collect_set(F.size("ngram")).alias("lengths"))
    start = F.col("start")
    is_match = F.col("seen") == F.col("ngram")
    return (
        tokens.select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(
            F.broadcast(lengths_by_first_word),
            F.xxhash64("word") == F.col("opening"),
            "left",
        )
        .withColumn("length", F.explode_outer("lengths"))
        .withColumn("seen", F.slice("words", start + 1, F.col("length")))
        .join(F.broadcast(index), F.xxhash64("seen") == F.col("hash"), "left")
        .filter(is_match | (F.zeroifnull(start) == 0))
        .select(
            "doc",
            F.size("words").cast("bigint").alias("n_words"),
            F.when(is_match, T.span(start, start + F.size("ngram"))).alias("range"),
            F.when(is_match, F.col("item_ids")).alias("item_ids"),
        )
    )
