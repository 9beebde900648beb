"""Filter out documents whose text statistics are outliers for their language and source."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truthlag.functions.constants import let
from truthlag.llm import text as T
from truthlag.llm.covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    with_distances,
)
from truthlag.llm.documents import document_key, without
from truthlag.session import materialize_as_parquet

# Feature expressions mapped to their scale: the deviation expected even in a homogeneous source.
QUALITY_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.03,
    "-ln(1 - n_dup_lines / (n_lines + 1))": 0.2,
    "-ln(1 - n_repeat_words / (n_words + 1))": 0.2,
    "-ln(1 - n_capitals / (word_chars + 1))": 0.08,
    "-ln(1 - n_digits / (word_chars + 1))": 0.1,
}

_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    ``min_words`` and ``max_repeated_percent`` are fixed rules. ``level`` is the fraction of a
    normally distributed group inside its tolerance ellipsoid. ``support`` is the assumed inlier
    fraction. A source with fewer than ``min_group`` documents in a language is too small to estimate
    a covariance and falls back to the whole language, or to the corpus if that is also too small.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    level: float = 0.999
    support: float = 0.6
    min_group: int = 60

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.level < 1:
            raise ValueError(
                "min_words must be positive and the level must lie between 0 and 1"
            )


def text_statistics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and counts over each full ``text``. All counts are 0 for null.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by repeated trigrams, including the first occurrence.
    """
    text = T.coalesce_text("text")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{T.WHITE_SPACE}]")
    )
    tokenized = docs.select(
        F.struct(*passthrough_cols).alias("kept"),
        text.alias("text"),
        T.split_words(text).alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": T.count_characters(F.col("text"), "#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_capitals": T.count_characters(F.col("text"), r"\p{Lu}"),
        "n_digits": T.count_characters(F.col("text"), "0-9"),
    }
    return tokenized.select(
        "kept.*", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc``, the ``text_statistics``, ``base_failed``, ``distance`` and ``kept`` per row.

    Rows that fail the fixed rules, including null and empty texts, have a null distance and are
    excluded from fitting. The rest are kept if their squared Mahalanobis distance from the robust
    centre of their ``lang`` and ``source`` is within the cutoff. Null is treated as a regular language
    or source. Duplicate texts and rows all appear in the output, but are deduplicated for fitting so
    they cannot dominate the centre. Other columns are ignored. Empty input gives an empty result.
    """
    group = F.struct(F.lit(2).alias("detail"), "lang", "source").alias("group")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    stats = materialize_as_parquet(
        text_statistics(docs, document_key(), group)
    ).withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
    feature_vector = F.array(
        *(F.expr(formula) / scale for formula, scale in QUALITY_FEATURES.items())
    )
    points = stats.filter("not base_failed").withColumn("x", feature_vector)
    training_points = materialize_as_parquet(
        points.select("group", "doc.text_hash", "x").distinct().drop("text_hash")
    )
    scored = with_distances(
        points, _fit_group_estimates(training_points, rules), len(QUALITY_FEATURES)
    )
    max_distance = chi_squared_quantile(rules.level, len(QUALITY_FEATURES))
    return (
        scored.select(*stats.columns, "distance")
        .unionByName(stats.filter("base_failed"), allowMissingColumns=True)
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
        .drop("group")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop documents with any row rejected by ``evaluate_quality``. Other rows are unchanged."""
    return without(
        docs,
        materialize_as_parquet(
            evaluate_quality(docs, rules).filter("not kept").select("doc")
        ),
    )


def _fit_group_estimates(points: DataFrame, rules: QualityRules) -> DataFrame:
    """Return, per ``group``, the estimate from its most specific rollup level with enough rows."""

    def build_pool_key(granularity: int) -> Column:
        lang = F.when(F.lit(granularity >= 1), F.col("group.lang")).alias("lang")
        source = F.when(F.lit(granularity >= 2), F.col("group.source")).alias("source")
        return F.struct(F.lit(granularity).alias("detail"), lang, source)

    pool_keys = F.explode(F.array(*map(build_pool_key, range(3))))
    group_sizes = points.groupBy("group").count().withColumn("pool", pool_keys)
    eligible_pools = group_sizes.groupBy("pool").agg(F.sum("count").alias("n"))
    eligible_pools = eligible_pools.filter(
        (F.col("n") >= rules.min_group) | (F.col("pool.detail") == 0)
    )
    group_pools = materialize_as_parquet(
        group_sizes.join(eligible_pools, "pool")
        .groupBy("group")
        .agg(F.max("pool").alias("pool"))
    )
    estimates = fit_robust_covariance(
        points.select(pool_keys.alias("group"), "x"),
        len(QUALITY_FEATURES),
        rules.support,
    )
    return materialize_as_parquet(
        group_pools.join(estimates.withColumnRenamed("group", "pool"), "pool").drop(
            "pool"
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Return the exact number of words covered by repeated n-grams, in O(n log n) time.

    Each n-gram's hash and position are packed into one integer, so sorting makes equal hashes
    adjacent. Only those few candidates are then compared by their text.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + i] for i in range(_REPEAT_NGRAM_SIZE)]

    def pack(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(position)), 32) + position

    def unpack(packed: Column) -> Column:
        position = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("text"), position.alias("at")
        )

    def find_duplicates_by_key(
        values: Column, key: Callable[[Column], Column]
    ) -> Column:
        def find_adjacent_duplicates(sorted_values: Column) -> Column:
            return F.filter(
                sorted_values,
                lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
                | (key(value) == key(F.get(sorted_values, i + 1))),
            )

        return let(F.sort_array(values), find_adjacent_duplicates)

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda position, i: F.least(
                position - F.get(positions, i - 1), F.lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    packed = F.transform(F.sequence(F.lit(0), F.size(words) - _REPEAT_NGRAM_SIZE), pack)
    candidates = find_duplicates_by_key(packed, lambda value: F.shiftright(value, 32))
    repeated_ngrams = find_duplicates_by_key(
        F.transform(candidates, unpack), lambda value: value["text"]
    )
    positions = F.sort_array(F.transform(repeated_ngrams, lambda value: value["at"]))
    return F.when(
        F.size(words) > _REPEAT_NGRAM_SIZE, let(positions, count_covered_words)
    ).otherwise(0)
