"""Column expressions for tokenizing text, locating regex matches and manipulating spans.

A span or range is a struct with a zero-based ``start`` and an exclusive ``end``. Spans are measured
in code points and ranges in words. Every operation runs in O(n log n) time or better, regardless of
how many matches or spans a long text has.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from truthlag.functions.constants import let

WHITE_SPACE = r"\x20\x09-\x0D"

# Spark scans from the start to find a code point, so texts are split into chunks of 2 ** _CHUNK_BITS.
_CHUNK_BITS = 10


def coalesce_text(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def coalesce_array(values: Column | str) -> Column:
    return F.coalesce(values, F.array())


def split_words(text: Column | str, separators: str = WHITE_SPACE) -> Column:
    """Split text into non-empty words on a separator character class. Null gives an empty array."""
    return F.array_remove(F.split(coalesce_text(text), f"[{separators}]+"), "")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points in a text that match a regex character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))


def between(values: Column, start: Column, end: Column) -> Column:
    """Return the elements in ``[start, end)``. In a lambda, ``slice`` would copy the whole array."""
    indexes = F.when(start < end, F.sequence(start, end - 1))
    return coalesce_array(F.transform(indexes, lambda i: F.get(values, i)))


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive cumulative sums of an array."""
    return _prefix_scan(
        numbers, lambda current, previous: current + F.zeroifnull(previous)
    )


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        next_count = count + _power_of_two(bit)
        return F.when(
            F.get(sorted_values, next_count - 1) < value, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(_top_bit(sorted_values), F.lit(0)), F.lit(0), search_step
    )


def sorted_array_contains(value: Column, sorted_values: Column) -> Column:
    """Return whether a sorted array contains ``value``, or null if ``value`` is null."""

    def contains(target: Column) -> Column:
        candidate = F.get(sorted_values, count_below(sorted_values, target))
        return F.when(F.isnotnull(target), target.eqNullSafe(candidate))

    return let(value, contains)


def span(start: Column, end: Column, **fields: Column) -> Column:
    all_fields = {"start": start, "end": end, **fields}
    return F.struct(*(value.alias(name) for name, value in all_fields.items()))


def find_matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column] = F.isnotnull
) -> Column:
    """Return the spans of the leftmost matches of a pattern, which must not match the empty string.

    Each span has the matched ``value`` and the text ``before`` and ``after`` it, up to the adjacent
    matches. Only matches whose value satisfies ``predicate`` are located and returned.
    """

    def build_spans(values: Column, gaps: Column, indexes: Column) -> Column:
        def offset_delta(match_index: Column, i: Column) -> Column:
            bounds = F.zeroifnull(F.get(indexes, i - 1) + 1), match_index + 1
            return _slice_char_length(gaps, *bounds) + _slice_char_length(
                values, *bounds
            )

        def to_span(end: Column, match_index: Column) -> Column:
            value = values[match_index]
            before = gaps[match_index]
            after = gaps[match_index + 1]
            return span(
                end - F.length(value), end, value=value, before=before, after=after
            )

        return F.zip_with(
            prefix_sums(F.transform(indexes, offset_delta)), indexes, to_span
        )

    def filter_and_locate(values: Column) -> Column:
        def locate_matches(indexes: Column) -> Column:
            gaps = F.when(F.size(indexes) > 0, F.split(text, pattern))
            return let(
                gaps, lambda bound_gaps: build_spans(values, bound_gaps, indexes)
            )

        return let(
            _indexes_where(values, lambda value, _: predicate(value)), locate_matches
        )

    return let(
        F.regexp_extract_all(coalesce_text(text), F.lit(pattern), 0), filter_and_locate
    )


def context_words(
    match: Column, split: Callable[[Column], Column], n_before: int, n_after: int
) -> Column:
    """Return up to ``n_before`` words before and ``n_after`` words after a ``find_matches`` match."""
    preceding = F.slice(F.reverse(split(match["before"])), 1, n_before)
    return (
        F.concat(preceding, F.slice(split(match["after"]), 1, n_after))
        if n_after
        else preceding
    )


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones. Other fields come from the earliest span."""

    def merge_groups(sorted_spans: Column, max_ends: Column) -> Column:
        def build_merged_spans(group_starts: Column) -> Column:
            def extend_span(group_start: Column, i: Column) -> Column:
                next_group_start = F.coalesce(
                    F.get(group_starts, i + 1), F.size(sorted_spans)
                )
                return sorted_spans[group_start].withField(
                    "end", max_ends[next_group_start - 1]
                )

            return F.transform(group_starts, extend_span)

        start_indexes = _indexes_where(
            sorted_spans,
            lambda current, i: (i == 0) | (current["start"] > F.get(max_ends, i - 1)),
        )
        return let(start_indexes, build_merged_spans)

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            _prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge_groups(sorted_spans, max_ends),
        )

    return let(F.sort_array(spans), merge_sorted)


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def word_ranges_to_spans(
    text: Column, ranges: Column, separators: str = WHITE_SPACE
) -> Column:
    """Convert sorted, non-overlapping ranges of ``split_words`` indexes to character spans."""

    def build_spans(tokens: Column) -> Column:
        def offset_delta(word_range: Column, i: Column) -> Column:
            return _slice_char_length(
                tokens, F.zeroifnull(F.get(ranges, i - 1)["end"]), word_range["end"]
            )

        def to_span(end: Column, word_range: Column) -> Column:
            separator_length = count_characters(tokens[word_range["start"]], separators)
            return span(
                end
                - _slice_char_length(tokens, word_range["start"], word_range["end"])
                + separator_length,
                end,
            )

        return F.zip_with(
            prefix_sums(F.transform(ranges, offset_delta)), ranges, to_span
        )

    token_pattern = F.lit(rf"\G[{separators}]*+[^{separators}]++")
    return let(
        F.when(F.size(ranges) > 0, F.regexp_extract_all(text, token_pattern, 0)),
        build_spans,
    )


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column], Column] = lambda _: F.lit(""),
) -> Column:
    """Replace sorted, non-overlapping spans, deleting them by default. Nulls are preserved."""

    def apply_replacements(bound_spans: Column) -> Column:
        def rebuild_text(chunks: Column) -> Column:
            def build_segment(current: Column, i: Column) -> Column:
                previous_end = F.zeroifnull(F.get(bound_spans, i - 1)["end"])
                return F.concat(
                    _substring_from_chunks(chunks, previous_end, current["start"]),
                    replacement(current),
                )

            suffix = F.substr(text, F.try_element_at(bound_spans, F.lit(-1))["end"] + 1)
            return F.concat_ws("", F.transform(bound_spans, build_segment), suffix)

        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{2**_CHUNK_BITS}}}"), 0)
        return F.when(F.size(bound_spans) > 0, let(chunks, rebuild_text)).otherwise(
            text
        )

    return let(spans, apply_replacements)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    first_chunk = F.shiftright(start, _CHUNK_BITS)
    last_chunk = F.shiftright(end, _CHUNK_BITS)
    joined_chunks = F.concat_ws("", between(chunks, first_chunk, last_chunk + 1))
    return F.substr(joined_chunks, start % 2**_CHUNK_BITS + 1, end - start)


def _slice_char_length(texts: Column, start: Column, end: Column) -> Column:
    return F.length(F.concat_ws("", between(texts, start, end)))


def _indexes_where(
    values: Column, condition: Callable[[Column, Column], Column]
) -> Column:
    """Return the indexes where ``condition(element, index)`` is true."""
    return F.array_compact(
        F.transform(values, lambda value, i: F.when(condition(value, i), i))
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes O(n log n) time, not O(n^2)."""

    def scan_step(acc: Column, bit: Column) -> Column:
        stride = _power_of_two(bit)
        return F.transform(
            acc, lambda current, i: combine(current, F.get(acc, i - stride))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), _top_bit(values)), values, scan_step)

    return let(numbers, scan)


def _top_bit(values: Column) -> Column:
    """Return the position of the highest set bit of an array's size, or 0 if the array is empty."""
    return F.length(F.bin(F.greatest(F.size(values), F.lit(1)))) - 1


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), exponent)
