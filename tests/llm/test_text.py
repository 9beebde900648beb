import random
import re
from itertools import accumulate

from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from truthlag.llm import text as T

SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"


def test_prefix_sums_handle_any_array_length(spark):
    arrays = [list(range(3, 3 + length)) for length in (0, 1, 2, 7, 8, 9, 1000)]
    result = make_df(spark, "x array<int>", zip(arrays)).select(
        T.prefix_sums(F.col("x"))
    )
    assert collect_rows(result) == [(list(accumulate(numbers)),) for numbers in arrays]


def test_match_offsets_use_code_points(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices("ab \U0001f377é", k=40)) for _ in range(30)),
    ]
    result = make_df(spark, "text string", zip(texts)).select(
        T.find_matches(F.col("text"), "a+b?")
    )
    for text, (matches,) in zip(texts, collect_rows(result)):
        expected = [
            (*match.span(), match[0]) for match in re.finditer("a+b?", text or "")
        ]
        assert [
            (match["start"], match["end"], match["value"]) for match in matches
        ] == expected


def test_merges_overlapping_adjacent_and_nested_spans(spark):
    rows = [([(9, 12), (0, 5), (1, 2), (5, 6), (9, 12), (11, 14)],), ([],)]
    merged = make_df(spark, SPANS_SCHEMA, rows).select(
        T.merge_spans(F.col("spans")).alias("spans")
    )
    result = merged.select(T.total_span_length("spans"), "spans.start", "spans.end")
    assert_rows_equal(result, [(11, [0, 9], [6, 14]), (0, [], [])])


def test_removing_words_preserves_surrounding_whitespace(spark):
    rows = [("  \U0001f377 b\n\ncc d  e ", [(0, 1), (2, 4)])]
    rows += [("a", [(0, 1)]), ("a", []), (None, [])]
    spans = T.word_ranges_to_spans(F.col("text"), F.col("spans"))
    result = make_df(spark, f"text string, {SPANS_SCHEMA}", rows).select(
        T.replace_spans(F.col("text"), spans)
    )
    assert collect_rows(result) == [("   b\n\n  e ",), ("",), ("a",), (None,)]


def test_filtering_matches_preserves_offsets(spark):
    text = "".join(random.Random(2).choices("ab \U0001f377é", k=3000))
    long_matches = T.find_matches(
        F.col("text"), "a+b?", lambda value: F.length(value) > 2
    )
    [(matches,)] = collect_rows(
        make_df(spark, "text string", [(text,)]).select(long_matches)
    )
    expected = [
        match.span() for match in re.finditer("a+b?", text) if len(match[0]) > 2
    ]
    assert (
        expected and [(match["start"], match["end"]) for match in matches] == expected
    )


def test_binary_search_matches_linear_scan(spark):
    arrays = [
        sorted(random.Random(n).choices(range(9), k=n))
        for n in (0, 1, 2, 3, 7, 8, 9, 64)
    ]
    rows = [(numbers, value) for numbers in arrays for value in range(-1, 11)]
    x, value = F.col("x"), F.col("value")
    df = make_df(spark, "x array<int>, value int", rows)
    result = df.select(
        T.count_below(x, value).alias("n"),
        T.sorted_array_contains(value, x).alias("held"),
    )
    assert collect_rows(result) == [
        (sum(n < v for n in numbers), v in numbers) for numbers, v in rows
    ]


def test_random_spans_are_merged_and_replaced_across_chunks(spark):
    rng, rows, expected = random.Random(3), [], []
    for length in (1023, 1024, 1025, 2048, 9000):
        text = "".join(rng.choices("ab\n\U0001f377é", k=length))
        starts = [length - 1, 1022, *rng.choices(range(length), k=length // 100)]
        spans = [
            (start, min(start + rng.choice([1, 2, 30, 200]), length))
            for start in starts
        ]
        masked_positions = {pos for start, end in spans for pos in range(start, end)}
        masked_text = "".join(
            "#" if pos in masked_positions else char for pos, char in enumerate(text)
        )
        rows.append((text, spans))
        expected.append((re.sub("#+", "#", masked_text),))
    masked_col = T.replace_spans(
        F.col("text"), T.merge_spans(F.col("spans")), lambda _: F.lit("#")
    )
    assert (
        collect_rows(
            make_df(spark, f"text string, {SPANS_SCHEMA}", rows).select(masked_col)
        )
        == expected
    )


def test_removes_100k_spans_from_one_text(spark):
    n_spans = 100_000
    rows = [
        ("bleibt wég " * n_spans, [(pos, pos + 1) for pos in range(1, 2 * n_spans, 2)])
    ]
    merged = T.merge_spans(F.col("spans")).alias("ranges")
    df = make_df(spark, f"text string, {SPANS_SCHEMA}", rows).select("text", merged)
    spans = T.word_ranges_to_spans(F.col("text"), F.col("ranges"))
    assert collect_rows(df.select(T.replace_spans(F.col("text"), spans))) == [
        ("bleibt  " * n_spans,)
    ]
