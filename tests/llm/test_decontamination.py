import random
import re

import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    assert_preserves_input_columns,
    assert_matches_statement,
    make_documents,
    random_text,
    make_documents_from_rows,
)
from truthlag.llm import sql
from truthlag.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_overlaps,
)
from truthlag.llm.queries import benchmark_overlaps
from truthlag.llm.tables import TABLES
from truthlag.llm.text import total_span_length


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_overlap(text, items, ngram_size):
    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_tokens in ((item_id, tokenize(item)) for item_id, item in items):
        size = min(ngram_size, len(item_tokens))
        ngrams = {
            item_tokens[i : i + size]
            for i in range(len(item_tokens) - size + 1)
            if size
        }
        for start in (
            i for i in range(len(doc_tokens)) if doc_tokens[i : i + size] in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return len(doc_tokens), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2500])
def test_overlaps_match_brute_force_regardless_of_block_count(spark, broadcast_bytes):
    rng = random.Random(1)

    def make_text(length):
        return "".join(rng.choices(["a ", "A, ", "b-", "c\n", "é ", "É "], k=length))

    items = [(item_id, make_text(10)) for item_id in range(6)] + [
        (7, "c b"),
        (8, "?!"),
        (9, None),
    ]
    items += [(None, "É É a"), items[0], (10, items[1][1])]
    texts = [
        None,
        "",
        f"{random_text(1, 50_000)} {items[2][1]}",
        *(make_text(size) for size in range(60)),
    ]
    benchmark = make_df(spark, TABLES["benchmark"], items)
    overlaps = find_overlaps(
        make_documents(spark, texts), benchmark, 4, broadcast_bytes
    )
    assert_rows_equal(
        overlaps.select(
            "doc.doc_id", "n_words", total_span_length("ranges"), "item_ids"
        ),
        [
            (doc_id, *reference_overlap(text, items, 4))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_removes_contaminated_spans_or_documents_from_edge_case_rows(spark):
    contaminated = "So: What's 2 + 2? Four."
    cleaned = "So: ? Four."
    texts = [
        (1, contaminated),
        (1, contaminated),
        (1, "clean"),
        (None, contaminated),
        (2, None),
    ]
    docs = make_documents_from_rows(spark, [(*row, None, None) for row in texts])
    overlaps = find_overlaps(
        docs, make_df(spark, TABLES["benchmark"], [(1, "what s 2+2")])
    )
    filtered = drop_contaminated(docs, overlaps)
    trimmed = remove_contaminated_spans(docs, overlaps)
    assert_rows_equal(filtered.select("doc_id", "text"), [(1, "clean"), (2, None)])
    assert_rows_equal(
        trimmed.select("text"), [[cleaned], [cleaned], ["clean"], [cleaned], [None]]
    )
    assert_preserves_input_columns(filtered.union(trimmed.drop("spans")))


def test_handles_empty_documents_or_benchmark(spark):
    benchmark = make_df(spark, TABLES["benchmark"], [(1, "a b")])
    assert find_overlaps(make_documents(spark, []), benchmark).isEmpty()
    unmatched = find_overlaps(make_documents(spark, ["a b"]), benchmark.limit(0))
    assert_rows_equal(unmatched.drop("doc"), [(2, [], [])])


def test_overlap_report_matches_reference_sql(spark, supplied_dir):
    result = benchmark_overlaps(spark, supplied_dir)
    assert_matches_statement(result, supplied_dir, sql.load_sql("benchmark_overlaps"))
