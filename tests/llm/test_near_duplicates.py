import random

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_preserves_input_columns,
    assert_matches_statement,
    brute_force_components,
    make_documents,
    replace_words,
    random_text,
    shingles,
    make_documents_from_rows,
)
from truthlag.llm import similarity, sql
from truthlag.llm.components import connected_components
from truthlag.llm.minhash import (
    MinHashConfig,
    shingle_set,
    shingle_sets,
    minhash_signatures,
    window_hashes,
    word_hashes,
)
from truthlag.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from truthlag.llm.queries import near_duplicate_components


def assert_matches_brute_force(spark, texts, percent):
    result = find_near_duplicates(make_documents(spark, texts), MinHashConfig(percent))
    roots = brute_force_components(dict(enumerate(texts)), percent)
    expected = [
        (n, len(shingles(texts[n])), root, n == root) for n, root in roots.items()
    ]
    assert_rows_equal(result.select("doc.doc_id", *result.columns[1:]), expected)


def generate_near_duplicates(count, seed):
    """Return a base text and `count` variants, each a small edit of an earlier text, shuffled."""
    rng = random.Random(seed)
    texts = [random_text(seed, 150)]
    for i in range(count):
        parent = rng.choice(texts)
        variant = replace_words(parent, rng.sample(range(100), rng.randrange(5)), i)
        texts.append(variant.rsplit(" ", rng.randrange(4))[0])
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signatures_estimate_jaccard_similarity_of_sparse_and_dense_sets(size):
    estimates = []
    for trial in range(40):
        words = [b"%d-%d" % (trial, i) for i in range(size * 4 // 3)]
        left, right = minhash_signatures(
            [shingle_set(words[:size], 1), shingle_set(words[-size:], 1)], 256
        )
        estimates.append((left == right).mean())
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.02) and np.std(estimates) < 0.06
    )


def test_batched_shingling_matches_per_unit_shingling():
    rng = random.Random(1)
    units = [rng.choices([b"a", b"b"], k=rng.randrange(12)) for _ in range(200)] + [[]]
    for words, actual in zip(units, shingle_sets(units, 3), strict=True):
        expected = (
            window_hashes(word_hashes(words), min(3, len(words))) if words else []
        )
        assert list(actual) == sorted(set(expected))


def test_banding_meets_target_recall():
    bands, rows = MinHashConfig(85).banding()
    assert bands * rows <= 256 and (1 - 0.85**rows) ** bands <= 1e-6 and rows == 7
    with pytest.raises(ValueError, match="too few"):
        MinHashConfig(bins=4)


def test_connected_components_of_long_chain_and_star(spark, without_broadcasts):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a long, b long", edges)), expected
    )


def test_components_match_brute_force(spark):
    base_text = random_text(7, 104)
    long_text = random_text(8, 60_000)
    texts = [
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "a b c",
        "É b",
        "é b",
        long_text,
        f"{long_text} more",
    ]
    texts += [base_text, base_text.rsplit(" ", 15)[0], base_text.split(" ", 16)[-1]]
    assert_matches_brute_force(
        spark, texts + generate_near_duplicates(150, seed=1), percent=85
    )


def test_finds_edges_missed_by_star_comparisons(spark, monkeypatch, without_broadcasts):
    original_spokes = similarity._spokes

    def single_bucket_spokes(sketches):
        return original_spokes(
            sketches.selectExpr("node", "size", "array(0L) as buckets")
        )

    monkeypatch.setattr(similarity, "_spokes", single_bucket_spokes)
    assert_matches_brute_force(
        spark,
        generate_near_duplicates(40, seed=2) + generate_near_duplicates(40, seed=3),
        percent=80,
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_confirmed = similarity._confirmed

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.select("node", "other").distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(similarity, "_confirmed", spy_confirmed)
    texts = [replace_words(random_text(1, 200), [i % 200], i) for i in range(2000)] * 2
    assert (
        find_near_duplicates(make_documents(spark, texts)).filter("kept").count() == 1
    )
    assert sum(pair_counts) < 5 * 2000


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    text_a = random_text(1, 100)
    text_b = random_text(2, 100)
    expected = [
        (1, text_a),
        (1, "other text"),
        (None, text_b),
        (3, None),
        (3, None),
        (4, ""),
    ]
    rows = [
        *expected,
        (1, text_a),
        (2, replace_words(text_a, [50], 0)),
        (0, text_b.upper()),
    ]
    deduplicated = drop_near_duplicates(
        make_documents_from_rows(spark, [(*row, None, None) for row in rows])
    )
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)
    assert_preserves_input_columns(deduplicated)


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, supplied_dir):
    result = near_duplicate_components(spark, supplied_dir)
    assert_matches_statement(
        result, supplied_dir, sql.load_sql("near_duplicate_components")
    )
