import random

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    assert_preserves_input_columns,
    brute_force_components,
    make_documents,
    replace_words,
    random_text,
    split,
    make_documents_from_rows,
)
from truthlag.llm import passages, similarity
from truthlag.llm.passages import remove_duplicate_passages, find_duplicate_paragraphs
from truthlag.llm.verbatim import find_duplicate_windows


@pytest.mark.parametrize("length", [1, 9, 50])
def test_duplicate_windows_match_brute_force(spark, length):
    rng = random.Random(length)
    source_words = random_text(1, 400).split()
    texts = [None, "", "a b " * 100, "A " * 70]
    for i in range(40):
        start = rng.randrange(350)
        excerpt = " ".join(source_words[start : start + rng.randrange(90)])
        prefix = random_text(100 + i, rng.randrange(60))
        texts.append(f"{prefix}\n{excerpt} {random_text(200 + i, 9)}")
    seen, expected = set(), set()
    for i, words in enumerate(split(ascii_lower(text)) for text in texts):
        for offset in range(len(words) - length + 1):
            window = tuple(words[offset : offset + length])
            if window in seen:
                expected.update((i, pos) for pos in range(offset, offset + length))
            seen.add(window)
    result = find_duplicate_windows(make_documents(spark, texts), length).select(
        "doc.doc_id", "start", "end"
    )
    assert {
        (doc_id, pos) for doc_id, *span in collect_rows(result) for pos in range(*span)
    } == expected


def test_paragraph_clusters_match_brute_force(spark, without_broadcasts):
    rng = random.Random(1)
    pool = [random_text(seed, 100) for seed in range(8)]
    paragraphs = {}
    for i in range(90):
        positions = rng.sample(range(100), rng.randrange(5))
        pool.append(replace_words(rng.choice(pool), positions, i))
        paragraphs[i // 3, i % 3 * 102] = pool[-1]
    texts = [
        "\nshort line\n".join(pool[offset : offset + 3]) for offset in range(8, 98, 3)
    ]
    result = find_duplicate_paragraphs(make_documents(spark, texts))
    assert_rows_equal(
        result.select("doc.doc_id", "start", "first.doc.doc_id", "first.start"),
        [
            (*node, *root)
            for node, root in brute_force_components(paragraphs, 80).items()
            if node != root
        ],
    )


def test_removes_later_duplicates_from_edge_case_rows(spark):
    passage = random_text(1, 95)
    long_text = random_text(2, 50_000)
    original = f"Intro\n{passage}\nOur own footer"
    cases = [
        (1, original, original),
        (1, original, original),
        (
            2,
            f"Mine\n{replace_words(passage, [49], 0)}\nOur own footer",
            "Mine\n\nOur own footer",
        ),
        (
            3,
            f"{long_text} \U0001f377 {passage} and on",
            f"{long_text} \U0001f377  and on",
        ),
        (3, passage.replace(" ", "\n", 60), ""),
        (None, None, None),
        (4, "", ""),
    ]
    result = remove_duplicate_passages(
        make_documents_from_rows(
            spark, [(doc_id, text, None, None) for doc_id, text, _ in cases]
        )
    )
    expected = [
        (doc_id, remaining, 95 * (remaining != text))
        for doc_id, text, remaining in cases
    ]
    assert_rows_equal(result.select("doc_id", "text", "n_cut_words"), expected)
    assert_preserves_input_columns(result)


def test_removes_near_duplicate_passages_spanning_short_lines(spark):
    def wrap_lines(text, *breaks):
        words = text.split()
        return "\n".join(
            " ".join(words[start:end])
            for start, end in zip((0, *breaks), (*breaks, None))
        )

    lines = [random_text(seed, 30) for seed in range(3)]
    licence = random_text(3, 20)
    block = random_text(4, 96)
    long_line = random_text(5, 90)
    originals = ["\n\n".join(lines), wrap_lines(block, 25, 73, 75), long_line, licence]
    isolated_duplicates = (
        f"{random_text(6, 40)}\n{licence}\n{random_text(7, 40)}\n{lines[0]}"
    )
    cases = {
        **{text: text for text in originals},
        "Mine\n"
        + "\n\n".join(replace_words(line, [29], 0) for line in lines): "Mine\n",
        wrap_lines(replace_words(block, [25, 50], 1), 25, 73, 75): "",
        "My heading\n"
        + wrap_lines(
            replace_words(long_line, [45], 2), *range(10, 90, 10)
        ): "My heading\n",
        isolated_duplicates: isolated_duplicates,
    }
    result = remove_duplicate_passages(make_documents(spark, cases))
    assert_rows_equal(result.select("doc_id", "text"), enumerate(cases.values()))


def test_removes_exact_duplicates_and_tiny_lines_without_comparing_them(
    spark, monkeypatch
):
    banded_counts = []
    shingled_counts = []
    original_spokes = similarity._spokes
    original_texts_with = passages.texts_with

    def spy_spokes(sketches):
        banded_counts.append(sketches.count())
        return original_spokes(sketches)

    def spy_texts_with(docs, requested):
        shingled_counts.append(requested.count())
        return original_texts_with(docs, requested)

    monkeypatch.setattr(similarity, "_spokes", spy_spokes)
    monkeypatch.setattr(passages, "texts_with", spy_texts_with)
    menu, poem = (
        "\n".join(random_text(base_seed + i, 5) for i in range(12))
        for base_seed in (0, 100)
    )
    cases = [(menu, menu), (poem, poem), (f"My heading\n{poem}", "My heading\n")]
    cases += [(text, "") for text, _ in cases] * 20
    result = remove_duplicate_passages(
        make_documents(spark, [text for text, _ in cases])
    )
    assert_rows_equal(
        result.select("doc_id", "text"), enumerate(remaining for _, remaining in cases)
    )
    assert (banded_counts, shingled_counts) == ([3], [2])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_documents(spark, [])).isEmpty()
