"""Tests for main text extraction from HTML. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import random_text
from truthlag.llm.boosting import Booster
from truthlag.llm.dom import DomForest
from truthlag.llm.extraction import (
    select_best_subtrees,
    extract_main_text,
    train_extractor,
)
from truthlag.llm.node_features import ForestIndex
from truthlag.llm.trees import Ensemble

LABELLED_PAGES_SCHEMA = "html string, main_text string"


def page(seed):
    rng = random.Random(seed)

    def make_texts(max_words):
        count = rng.randint(1, 6)
        return [
            random_text(rng.random(), rng.randint(2, max_words)) for _ in range(count)
        ]

    def make_section(tag, class_names, template, blocks):
        opening_tag = rng.choice(
            [tag, f'div class="{rng.choice(class_names.split())}"']
        )
        return f"<{opening_tag}>{''.join(map(template.format, blocks))}</{opening_tag.split()[0]}>"

    title = random_text(seed, 5)
    paragraphs = make_texts(80)
    body = [f"<h1>{title}</h1>", *(f"<p>{paragraph}" for paragraph in paragraphs)]
    body.insert(
        rng.randint(1, len(body)),
        make_section("aside", "ad promo", "<p>{}</p>", make_texts(20)),
    )
    sections = [
        make_section("nav", "menu navbar", '<li><a href="/">{}</a>', make_texts(3)),
        make_section("article", "post story", "{}", body),
        make_section(
            'section id="comments"',
            "replies discussion",
            "<div><p>{}</p></div>",
            make_texts(120),
        ),
        make_section("footer", "legal bottom", "{}<br>", make_texts(10)),
    ]
    return "".join(rng.sample(sections, len(sections))), "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n\t b<br>c <b>d</b>e </p>", ["a b c de"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#x1F377; &eacute &no;",
            ["<p> &amp; \U0001f377 é &no;"],
        ),
        (
            "<title><p>t</title><script>x = '</p>'</script><!-- c --><style>p {}</style>a",
            ["a"],
        ),
        ("<div>a<p><b>b<p>c</div>d</span>e", ["a", "b", "c", "de"]),
        ("<i><p>a</i> b</p><noscript><p>c</noscript>d", ["a b", "d"]),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        ('<p hidden>a<p style="display: none">b<p>c<button>d</button>', ["c"]),
        ("<p>a <![odd]> b &#" + "9" * 5000 + '; <a href="cut', ["a b �"]),
        ("1 < 2 &am", ["1 < 2 &am"]),
    ],
)
def test_parses_visible_blocks_from_malformed_html(html, blocks):
    forest = DomForest()
    forest.add_page(html)
    assert [text for text in forest.texts if text] == blocks


def test_forest_index_computes_subtree_and_ancestor_sums():
    index = ForestIndex([0, 0, 1, 1, 0, 5, 6, 6])
    assert index.below(np.ones(8)).tolist() == [5, 3, 1, 1, 1, 1, 2, 1]
    assert index.above(np.ones(8)).tolist() == [1, 2, 3, 3, 2, 1, 1, 2]


def test_subtree_selection_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(30):
        parents = [0, *(int(rng.integers(node)) for node in range(1, 9))]
        scores = rng.normal(size=9)
        masks = ([True, *rest] for rest in product([False, True], repeat=8))
        valid_masks = (mask for mask in masks if all(np.take(mask, parents) >= mask))
        assert select_best_subtrees(parents, scores) == max(valid_masks, key=scores.dot)


def test_boosting_learns_feature_interaction():
    points = np.random.default_rng(1).normal(size=(6000, 4))
    labels = (points[:, 0] > 0.3) ^ (np.abs(points[:, 2]) < 1)
    model = Booster().fit(points[:4000], labels[:4000])
    assert ((model.scores(points[4000:].T) > 0) == labels[4000:]).mean() > 0.97


def test_held_out_pages_are_extracted_exactly(spark):
    training_pages = make_df(
        spark,
        LABELLED_PAGES_SCHEMA,
        [*map(page, range(170)), (None, "a"), ("<p>a", None)],
    )
    model = train_extractor(training_pages, max_pages=150, booster=Booster(trees=20))
    extracted = extract_main_text(
        make_df(spark, LABELLED_PAGES_SCHEMA, map(page, range(1000, 1100))), model
    )
    assert sum(text == expected for _, expected, text in collect_rows(extracted)) >= 98


def test_extracts_text_from_edge_case_pages(spark):
    long_text = random_text(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<p>a", "a"),
        ("<p>a", "a"),
        (f"<p>{long_text}", long_text),
    ]
    cases += [("<div><i>" * 30_000 + "deep", "deep"), ("<a " * 50_000, "")]
    pages = make_df(spark, LABELLED_PAGES_SCHEMA, cases).withColumn("text", F.lit(7))
    extracted = extract_main_text(pages, Ensemble((1.0,)))
    assert_rows_equal(extracted, [(html, text, text) for html, text in cases])
    assert extract_main_text(pages.limit(0), Ensemble((1.0,))).isEmpty()
