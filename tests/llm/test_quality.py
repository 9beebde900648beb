import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_documents,
    random_text,
    split,
    make_documents_from_rows,
)
from truthlag.llm.covariance import chi_squared_quantile, fit_robust_covariance
from truthlag.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from truthlag.llm.queries import quality_verdicts


def reference_statistics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "b",
        "A",
        "#",
        "\U0001f377",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
    ]
    texts = [
        None,
        "",
        " \n",
        "a a a",
        "a a a a",
        random_text(1, 100_000),
        "x y z\n" * 30_000,
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(100)]
    result = text_statistics(make_documents(spark, texts), "doc_id")
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result.select(*result.columns[:6]), expected)


def test_chi_squared_quantiles_match_known_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_squared_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def test_robust_covariance_ignores_outlier_cluster(spark, without_broadcasts):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 300], [300, 400]])
    inliers = rng.multivariate_normal([50, -20], covariance, 2100)
    points = np.vstack([inliers, rng.normal([130, -100], 10, (900, 2))]).tolist()
    rows = [("mixed", point) for point in points] + [("tied", [3.0, 4.0])] * 5
    fitted = fit_robust_covariance(
        make_df(spark, "group string, x array<double>", rows), 2
    )
    (_, centre, precision, _), tied_fit = sorted(collect_rows(fitted))
    assert np.allclose(centre, [50, -20], atol=2)
    assert np.allclose(np.linalg.inv(precision), covariance, rtol=0.12)
    assert tied_fit[1:3] == ([3, 4], [[1, 0], [0, 1]])


def test_detects_outliers_per_source_despite_many_duplicates(spark):
    def make_code_text(seed):
        return random_text(seed, 80).replace(" ", " <> ", 30)

    rows = [(n, random_text(n, 80), "en", "web") for n in range(70)] + [
        (70, make_code_text(70), "en", "web")
    ]
    rows += [(n, make_code_text(n), "en", "code") for n in range(100, 160)]
    rows += [(160, random_text(0, 80), "en", "code"), (302, "short", "en", "web")]
    rows += [(n, random_text(n, 80), "en", f"blog{n}") for n in range(200, 290)]
    rows += [
        (300, make_code_text(300), "en", "lone"),
        (301, make_code_text(301), None, None),
    ]
    duplicates = [(n, make_code_text(0), "en", "web") for n in range(1000, 1500)]
    rejected = evaluate_quality(
        make_documents_from_rows(spark, rows + duplicates)
    ).filter("not kept")
    outliers = [(n, False) for n in (70, 160, 300, 301, *range(1000, 1500))]
    assert_rows_equal(
        rejected.select("doc.doc_id", "base_failed"), [*outliers, (302, True)]
    )


def test_edge_case_rows_are_dropped_or_kept_unchanged(spark):
    valid_rows = [(1, random_text(1, 60), None, None)] * 2 + [
        (None, random_text(2, 60), "en", None)
    ]
    filtered = drop_low_quality(
        make_documents_from_rows(
            spark, [*valid_rows, (1, "", "en", "web"), (None, None, None, None)]
        )
    )
    assert_rows_equal(filtered.select("doc_id", "text", "lang", "source"), valid_rows)
    assert_preserves_input_columns(filtered)


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(make_documents(spark, [])).isEmpty()


def test_verdicts_match_stored_labels(spark, supplied_dir):
    labels = spark.read.parquet(f"{supplied_dir}/labels.parquet")
    verdicts = (
        quality_verdicts(spark, supplied_dir)
        .filter("not base_failed")
        .join(labels, "doc_id")
    )
    assert set(collect_rows(verdicts.select("quality", "kept"))) == {
        (0, False),
        (1, True),
    }
