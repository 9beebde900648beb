"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_documents,
    random_text,
    make_documents_from_rows,
)
from truthlag.llm import privacy
from truthlag.llm.privacy import (
    DisclosureConfig,
    find_personal_data,
    redact_personal_data,
)
from truthlag.llm.queries import personal_data
from truthlag.llm.tables import read_table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_entity_spans(docs):
    return {
        doc_id: [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] != "term"
        ]
        for doc_id, spans in collect_rows(
            find_personal_data(docs).select("doc_id", "spans")
        )
    }


def test_entities_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = (
        "a _ @ @b.c . .7 .255 .256 1.02 - + +1 (555) 0 42 0000000 \U0001f377".split()
    )
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+4111 1111 1111 14",
    ]
    texts += [
        "".join(rng.choices([*fragments, " ", "4" + "1" * 15], k=30))
        for _ in range(400)
    ]
    expected = dict(enumerate(map(plain_spans, texts)))
    assert {span[0] for spans in expected.values() for span in spans} == set(
        REFERENCE_PII_RULES
    )
    assert collect_entity_spans(make_documents(spark, texts)) == expected


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    many_emails = " ".join(f"user{i}@example.org" for i in range(5000))
    texts = [
        "7" * 300_000 + " 1.2",
        "x" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        many_emails,
    ]
    spans_by_doc = collect_entity_spans(make_documents(spark, texts))
    assert [spans_by_doc[i] for i in range(3)] == [[], [], [("email", 0, 200_003)]]
    assert spans_by_doc[3] == plain_spans(many_emails)


@pytest.mark.parametrize(("min_texts", "name"), [(1, "[REDACTED]"), (2, "Zyzzyx")])
def test_disclosing_terms_are_generalised_or_redacted(
    spark, without_broadcasts, min_texts, name
):
    template = "Ask the Quuxley harpist at jo@example.org {}. The harpist is in."
    texts = [
        template.format("today"),
        template.format("soon"),
        "Zyzzyx is al@example.org",
    ]
    texts += [
        f"ask the harbour at {random_text(seed, 9)} today, it is in soon"
        for seed in range(30)
    ]
    redacted = "Ask the [REDACTED] har* at [EMAIL] {}. The har* is in."
    expected = [
        redacted.format("today"),
        redacted.format("soon"),
        f"{name} is [EMAIL]",
        *texts[3:],
    ]
    result = redact_personal_data(
        make_documents(spark, texts), DisclosureConfig(min_texts=min_texts)
    )
    assert_rows_equal(result.select("doc_id", "text"), enumerate(expected))


def test_disclosing_term_is_redacted_regardless_of_distance_from_entity(spark):
    filler = "and so on " * 9
    texts = [
        "Quuxley jo@example.org",
        "jo@example.org Quuxley",
        f"Quuxley {filler}jo@example.org",
    ]
    texts += [f"Quuxley {filler}10.0.0.1", *["10.0.0.1"] * 9, *[filler] * 200]
    redacted = redact_personal_data(
        make_documents(spark, texts), DisclosureConfig(threshold=0.8)
    ).filter("doc_id in (2, 3)")
    expected = [(2, f"[REDACTED] {filler}[EMAIL]"), (3, f"Quuxley {filler}[IP]")]
    assert_rows_equal(redacted.select("doc_id", "text"), expected)


def test_redacts_name_in_greeting_that_discloses_email_in_signature(spark):
    filler = "and so on " * 9
    texts = [f"Quuxley, {filler * repeats}jo@example.org" for repeats in (1, 2, 3)]
    redacted = redact_personal_data(
        make_documents(spark, texts + [filler] * 50), DisclosureConfig(min_texts=2)
    )
    expected = [[f"[REDACTED], {filler * repeats}[EMAIL]"] for repeats in (1, 2, 3)]
    assert_rows_equal(redacted.filter("doc_id < 3").select("text"), expected)


def test_disclosing_terms_match_document_level_cooccurrence_reference(spark):
    rng = random.Random(1)
    all_emails = [f"user{i}@example.org" for i in range(40)]
    rows = [
        (
            seed,
            random_text(seed, 25).split(),
            rng.sample(all_emails, rng.choice([0, 0, 0, 1, 3])),
        )
        for seed in range(90)
    ]
    rows += rows[:20]
    doc_freq = Counter(
        token for _, words, emails in rows for token in {*words, *emails}
    )
    cooccurrences = Counter(
        pair for _, words, emails in rows for pair in set(product(words, emails))
    )

    def discloses(word, email):
        information = math.log(len(rows) / doc_freq[email])
        return (
            information + math.log(cooccurrences[word, email] / doc_freq[word])
            >= 0.9 * information
        )

    expected = [
        (
            doc_id,
            [word for word in words if any(discloses(word, email) for email in emails)],
        )
        for doc_id, words, emails in rows
    ]
    docs = make_documents_from_rows(
        spark, [(n, " ".join(words + emails), None, None) for n, words, emails in rows]
    )
    actual = [
        (
            doc_id,
            [
                text[span["start"] : span["end"]]
                for span in spans
                if span["kind"] == "term"
            ],
        )
        for doc_id, text, spans in collect_rows(
            find_personal_data(docs)["doc_id", "text", "spans"]
        )
    ]
    assert sorted(actual) == sorted(expected) and any(words for _, words in expected)


def test_frequent_entity_does_not_cause_term_fan_out(spark):
    texts = [f"{i}x help@example.org" if i % 3 else "other" for i in range(10, 100)]
    findings = privacy._find_entities_and_terms(
        make_documents(spark, texts + ["other"] * 90), DisclosureConfig()
    )
    assert_rows_equal(findings.selectExpr("size(terms)"), [[1]] * 60)


def test_redaction_preserves_edge_case_rows(spark):
    pii_text = "call +1 (202) 555-0100 or 10.0.0.1@example.org"
    rows = [
        (1, pii_text),
        (1, pii_text),
        (1, "clean"),
        (None, "at 10.0.0.1"),
        (2, None),
        (3, ""),
    ]
    redacted = redact_personal_data(
        make_documents_from_rows(spark, [(*row, None, None) for row in rows]),
        DisclosureConfig(min_texts=2),
    )
    expected = [(1, "call [PHONE] or [IP]")] * 2 + [
        (1, "clean"),
        (None, "at [IP]"),
        *rows[4:],
    ]
    assert_rows_equal(redacted.select("doc_id", "text"), expected)
    assert_preserves_input_columns(redacted)
    assert redact_personal_data(make_documents(spark, [])).isEmpty()


def test_report_lists_all_entities_and_no_spans_for_clean_documents(
    spark, supplied_dir
):
    docs = read_table(spark, supplied_dir, "documents")
    report = personal_data(spark, supplied_dir).join(docs, "doc_id")
    rows = collect_rows(report.select("text", "spans", "n_card"))
    for text, spans, n_card in rows:
        expected = [":".join(map(str, span)) for span in plain_spans(text)]
        assert re.findall("(?:email|ip|card|phone)[0-9:]+", spans) == expected
        assert bool(spans) == bool(expected) and n_card == spans.count("card")
    assert any("term" in spans for _, spans, _ in rows)
