"""Redact personally identifiable information (PII) and the terms that could disclose it.

Regular expressions detect the protected entities: email and IP addresses, card and phone numbers.
Disclosure risk is the pointwise mutual information (PMI) of a term and an entity in the corpus, as
a fraction of the entity's information content, -log p(entity). A high-risk term is generalised to
its stem, or redacted if the stem is also high-risk (Sanchez and Batet, 2016).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truthlag.functions.constants import let
from truthlag.llm import text as T
from truthlag.llm.documents import (
    broadcast_if_small,
    document_key,
    prepare_skew_join,
    with_findings,
)
from truthlag.session import materialize_as_parquet

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 3
_REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding that a term discloses an entity.

    Their PMI, based on document-level co-occurrence, must be at least ``threshold`` times the
    entity's information content. They must also co-occur in at least ``min_texts`` distinct texts.
    With the default of 1, a word that occurs nowhere else, such as a surname, is redacted.
    """

    threshold: float = 0.9
    min_texts: int = 1


@dataclass(frozen=True)
class _EntityType:
    """Detection rules for an entity type. ``clue`` is a cheap regex used to prefilter texts."""

    clue: str
    pattern: str
    canonical: Callable[[Column], Column]
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(digits: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return F.when(i % 2 == 1, doubled).otherwise(digit.cast("int"))

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(digits).between(14, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect the matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
ENTITY_TYPES = {
    "email": _EntityType(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.lower,
        F.isnotnull,
    ),
    "ip": _EntityType(
        r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", F.lower, _is_ipv4_address
    ),
    "card": _EntityType(
        "[0-9]", r"[0-9](?:[\x20-]?[0-9]){13,}+", _extract_digits, _is_card_number
    ),
    "phone": _EntityType(
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _extract_digits,
        lambda digits: F.length(digits).between(10, 15),
    ),
}


def find_personal_data(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Add a column of ``spans`` to redact, each with its ``kind`` and ``replacement``.

    Spans are sorted by start, then in ``ENTITY_TYPES`` order; entities of different types may
    overlap. The kind "term" marks each occurrence of a word that discloses an entity in the same
    document, so a document without entities has no spans.

    Null and empty texts have no spans. Duplicate rows are all counted and get the same spans. Input
    columns are preserved, except that ``spans`` is overwritten. Empty input gives an empty result.
    """
    return with_findings(
        docs,
        _find_entities_and_terms(docs, config),
        spans=T.coalesce_array(_redaction_spans()),
    )


def redact_personal_data(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return all rows with the spans from ``find_personal_data`` replaced in ``text``.

    Overlapping or adjacent spans are merged first. Nulls are preserved, and no column is added.
    """
    spans = T.merge_spans(T.coalesce_array(_redaction_spans()))
    redacted_text = T.replace_spans(
        F.col("row.text"), spans, lambda span: span["replacement"]
    )
    return with_findings(
        docs, _find_entities_and_terms(docs, config), text=redacted_text
    )


def _find_entities_and_terms(docs: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return the ``entities`` and disclosing ``terms`` of each ``doc`` that contains an entity."""
    mentions = _extract_mentions(F.col("text")).alias("mentions")
    scanned_docs = docs.select(document_key(), "text", mentions)
    has_entity = F.size("mentions") > 0
    pii_docs = materialize_as_parquet(
        scanned_docs.withColumn("text", F.when(has_entity, F.col("text")))
    ).filter(has_entity)
    entities = F.transform("mentions", lambda mention: mention.dropFields("entity"))
    findings = materialize_as_parquet(
        pii_docs.select("doc", entities.alias("entities"))
        .distinct()
        .join(_find_disclosing_terms(docs, pii_docs, config), "doc", "left")
        .withColumn("terms", T.coalesce_array("terms"))
    )
    return broadcast_if_small(findings, F.size("entities") + F.size("terms"))


def _extract_mentions(text: Column) -> Column:
    """Extract the entity mentions in a text as spans with an entity type and hash."""

    def extract_by_type(type_index: int, entity_type: _EntityType) -> Column:
        def to_mention(match: Column) -> Column:
            return T.span(
                match["start"],
                match["end"],
                kind=F.lit(type_index),
                entity=F.xxhash64(
                    F.lit(type_index), entity_type.canonical(match["value"])
                ),
            )

        valid_matches = T.find_matches(
            text,
            entity_type.pattern,
            lambda value: entity_type.valid(entity_type.canonical(value)),
        )
        return T.coalesce_array(
            F.when(text.rlike(entity_type.clue), F.transform(valid_matches, to_mention))
        )

    return F.concat(
        *(
            extract_by_type(*indexed_type)
            for indexed_type in enumerate(ENTITY_TYPES.values())
        )
    )


def _find_disclosing_terms(
    docs: DataFrame, pii_docs: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return, per ``doc``, the sorted words and stems outside its entities that disclose any of them.

    Each document is joined only to its own entity-term pairs, so frequent entities cause no fan-out.
    A pair is pruned before counting only if it would miss the threshold even at its maximum
    possible co-occurrence count.
    """
    information_content = F.log(F.lit(docs.count()) / F.col("n_entity"))

    def meets_threshold(n_both: Column) -> Column:
        pmi = information_content + F.log(n_both / F.col("n_term"))
        return F.try_divide(pmi, information_content) >= config.threshold

    corpus_terms = docs.select(
        F.explode(_with_stems(_tokenize(F.col("text")))).alias("term")
    )
    doc_frequencies = materialize_as_parquet(
        corpus_terms.groupBy("term").agg(F.count("*").alias("n_term"))
    )
    candidate_pairs = materialize_as_parquet(
        pii_docs.select("doc", F.inline(_document_terms()))
        .join(doc_frequencies, "term")
        .join(_document_entity_pairs(pii_docs), "doc")
        .filter(meets_threshold(F.least("n_entity", "n_term")))
    )
    disclosing_pairs = (
        candidate_pairs.groupBy("entity", "term", "n_entity", "n_term")
        .agg(
            F.count("*").alias("n_both"),
            F.count_distinct("doc.text_hash").alias("n_texts"),
        )
        .filter(
            meets_threshold(F.col("n_both")) & (F.col("n_texts") >= config.min_texts)
        )
        .select("entity", "term")
    )
    terms_to_redact = candidate_pairs.filter("outside").join(
        prepare_skew_join(disclosing_pairs), ["entity", "term"]
    )
    return terms_to_redact.groupBy("doc").agg(
        F.sort_array(F.collect_set("term")).alias("terms")
    )


def _document_entity_pairs(pii_docs: DataFrame) -> DataFrame:
    """Return (``doc``, ``entity``) pairs with ``n_entity``, the count of rows containing the entity.

    Entities that occur in exactly the same documents are disclosed by the same terms. Only one
    representative is kept, to avoid a cross product between a long address list and its words.
    """
    doc_entities = pii_docs.select(
        "doc", F.explode(F.array_distinct("mentions.entity")).alias("entity")
    )
    entity_stats = doc_entities.groupBy("entity").agg(
        F.count("*").alias("n_entity"),
        F.min("doc.text_hash").alias("least_text"),
        F.expr("bit_xor(distinct xxhash64(doc)) as digest"),
    )
    representatives = entity_stats.groupBy("n_entity", "least_text", "digest").agg(
        F.min("entity").alias("one")
    )
    entity_counts = prepare_skew_join(
        representatives.selectExpr("one as entity", "n_entity")
    )
    return prepare_skew_join(doc_entities.distinct().join(entity_counts, "entity"))


def _document_terms() -> Column:
    """Return each ``term`` in ``text`` and whether it occurs ``outside`` the ``mentions``."""
    text = F.col("text")
    redacted_text = T.replace_spans(
        text, T.merge_spans(F.col("mentions")), lambda _: F.lit(" ")
    )

    def flag_terms(remaining_terms: Column) -> Column:
        return F.transform(
            _with_stems(_tokenize(text)),
            lambda term: F.struct(
                term.alias("term"),
                T.sorted_array_contains(term, remaining_terms).alias("outside"),
            ),
        )

    return let(F.sort_array(_with_stems(_tokenize(redacted_text))), flag_terms)


def _redaction_spans() -> Column:
    """Build the spans for a document's ``entities`` and the disclosing ``terms`` outside them."""
    text = F.col("row.text")
    entities = F.col("entities")
    terms = F.col("terms")

    def find_terms_outside_entities(bounds: Column) -> Column:
        def is_outside(word: Column) -> Column:
            n_started = T.count_below(bounds["start"], word["end"])
            return n_started == T.count_below(bounds["end"], word["start"] + 1)

        search_text = F.when(F.size(terms) > 0, text)
        matches = T.find_matches(
            search_text,
            _TERM_PATTERN,
            lambda word: T.sorted_array_contains(F.lower(word), terms),
        )
        return F.filter(matches, is_outside)

    def build_term_span(word: Column) -> Column:
        is_stem_safe = ~T.sorted_array_contains(_stem(F.lower(word["value"])), terms)
        replacement = F.when(is_stem_safe, _stem(word["value"])).otherwise(
            _REDACTION_MARKER
        )
        return to_sortable_span(word, F.lit(len(ENTITY_TYPES)), replacement)

    def build_entity_span(entity: Column) -> Column:
        placeholders = F.lit([f"[{name.upper()}]" for name in ENTITY_TYPES])
        return to_sortable_span(entity, entity["kind"], placeholders[entity["kind"]])

    def to_sortable_span(
        match: Column, type_index: Column, replacement: Column
    ) -> Column:
        kind = F.lit([*ENTITY_TYPES, "term"])[type_index]
        span = T.span(match["start"], match["end"], kind=kind, replacement=replacement)
        return F.struct(
            match["start"].alias("start"), type_index.alias("kind"), span.alias("span")
        )

    entity_bounds = T.span(
        F.sort_array(entities["start"]), F.sort_array(entities["end"])
    )
    term_matches = let(entity_bounds, find_terms_outside_entities)
    sortable_spans = F.concat(
        F.transform(entities, build_entity_span),
        F.transform(term_matches, build_term_span),
    )
    return F.transform(F.sort_array(sortable_spans), lambda entry: entry["span"])


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def _stem(word: Column) -> Column:
    """Generalise a word to its prefix followed by ``*``, or return null if it is too short."""
    return F.when(
        F.length(word) > _STEM_LENGTH,
        F.concat(word.substr(1, _STEM_LENGTH), F.lit("*")),
    )


def _with_stems(words: Column) -> Column:
    def append_stems(distinct_words: Column) -> Column:
        return F.concat(
            distinct_words,
            F.array_compact(F.array_distinct(F.transform(distinct_words, _stem))),
        )

    return let(F.array_distinct(words), append_stems)
