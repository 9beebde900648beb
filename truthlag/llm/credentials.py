"""Detect keys, tokens and passwords in text.

A high-recall regex finds candidates, most of which are checksums, identifiers or placeholders.
A random forest trained on labelled findings filters out these false positives. The forest is
compiled to SQL, so a scan is a single pass with no shuffle.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truthlag.functions.constants import let
from truthlag.llm import text as T
from truthlag.llm.trees import Ensemble, sample_training_rows, fit_forest

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERNS = {
    "private key": (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n\\]*+"
        r"(?:[^-]{0,8192}+-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
    ),
    "password in an address": r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]++(?=@)",
    "quoted value": r"""(?<=[=:] ?["'])(?![a-z0-9+]{0,16}://)[^\s"']{8,}+(?=["'])""",
    "assigned value": r"""(?<=[=:] ?["']?)(?![a-z0-9+]{0,16}:?//)[^\s"',;&=:]{8,}+=*+""",
    "long token": (
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?={_TOKEN_CHAR}*?(?:[0-9]|[A-Za-z][A-Z]))"
        rf"{_TOKEN_CHAR}++(?:\.{_TOKEN_CHAR}++)*+(?:={{1,2}}+(?!{_TOKEN_CHAR}|[\"']\w)|(?! ?=))"
    ),
}
_PREFILTER_PATTERN = "[0-9=:]|[A-Za-z][A-Z]"

# Prefixes of well-known API keys, JWTs and private keys.
ISSUER_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ pypi- sk- sk_live_ rk_live_ "
    "xoxb- xoxp- eyJ -----BEGIN"
).split()
# Context words that indicate a secret, and those that indicate a false positive.
SECRET_WORDS = (
    "access api apikey auth authorization bearer credential credentials key pass passphrase "
    "passwd password private pwd secret token"
).split()
NON_SECRET_WORDS = (
    "build checksum class color commit digest etag example fingerprint hash id image import "
    "integrity md name order path public request revision sha trace url uuid version"
).split()
# Path substrings that indicate dummy data, configuration and generated files, respectively.
PATH_WORDS = (
    "test spec example sample doc readme fixture mock".split(),
    "env conf secret credential setting deploy".split(),
    "lock sum manifest vendor dist".split(),
)
# Common words in identifiers and placeholders.
DICTIONARY = (
    "abstract access account add api application auth base bucket buffer build cache change "
    "check class client code com config connection content context controller count create data "
    "database default delete dummy element enter env environ error event example factory fake "
    "field file filter format from function get handle header here home host http index input "
    "insert instance item json key lib list listener load local log main manager max message "
    "model module name new none null number object option order output param password path "
    "placeholder port process provider public read redacted replace request response result "
    "sample secret server service session set setting size source src state status store string "
    "test text the time todo token type update url user usr util value var view with write xxx "
    "your"
).split()

_ASSIGNMENT_OPERATOR = r"""(?>=>|:=|[=:])[ \t]*+["']?+"""
_ASSIGNMENT = rf"""[\w.-]++["'\]]*+[ \t]*+{_ASSIGNMENT_OPERATOR}"""
_SECRET_ASSIGNMENT = (
    rf"(?={_ASSIGNMENT})(?=[\w.-]*?(?i:{'|'.join(SECRET_WORDS)})){_ASSIGNMENT}"
)
_UNQUOTED_CHAR = r"""[^\s"',;&=:]"""
# Match a value of any length along with its name, as a lookbehind cannot span unbounded whitespace.
_SECRET_VALUE_PATTERN = (
    rf"(?<![\w.-]){_SECRET_ASSIGNMENT}(?![a-z0-9+]{{0,16}}:?//|{_SECRET_ASSIGNMENT}{_UNQUOTED_CHAR})"
    rf"""(?:(?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')|{_UNQUOTED_CHAR}++=*+)"""
)


def train_secret_classifier(
    findings: DataFrame, max_rows: int = 100_000, seed: int = 0
) -> Ensemble:
    """Fit the random forest on at most ``max_rows`` labelled findings.

    Each finding has a ``path``, a ``value``, the context ``before`` and ``after`` it, and a boolean
    ``secret`` label. Findings with no value or no label are excluded.
    """
    valid_findings = findings.filter((F.length("value") > 0) & F.isnotnull("secret"))
    sample = sample_training_rows(
        valid_findings.select("path", "before", "value", "after", "secret"), max_rows
    )
    features = _features(F.struct("before", "value", "after"), F.col("path"))
    forest = RandomForestClassifier(
        numTrees=24, maxDepth=9, featureSubsetStrategy="0.4", seed=seed
    )
    return fit_forest(
        forest, sample.select(features, "secret").toDF("features", "label")
    )


def find_secrets(
    docs: DataFrame, forest: Ensemble, path_col: str = "path", threshold: float = 0.5
) -> DataFrame:
    """Add ``secrets`` (spans with a ``score``) and ``n_candidates`` to each row.

    Overlapping candidates are scored separately but counted once.

    ``path_col`` is the column holding each text's source path. Null and empty texts have no
    candidates, and a null path is treated as empty. Rows are scanned independently, so duplicates
    are preserved. Other columns pass through unless they share a name with an output column.
    Empty input produces empty output.
    """
    text = F.when(F.col("text").rlike(_PREFILTER_PATTERN), F.col("text"))
    candidates = F.transform(
        F.concat(
            T.find_matches(text, "|".join(_CANDIDATE_PATTERNS.values())),
            _match_secret_values(F.col("text")),
        ),
        lambda match: T.span(
            match["start"], match["end"], x=_features(match, F.col(path_col))
        ),
    )
    score = forest.sql("candidate.x")
    scored = F.expr(
        f"transform(secrets, candidate -> struct(candidate.start, candidate.end, {score} as score))"
    )
    return docs.withColumn("secrets", candidates).withColumns(
        {
            "n_candidates": F.size(T.merge_spans(F.col("secrets"))).cast("bigint"),
            "secrets": T.merge_spans(
                F.filter(scored, lambda span: span["score"] >= threshold)
            ),
        }
    )


def redact_secrets(scanned: DataFrame) -> DataFrame:
    """Redact the ``find_secrets`` spans in ``text``. Offsets still refer to the original text."""
    redacted = T.replace_spans(
        F.col("text"), F.col("secrets"), lambda _: F.lit("[SECRET]")
    )
    return scanned.withColumn("text", redacted)


def _match_secret_values(text: Column) -> Column:
    """Match values assigned to a name that contains one of the ``SECRET_WORDS``."""

    def strip_assignment_prefix(match: Column) -> Column:
        def build_value_span(prefix: Column) -> Column:
            return T.span(
                match["start"] + F.length(prefix),
                match["end"],
                value=F.substr(match["value"], F.length(prefix) + 1),
                before=F.concat(match["before"], prefix),
                after=match["after"],
            )

        return let(
            F.regexp_extract(match["value"], f"^{_ASSIGNMENT}", 0), build_value_span
        )

    return F.transform(
        T.find_matches(F.when(text.rlike("[=:]"), text), _SECRET_VALUE_PATTERN),
        strip_assignment_prefix,
    )


def _features(match: Column, path: Column) -> Column:
    value = match["value"]
    length = F.length(match["value"])
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    num_runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))

    def count_context_words(
        vocabulary: list[str], num_before: int, num_after: int
    ) -> Column:
        words = T.context_words(match, _split_identifiers, num_before, num_after)
        return F.size(F.array_intersect(words, F.lit(vocabulary)))

    features = [
        length,
        num_runs / length,
        F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(16)),
        *(
            T.count_characters(value, chars) / length
            for chars in ("0-9", "A-Z", "0-9a-f", r"\W_")
        ),
        1 - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        value.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES)})"),
        T.coalesce_text(match["before"]).rlike(rf"{_ASSIGNMENT_OPERATOR}\z"),
        T.coalesce_text(match["after"]).startswith("@"),
        *(
            count_context_words(words, 1, 0)
            for words in (SECRET_WORDS, NON_SECRET_WORDS)
        ),
        *(
            count_context_words(words, 3, 2)
            for words in (SECRET_WORDS, NON_SECRET_WORDS)
        ),
        *(
            F.lower(T.coalesce_text(path)).rlike("|".join(words))
            for words in PATH_WORDS
        ),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _split_identifiers(text: Column) -> Column:
    """Tokenize into lowercase words, splitting identifiers such as ``apiKey`` and ``API_KEY``."""
    parts = F.regexp_extract_all(T.coalesce_text(text), F.lit("[A-Z]?[a-z]+|[A-Z]+"), 0)
    return F.transform(parts, lambda part: F.lower(part))
