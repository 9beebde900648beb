"""Tests for secret detection. All keys and passwords are fake; random ones use a seeded RNG."""

import random
import string

import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_documents,
    make_documents_from_rows,
)
from truthlag.llm.credentials import (
    DICTIONARY,
    find_secrets,
    redact_secrets,
    train_secret_classifier,
)
from truthlag.llm.trees import Ensemble, Split

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, secret boolean"
)
ACCEPT_ALL_MODEL = Ensemble((1.0,))


def generate_findings(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        alphabet = rng.choice(
            [string.hexdigits[:16], string.ascii_letters + string.digits]
        )
        random_token = "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        dictionary_phrase = "_".join(rng.sample(DICTIONARY, 4))
        secret_name = rng.choice(["token", "apiKey", "SECRET"])
        checksum_name = rng.choice(["sha", "etag"])
        yield rng.choice(
            [
                ("app/main.py", f'{secret_name} = "', random_token, '"\n', True),
                (None, f"set {secret_name}: ", random_token, " now", True),
                ("app/main.py", f'{checksum_name} = "', random_token, '"\n', False),
                ("app/main.py", f'{secret_name} = "', dictionary_phrase, '"\n', False),
                ("tests/fixtures.py", f'{secret_name} = "', random_token, '"\n', False),
            ]
        )


@pytest.fixture(scope="module")
def forest(spark):
    invalid_rows = [
        (None, None, None, None, True),
        ("", "", "", "", False),
        ("", "", "c", "", None),
    ]
    return train_secret_classifier(
        make_df(
            spark, FINDINGS_SCHEMA, [*generate_findings(900, seed=1), *invalid_rows]
        ),
        max_rows=800,
    )


def test_classifies_held_out_findings_by_value_context_and_path(spark, forest):
    held_out = list(generate_findings(300, seed=2))
    docs = make_documents_from_rows(
        spark, [(i, "".join(row[1:4]), None, row[0]) for i, row in enumerate(held_out)]
    )
    starts_by_doc = dict(
        collect_rows(
            find_secrets(docs, forest, "source").select("doc_id", "secrets.start")
        )
    )
    n_correct = sum(
        starts_by_doc[i] == [len(row[1])] * row[4] for i, row in enumerate(held_out)
    )
    assert n_correct >= 0.98 * len(held_out)


def test_ensemble_sql_scores_match_python_scores(spark):
    ensemble = Ensemble((Split(0, 1.5, 0.25, Split(1, -1e-7, 2.0, -4.0)), 8.0))
    points = make_df(
        spark, "x array<double>", [([1.5, 0.0],), ([2.0, -1.0],), ([2.0, 0.0],)]
    )
    columns = points.selectExpr("x[0]", "x[1]").toPandas().to_numpy().T
    assert collect_rows(points.selectExpr(ensemble.sql("x"))) == [
        (8.25,),
        (10.0,),
        (4.0,),
    ]
    assert ensemble.scores(columns).tolist() == [8.25, 10.0, 4.0]


def test_fully_redacts_each_candidate_format(spark):
    pem_boundary = "-----{} PRIVATE KEY-----"
    cases = {
        "url = db://admin:hunter2@host/app": "url = db://admin:[SECRET]@host/app",
        "\U0001f377 password: 'c0rrect&horse', then": "\U0001f377 password: '[SECRET]', then",
        "SERVICE_ACCOUNT_PASSWORD=c0rrect!horse": "SERVICE_ACCOUNT_PASSWORD=[SECRET]",
        "use a1b2c3d4e5f6g7h8.i9j0==.": "use [SECRET].",
        f"a\n{pem_boundary.format('BEGIN')}\nAAAA\nBBBB\n{pem_boundary.format('END')}\nb": "a\n[SECRET]\nb",
        "Incomprehensibilities at 10:30, see https://example.org": None,
    }
    redacted = redact_secrets(
        find_secrets(make_documents(spark, cases), ACCEPT_ALL_MODEL, "source")
    )
    assert_rows_equal(
        redacted.select("text"), [[after or before] for before, after in cases.items()]
    )


def test_detects_values_after_secret_keyword_regardless_of_length_or_spacing(spark):
    templates = [
        "password={}",
        "pwd:\t{} then",
        "DB_PASS_2  =" + " " * 300 + "{}",
        "apiKey := {};",
    ]
    templates += [
        "'password' => '{}',",
        "secret => {}",
        "auth: pwd={}",
        "db://me:{}@host",
    ]
    texts = [
        template.format(value)
        for template in templates
        for value in ("x", "hunter2", "c0rrect!horse")
    ]
    non_secrets = ["width=3", "password =", 'password = ""', "the password is short"]
    docs = make_documents(spark, texts + non_secrets)
    redacted = redact_secrets(find_secrets(docs, ACCEPT_ALL_MODEL, "source"))
    expected = [template.format("[SECRET]") for template in templates] * 3 + non_secrets
    assert_rows_equal(redacted.select("text"), [[text] for text in expected])


def test_scan_preserves_edge_case_rows_and_uses_no_python_udfs(spark, forest, capsys):
    rows = [
        (None, None, None, None),
        (1, "", None, None),
        *[(2, "a1" * 200_000, None, None)] * 2,
    ]
    rows.append((3, "x" * 200_000 + " 1", None, None))
    scanned = find_secrets(make_documents_from_rows(spark, rows), forest, "source")
    expected = [(None, 0), (1, 0), (2, 1), (2, 1), (3, 0)]
    assert_rows_equal(scanned.select("doc_id", "n_candidates"), expected)
    assert_preserves_input_columns(scanned)
    assert find_secrets(make_documents(spark, []), forest, "source").isEmpty()
    scanned.explain()
    assert "Python" not in capsys.readouterr().out


def test_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="both labels"):
        train_secret_classifier(
            make_df(spark, FINDINGS_SCHEMA, [("a", "b", "c", "d", True)])
        )
