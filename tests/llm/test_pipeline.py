import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_preserves_input_columns,
    replace_words,
    random_text,
    split,
    make_documents_from_rows,
)
from truthlag.llm.tables import TABLES
from truthlag.session import materialize_as_parquet

QUESTION = random_text(999, 12)


@pytest.fixture
def data_dir(spark, tmp_path):
    for name, rows in {"benchmark": [(1, QUESTION)], "documents": []}.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean_texts = {doc_id: random_text(doc_id, 120) for doc_id in range(20)} | {
        None: random_text(20, 20_000)
    }
    dirty_texts = {
        30: random_text(30, 120).replace(" ", "### "),
        31: None,
        32: replace_words(clean_texts[3], [60], 0),
        33: f"{random_text(33, 100)} {QUESTION}",
        # Synthetic email address.
        34: f"{random_text(34, 100)} jo@example.org",
    }
    rows = [
        (doc_id, text, "en", None if doc_id == 34 else "web")
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs = original = make_documents_from_rows(spark, [*rows, rows[0]])
    extra_ids_by_stage = [[0, 32, 33, 34], [33, 34], [34], [34]]
    for (_, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        assert docs.columns == original.columns
        assert_rows_equal(docs.select("doc_id"), zip([*clean_texts, *extra_ids]))
    assert_preserves_input_columns(docs)
    expected_texts = clean_texts | {34: f"{random_text(34, 100)} [EMAIL]"}
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert_rows_equal(docs.select("doc_id", "text", "n_chars"), expected)

    mixed_rows = collect_rows(corpus_pipeline.mix(spark, docs, data_dir).select("text"))
    mixed_words = [word for (text,) in mixed_rows for word in split(text)]
    assert len(mixed_words) == sum(len(split(text)) for text in expected_texts.values())
    assert mixed_words.count("[EMAIL]") == 3


def test_empty_corpus_returns_empty_mix(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
