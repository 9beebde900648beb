"""Helpers for small synthetic corpora and the edge cases that every operator must handle."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations, product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from truthlag.llm.tables import TABLES

VOCABULARY = list(
    map("".join, product("bdfgklmnprst", "aeiou", "lmnrs", ("", "a", "et")))
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc row start end count first node group x words ranges terms entities wanted size pieces "
    "candidate with.dot"
).split()


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build English web documents with sequential ids starting at 0."""
    return make_documents_from_rows(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def make_documents_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text, language, source) rows, adding ``CONFLICTING_COLUMNS``."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    docs = make_df(spark, TABLES["documents"], rows_with_length)
    return docs.repartition(2).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )


def assert_preserves_input_columns(result: DataFrame) -> None:
    passthrough = result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
    assert set(collect_rows(passthrough)) == {("own",) * len(CONFLICTING_COLUMNS)}


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_components[Key: Hashable](
    texts: Mapping[Key, str | None], threshold_pct: int
) -> dict[Key, Key]:
    """Map each key to its connected component's minimum key, using all-pairs Jaccard similarity."""
    shingle_sets, components = {key: shingles(text) for key, text in texts.items()}, {
        key: key for key in texts
    }
    for (left_key, left_set), (right_key, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= threshold_pct * len(
            left_set | right_set
        ):
            min_root, max_root = sorted((components[left_key], components[right_key]))
            components = {
                key: min_root if root == max_root else root
                for key, root in components.items()
            }
    return components


def assert_matches_statement(result: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = pa.table(conn.sql(query))
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_rows(expected))
