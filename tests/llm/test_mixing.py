import re
from collections import Counter, defaultdict

import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_documents,
    random_text,
    split,
    make_documents_from_rows,
)
from truthlag.llm.mixing import mix_sources, assign_cyclic_weights, schedule_slots
from truthlag.llm.queries import source_mix
from truthlag.session import materialize_as_parquet

WEIGHTS = "source string, weight double"
ROWS = [(n, random_text(n, 20 + n % 70), "en", "big") for n in range(200)]
ROWS += [(n, random_text(n, 45), "en", None) for n in range(200, 240)]
ROWS += [
    (300, random_text(300, 100), "en", "tiny"),
    (301, random_text(301, 3000), "en", "big"),
]


@pytest.fixture
def weights(spark):
    return make_df(spark, WEIGHTS, [("big", 3), (None, 1), ("tiny", 2), ("absent", 9)])


def test_schedule_follows_van_der_corput_sequence(spark):
    intervals = [(0, 1), (1, 1), (1, 420), (420, 700)]
    points = (int(f"{slot:010b}"[::-1], 2) for slot in range(1024))
    assignments = [
        low for point in points for low, high in intervals if low <= point < high
    ]
    expected = [
        (low, assignments[:slot].count(low), slot)
        for slot, low in enumerate(assignments)
    ]
    quotas = make_df(
        spark,
        "low long, high long, n_slots long",
        [(*interval, 700) for interval in intervals],
    )
    assert_rows_equal(schedule_slots(quotas), expected)


def test_redistributes_quota_of_exhausted_source(spark, weights, without_broadcasts):
    usage = mix_sources(
        make_documents_from_rows(spark, ROWS), weights, block_words=64
    ).usage()
    remaining_words = sum(len(split(row[1])) for row in ROWS) - 300
    targets = {"big": remaining_words * 3 / 4, None: remaining_words / 4, "tiny": 300.0}
    expected = [
        (source, target, int(target + 0.5)) for source, target in targets.items()
    ]
    assert_rows_equal(usage.groupBy("source", "target").sum("taken"), expected)
    assert usage.where("taken > ceil(target / source_size) * size").isEmpty()


def test_blocks_have_equal_size_and_every_prefix_preserves_source_proportions(
    spark, weights
):
    docs = make_documents_from_rows(spark, ROWS)
    words_by_doc = {row[0]: split(row[1]) for row in ROWS}
    words_by_slot = defaultdict(list)
    source_by_slot = {}
    chunks = (
        mix_sources(docs, weights, block_words=64)
        .texts(docs)
        .orderBy("slot", "position")
    )
    for chunk in chunks.collect():
        assert split(chunk.text) == words_by_doc[chunk.doc_id][chunk.start : chunk.end]
        assert chunk.position == len(words_by_slot[chunk.slot])
        assert source_by_slot.setdefault(chunk.slot, chunk.source) == chunk.source
        words_by_slot[chunk.slot] += split(chunk.text)
    assert list(words_by_slot) == list(range(len(words_by_slot)))
    assert sum(len(words) != 64 for words in words_by_slot.values()) <= 3
    schedule = list(source_by_slot.values())
    for source, count in Counter(schedule).items():
        drift = (
            schedule[:end].count(source) - end * count / len(schedule)
            for end in range(len(schedule))
        )
        assert max(map(abs, drift)) < 3


def test_mix_shuffles_text_column_once(spark, weights, without_broadcasts, capsys):
    docs = materialize_as_parquet(make_documents_from_rows(spark, ROWS))
    mix_sources(docs, weights).texts(docs).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\n(.*)", capsys.readouterr().out)
    assert (
        sum(bool(re.search("text#|first#", columns)) for columns in exchange_inputs)
        == 1
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, weights):
    def collect_chunks(n_partitions, seed):
        mixture = mix_sources(
            make_documents_from_rows(spark, ROWS).repartition(n_partitions),
            weights,
            seed=seed,
        )
        return collect_rows(mixture.pieces.orderBy("slot", "position"))

    assert (
        collect_chunks(1, seed=0)
        == collect_chunks(5, seed=0)
        != collect_chunks(1, seed=1)
    )


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c d", "s"),
        (2, None, "s"),
        (3, "", "t"),
    ]
    rows.append((4, "e f g h", "u"))
    docs = make_documents_from_rows(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    mixture = mix_sources(docs, make_df(spark, WEIGHTS, [("s", 1), ("t", 1)]))
    expected_usage = [(1, 4), (None, 4), (2, 0), (3, 0), (4, 0)]
    assert_rows_equal(mixture.usage().select("doc.doc_id", "taken"), expected_usage)
    assert_rows_equal(
        mixture.texts(docs).select("doc_id", "text"), [(1, "a b"), (None, "c d")] * 2
    )


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).texts(docs).isEmpty()


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_documents_from_rows(
        spark, [(1, "", "en", source) for source in (None, "a", "B", "a10", "a2", "a")]
    )
    expected = [("B", 5.0), ("a", 2.0), ("a10", 1.0), ("a2", 5.0), (None, 2.0)]
    assert_rows_equal(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_source_mix_report_meets_every_target(spark, supplied_dir):
    report = source_mix(spark, supplied_dir).toPandas()
    source_totals = report.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
    assert source_totals.target.sum() == pytest.approx(report["size"].sum())
    assert (report.taken <= 3 * report["size"]).all()
