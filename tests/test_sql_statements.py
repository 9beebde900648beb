"""Tests that queries match their reference SQL on empty tables, and for crash recovery."""

import inspect
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from truthlag.config import ReplayConfig
from truthlag.plans import sql, streams
from truthlag.plans.catalogue import queries
from truthlag.streaming.running import StageRunner

QUERIES = queries()
REPLAY_QUERIES = {
    name for name in QUERIES if "replay" in inspect.signature(QUERIES[name]).parameters
}


def run(name, spark, data_dir):
    options = {"replay": ReplayConfig(partitions=2)} if name in REPLAY_QUERIES else {}
    return QUERIES[name](spark, data_dir, **options)


@pytest.fixture
def crashing(monkeypatch):
    """Simulate one crash per stage, after a batch is written but before its checkpoint commit."""
    original_catch_up = StageRunner.catch_up
    crashed_stages = set()

    def catch_up_then_crash(runner, *names):
        original_catch_up(runner, *names)
        for name in set(names or runner.queries) - crashed_stages:
            runner.queries.pop(name).stop()
            commits_dir = Path(urlparse(runner.checkpoints).path) / name / "commits"
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            crashed_stages.add(name)

    monkeypatch.setattr(StageRunner, "catch_up", catch_up_then_crash)
    yield
    assert crashed_stages


def test_online_learning_is_idempotent_after_crash(spark, odd_dir, request):
    expected = collect_rows(
        streams.online_learning(spark, odd_dir, ReplayConfig(1, partitions=1))
    )
    request.getfixturevalue("crashing")
    assert_rows_equal(run("online_learning", spark, odd_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = run(name, spark, empty_dir)
    if name in sql.names():
        assert_matches_sql(result, empty_dir, name)
    else:
        assert len(collect_rows(result)) == (6 if name == "degradation_impact" else 0)
