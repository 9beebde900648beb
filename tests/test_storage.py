"""Tests for topics, keyed tables and shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.builders import FileTopic, timestamp_at, make_df
from tests.compare import assert_rows_equal
from truthlag.session import collect_at_most, shared_folder, work_folder
from truthlag.sources.files import SharedPath
from truthlag.sources.keyed_table import KeyedTable
from truthlag.sources.topics import to_messages, publish_batch, read_published

ROW_SCHEMA = "key string, time timestamp"


def inject_failure(df):
    return df.filter("if(key = 'b', raise_error('made-up failure'), true)")


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_upsert_keeps_latest_version_per_key_across_snapshots(spark, tmp_path, format):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], format, max_changes=2)
    assert_rows_equal(table.read(), [])
    expected = []
    for version, keys in enumerate(
        [["a", "a", "b", None], ["a"], [None, "c"], [], ["b", "b"]]
    ):
        rows = [
            (key, timestamp_at(version + index * 1e-6))
            for index, key in enumerate(keys)
        ]
        table.upsert(make_df(spark, ROW_SCHEMA, rows))
        expected = [row for row in expected if row[0] not in keys] + rows
        assert table.version == version
        assert_rows_equal(table.read(), expected)


def test_commit_directory_listing_is_bounded_with_many_versions(
    spark, tmp_path, monkeypatch
):
    for version in range(20_050):
        (tmp_path / f"0/{version // 10_000}/{version // 100}/snapshot-{version}").mkdir(
            parents=True
        )
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    df = make_df(spark, ROW_SCHEMA, [("a", None)])
    table.replace(df, version=20_099)
    listed_entries = []
    original_children = SharedPath.children

    def spy_children(folder):
        listed_entries.extend(original_children(folder))
        return original_children(folder)

    monkeypatch.setattr(SharedPath, "children", spy_children)
    table.upsert(df)
    assert len(listed_entries) < 200 and table.version == 20_100
    assert_rows_equal(table.read(), [("a", None)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.replace(make_df(spark, ROW_SCHEMA, [("a", timestamp_at(0))]))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(
            inject_failure(
                make_df(
                    spark, ROW_SCHEMA, [("a", timestamp_at(1)), ("b", timestamp_at(1))]
                ).checkpoint()
            )
        )
    assert table.version == 0
    assert_rows_equal(table.read(), [("a", timestamp_at(0))])


def test_table_distinguishes_replayed_batch_from_lost_checkpoint(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    df = make_df(spark, ROW_SCHEMA, [])
    table.upsert(df, version=5)
    assert table.has_applied(5) and not table.has_applied(6)
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.has_applied(0)
    with pytest.raises(ValueError, match="version 5"):
        table.upsert(df, version=5)


def test_publish_batch_is_atomic_and_idempotent(spark, tmp_path):
    topic = FileTopic(tmp_path)
    df = make_df(spark, "key string", [["a"], ["b"]]).checkpoint()
    with pytest.raises(PySparkException, match="made-up failure"):
        publish_batch(inject_failure(df), topic.sink, 0)
    assert read_published(spark, topic.sink).isEmpty()
    publish_batch(df, topic.sink, 0)
    publish_batch(df, topic.sink, 0)
    assert topic.read() == [{"key": "a"}, {"key": "b"}]


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    records = make_df(
        spark,
        "value binary, partition int, offset bigint, timestamp timestamp",
        [("\u00e9".encode(), 0, 7, timestamp_at(0)), (None, 1, 7, timestamp_at(1))],
    )
    assert_rows_equal(
        to_messages(records),
        [
            (7, None, timestamp_at(0), "\u00e9"),
            (2**48 + 7, None, timestamp_at(1), None),
        ],
    )


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert work_folder(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert work_folder(spark, "job") != work_folder(spark, "job")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 2 numbers"):
        collect_at_most(spark.range(3), 2, "numbers")
