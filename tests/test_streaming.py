"""Tests for streaming stages: late data, restarts and failure handling."""

import time
from datetime import timedelta
from threading import Event

import pytest

from tests.builders import FileTopic, timestamp_at, make_df, label_payload, sample
from truthlag import schemas
from truthlag.config import Sink, Trigger
from truthlag.sources.topics import read_sink_stream, for_each_batch, write_batch
from truthlag.streaming.labels import route_late_labels, find_unlabelled_samples
from truthlag.streaming.running import STATE_PARTITIONS, StageFailure, StageRunner


@pytest.fixture
def topics(tmp_path):
    return [FileTopic(tmp_path / name) for name in ("first", "second", "third")]


@pytest.fixture
def as_job(spark, tmp_path):
    def build_runner(**writers):
        options = {name: {STATE_PARTITIONS: 2} for name in writers}
        return StageRunner(spark, str(tmp_path / "checkpoints"), writers, options)

    return build_runner


def test_lateness_ignores_other_labels_arriving_in_same_minute(
    spark, topics, as_job, tmp_path
):
    on_time_topic, late_topic, _ = topics
    source = Sink("parquet", {"path": str(tmp_path / "labels")})
    late_counts = {}
    writer = route_late_labels(
        read_sink_stream(spark, source),
        on_time_topic.sink,
        late_topic.sink,
        str(tmp_path / "state"),
        report=late_counts.__setitem__,
    )
    for arrivals in (
        [(0, 100), (60, 500)],
        [(61, 60), (62, 59), (120, 459), (121, 460)],
    ):
        rows = [
            (
                arrival_sec,
                1,
                timestamp_at(arrival_sec),
                label_payload("a", "1", timestamp_at(event_sec)),
            )
            for arrival_sec, event_sec in arrivals
        ]
        write_batch(make_df(spark, schemas.MESSAGES_DDL, rows), source)
        as_job(divert=writer).run_once()
    assert sorted(row["message_id"] for row in late_topic.read()) == [62, 120]
    assert sorted(row["message_id"] for row in on_time_topic.read()) == [0, 60, 61, 121]
    assert late_counts == {0: 0, 1: 2}


def test_stage_failure_reports_name_and_stops_other_stages_gracefully(
    spark, topics, as_job
):
    started, finished = Event(), Event()

    def process_batch(batch_df, batch_id):
        started.set()
        time.sleep(2)
        finished.set()

    def fail_batch(batch_df, batch_id):
        started.wait(60)
        raise OSError("made-up failure")

    topics[0].send("anything")
    messages = read_sink_stream(spark, topics[0].sink)
    trigger = Trigger(interval=timedelta(seconds=1))
    job = as_job(
        sound=for_each_batch(messages, process_batch, trigger),
        broken=for_each_batch(messages, fail_batch, trigger),
    )
    with pytest.raises(StageFailure, match="broken"):
        job.run()
    assert finished.is_set() and job.queries["sound"].lastProgress.batchId == 0
    assert spark.streams.active == []
