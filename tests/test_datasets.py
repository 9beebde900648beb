import json
from datetime import UTC, datetime

from tests.builders import FileTopic, timestamp_at, make_df
from tests.compare import to_pandas, assert_rows_equal, collect_rows, select
from truthlag.config import Faults
from truthlag.jobs.intake import send_dataset
from truthlag.operators.datasets import parse_dataset_rows, split_into_messages
from truthlag.plans.datasets import dataset_to_messages
from truthlag.schemas import DATASET_LINES_DDL, FEATURES
from truthlag.session import settings
from truthlag.sources.lines import read_lines


def make_lines_df(spark, *files):
    rows = (
        (file_id, line_no, "val", text)
        for file_id, texts in enumerate(files)
        for line_no, text in enumerate(texts, 1)
    )
    return make_df(spark, DATASET_LINES_DDL, rows)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {"train": [f"line {i}" for i in range(3000)], "val": ["first", "", "last"]}
    for folder, texts in files.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "data.csv").write_text("\r\n".join(texts))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        lines = read_lines(spark, str(tmp_path))
    expected = [
        (line_no, folder, text)
        for folder, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    assert_rows_equal(lines.drop("file_id"), expected)
    assert lines.select("file_id").distinct().count() == 2


def test_parses_with_per_file_header_and_custom_separator(spark):
    lines = make_lines_df(
        spark, ["Alcohol|target", "1,5|a"], ["target|id|Alcohol", "b|x|2", "|y"]
    )
    assert_rows_equal(
        parse_dataset_rows(lines, separator="|").selectExpr(
            "id", "features[0]", "target"
        ),
        [(None, "1,5", "a"), ("x", "2", "b"), ("y", None, None)],
    )


def test_messages_match_source_line_and_share_id_and_timestamp(spark, odd_dir):
    labelled = select(
        odd_dir,
        """SELECT * FROM data_lines WHERE file_id IN (
               SELECT file_id FROM dataset_lines WHERE line_no = 1 AND line_text LIKE '%target%'
           )""",
    )
    result = to_pandas(dataset_to_messages(spark, odd_dir))
    lines = result.merge(labelled, on=["file_id", "line_no"])
    assert len(lines) == len(result) == len(labelled)
    generated_ids = []
    for line in lines.itertuples():
        sample, label = json.loads(line.sample_payload), json.loads(line.label_payload)
        assert [sample.get(feature) for feature in FEATURES] == line.texts
        assert "target" not in sample and (line.own_id, line.true_label) == (
            line.id,
            line.target,
        )
        shared_fields = {
            "id": line.id or sample["id"],
            "time_stamp": sample["time_stamp"],
        }
        assert label == {**shared_fields, "true_label": line.target} and all(
            shared_fields.values()
        )
        generated_ids += [] if line.id else [sample["id"]]
    assert len(set(generated_ids)) == len(generated_ids) > 0


def test_send_dataset_writes_both_topics_and_reports_unlabelled_files(spark, tmp_path):
    lines = make_lines_df(
        spark, ["Hue,target,id,Hue,time_stamp", "0,2,a,1.5,then"], ["Hue", "1"]
    )
    samples, labels, skipped = (
        FileTopic(tmp_path / name) for name in ("samples", "labels", "skipped")
    )
    send_dataset(lines, samples.sink, labels.sink, skipped.sink)
    assert samples.read() == [{"id": "a", "time_stamp": "then", "Hue": "1.5"}]
    assert labels.read() == [{"id": "a", "time_stamp": "then", "true_label": "2"}]
    assert skipped.read() == [{"file_id": 1, "header": "Hue"}]


def test_fault_injection_nulls_fields_and_skews_clocks_independently(spark):
    lines = make_lines_df(spark, ["Hue,target", *["1.5,2"] * 600])
    now = timestamp_at(0).replace(tzinfo=UTC)
    messages = split_into_messages(
        lines, faults=Faults(loss=0.25, skew_seconds=2), now=now
    )
    pairs = [tuple(map(json.loads, row[-2:])) for row in collect_rows(messages)]
    clock_skews = {
        tuple(
            (datetime.fromisoformat(payload["time_stamp"]) - now).total_seconds()
            for payload in pair
        )
        for pair in pairs
    }
    assert clock_skews == {
        (sample_skew, label_skew)
        for sample_skew in range(-2, 2)
        for label_skew in range(-2, 2)
    }
    assert 100 < sum(sample["Hue"] is None for sample, _ in pairs) < 200
    assert 100 < sum(label["true_label"] is None for _, label in pairs) < 200
