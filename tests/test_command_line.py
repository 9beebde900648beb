from pathlib import Path

import pytest

from tests.builders import ALCOHOL_MODEL, SAMPLE_FEATURE_VALUES, FileTopic
from truthlag import __main__ as command_line
from truthlag.models.linear import save_model
from truthlag.plans.catalogue import queries
from truthlag.schemas import FEATURES
from truthlag.session import settings
from truthlag.streaming.running import STATE_PARTITIONS

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    with settings(spark, {STATE_PARTITIONS: 2}):
        yield lambda *args: command_line.main([str(arg) for arg in args])


def test_csv_to_published_metrics_end_to_end(spark, run, tmp_path, monkeypatch):
    other_features = ",".join(map(str, SAMPLE_FEATURE_VALUES[1:]))
    lines = [
        ",".join([*FEATURES, "target"]),
        *[f"12,{other_features},1", f"14,{other_features},2"] * 100,
    ]
    (tmp_path / "val.csv").write_text("\n".join(lines))
    save_model(spark, "live", ALCOHOL_MODEL, str(tmp_path / "weights"))
    for env_var, name in (
        ("STORAGE", ""),
        ("DATASET", "val.csv"),
        ("WEIGHTS", "weights"),
    ):
        monkeypatch.setenv(env_var, str(tmp_path / name))

    run("send", EXAMPLES_DIR / "send-files.json")
    run(
        "monitor",
        EXAMPLES_DIR / "monitor-files.json",
        "--close-until",
        "2999-01-01 00:00:00",
    )

    outcomes, matrices, metrics = (
        FileTopic(tmp_path / name).read()
        for name in ("outcomes", "matrices", "metrics")
    )
    rows = (row for message in matrices for row in message["confusion_matrix"].values())
    assert 30 < len(outcomes) == sum(sum(row.values()) for row in rows) < 90
    assert [message["Overall_ACC"] for message in metrics] == [
        {"Overall_ACC": 1}
    ] * len(matrices)


def test_query_command_writes_to_output_path(spark, run, odd_dir, tmp_path):
    run(
        "query",
        "top_confusions",
        odd_dir,
        "--output",
        tmp_path / "out",
        "--format",
        "json",
    )
    assert "error_share" in spark.read.json(str(tmp_path / "out")).columns


def test_list_command_prints_every_query_with_description(run, capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(queries())


def test_invalid_config_exits_at_startup(run, tmp_path, capsys):
    (tmp_path / "empty.json").write_text("{}")
    with pytest.raises(SystemExit):
        run("backfill", tmp_path / "empty.json")
    assert "lacks settings: model" in capsys.readouterr().err
