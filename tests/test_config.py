import json
from datetime import timedelta
from pathlib import Path

import pytest

from truthlag import config
from truthlag.config import ConfigError, MonitorConfig, Trigger

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"

# Dummy endpoints; the tests never connect to them.
PLACEHOLDER_VALUES = {
    "STORAGE": "s3a://bucket.invalid",
    "BROKERS": "broker.invalid:9092",
}


def config_with_override(path, value):
    raw_config = json.loads((EXAMPLES_DIR / "monitor-files.json").read_text())
    *parent_keys, leaf_key = path.split(".")
    section = raw_config
    for key in parent_keys:
        section = (
            section["levels"][0][key] if key in ("merge", "metrics") else section[key]
        )
    if value is None:
        del section[leaf_key]
    else:
        section[leaf_key] = value
    return raw_config


def test_omitted_settings_use_defaults():
    settings = config.load(
        MonitorConfig,
        EXAMPLES_DIR / "monitor-files.json",
        PLACEHOLDER_VALUES | {"WEIGHTS": ""},
    )
    (level,) = settings.levels
    stages = settings.outcomes, settings.matrices, level.merge, level.metrics
    assert [stage.trigger.interval.seconds for stage in stages] == [10, 60, 70, 70]
    assert settings.samples.lateness.allowance == timedelta(seconds=40)
    assert level.merge.lateness.allowance == timedelta(0)
    assert (settings.matrices.window.seconds, level.merge.window.seconds) == (60, 300)
    assert settings.join.bound == timedelta(seconds=10)


def test_trigger_parses_from_duration_or_kind():
    for raw_trigger, expected in (
        ("5 seconds", Trigger("processing_time", timedelta(seconds=5))),
        ({"kind": "available_now"}, Trigger("available_now")),
    ):
        settings = config.parse(
            MonitorConfig, config_with_override("outcomes.trigger", raw_trigger)
        )
        assert settings.outcomes.trigger == expected


def test_level_window_must_be_multiple_of_previous_window():
    raw_config = config_with_override("merge.window", "5 minutes")
    raw_config["levels"] += config_with_override("merge.window", "12 minutes")["levels"]
    with pytest.raises(ConfigError, match="multiple"):
        config.parse(MonitorConfig, raw_config)


def test_kafka_sink_as_source_starts_from_earliest_offsets():
    settings = config.load(
        MonitorConfig, EXAMPLES_DIR / "monitor-kafka.json", PLACEHOLDER_VALUES
    )
    assert settings.samples.source.options["startingOffsets"] == "latest"
    assert settings.outcomes.sink.as_source().options == {
        "kafka.bootstrap.servers": PLACEHOLDER_VALUES["BROKERS"],
        "subscribe": "outcomes",
        "startingOffsets": "earliest",
    }


def test_variables_are_required_and_allow_special_characters():
    config_path = EXAMPLES_DIR / "monitor-kafka.json"
    with pytest.raises(ConfigError, match="BROKERS"):
        config.load(MonitorConfig, config_path, {"STORAGE": "here"})
    settings = config.load(
        MonitorConfig, config_path, PLACEHOLDER_VALUES | {"STORAGE": 'a"b\\c'}
    )
    assert settings.checkpoints == 'a"b\\c/checkpoints'


@pytest.mark.parametrize(
    ("path", "value", "message"),
    [
        ("checkpoints", None, "lacks settings: checkpoints"),
        ("matrices.ledger", None, "config.matrices lacks settings: ledger"),
        ("merge.widow", "5 minutes", "unknown settings: widow"),
        ("merge.window", "90 seconds", "multiple"),
        ("merge.window", "None", "not a duration"),
        ("merge.trigger", 70, "not a duration"),
        ("merge.trigger", {"kind": "hourly"}, "unknown trigger kind 'hourly'"),
        ("merge.trigger", {"kind": "processing_time"}, "needs an interval"),
        ("merge.output_mode", "replace", "unknown output mode 'replace'"),
        ("levels", [], "at least one level"),
        ("features", ["width", "id"], "distinct names"),
        ("metrics.names", ["ACC", "Accuracy"], "unknown metrics: Accuracy"),
        ("metrics.names", "ACC", "must be of type list"),
        ("metrics.sink.options", {}, "needs the option 'path'"),
        ("metrics.sink.format", "kafka", "needs the option 'topic'"),
        ("model.file", "model.pkl", "exactly one"),
        ("session.remote", "sc://cluster.invalid", "not a remote session"),
    ],
)
def test_invalid_config_raises_descriptive_error(path, value, message):
    with pytest.raises(ConfigError, match=message):
        config.parse(MonitorConfig, config_with_override(path, value))
