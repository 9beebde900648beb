"""Test physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from truthlag.plans.catalogue import queries
from truthlag.session import settings

OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 999,
}


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    """Return a function that gets a query's final physical plan with auto-broadcast disabled."""

    def get_final_plan(query_name):
        with settings(spark, OPTIONS):
            result = queries()[query_name](spark, odd_dir)
            result.toArrow()
            result.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("feedback_join", 2),
        ("join_bound_sweep", 5),
        ("label_coverage", 5),
        ("corrected_accuracy", 5),
    ],
)
def test_each_topic_is_read_and_parsed_once(plan_of, name, most_shuffles):
    plan = plan_of(name)
    assert plan.count("FileScan") == plan.count("from_json(") == 2
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_label_join_partitions_by_slot_and_prunes_features(plan_of):
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*)\n(.*)", plan_of("feedback_join")
    )
    assert len(exchanges) == 2
    for keys, columns in exchanges:
        assert (
            "_slot" in keys and "features" not in columns and "payload" not in columns
        )


def test_outcomes_are_pruned_filtered_and_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of("metrics_long")
    assert "struct<time_stamp:timestamp,prediction:float,true_label:string>" in plan
    assert "IsNotNull(true_label)" in plan
    assert "partial_count(1)" in plan.rpartition("- Exchange ")[2]
    assert count_shuffles(plan) <= 3


@pytest.mark.parametrize("name", ["metric_maps", "association_metrics"])
def test_per_message_metrics_use_one_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1
