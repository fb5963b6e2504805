"""Check physical plan properties that timings on small inputs would not reveal."""

import re

import pytest
from hotleg.plans import control, scoring, sensors


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job):
        job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def count(node, plan):
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


def test_scoring_prunes_columns_without_shuffle_or_python_udfs(plan_of):
    plan = plan_of(scoring.reading_risk_scores)
    assert len(get_scanned_columns(plan)) == 8
    assert not re.search("Exchange|Python|Arrow", plan)


def test_small_rule_catalogue_avoids_shuffle(plan_of):
    assert "Exchange" not in plan_of(scoring.custom_rule_scores)


def test_recent_events_are_limited_before_shuffle(plan_of):
    assert count("WindowGroupLimit", plan_of(scoring.recent_events)) == 2


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (control.safety_commands_replay, 8),
        (control.safety_action_intervals, 8),
        (sensors.resample_one_second, 5),
    ],
)
def test_small_keys_use_one_shuffle(plan_of, job, columns):
    plan = plan_of(job)
    assert count("Exchange", plan) == 1 and len(get_scanned_columns(plan)) == columns
    assert re.search(r"PushedFilters: .*IsNotNull\(reactor_id\)", plan)


@pytest.mark.parametrize("job", [control.safety_states, sensors.resample_one_second])
def test_hot_keys_are_partitioned_by_slice(plan_of, large_scale_plans, job):
    plan = plan_of(job)
    assert re.search(r"hashpartitioning\(reactor_id#\d+, _slice", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|SortMergeJoin", plan)
