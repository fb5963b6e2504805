"""Tests for risk scoring and score statistics against hand-calculated expected values."""

import json
import math

import pytest
from pyspark.sql.functions import col

from hotleg.operators import score_stats, scoring
from hotleg.plans import scoring as jobs
from hotleg.plans import scoring_sql
from hotleg.plant import DEFAULT_RULES, Rule
from hotleg.schema import SCORED_SENSORS
from tests.support import (
    assert_same_rows,
    make_input_df,
    readings,
    run_sql,
    collect_sorted_tuples,
)

# Normal operation, a leak, a pump failure and a blackout.
SCENARIOS = {
    "pressure_mpa": [15.1, 11.5, 15.1, 15.1],
    "temp_hot_c": [305.0, 310.0, 335.0, 360.0],
    "flow_pct": [100.0, 95.0, 25.0, 5.0],
    "radiation_usvh": [0.12, 0.45, 0.13, 0.8],
    "power_mwe": [600.0, 600.0, 600.0, 0.0],
}
BOUNDARY_SCORES = {
    "pressure_mpa": {
        12.999: 40,
        13.0: 15,
        14.499: 15,
        14.5: 0,
        15.5: 0,
        15.501: 10,
        17.0: 10,
        17.001: 40,
    },
    "temp_hot_c": {320.0: 0, 320.01: 20, 340.0: 20, 340.01: 45, math.inf: 45},
    "neutron_flux_pct": {85.0: 0, 85.001: 10, 95.0: 10, 95.001: 30},
    "flow_pct": {39.99: 45, 40.0: 20, 69.99: 20, 70.0: 0},
    "radiation_usvh": {0.2: 0, 0.2001: 15, 0.5: 15, 0.5001: 35},
    "power_mwe": {9.99: 30, 10.0: 0},
}


def test_known_scenarios(spark):
    scored_df = scoring.score_events(readings(spark, **SCENARIOS))
    assert collect_sorted_tuples(
        scored_df, "score", "risk_level", "triggered_rules"
    ) == [
        (0, "LOW", ""),
        (55, "HIGH", "PRESSURE_CRITICAL_LOW,RADIATION_ELEVATED"),
        (65, "HIGH", "TEMP_WARN_HIGH,FLOW_CRITICAL_LOW"),
        (
            155,
            "CRITICAL",
            "TEMP_CRITICAL_HIGH,FLOW_CRITICAL_LOW,RADIATION_CRITICAL,POWER_ZERO",
        ),
    ]


@pytest.mark.parametrize("sensor", BOUNDARY_SCORES)
def test_rule_threshold_boundaries(spark, sensor):
    cases = BOUNDARY_SCORES[sensor] | {None: 0, math.nan: 0}
    scored_df = scoring.score_events(readings(spark, **{sensor: list(cases)}))
    assert [
        score for _, score in collect_sorted_tuples(scored_df, "seq", "score")
    ] == list(cases.values())


def test_risk_level_upper_bounds_are_inclusive(spark):
    scores_df = spark.createDataFrame(
        [(score,) for score in (-5, 20, 21, 40, 41, 70, 71)], "score int"
    )
    levels = [
        level for (level,) in scores_df.select(scoring.risk_level("score")).collect()
    ]
    assert levels == ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL"]


def test_missing_sensors_trigger_no_rules_and_get_defaults(spark):
    events_df = spark.createDataFrame([(12.0,)], "pressure_mpa double")
    assert collect_sorted_tuples(scoring.score_events(events_df), "score") == [(40,)]
    assert collect_sorted_tuples(
        scoring.fill_defaults(events_df), "pressure_mpa", "flow_pct", "defaults_used"
    ) == [(12.0, 100.0, 5)]


def test_custom_rules_accept_sql_or_column_expressions(spark):
    rules = [
        Rule("WIDE_SPREAD", "temp_hot_c - `temp_cold_c` > 30", 45),
        Rule("OFFLINE", col("status") == "MAINTENANCE", -5),
    ]
    events_df = readings(
        spark, temp_hot_c=[320.0, math.nan, 305.0], status=[None, None, "MAINTENANCE"]
    )
    assert collect_sorted_tuples(
        scoring.score_events(events_df, rules), "seq", "score", "is_alert"
    ) == [
        (1, 45, True),
        (2, 0, False),
        (3, -5, False),
    ]
    flags = collect_sorted_tuples(
        scoring.evaluate_rules(events_df, rules),
        "seq",
        "fired.WIDE_SPREAD",
        "fired.OFFLINE",
    )
    assert flags == [(1, True, False), (2, False, False), (3, False, True)]


def test_large_rule_set_supports_filtering_and_aggregation(spark):
    rules = [
        Rule(f"ABOVE_{threshold}", f"temp_hot_c > {threshold}", 1)
        for threshold in range(300, 360)
    ]
    events_df = readings(spark, temp_hot_c=[305.5, 350.5]).repartition(2)
    alerts_df = scoring.score_events(events_df, rules).where("is_alert")
    assert collect_sorted_tuples(
        alerts_df.groupBy("score", "triggered_rules").count(), "score"
    ) == [(51,)]
    rule_counts_df = score_stats.compute_score_counters(events_df, rules).where(
        "section = 'rule'"
    )
    assert collect_sorted_tuples(rule_counts_df, "amount") == [(1,)] * 45 + [(2,)] * 6


def test_reading_scores_match_sql_with_one_description_per_rule(spark, odd_dir):
    scored_df = jobs.reading_risk_scores(spark, odd_dir)
    assert_same_rows(
        scored_df.drop("details"), run_sql(scoring_sql.READING_SCORES, odd_dir)
    )
    descriptions = {"": ""} | {rule.id: rule.description for rule in DEFAULT_RULES}
    for rule_ids, details in (
        scored_df.select("triggered_rules", "details").distinct().collect()
    ):
        assert details.split("|") == [
            descriptions[rule] for rule in rule_ids.split(",")
        ]


def test_defaults_do_not_change_scores(spark, odd_dir):
    payloads_df = jobs.scoring_payloads(spark, odd_dir).select("seq", *SCORED_SENSORS)
    assert_same_rows(
        scoring.score_events(payloads_df).select("seq", "score"),
        jobs.reading_risk_scores(spark, odd_dir).select("seq", "score"),
    )


def test_score_requests_handles_reactor_id_and_json_edge_cases(spark):
    # Synthetic request payloads; the last one is malformed.
    payloads = [
        "{}",
        '{"reactor_id": null}',
        '{"reactor_id": 7}',
        '{"flow_pct": 5, "flow_pct": "5"}',
        '{"flow_pct": 5} x',
    ]
    requests_df = make_input_df(
        spark,
        "score_requests",
        [{"request_id": n, "payload": payload} for n, payload in enumerate(payloads)],
    )
    scored_df = scoring.score_requests(requests_df)
    assert collect_sorted_tuples(
        scored_df, "request_id", "accepted", "reactor_id", "score"
    ) == [
        (0, True, "UNKNOWN", 0),
        (1, True, None, 0),
        (2, True, "7", 0),
        (3, True, "UNKNOWN", 0),
        (4, False, None, None),
    ]


def build_report(events_df):
    history_df = scoring.select_score_history(scoring.score_events(events_df))
    return json.loads(
        score_stats.report_to_json(score_stats.build_stats_report(history_df))
        .first()
        .document
    )


def test_report_breaks_ties_by_first_occurrence(spark):
    report = build_report(readings(spark, **SCENARIOS))
    assert [
        report[name] for name in ("total_events", "avg_score", "min_score", "max_score")
    ] == [4, 68.75, 0, 155]
    assert report["risk_distribution"] == {
        "LOW": 1,
        "MEDIUM": 0,
        "HIGH": 2,
        "CRITICAL": 1,
    }
    assert [tuple(entry.values()) for entry in report["top_triggered_rules"]] == [
        ("FLOW_CRITICAL_LOW", 2),
        ("PRESSURE_CRITICAL_LOW", 1),
        ("RADIATION_ELEVATED", 1),
        ("TEMP_WARN_HIGH", 1),
        ("TEMP_CRITICAL_HIGH", 1),
        ("RADIATION_CRITICAL", 1),
        ("POWER_ZERO", 1),
    ]
    assert [len(event["triggered_rules"]) for event in report["recent_events"]] == [
        0,
        2,
        2,
        4,
    ]


def test_report_handles_empty_history(spark):
    assert build_report(make_input_df(spark, "readings", [])) == {
        "total_events": 0,
        "message": score_stats.EMPTY_HISTORY_MESSAGE,
    }


def test_sql_rule_nan_guard_is_case_insensitive_and_preserves_literals(spark):
    rules = [
        Rule("LOUD", "PRESSURE_MPA > 17", 1),
        Rule("TEXT", "status = 'pressure_mpa stuck'", 2),
    ]
    events_df = readings(
        spark, pressure_mpa=[math.nan, 18.0], status=["pressure_mpa stuck", "fine"]
    )
    first, second = scoring.score_events(events_df, rules).orderBy("seq").collect()
    assert (first.triggered_rules, second.triggered_rules) == ("TEXT", "LOUD")
    assert math.isnan(first.pressure_mpa)


def test_response_rules_and_details_stay_aligned(spark):
    rules = [
        Rule("A", "true", 1),
        Rule("B", "true", 1, "about B | C"),
        Rule("D", "false", 1),
    ]
    response = scoring.build_score_responses(
        scoring.score_events(readings(spark, 1), rules)
    ).first()
    assert (response.triggered_rules, response.details) == (
        ["A", "B"],
        ["", "about B | C"],
    )


def test_score_requests_rejects_json_injection(spark):
    # Synthetic payload that starts as valid JSON, then tries to close the parser's wrapper object.
    injection_request = {
        "request_id": 1,
        "payload": '{"pressure_mpa":12},null],"_closed":true} not json',
    }
    assert (
        not scoring.score_requests(
            make_input_df(spark, "score_requests", [injection_request])
        )
        .first()
        .accepted
    )
