"""Test the safety controller and operator commands against hand-computed sequences."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from hotleg.operators import control
from hotleg.operators.control import sweep_dump_thresholds, build_command_log
from hotleg.plant import DEFAULT_POLICY
from hotleg.session import SLICE_ROWS, session_settings, get_shuffle_partitions
from tests.support import (
    NOMINAL,
    START_EPOCH,
    with_read_counter,
    make_input_df,
    make_reading_rows,
    readings,
    collect_sorted_tuples,
)


def after_warmup(**columns):
    return {name: [NOMINAL[name]] * 15 + values for name, values in columns.items()}


CASES = {
    "nothing is decided in warm-up, and a SCRAM stays": (
        {"flow_pct": [30.0] * 16 + [100.0] * 2},
        ["16 SCRAM COOLING_LOST"],
    ),
    "a dump goes on below its trigger": (
        after_warmup(pressure_mpa=[15.6, 15.0, 14.8, 14.8]),
        ["16 STEAM_DUMP PRESSURE_SURGE", "18 NONE PRESSURE_SAFE"],
    ),
    "the slope reaches back into warm-up": (
        after_warmup(
            radiation_usvh=[0.13] * 3,
            pressure_mpa=[14.9, 15.07, 15.07],
            neutron_flux_pct=[59.0, 59.0, 20.0],
        ),
        ["16 EMERGENCY_BORON LEAK_DETECTED", "18 NONE FLUX_SAFE"],
    ),
    "another trigger replaces a SCRAM": (
        after_warmup(flow_pct=[30.0, 100.0, 100.0], pressure_mpa=[15.07, 15.6, 14.8]),
        [
            "16 SCRAM COOLING_LOST",
            "17 STEAM_DUMP PRESSURE_SURGE",
            "18 NONE PRESSURE_SAFE",
        ],
    ),
    "a trigger overrides its own release": (
        after_warmup(
            pressure_mpa=[12.0, 12.0, 13.0], neutron_flux_pct=[10.0, 10.0, 59.0]
        ),
        ["16 EMERGENCY_BORON LEAK_DETECTED"],
    ),
    "contaminated steam is not dumped": (
        {"pressure_mpa": [18.0] * 17, "radiation_usvh": 0.2},
        [],
    ),
    "NaN triggers nothing": (
        after_warmup(temp_hot_c=[math.nan], pressure_mpa=[math.nan]),
        [],
    ),
    "a slope over a short time counts as zero": (
        after_warmup(pressure_mpa=[15.4])
        | {"ts_epoch": [START_EPOCH + 0.4 * step for step in range(16)]},
        [],
    ),
}

# Pairs of command and expected state after it: (rods, boron, fault, safety, blocked, aborted).
COMMANDS = [
    ({"rods_out": "60", "boron": "-5"}, (60, 0, "NONE", "NONE", False, False)),
    (
        {"safety_system": "SCRAM", "rods_out": "junk"},
        (60, 0, "NONE", "SCRAM", True, False),
    ),
    ({"fault": "LEAK", "boron": "800"}, (60, 0, "LEAK", "SCRAM", True, False)),
    (
        {"safety_system": "NONE", "rods_out": "10", "boron": ""},
        (10, 0, "LEAK", "SCRAM", False, True),
    ),
    (
        {"safety_system": "NONE", "rods_out": "40"},
        (40, 0, "LEAK", "NONE", False, False),
    ),
    (
        {"rods_out": "4,5", "boron": "9", "fault": "NONE"},
        (40, 0, "LEAK", "NONE", False, True),
    ),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        row
        for name, (columns, _) in CASES.items()
        for row in make_reading_rows(reactor_id=name, **columns)
    ]
    return (
        build_command_log(make_input_df(spark, "readings", rows))
        .orderBy("seq")
        .collect()
    )


@pytest.mark.parametrize("case", CASES)
def test_emits_expected_commands(log, case):
    actual = [
        f"{command.seq} {command.action} {command.reason}"
        for command in log
        if command.reactor_id == case
    ]
    assert actual == CASES[case][1]


def make_fluctuating_rows():
    """Build synthetic readings that cross thresholds at random, with gaps and duplicate rows."""
    choices = {
        "pressure_mpa": [
            12.0,
            14.8,
            15.0,
            15.2,
            15.3,
            15.4,
            15.5,
            15.6,
            15.8,
            math.nan,
            math.inf,
        ],
        "radiation_usvh": [0.12] * 5 + [0.13, math.nan],
        "flow_pct": [100.0] * 12 + [30.0, None],
        "neutron_flux_pct": [59.0, 20.0],
        "reactor_id": ["A", "A", "A", "B", "", None],
    }
    rng = random.Random(7)
    rows = make_reading_rows(900)
    current = {}
    for row in rows:
        current |= {
            name: rng.choice(choices[name]) for name in choices if rng.random() < 0.2
        }
        row.update(current)
    return rows + rows[::50]


@pytest.mark.parametrize("slice_rows", [SLICE_ROWS.default, 10])
def test_sweep_counts_match_per_reading_evaluation(spark, slice_rows):
    df = make_input_df(spark, "readings", make_fluctuating_rows())
    pressures = (15.5, 15.3)
    slopes = (0.08, 0.04)
    threshold_pairs = [(pressure, slope) for pressure in pressures for slope in slopes]
    triggers = [
        control.trigger(replace(DEFAULT_POLICY, dump_pressure=p, dump_slope=s))
        for p, s in threshold_pairs
    ]
    steps = control.with_states(
        control.prepare_controller_inputs(df), triggers, DEFAULT_POLICY
    )
    states, expected = steps.rows.collect(), []
    for variant, pair in enumerate(threshold_pairs):
        variant_rows = [row for row in states if row.variant == variant]
        transitions = [row for row in variant_rows if row.state != row.previous_state]
        transition_counts = Counter(row.state for row in transitions)
        command_counts = [
            transition_counts[state]
            for state in ("SCRAM", "STEAM_DUMP", "EMERGENCY_BORON", "NONE")
        ]
        active_count = sum(row.state != "NONE" for row in variant_rows)
        expected.append(
            (
                *pair,
                *command_counts,
                active_count,
                len({row.reactor_id for row in transitions}),
            )
        )
    with session_settings(spark, {SLICE_ROWS.setting: slice_rows}):
        assert collect_sorted_tuples(
            sweep_dump_thresholds(df, pressures, slopes)
        ) == sorted(expected)


def test_sweep_returns_zero_counts_for_empty_input(spark):
    sweep_df = sweep_dump_thresholds(
        make_input_df(spark, "readings", []), [15.5], [0.06]
    )
    assert collect_sorted_tuples(sweep_df) == [(15.5, 0.06, 0, 0, 0, 0, 0, 0)]


def test_sweep_avoids_extra_scan_to_count_hot_key_slices(spark, large_scale_plans):
    read_counter = spark.sparkContext.accumulator(0)
    df = with_read_counter(readings(spark, 200, pressure_mpa=15.6), read_counter)
    assert collect_sorted_tuples(
        sweep_dump_thresholds(df, [15.5], [0.06]), "active_events"
    ) == [(185,)]
    assert read_counter.value <= 3 * 200


def test_sweep_evaluates_thresholds_only_at_change_points(spark, monkeypatch):
    evaluated_seqs = []
    original_with_states = control.with_states

    def spy_with_states(inputs, *args, **kwargs):
        evaluated_seqs.extend(collect_sorted_tuples(inputs.rows, "seq"))
        return original_with_states(inputs, *args, **kwargs)

    monkeypatch.setattr(control, "with_states", spy_with_states)
    df = readings(spark, pressure_mpa=[15.45] * 30 + [15.55] * 30)
    sweep_dump_thresholds(df, [15.3, 15.5, 15.7], [0.04, 0.06])
    assert evaluated_seqs == [(1,), (16,), (31,)]


def test_sweep_over_many_small_keys_scales_partitions_with_one_shuffle(spark, capsys):
    df = readings(spark, reactor_id=[str(i) for i in range(1_000)])
    with session_settings(spark, {SLICE_ROWS.setting: 16}):
        sweep_dump_thresholds(df, [15.5], [0.06]).explain()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(reactor_id#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert int(num_partitions) > get_shuffle_partitions(spark)
