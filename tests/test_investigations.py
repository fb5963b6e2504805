"""Test detection of known phases and root causes in synthetic data."""

import random

import pytest

from hotleg.operators.phases import segment_phases
from tests.support import (
    START_EPOCH,
    readings,
    collect_sorted_tuples,
)


def add_noise(values, size):
    rng = random.Random(len(values))
    return [value + rng.gauss(0, size) for value in values]


def assert_phases(spark, pressures, expected, step_s=1):
    """Assert that phases occur in order, each within two readings of its expected start."""
    timestamps = [START_EPOCH + step_s * i for i in range(len(pressures))]
    segments_df = segment_phases(
        readings(spark, pressure_mpa=add_noise(pressures, 0.004), ts_epoch=timestamps)
    )
    assert collect_sorted_tuples(
        segments_df, "first_seq", "phase", "leading_sensor"
    ) == [
        (
            pytest.approx(first_seq, abs=2),
            phase,
            None if phase == "STEADY" else "pressure_mpa",
        )
        for first_seq, phase in expected
    ]


def test_detects_synthetic_phases(spark):
    ramp_up, ramp_down = (
        [start + step * second for second in range(40)]
        for start, step in ((15.0, 0.02), (15.8, -0.02))
    )
    oscillation = [15.0 + 0.3 * (-1) ** second for second in range(30)]
    pressures = [
        *[15.0] * 105,
        *ramp_up,
        *ramp_down,
        *[15.0] * 60,
        *oscillation,
        *[15.0] * 80,
        *[16.0] * 60,
    ]
    expected = [(1, "STEADY"), (107, "RAMPING"), (147, "RAMPING"), (186, "STEADY")]
    expected += [
        (246, "DISTURBED"),
        (276, "STEADY"),
        (356, "DISTURBED"),
        (357, "STEADY"),
    ]
    assert_phases(spark, pressures, expected)


@pytest.mark.parametrize("step_s", [1, 3, 4])
def test_detects_single_ramp_across_sampling_intervals(spark, step_s):
    pressures = [*[15.0] * 67, *(15.0 - 0.1 * i for i in range(1, 81))]
    assert_phases(spark, pressures, [(1, "STEADY"), (68, "RAMPING")], step_s)


def test_short_segments_are_not_classified_as_steady(spark):
    seconds = [*range(100), 200, 201, 202, 300]
    df = readings(
        spark,
        ts_epoch=[START_EPOCH + second for second in seconds],
        temp_hot_c=[*add_noise([305.4] * 100, 0.05), 334.0, 338.0, 342.0, 305.4],
    )
    phases = collect_sorted_tuples(segment_phases(df), "first_seq", "phase")
    assert phases == [(1, "STEADY"), (101, "RAMPING"), (104, "UNKNOWN")]
