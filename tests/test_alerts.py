"""Alert feed tests on short sequences with hand-computed results. Each case uses its own reactor."""

import math
from dataclasses import replace

import pytest
from hotleg.plant import AlertCooldown
from tests.support import START_EPOCH, readings


def ramp(start, step, count):
    return [start + step * i for i in range(count)]


BOTH_STABLE = ["5 PRESS_STABLE", "5 TEMP_STABLE"]
CASES = {
    "a band is entered once": ({"pressure_mpa": [15.07] * 8}, BOTH_STABLE),
    "a value on the limit breaches it": (
        {"pressure_mpa": [13.0] * 8},
        ["1 BREACH_ALERT", "4 BREACH_ALERT", "7 BREACH_ALERT"],
    ),
    "a fast fall": (
        {"pressure_mpa": ramp(15.0, -0.1, 12)},
        ["5 PRESS_WARN RAPID 16.0", "5 TEMP_STABLE", "10 PRESS_WARN RAPID 11.0"],
    ),
    "a slow fall": (
        {"pressure_mpa": ramp(14.5, -0.02, 6)},
        ["5 PRESS_WARN CREEPING 71.0", "5 TEMP_STABLE"],
    ),
    "a fast fall far from the limit": (
        {"pressure_mpa": ramp(15.22, -0.055, 5)},
        ["5 TEMP_STABLE"],
    ),
    "heating": (
        {"temp_hot_c": ramp(310.0, 0.5, 6)},
        ["5 PRESS_STABLE", "5 TEMP_WARN RAPID 16.0"],
    ),
    "cooling never warns": ({"temp_hot_c": ramp(300.0, -2.0, 6)}, ["5 PRESS_STABLE"]),
    "slow recovery from below": (
        {"pressure_mpa": ramp(14.0, 0.05, 5)},
        ["5 TEMP_STABLE"],
    ),
    "slow recovery from above": (
        {"pressure_mpa": ramp(16.0, -0.05, 5)},
        ["5 PRESS_OK", "5 TEMP_STABLE"],
    ),
    "a breach does not leave the band": (
        {"pressure_mpa": [15.07] * 5 + [12.0, 15.07, 15.02, 15.12]},
        [*BOTH_STABLE, "6 BREACH_ALERT", "9 PRESS_STABLE"],
    ),
    "NaN leaves the band": (
        {"pressure_mpa": [15.07] * 5 + [math.nan, 15.07]},
        [*BOTH_STABLE, "7 PRESS_STABLE"],
    ),
    "a stalled clock": ({"ts_epoch": [START_EPOCH] * 6}, []),
    "a late breach is muted": (
        {
            "temp_hot_c": 320.0,
            "ts_epoch": [
                START_EPOCH,
                START_EPOCH - 60,
                START_EPOCH + 2.9,
                START_EPOCH + 3,
            ],
        },
        ["1 BREACH_ALERT", "4 BREACH_ALERT"],
    ),
    "the clock starts at zero": (
        {"temp_hot_c": 320.0, "ts_epoch": [1.0, 2.0, 3.0]},
        ["3 BREACH_ALERT"],
    ),
}


def test_cooldown_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        AlertCooldown(warning_s=0)
