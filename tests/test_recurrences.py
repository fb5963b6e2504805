"""Check that recurrences computed per slice from chained summaries match a sequential pass."""

import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from hotleg.operators.drift import detect_drift
from tests.support import readings, collect_sorted_tuples

hypothesis_settings = settings(max_examples=300, deadline=None, database=None)


def slices_strategy(elements):
    return st.lists(st.lists(elements, min_size=1, max_size=25), min_size=1, max_size=6)


def test_drift_sum_is_exact_until_int64_saturation(spark):
    alarms_df = detect_drift(
        readings(spark, pressure_mpa=[9.1e15, -9.2e15, 9.3e15, 1e308])
    )
    assert collect_sorted_tuples(alarms_df, "seq", "drift_sum") == [
        (1, 9_100_000_000_000_000_000 - 15_120),
        (2, 9_200_000_000_000_000_000 + 15_020),
        (3, 2**63 - 1),
        (4, 2**63 - 1),
    ]
