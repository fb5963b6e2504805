"""CUSUM detection of sustained drift that is too slow to trigger slope warnings."""

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hotleg.functions.numbers import clamp, is_finite
from hotleg.operators.recurrence import State, Summary, run_recurrence
from hotleg.operators.timeline import build_timeline
from hotleg.plant import PRESSURE_SIGNAL, Signal
from hotleg.schema import REACTOR, SEQ, TIME

_FIXED_POINT_SCALE = 1000
_MAX_SUM = 2**63 - 1
_SIGNS = {"UP": 1, "DOWN": -1}


def detect_drift(
    readings: DataFrame, signal: Signal = PRESSURE_SIGNAL, threshold: int = 5000
) -> DataFrame:
    """Detect drift with a two-sided CUSUM per reactor, in thousandths of the signal's unit.

    The two sums accumulate deviations above and below the stable band and are floored at 0. When
    either exceeds ``threshold``, the reading raises an alarm and both reset. Sums are exact, but
    the reported value is capped at the maximum bigint.
    """
    scaled_value = F.round(
        clamp(col(signal.sensor) * float(_FIXED_POINT_SCALE), 2.0 * _MAX_SUM)
    )
    series = build_timeline(
        readings.where(is_finite(signal.sensor)), scaled_value.alias("level")
    )
    slack = round(signal.margin * _FIXED_POINT_SCALE)
    centre = round(signal.target * _FIXED_POINT_SCALE)
    alarms = run_recurrence(series, CusumRecurrence(slack, threshold, centre))
    return alarms.rows.select(SEQ, REACTOR, TIME, "direction", "drift_sum")


@dataclass(frozen=True)
class CusumRecurrence:
    """A CUSUM recurrence whose state holds the upward and downward sums."""

    slack: int
    threshold: int
    centre: int = 0

    initial = [0.0, 0.0]
    added_columns = "direction string, drift_sum bigint"

    def run(self, rows: pa.RecordBatch, state: State) -> tuple[pa.RecordBatch, State]:
        """Return the rows that raise an alarm and the updated state."""
        up, down = map(int, state)
        slack, threshold = self.slack, self.threshold
        alarm_indices, directions, sums = [], [], []
        for index, level in enumerate(rows["level"].to_numpy().tolist()):
            deviation = int(level) - self.centre
            up = max(0, up + deviation - slack)
            down = max(0, down - deviation - slack)
            if up > threshold or down > threshold:
                alarm_indices.append(index)
                directions.append("UP" if up > threshold else "DOWN")
                sums.append(min(max(up, down), _MAX_SUM))
                up = down = 0
        alarms = rows.take(pa.array(alarm_indices, pa.int64()))
        alarms = alarms.append_column("direction", pa.array(directions, pa.string()))
        return alarms.append_column("drift_sum", pa.array(sums, pa.int64())), [up, down]

    def summarise(
        self, rows: pa.RecordBatch, previous_summary: Summary | None
    ) -> Summary:
        """Summarise the batch's possible first-alarm indices and the final sums for each.

        The incoming state matters only until the first alarm, which occurs either where it would
        from a zero state or earlier, at a new peak of the batch's own cumulative sum. Index ``i``
        is the position after the ``i``-th row; one past the last index is the "no alarm" sentinel.
        """
        # A deviation this large raises an alarm or zeroes the opposite sum regardless of state.
        clip_limit = self.threshold + self.slack + 1
        deviations = (
            (rows["level"].to_numpy() - self.centre)
            .clip(-clip_limit, clip_limit)
            .astype(int)
        )
        cumsums = {
            direction: np.append(0, np.cumsum(sign * deviations - self.slack))
            for direction, sign in _SIGNS.items()
        }
        no_alarm_index = len(deviations) + 1
        next_rise = np.minimum(
            *[_find_next_rise(cumsum, self.threshold) for cumsum in cumsums.values()]
        )
        next_alarm = _suffix_minimum(next_rise)
        last_alarm = _resolve_pointer_chains(
            np.where(
                next_alarm == no_alarm_index, np.arange(no_alarm_index), next_alarm
            )
        )

        summary = {"never": [no_alarm_index]}
        for direction, cumsum in cumsums.items():
            running_max = np.maximum.accumulate(cumsum[: next_alarm[0]])
            peaks, peak_indices = np.unique(running_max, return_index=True)
            summary[f"{direction} peaks"] = peaks
            summary[f"{direction} places"] = np.append(peak_indices, next_alarm[0])
            summary[f"{direction} total"] = cumsum[-1:]
        summary["first alarms"] = np.union1d(
            summary["UP places"], summary["DOWN places"]
        )
        # If no alarm fires, use the start of the batch as the last reset.
        reset_indices = np.append(last_alarm, 0)[summary["first alarms"]]
        for direction, cumsum in cumsums.items():
            summary[f"{direction} at end"] = (
                cumsum[-1] - _suffix_minimum(cumsum)[reset_indices]
            )
        return {name: list(map(float, values)) for name, values in summary.items()}

    def exits(self, summary: Summary) -> list[State]:
        """Return the possible final states, or an empty list if the incoming sums may carry over.

        An alarm or a large enough decline within the batch clears the incoming sums.
        """
        may_have_no_alarm = summary["never"][0] in summary["first alarms"]
        may_carry_over = any(
            summary[f"{direction} total"][0] > -self.threshold for direction in _SIGNS
        )
        if may_have_no_alarm and may_carry_over:
            return []
        return list(
            map(list, zip(*(summary[f"{direction} at end"] for direction in _SIGNS)))
        )

    def advance(self, summary: Summary, state: State) -> State:
        """Return the batch's final sums. The incoming sums may carry over if no alarm fires."""
        first_alarm = no_alarm_index = summary["never"][0]
        for direction, incoming_sum in zip(_SIGNS, state):
            peaks_within_threshold = bisect_right(
                summary[f"{direction} peaks"], self.threshold - incoming_sum
            )
            first_alarm = min(
                first_alarm, summary[f"{direction} places"][peaks_within_threshold]
            )
        case_index = summary["first alarms"].index(first_alarm)
        sums = []
        for direction, incoming_sum in zip(_SIGNS, state):
            carried_sum = (
                incoming_sum + summary[f"{direction} total"][0]
                if first_alarm == no_alarm_index
                else 0.0
            )
            sums.append(max(carried_sum, summary[f"{direction} at end"][case_index]))
        return sums


def _suffix_minimum(values: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(values[::-1])[::-1]


def _resolve_pointer_chains(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its terminal index using pointer doubling."""
    while not np.array_equal(doubled := pointers[pointers], pointers):
        pointers = doubled
    return pointers


def _find_next_rise(values: np.ndarray, threshold: int) -> np.ndarray:
    """For each value, find the index of the next one that exceeds it by more than ``threshold``.

    The index is ``len(values)`` if there is none. The search is vectorised and skips aligned blocks
    whose maximum is too low, first in increasing and then in decreasing block size.
    """
    padding = 2 ** len(values).bit_length() - len(values)
    max_tree = [np.append(values, np.full(padding, np.iinfo(np.int64).max))]
    while len(max_tree[-1]) > 1:
        max_tree.append(np.maximum(max_tree[-1][::2], max_tree[-1][1::2]))
    indices = np.arange(1, len(values) + 1)
    bounds = values + threshold
    for level, block_maxima in enumerate(max_tree):
        blocks = indices >> level
        indices += ((blocks & 1) & (block_maxima[blocks] <= bounds)) << level
    for level, block_maxima in reversed(list(enumerate(max_tree))):
        indices += (block_maxima[indices >> level] <= bounds).astype(np.int64) << level
    return indices
