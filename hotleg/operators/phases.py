"""Segment each reactor's history into steady, ramping and disturbed phases.

Each reading is classified from a window of neighboring readings, normalized by its reactor's noise
level. The window is row-based rather than time-based, so all sampling rates are treated alike and
a phase can begin at any reading.
"""

from collections.abc import Sequence
from itertools import accumulate, chain, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hotleg.functions.columns import any_of, first_match, is_true, alias_columns, sum_of
from hotleg.functions.numbers import finite_or_null
from hotleg.operators.joins import lookup_join
from hotleg.operators.series import Series, max_fold, latest, min_fold, total
from hotleg.operators.timeline import build_timeline
from hotleg.schema import (
    FLOW,
    FLUX,
    PRESSURE,
    REACTOR,
    SENSOR_RESOLUTIONS,
    SEQ,
    TEMPERATURE,
    TIME,
)
from hotleg.session import CODEGEN_SETTINGS, session_settings
from hotleg.sources.storage import staged

# The bend is at most 0.2 of the local range where a ramp starts or reverses, but 0.5 at a step.
_CORNER_RATIO = 0.35
# A ramp continues until its activity falls below this fraction of the start threshold.
_HYSTERESIS = 0.6
# Ratio of the standard deviation of Gaussian noise to the geometric mean of the bends it causes.
_BEND_TO_NOISE_FACTOR = 1.5
_SHAPE_FEATURES = ("activity", "move", "bend")


def segment_phases(
    readings: DataFrame,
    sensors: Sequence[str] = (PRESSURE, TEMPERATURE, FLUX, FLOW),
    radius: int = 5,
    sensitivity: float = 7.0,
    max_gap_s: float = 30.0,
) -> DataFrame:
    """Return one row per phase segment of each reactor, with the segment's dominant sensor.

    A reading is DISTURBED if a sensor deviates from the linear interpolation of its two neighbors
    by more than ``sensitivity`` times its noise, as at a spike or step. Otherwise it is RAMPING if
    a sensor changes by that much over the ``radius`` readings on each side, and STEADY if none
    does. A reading with nothing to compare against inherits the previous phase, or is UNKNOWN if
    there is none. A new segment starts at a phase change, at a ramp reversal, or after a gap.
    """
    features = _normalize_by_noise(
        _compute_shape_features(readings, sensors, radius, max_gap_s), sensors
    )
    phase = first_match(
        [
            (col("is_disturbed"), "DISTURBED"),
            ((col("trend") == "UNKNOWN") & col("is_comparable"), "STEADY"),
        ],
        col("trend"),
    )
    classified = _classify_readings(features, sensors, sensitivity)
    labeled = classified.running(trend=latest("own_trend")).with_columns(phase=phase)
    segments = labeled.preceding(
        last_phase=latest("phase"), last_moves=latest("moves")
    ).runs(
        ~_is_same_segment(len(sensors)),
        ["phase"],
        first_seq=min_fold(SEQ),
        end_epoch=max_fold(TIME),
        events=total(lit(1)),
        leader=max_fold(
            when(col("phase").isin("RAMPING", "DISTURBED"), col("own_leader"))
        ),
    )
    span_cols = ("first_seq", REACTOR, col(TIME).alias("start_epoch"), "end_epoch")
    return segments.rows.select(
        *span_cols, "phase", "events", "leader.leading_sensor", "leader.strength"
    )


def _compute_shape_features(
    readings: DataFrame, sensors: Sequence[str], radius: int, max_gap_s: float
) -> Series:
    """Compute each sensor's :func:`_shape_feature_columns` for every reading.

    ``opens`` flags the first reading of each gap-free run.
    """
    side_suffixes = [
        [f"{side}_{offset}" for offset in range(1, radius + 1)]
        for side in ("back", "ahead")
    ]
    fields = (TIME, *sensors)

    def build_neighbor_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{field}_{suffix}": shift_fn(field, offset).over(window)
            for suffixes, shift_fn in zip(side_suffixes, (lag, lead))
            for offset, suffix in enumerate(suffixes, 1)
            for field in fields
        }

    def build_contiguity_flags(suffixes: list[str]) -> dict[str, Column]:
        times = [col(TIME), *(col(f"{TIME}_{suffix}") for suffix in suffixes)]
        gap_free = accumulate(
            (F.abs(b - a) <= max_gap_s for a, b in pairwise(times)), and_
        )
        return {
            f"has_{suffix}": is_true(flag) for suffix, flag in zip(suffixes, gap_free)
        }

    masked_neighbors = {
        f"{field}_{suffix}": when(col(f"has_{suffix}"), col(f"{field}_{suffix}"))
        for suffix in chain(*side_suffixes)
        for field in fields
    }
    series = build_timeline(
        readings, *[finite_or_null(name).cast("double").alias(name) for name in sensors]
    )
    windowed = series.spread().nearby(
        build_neighbor_columns, before=radius, after=radius
    )
    windowed = windowed.with_columns(
        **build_contiguity_flags(side_suffixes[0]),
        **build_contiguity_flags(side_suffixes[1]),
    ).with_columns(**masked_neighbors)
    is_run_start = (~col("has_back_1")).alias("opens")
    features = windowed.select(
        is_run_start,
        *chain(*[_shape_feature_columns(name, side_suffixes) for name in sensors]),
    )
    # As a single generated method, the feature expressions are too large for the JVM to JIT-compile.
    with session_settings(readings.sparkSession, CODEGEN_SETTINGS):
        return features.with_rows(staged(features.rows))


def _shape_feature_columns(sensor: str, side_suffixes: list[list[str]]) -> list[Column]:
    """Build a sensor's local shape features as columns prefixed with its name.

    ``move`` is the net change from the earliest neighbor to the latest. ``activity`` is the smaller
    of the ranges before and after the reading, or the absolute move next to a gap. ``wobble`` is
    the absolute residual from linear interpolation between the nearest neighbors. ``bend`` is the
    same residual, but null where the corner of a ramp explains it.
    """
    value = col(sensor)
    before, after = (
        [value, *(col(f"{sensor}_{suffix}") for suffix in suffixes)]
        for suffixes in side_suffixes
    )
    window_values = [*reversed(before), *after[1:]]
    has_two_values = (
        sum_of(point.isNotNull().cast("int") for point in window_values) > 1
    )
    net_change = when(
        has_two_values, coalesce(*reversed(window_values)) - coalesce(*window_values)
    )
    ranges = [greatest(*side) - least(*side) for side in (before, after)]
    is_interior = before[-1].isNotNull() & after[-1].isNotNull()
    activity = when(is_interior, least(*ranges)).otherwise(F.abs(net_change))

    prev_time, next_time = (col(f"{TIME}_{suffixes[0]}") for suffixes in side_suffixes)
    weight = coalesce(
        try_divide(col(TIME) - prev_time, next_time - prev_time), lit(0.5)
    )
    residual = F.abs(value - before[1] - (after[1] - before[1]) * weight)
    exprs = (
        activity,
        net_change,
        when(residual > _CORNER_RATIO * greatest(*ranges), residual),
    )
    features = dict(zip(_SHAPE_FEATURES, exprs)) | {"wobble": residual}
    return [
        finite_or_null(expr).alias(f"{sensor}_{feature}")
        for feature, expr in features.items()
    ]


def _normalize_by_noise(features: Series, sensors: Sequence[str]) -> Series:
    """Divide each feature by its sensor's per-reactor noise, which is at least its resolution.

    Noise is estimated with a geometric mean, which is robust to outliers. The logarithms are
    quantized so that the result does not depend on aggregation order.
    """

    def estimate_noise(sensor: str) -> Column:
        residual = col(f"{sensor}_wobble")
        resolution = SENSOR_RESOLUTIONS[sensor]
        quantized_log = floor(
            log2(when(residual < resolution, resolution).otherwise(residual)) * 16
        )
        geometric_mean = coalesce(
            F.pow(lit(2.0), avg(quantized_log) / 16), lit(resolution)
        )
        return (geometric_mean * _BEND_TO_NOISE_FACTOR).alias(f"{sensor}_noise")

    normalized_cols = {
        f"{name}_{feature}": col(f"{name}_{feature}") / col(f"{name}_noise")
        for name in sensors
        for feature in _SHAPE_FEATURES
    }
    noise_levels = staged(
        features.rows.groupBy(REACTOR).agg(*map(estimate_noise, sensors))
    )
    with_noise = lookup_join(features.rows, noise_levels, [REACTOR], SEQ)
    return features.with_rows(with_noise).select(
        "opens", *alias_columns(normalized_cols)
    )


def _classify_readings(
    features: Series, sensors: Sequence[str], sensitivity: float
) -> Series:
    """Classify each reading independently, keeping rows narrow to make later sorts cheap.

    ``own_trend`` is null if the reading inherits the previous trend. ``moves`` is set only for
    ramp candidates, and ``own_leader`` only for ramp candidates and disturbed readings.
    """
    activity = array_max(array(*[f"{name}_activity" for name in sensors]))
    trend = first_match(
        [
            (col("activity") > sensitivity, "RAMPING"),
            (col("activity") < _HYSTERESIS * sensitivity, "STEADY"),
            (col("opens"), "UNKNOWN"),
        ]
    )
    is_disturbed = is_true(
        any_of(col(f"{name}_bend") > sensitivity for name in sensors)
    )
    is_ramp_candidate = coalesce(col("own_trend") == "RAMPING", lit(True))
    net_changes = array(*[zeroifnull(f"{name}_move") for name in sensors])
    with_activity = features.with_columns(activity=activity, is_disturbed=is_disturbed)
    return with_activity.with_columns(own_trend=trend).select(
        "opens",
        "own_trend",
        "is_disturbed",
        isnotnull("activity").alias("is_comparable"),
        when(is_ramp_candidate, net_changes).alias("moves"),
        when(is_ramp_candidate | col("is_disturbed"), _dominant_sensor(sensors)).alias(
            "own_leader"
        ),
    )


def _is_same_segment(num_sensors: int) -> Column:
    """Return whether a reading belongs to the same segment as the previous reading."""
    dot_product = sum_of(
        col("moves")[i] * col("last_moves")[i] for i in range(num_sensors)
    )
    is_same_direction = (col("phase") != "RAMPING") | (dot_product > 0)
    return is_true(
        ~col("opens") & (col("phase") == col("last_phase")) & is_same_direction
    )


def _dominant_sensor(sensors: Sequence[str]) -> Column:
    """Return the sensor with the largest net change (or residual, if disturbed) and its magnitude."""

    def build_strength_struct(sensor: str) -> Column:
        residual = col(f"{sensor}_bend")
        abs_change = F.abs(f"{sensor}_move")
        strength = when(col("is_disturbed"), residual).otherwise(abs_change)
        return struct(strength.alias("strength"), lit(sensor).alias("leading_sensor"))

    return array_max(array(*map(build_strength_struct, sensors)))
