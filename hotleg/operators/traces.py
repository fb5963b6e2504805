"""Resampling and piecewise linear compression of sensor traces."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    max_by,
    sequence,
    try_divide,
    when,
)

from hotleg.functions.columns import all_of, is_true, alias_columns
from hotleg.functions.numbers import grid_cell_index, is_finite
from hotleg.functions.times import is_valid_epoch
from hotleg.operators.series import Batches, Series, latest
from hotleg.operators.timeline import (
    MAX_STEP_S,
    deduplicate_by_timestamp,
    filter_timeline_readings,
    build_timeline,
)
from hotleg.schema import PRESSURE, REACTOR, SEQ, TEMPERATURE, TIME
from hotleg.sources.storage import staged

# Traces are compressed per time cell, then merged across cell boundaries within each larger era.
_CELL_S = 6 * 3600.0
_ERA_S = _CELL_S * 2**17
# Point roles: required breakpoint, optional breakpoint, or skipped but must stay within tolerance.
_FIXED, _FREE, _PASSED = range(3)


def resample_to_seconds(
    readings: DataFrame,
    sensors: Sequence[str] = (PRESSURE, TEMPERATURE),
    max_step_s: float = MAX_STEP_S,
) -> DataFrame:
    """Resample each reactor's sensors to whole seconds using linear interpolation.

    Gaps longer than ``max_step_s`` are not filled, and values are never extrapolated.
    """
    valid_df = readings.where(is_valid_epoch(TIME) & all_of(map(is_finite, sensors)))
    points = deduplicate_by_timestamp(build_timeline(valid_df, *sensors))
    steps = points.preceding(
        **{f"_former_{name}": latest(name) for name in (TIME, *sensors)}
    ).rows

    time = col(TIME)
    prev_time = col(f"_former_{TIME}")
    second = col("epoch_second")
    start = when(
        is_true(time - prev_time <= max_step_s), floor(prev_time) + 1
    ).otherwise(ceil(time))
    seconds = when(start <= floor(time), sequence(start, floor(time)))
    is_interpolated = second != time
    fraction = try_divide(second - prev_time, time - prev_time)
    values = {}
    for name in sensors:
        prev = col(f"_former_{name}")
        value = col(name)
        values[name] = when(
            is_interpolated, prev + (value - prev) * fraction
        ).otherwise(value)
    grid = steps.withColumn("epoch_second", explode(seconds))
    return grid.select(
        REACTOR, second, *alias_columns(values), is_interpolated.alias("interpolated")
    )


def compress_trace(
    readings: DataFrame,
    sensor: str = PRESSURE,
    tolerance: float = 0.02,
    max_step_s: float = MAX_STEP_S,
) -> DataFrame:
    """Reduce each reactor's trace to a piecewise linear approximation within ``tolerance``.

    Points on either side of a gap are retained. Fixed time cells are compressed in parallel, then
    segments are merged across cell boundaries if the skipped points stay within tolerance. The
    result therefore depends only on the trace, and no task holds more than a few hours of it.
    """
    points = (
        filter_timeline_readings(readings.where(is_finite(sensor)))
        .groupBy(REACTOR, TIME)
        .agg(F.max(SEQ).alias(SEQ), max_by(sensor, SEQ).alias("value"))
        .withColumn("cell", grid_cell_index(TIME, _CELL_S))
    )
    cells = Series.whole(points, [REACTOR, "cell"], [TIME])
    schema = (
        cells.rows.schema.toNullable().add("role", "long").add("at_seam", "boolean")
    )
    compress = partial(_compress_cell, tolerance=tolerance, max_step_s=max_step_s)
    compressed_df = staged(cells.map_slices(compress, schema).to_frame())

    boundary_df = compressed_df.where("at_seam").withColumn(
        "era", grid_cell_index(TIME, _ERA_S)
    )
    eras = Series.whole(boundary_df, [REACTOR, "era"], [TIME])
    merge = partial(_merge_cell_boundaries, tolerance=tolerance, max_step_s=max_step_s)
    merged_df = eras.map_slices(merge, eras.rows.schema).rows
    columns = (SEQ, REACTOR, TIME, col("value").alias(sensor))
    return (
        compressed_df.where(~col("at_seam"))
        .select(*columns)
        .union(merged_df.select(*columns))
    )


def _compress_cell(batches: Batches, tolerance: float, max_step_s: float) -> Batches:
    """Yield a cell's breakpoints, plus the convex hull of each segment near a cell boundary."""
    rows = pa.concat_batches(list(batches))
    times = rows[TIME].to_numpy().tolist()
    values = rows["value"].to_numpy().tolist()
    is_contiguous = np.diff(times, prepend=-math.inf, append=math.inf) <= max_step_s
    roles = np.where(is_contiguous[:-1] & is_contiguous[1:], _FREE, _FIXED).tolist()
    breakpoints = _find_breakpoints(times, values, roles, tolerance)

    roles, boundary_indexes = dict.fromkeys(breakpoints, _FIXED), set()
    for edge, segment, step_s in (
        (0, breakpoints[:2], -max_step_s),
        (-1, breakpoints[-2:], max_step_s),
    ):
        if (times[edge] + step_s) // _CELL_S != times[edge] // _CELL_S:
            boundary_indexes |= _convex_hull(
                times, values, range(segment[0], segment[-1] + 1)
            )
            if len(segment) == 1 or is_contiguous[segment[-1]]:
                roles[breakpoints[edge]] = _FREE
    indexes = sorted({*breakpoints, *boundary_indexes})
    compressed = rows.take(indexes).append_column(
        "role", [roles.get(i, _PASSED) for i in indexes]
    )
    yield compressed.append_column("at_seam", [i in boundary_indexes for i in indexes])


def _merge_cell_boundaries(
    batches: Batches, tolerance: float, max_step_s: float
) -> Batches:
    """Merge segments across cell boundaries and yield the boundary points still required."""
    rows = pa.concat_batches(list(batches))
    times = rows[TIME].to_numpy()
    cells = rows["cell"].to_numpy()
    is_gap = np.r_[
        True, (cells[1:] != cells[:-1]) & (np.diff(times) > max_step_s), True
    ]
    roles = np.where(is_gap[:-1] | is_gap[1:], _FIXED, rows["role"].to_numpy())
    yield rows.take(
        _find_breakpoints(
            times.tolist(), rows["value"].to_pylist(), roles.tolist(), tolerance
        )
    )


def _find_breakpoints(
    times: list[float], values: list[float], roles: list[int], tolerance: float
) -> list[int]:
    """Return breakpoint indexes, extending each segment while skipped points stay in tolerance."""
    breakpoints = [0]
    end = 0
    index = 1
    min_slope = -math.inf
    max_slope = math.inf
    while index < len(times):
        run = times[index] - times[breakpoints[-1]]
        rise = values[index] - values[breakpoints[-1]]
        if roles[index] != _PASSED:
            in_tolerance = (
                end == breakpoints[-1] or min_slope <= rise / run <= max_slope
            )
            end = index if in_tolerance else end
            if not in_tolerance or roles[index] == _FIXED:
                breakpoints.append(end)
                index = end + 1
                min_slope = -math.inf
                max_slope = math.inf
                continue
        min_slope = max(min_slope, (rise - tolerance) / run)
        max_slope = min(max_slope, (rise + tolerance) / run)
        index += 1
    return breakpoints


def _convex_hull(times: list[float], values: list[float], indexes: range) -> set[int]:
    """Return the convex hull's point indexes. A line within tolerance of these fits all points."""

    def slope(first: int, second: int) -> float:
        return (values[second] - values[first]) / (times[second] - times[first])

    hull = set()
    for sign in (1, -1):
        chain: list[int] = []
        for index in indexes:
            while len(chain) > 1 and sign * slope(*chain[-2:]) <= sign * slope(
                chain[-1], index
            ):
                chain.pop()
            chain.append(index)
        hull.update(chain)
    return hull
