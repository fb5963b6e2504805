"""Fault trace comparison using dynamic time warping (DTW).

The cost matrix of two traces is computed in tiles, and each tile passes on only its last row and
column. Faults last minutes, so one tile is usually enough. A label that spans weeks needs more
passes, one per anti-diagonal of tiles, but tile size and memory per tile stay bounded.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    floor,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from hotleg.functions.columns import all_of, all_not_null, translate
from hotleg.functions.numbers import is_finite
from hotleg.operators.joins import interval_join, lookup_join
from hotleg.operators.series import Series
from hotleg.plant import FAULTS
from hotleg.schema import PRESSURE, REACTOR, SEQ, TEMPERATURE, TIME
from hotleg.session import SLICE_ROWS
from hotleg.sources.storage import staged

# Points are compared by Manhattan distance over these sensors, each divided by its scale.
SENSOR_SCALES = {PRESSURE: 1.0, TEMPERATURE: 10.0}

# A tile with this many cells takes a few seconds to compute.
_TILE_CELLS = 10**8
_TEMPLATE_PART_KEYS = ["template_id", "template_part"]
_TILE_KEYS = ["label_id", "part", *_TEMPLATE_PART_KEYS]
_WARPED_TILE_SCHEMA = (
    "label_id bigint, part bigint, template_id bigint, template_part bigint, "
    "bottom array<double>, right array<double>"
)
_RESULT_SCHEMA = (
    "label_id bigint, template_fault string, template_id bigint, distance double"
)


def match_fault_shapes(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the DTW distance from each label's trace to the first labelled trace per fault."""
    spark = readings.sparkSession
    label_readings = staged(_join_label_readings(readings, labels))
    templates, max_trace_size = _collect_templates(label_readings)
    if not templates:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    # Tiles are long and narrow for short templates, and square for long ones.
    max_template_size = max(template.size for template in templates)
    part_size = min(
        SLICE_ROWS.of(spark),
        max(_TILE_CELLS // max_template_size, math.isqrt(_TILE_CELLS)),
    )
    grid_rows = math.ceil(max_trace_size / part_size)
    grid_cols = math.ceil(max_template_size / part_size)
    faults = {template.label_id: template.fault for template in templates}
    trace_parts = staged(_split_traces(label_readings, part_size))
    template_parts = trace_parts.where(col("label_id").isin(*faults))
    template_parts = template_parts.toDF(*_TEMPLATE_PART_KEYS, "template_points")
    template_size = sum(template.size for template in templates)
    pairs = trace_parts.withColumn(
        "template_id", explode(lit(list(faults)).cast("array<bigint>"))
    )

    results: list[DataFrame] = []
    for diagonal in range(grid_rows + grid_cols - 1):
        previous_df = results[-1] if results else None
        current_df = pairs.withColumn("template_part", diagonal - col("part"))
        current_df = current_df.where(col("template_part").between(0, grid_cols - 1))
        # Tiles are small but CPU-intensive, so use more partitions than their size would suggest.
        current_df = current_df.repartition(
            spark.sparkContext.defaultParallelism, *_TILE_KEYS
        )
        tiles = lookup_join(
            current_df, template_parts, _TEMPLATE_PART_KEYS, "label_id", template_size
        )
        tiles = _with_borders(tiles.where(all_not_null("template_points")), previous_df)
        results.append(staged(tiles.mapInPandas(_warp_tiles, _WARPED_TILE_SCHEMA)))

    final_cost = max_by(element_at("bottom", -1), col("part") + col("template_part"))
    keys = [
        "label_id",
        translate("template_id", faults).alias("template_fault"),
        "template_id",
    ]
    return (
        reduce(DataFrame.union, results)
        .groupBy(*keys)
        .agg(final_cost.alias("distance"))
    )


def _join_label_readings(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each label to the readings that make up its trace."""
    bounds = ("start_epoch", "end_epoch")
    fault = when(col("fault").isin(*FAULTS), col("fault")).alias("fault")
    spans = labels.where(all_of(map(is_finite, bounds))).select(
        "label_id", REACTOR, *bounds, fault
    )
    joined_df = interval_join(
        readings.where(all_of(map(is_finite, SENSOR_SCALES))), spans, *bounds
    )
    return joined_df.select("label_id", "fault", TIME, SEQ, *SENSOR_SCALES)


def _split_traces(label_readings: DataFrame, size: int) -> DataFrame:
    """Split each trace into time-ordered parts of ``size`` readings, flattened into ``points``."""
    numbered_df = (
        Series.of(label_readings, "label_id", [TIME, SEQ]).numbered("place").rows
    )
    part = floor((col("place") - 1) / size).alias("part")
    point = struct("place", F.array(*SENSOR_SCALES).alias("values"))
    points = flatten(sort_array(collect_list(point))["values"]).alias("points")
    return numbered_df.groupBy("label_id", part).agg(points)


def _collect_templates(label_readings: DataFrame) -> tuple[list[Row], int]:
    """Return each fault type's first label with its trace size, and the maximum trace size."""
    traces = label_readings.groupBy("label_id", "fault").agg(count("*").alias("size"))
    fault_stats = (
        traces.groupBy("fault").agg(F.min(struct("*")), F.max("size")).collect()
    )
    templates = [template for fault, template, _ in fault_stats if fault is not None]
    return templates, max((max_size for _, _, max_size in fault_stats), default=0)


def _with_borders(tiles: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    """Add ``above`` and ``left`` border costs from the previous diagonal; empty if absent."""
    empty_array = F.array().cast("array<double>")
    join_keys = ["label_id", "template_id", "part"]
    for border, edge, part_offset in (("above", "bottom", 1), ("left", "right", 0)):
        if previous_df is None:
            tiles = tiles.withColumn(border, empty_array)
            continue
        adjacent_df = previous_df.withColumn("part", col("part") + part_offset)
        tiles = tiles.join(adjacent_df.select(*join_keys, edge), join_keys, "left")
        tiles = tiles.withColumn(border, coalesce(edge, empty_array)).drop(edge)
    return tiles


def _warp_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bucket tiles by similar shape so NumPy can vectorize DTW across each bucket."""
    for batch in batches:
        buckets = defaultdict(list)
        for index, point_arrays in enumerate(
            zip(batch["points"], batch["template_points"])
        ):
            buckets[tuple(len(points).bit_length() for points in point_arrays)].append(
                index
            )
        for indexes in buckets.values():
            yield _warp_tile_batch(batch.iloc[indexes])


def _warp_tile_batch(tiles: pd.DataFrame) -> pd.DataFrame:
    """Return each tile's last row and column of DTW costs, each prefixed with its border cell.

    Cells on an anti-diagonal are independent and depend only on the previous two anti-diagonals.
    The last axis of each array indexes the tiles.
    """
    num_tiles = len(tiles)
    num_sensors = len(SENSOR_SCALES)
    scales = np.array(list(SENSOR_SCALES.values()))[:, np.newaxis]
    heights = tiles["points"].map(len).to_numpy() // num_sensors
    widths = tiles["template_points"].map(len).to_numpy() // num_sensors
    height = heights.max()
    width = widths.max()
    tile_indexes = np.arange(num_tiles)
    traces = _pad_and_stack(tiles["points"], height * num_sensors, 0.0).reshape(
        -1, num_sensors, num_tiles
    )
    templates = _pad_and_stack(
        tiles["template_points"], width * num_sensors, 0.0
    ).reshape(-1, num_sensors, num_tiles)
    above = _pad_and_stack(tiles["above"], width + 1, np.inf)
    left = _pad_and_stack(tiles["left"], height + 1, np.inf)
    above[0, ((tiles["part"] == 0) & (tiles["template_part"] == 0)).to_numpy()] = 0.0

    prev2, prev, current = np.full((3, height + 1, num_tiles), np.inf)
    bottoms, rights = np.empty((2, height + width + 1, num_tiles))
    for diagonal in range(height + width + 1):
        prev2, prev, current = prev, current, prev2
        start = max(1, diagonal - width)
        end = min(height + 1, diagonal)
        if start < end:
            rows = slice(start, end)
            rows_above = slice(start - 1, end - 1)
            diffs = (
                traces[rows_above] - templates[diagonal - end : diagonal - start][::-1]
            )
            min_prev_cost = np.minimum(
                np.minimum(prev[rows_above], prev[rows]), prev2[rows_above]
            )
            current[rows] = min_prev_cost + (np.abs(diffs) / scales).sum(axis=1)
        if diagonal <= height:
            current[diagonal] = left[diagonal]
        if diagonal <= width:
            current[0] = above[diagonal]
        bottoms[diagonal] = current[heights, tile_indexes]
        rights[diagonal] = current[np.clip(diagonal - widths, 0, height), tile_indexes]
    ends = heights + widths + 1
    return tiles[_TILE_KEYS].assign(
        bottom=[bottoms[heights[tile] : ends[tile], tile] for tile in tile_indexes],
        right=[rights[widths[tile] : ends[tile], tile] for tile in tile_indexes],
    )


def _pad_and_stack(
    arrays: Sequence[np.ndarray], length: int, fill_value: float
) -> np.ndarray:
    """Pad the arrays to ``length`` and stack them as the columns of a matrix."""
    stacked = np.full((length, len(arrays)), fill_value)
    for index, array in enumerate(arrays):
        stacked[: len(array), index] = array
    return stacked
