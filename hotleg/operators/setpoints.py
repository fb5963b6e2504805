"""Each reactor's own setpoints, found by sigma clipping.

Clipping works on a histogram, so the readings are scanned once however many passes it takes.
Sensors report few decimals, which keeps a histogram small enough for one task. One that is not is
clipped by distributed aggregations instead.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, sqrt, when

from hotleg.functions.columns import all_not_null
from hotleg.functions.numbers import is_finite, varies
from hotleg.operators.joins import lookup_join
from hotleg.operators.sensor_stats import MIN_VALUES
from hotleg.schema import PRESSURE, REACTOR, TEMPERATURE
from hotleg.session import SLICE_ROWS
from hotleg.sources.storage import staged

_KEYS = [REACTOR, "sensor"]
_STAT_TYPES = {
    "value_count": "bigint",
    "kept_count": "bigint",
    "rounds": "bigint",
    "setpoint": "double",
    "spread": "double",
}
# Keeps a value that lies on the edge but for rounding.
_EPSILON = 1e-9


def compute_clipped_setpoints(
    readings: DataFrame,
    sensors: Sequence[str] = (PRESSURE, TEMPERATURE),
    deviations: float = 2.5,
    max_passes: int = 20,
) -> DataFrame:
    """The mean and spread of each sensor once excursions have been discarded again and again.

    A pass discards the values more than ``deviations`` standard deviations from the mean of those
    left. The ``rounds`` column counts the passes that discarded something.
    """
    values = readings.where(all_not_null(REACTOR)).unpivot(
        REACTOR, list(sensors), "sensor", "value"
    )
    histograms = staged(
        values.where(is_finite("value"))
        .groupBy(*_KEYS, "value")
        .agg(count("*").alias("weight"))
    )
    sizes = histograms.groupBy(*_KEYS).agg(count("*").alias("bins"))
    oversized = sizes.where(col("bins") > SLICE_ROWS.of(readings.sparkSession))
    if oversized.isEmpty():
        clipped = _clip_per_group(histograms, deviations, max_passes)
    else:
        sized = lookup_join(histograms, staged(oversized), _KEYS, "value")
        small = sized.where(isnull("bins"))
        large = sized.where(all_not_null("bins"))
        clipped = _clip_per_group(small, deviations, max_passes).unionByName(
            _clip_distributed(large, deviations, max_passes)
        )
    return clipped.where(col("value_count") >= MIN_VALUES)


def _clip_per_group(
    histograms: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    def clip(histogram: pa.Table) -> pa.Table:
        ascending = histogram.sort_by("value")
        values = ascending["value"].to_numpy()
        weights = ascending["weight"].to_numpy()
        value_count = weights.sum()
        for passes in range(max_passes + 1):
            mean = np.average(values, weights=weights) if len(values) > 1 else values[0]
            spread = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            is_far = np.abs(values - mean) > deviations * spread + _EPSILON
            if passes == max_passes or not is_far.any():
                break
            values = values[~is_far]
            weights = weights[~is_far]
        figures = dict(
            zip(_STAT_TYPES, (value_count, weights.sum(), passes, mean, spread))
        )
        return pa.Table.from_pylist(
            [histogram.select(_KEYS).slice(0, 1).to_pylist()[0] | figures]
        )

    columns = dict.fromkeys(_KEYS, "string") | _STAT_TYPES
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return histograms.groupBy(*_KEYS).applyInArrow(clip, schema)


def _clip_distributed(
    histograms: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    """What is left of a histogram is a range of values, so only the range's ends are carried on."""
    value, weight = col("value"), col("weight")
    bins = histograms.select(*_KEYS, value, weight)

    def remaining(ranges: DataFrame) -> DataFrame:
        joined = lookup_join(bins, ranges, _KEYS, "value")
        return joined.where(value.between(col("low"), col("high")))

    def measure(rows: DataFrame) -> DataFrame:
        mean = when(varies(value), F.sum(value * weight) / F.sum(weight))
        has_shrunk = F.sum(weight) < F.max("kept_count")
        ranges = rows.groupBy(*_KEYS).agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            coalesce(F.max("value_count"), F.sum(weight)).alias("value_count"),
            F.sum(weight).alias("kept_count"),
            coalesce(F.max("rounds") + has_shrunk.cast("int"), lit(0)).alias("rounds"),
            coalesce(mean, F.min(value)).alias("setpoint"),
        )
        spread = sqrt(F.sum(weight * (value - col("setpoint")) ** 2) / F.sum(weight))
        groups = remaining(staged(ranges)).groupBy(*ranges.columns)
        return staged(groups.agg(spread.alias("spread")))

    unmeasured = {name: lit(None).cast(kind) for name, kind in _STAT_TYPES.items()}
    figures = measure(bins.withColumns(unmeasured))
    is_far = F.abs(value - col("setpoint")) > deviations * col("spread") + _EPSILON
    for passes in range(1, max_passes + 1):
        figures = measure(remaining(figures).where(~is_far))
        if figures.where(col("rounds") == passes).isEmpty():
            break
    return figures.select(*_KEYS, *_STAT_TYPES)
