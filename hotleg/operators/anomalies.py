"""Rolling z-score anomaly detection per reactor.

Spark recomputes a sliding window frame for every row, which is quadratic in the reading density.
Instead, time is bucketed into blocks as long as the baseline window. Each baseline is a suffix of
the previous block plus a prefix of the current one. Both are running sums, so the cost is linear,
and a skewed block is split into slices like any other series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from hotleg.functions.columns import alias_columns, explode_records
from hotleg.functions.numbers import grid_cell_index, comparable, finite_or_null, varies
from hotleg.operators.series import Series, earliest, total
from hotleg.operators.timeline import filter_timeline_readings
from hotleg.schema import PRESSURE, REACTOR, SEQ, TEMPERATURE, TIME
from hotleg.sources.storage import staged


def rolling_anomalies(
    readings: DataFrame,
    sensors: Sequence[str] = (PRESSURE, TEMPERATURE),
    baseline_s: float = 60.0,
    min_values: int = 20,
    max_z: float = 4.0,
) -> DataFrame:
    """Return values more than ``max_z`` standard deviations from their baseline mean.

    The baseline is the sensor's finite values in the ``baseline_s`` seconds before the reading's
    timestamp. It requires at least ``min_values`` values that are not all equal.
    """
    # Timestamps so large that the subtraction is lost to rounding have an empty baseline.
    valid_readings = filter_timeline_readings(readings).where(
        col(TIME) - baseline_s < col(TIME)
    )
    baselines = _compute_baselines(
        staged(_aggregate_by_timestamp(valid_readings, sensors)), sensors, baseline_s
    )

    def z_score(value: Column) -> Column:
        return comparable(try_divide(value - col("baseline_mean"), "baseline_sd"))

    has_outlier = (z_score(col("high")) > max_z) | (z_score(col("low")) < -max_z)
    candidates = staged(
        baselines.where((col("baseline_count") >= min_values) & has_outlier)
    )
    value = coalesce(
        *[when(col("sensor") == name, finite_or_null(name)) for name in sensors]
    )
    scored = valid_readings.join(candidates, [REACTOR, TIME]).select(
        SEQ,
        "sensor",
        REACTOR,
        value.alias("signal_value"),
        "baseline_mean",
        "baseline_sd",
        z_score(value).alias("z_score"),
    )
    return scored.where(F.abs("z_score") > max_z)


def _aggregate_by_timestamp(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """One row per reactor and time, so that a stalled clock does not swell a block."""
    aggregates = {}
    for sensor in sensors:
        value = finite_or_null(sensor)
        aggregates |= {
            f"{sensor}_count": F.count(value),
            f"{sensor}_low": F.min(value),
            f"{sensor}_high": F.max(value),
            f"{sensor}_mean": when(varies(value), avg(value)).otherwise(F.min(value)),
            f"{sensor}_variance": when(varies(value), var_pop(value)).otherwise(0.0),
        }
    return readings.groupBy(REACTOR, TIME).agg(*alias_columns(aggregates))


def _compute_baselines(
    timestamp_stats: DataFrame, sensors: Sequence[str], baseline_s: float
) -> DataFrame:
    """Return the value range and baseline count, mean and stddev per timestamp and sensor."""
    is_current = col("blocks_ago") == 0
    block_key = concat_ws(
        " ", grid_cell_index(TIME, baseline_s) + col("blocks_ago"), REACTOR
    )
    # In reverse time order, current-block rows sort at their baseline start, after tied old rows.
    sort_time = when(is_current, col(TIME) - baseline_s).otherwise(col(TIME))
    exploded = timestamp_stats.withColumn("blocks_ago", explode(lit([0, 1])))
    exploded = exploded.withColumns(
        {"block": block_key, "backwards": -sort_time, "is_own": is_current}
    )
    descending = Series.of(exploded, "block", ["backwards", "is_own", TIME])
    with_old = (
        _with_moments(descending, sensors, "old", ~is_current)
        .where(is_current)
        .settled()
    )
    ascending = Series.of(with_old.to_frame(), "block", [TIME])
    with_both = _with_moments(ascending, sensors, "new", is_current).rows
    return with_both.select(
        REACTOR, TIME, explode_records(map(_merge_moments, sensors))
    )


def _with_moments(
    series: Series, sensors: Sequence[str], part: str, condition: Column
) -> Series:
    """Add the count, mean and sum of squared deviations of preceding rows matching ``condition``.

    Values are shifted by the first matching value. This avoids catastrophic cancellation in the
    sums of squares and keeps them exactly 0 if all values are equal.
    """
    origins, sums, moments = {}, {}, {}
    for sensor in sensors:
        mean = col(f"{sensor}_mean")
        origin = col(f"{sensor}_origin")
        weight = when(condition, col(f"{sensor}_count"))
        offset = mean - origin
        terms = {
            f"{sensor}_weights": total(weight),
            f"{sensor}_offsets": total(weight * offset),
            f"{sensor}_squares": total(
                weight * (offset * offset + col(f"{sensor}_variance"))
            ),
        }
        count, offset_sum, raw_sum_sq = map(col, terms)
        sum_sq = raw_sum_sq - try_divide(offset_sum * offset_sum, count)
        origins[f"{sensor}_origin"] = earliest(when(condition, mean))
        sums |= terms
        moments |= {
            f"{sensor}_{part}_count": coalesce(count, lit(0)),
            f"{sensor}_{part}_mean": origin + try_divide(offset_sum, count),
            f"{sensor}_{part}_squares": coalesce(sum_sq, lit(0.0)),
        }
    summed = series.running(**origins).preceding(**sums)
    return summed.with_columns(**moments).drop(*origins, *sums)


def _merge_moments(sensor: str) -> dict[str, Column]:
    """Merge a sensor's moments from the previous (old) and current (new) blocks into a baseline."""
    old_count, old_mean, old_sum_sq, new_count, new_mean, new_sum_sq = (
        col(f"{sensor}_{part}_{stat}")
        for part in ("old", "new")
        for stat in ("count", "mean", "squares")
    )
    count = old_count + new_count
    delta = coalesce(new_mean - old_mean, lit(0.0))
    new_weight = try_divide(new_count, count)
    sum_sq = old_sum_sq + new_sum_sq + delta * delta * old_count * new_weight
    return {
        "sensor": lit(sensor),
        "low": col(f"{sensor}_low"),
        "high": col(f"{sensor}_high"),
        "baseline_count": count,
        "baseline_mean": coalesce(old_mean, new_mean) + delta * new_weight,
        "baseline_sd": sqrt(try_divide(sum_sq, count - 1)),
    }
