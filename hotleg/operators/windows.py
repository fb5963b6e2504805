"""Event-time window statistics. Map-side partial aggregation avoids skew from busy reactors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, unix_seconds

from hotleg.functions.columns import alias_columns, all_not_null
from hotleg.functions.numbers import finite_or_null, mean_from_sums, mean_terms
from hotleg.functions.times import is_valid_epoch, whole_seconds
from hotleg.operators.sensor_stats import latest_finite_value, aggregate_per_sensor
from hotleg.operators.series import Fold, max_fold, min_fold, total
from hotleg.schema import (
    FLUX,
    POWER,
    PRESSURE,
    RADIATION,
    REACTOR,
    SCORED_SENSORS,
    TEMPERATURE,
    TIME,
)

WINDOW_SENSORS = (FLUX, PRESSURE, TEMPERATURE, RADIATION, POWER)
WINDOW_LENGTH = "30 seconds"


@dataclass(frozen=True, eq=False)
class WindowMetrics:
    """Metrics per group and window, derived from mergeable partial aggregates."""

    by: str
    window: Column
    parts: Mapping[str, Fold]
    measures: Mapping[str, Column]

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a group and window."""
        return [self.by, "window_start", "window_end"]

    def of(self, rows: DataFrame) -> DataFrame:
        """Compute the metrics for a batch or streaming DataFrame."""
        return self.partial(rows).select(*self.keys, *alias_columns(self.measures))

    def partial(self, rows: DataFrame) -> DataFrame:
        """Compute partial aggregates per group and window."""
        aggregations = {
            name: fold.aggregate(fold.value) for name, fold in self.parts.items()
        }
        aggregated = rows.groupBy(self.by, self.window).agg(
            *alias_columns(aggregations)
        )
        return aggregated.select(self.by, "window.*", *aggregations).toDF(
            *self.keys, *aggregations
        )

    def merged(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per group and window."""
        aggregations = {
            name: fold.aggregate(col(name)) for name, fold in self.parts.items()
        }
        return partials.groupBy(*self.keys).agg(*alias_columns(aggregations))


def build_reactor_metrics(duration: str = WINDOW_LENGTH) -> WindowMetrics:
    """Define ten metrics per reactor over tumbling ``event_time`` windows.

    Non-finite values are ignored. Readings with a null reactor ID form a group whose
    ``events_count`` is 0.
    """
    partial_aggs = {
        "pressure_high": max_fold(finite_or_null(PRESSURE)),
        "pressure_low": min_fold(finite_or_null(PRESSURE)),
        "temp_high": max_fold(finite_or_null(TEMPERATURE)),
        "radiation_high": max_fold(finite_or_null(RADIATION)),
        "events_count": total(all_not_null(REACTOR).cast("bigint")),
    }

    def register_mean(sensor: str, decimals: int) -> Column:
        sums = {
            f"{sensor}_{name}": total(term) for name, term in mean_terms(sensor).items()
        }
        partial_aggs.update(sums)
        return mean_from_sums(*map(col, sums), decimals)

    measures = {
        "avg_flux": register_mean(FLUX, 2),
        "avg_pressure": register_mean(PRESSURE, 3),
        "max_pressure": F.round("pressure_high", 3),
        "min_pressure": F.round("pressure_low", 3),
        "avg_temp_hot": register_mean(TEMPERATURE, 2),
        "max_temp_hot": F.round("temp_high", 2),
        "avg_radiation": register_mean(RADIATION, 4),
        "max_radiation": F.round("radiation_high", 4),
        "avg_power_mwe": register_mean(POWER, 2),
        "events_count": col("events_count"),
    }
    return WindowMetrics(
        REACTOR, F.window("event_time", duration), partial_aggs, measures
    )


def compute_window_stats(
    readings: DataFrame, duration: str = WINDOW_LENGTH
) -> DataFrame:
    """Compute the metrics from :func:`build_reactor_metrics` for a batch or streaming DataFrame."""
    return build_reactor_metrics(duration).of(readings)


def build_risk_metrics(
    group_col: str, duration: str = "2 minutes", slide: str = "30 seconds"
) -> WindowMetrics:
    """Define alert and score metrics per group over sliding ``event_time`` windows."""
    partial_aggs = {
        "events": total(lit(1)),
        "alert_events": total(col("is_alert").cast("int")),
        "max_score": max_fold("score"),
    }
    measures = {name: col(name) for name in partial_aggs}
    measures["avg_score"] = col("score_sum") / col("events")
    window = F.window("event_time", duration, slide)
    return WindowMetrics(
        group_col, window, partial_aggs | {"score_sum": total("score")}, measures
    )


def aggregate_base_tier(
    readings: DataFrame, tier_s: int, sensors: Sequence[str] = SCORED_SENSORS
) -> DataFrame:
    """Compute count, mean, min, max and closing value per reactor, sensor and window.

    Windows are ``tier_s`` seconds long. The sum and the closing reading's position are also kept
    so that :func:`roll_up_tier` is exact.
    """

    def build_aggregations(value: Column) -> dict[str, Column]:
        return {
            "value_count": count(finite_or_null(value)),
            "value_sum": F.sum(finite_or_null(value)),
            "min_value": F.min(finite_or_null(value)),
            "max_value": F.max(finite_or_null(value)),
            "closing": latest_finite_value(value),
        }

    valid_readings = readings.where(all_not_null(REACTOR) & is_valid_epoch(TIME))
    start = _window_start(whole_seconds(TIME), tier_s)
    tier = aggregate_per_sensor(
        valid_readings, [REACTOR, start], sensors, build_aggregations
    )
    return _finalize_tier(tier.where(col("value_count") > 0), tier_s)


def roll_up_tier(source_tier: DataFrame, tier_s: int) -> DataFrame:
    """Roll up a tier into windows of ``tier_s`` seconds, a multiple of the source window size."""
    start = _window_start(unix_seconds("window_start"), tier_s)
    tier = source_tier.groupBy(REACTOR, start, "sensor").agg(
        F.sum("value_count").alias("value_count"),
        F.sum("value_sum").alias("value_sum"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max("closing").alias("closing"),
    )
    return _finalize_tier(tier, tier_s)


def _window_start(epoch_s: Column, tier_s: int) -> Column:
    return timestamp_seconds(epoch_s - epoch_s % tier_s).alias("window_start")


def _finalize_tier(tier: DataFrame, tier_s: int) -> DataFrame:
    return tier.withColumns(
        {
            "tier_s": lit(tier_s).cast("bigint"),
            "mean_value": col("value_sum") / col("value_count"),
            "closing_value": col("closing.value"),
        }
    )
