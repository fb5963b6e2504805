"""Data quality checks for missing values, stuck sensors and late arrivals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    map_from_arrays,
    try_divide,
)

from hotleg.functions.columns import is_true, explode_records
from hotleg.functions.numbers import finite_or_null
from hotleg.functions.times import is_valid_epoch, whole_seconds
from hotleg.operators.sensor_stats import aggregate_per_sensor
from hotleg.operators.series import Series, max_fold, total
from hotleg.operators.timeline import MAX_STEP_S, build_timeline
from hotleg.schema import (
    FLUX,
    PRESSURE,
    RADIATION,
    REACTOR,
    SENSORS,
    SEQ,
    TEMPERATURE,
    TIME,
)

# Sensors that always show some noise when working correctly.
NOISY_SENSORS = (PRESSURE, TEMPERATURE, FLUX, RADIATION)


def profile_sensors(readings: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Count null and non-finite values per reactor and sensor, with the finite min, max and mean."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        finite_value = finite_or_null(value)
        return {
            "events": count("*"),
            "null_values": count("*") - count(value),
            "bad_values": count(value) - count(finite_value),
            "min_value": F.min(finite_value),
            "max_value": F.max(finite_value),
            "mean_value": try_divide(F.sum(finite_value), count(finite_value)),
        }

    return aggregate_per_sensor(readings, [REACTOR], sensors, build_aggregates)


def detect_frozen_sensors(
    readings: DataFrame,
    sensors: Sequence[str] = NOISY_SENSORS,
    min_readings: int = 10,
    max_step_s: float = MAX_STEP_S,
) -> DataFrame:
    """Find runs of ``min_readings`` or more in which a sensor reports the same finite value.

    ``min_readings`` must be at least 2. After unpivoting, only values equal to an adjacent reading
    are kept, which filters out most rows.
    """
    if min_readings < 2:
        raise ValueError("a sensor needs at least two readings to look frozen")

    def build_repeat_flags(w: WindowSpec) -> dict[str, Column]:
        is_contiguous = col(TIME) - lag(TIME).over(w) <= max_step_s
        flags = {}
        for name in sensors:
            flags[f"_repeats_{name}"] = is_true(
                is_contiguous & (finite_or_null(name) == lag(name).over(w))
            )
            flags[f"_repeated_{name}"] = finite_or_null(name) == lead(name).over(w)
        return flags

    sensor_rows = explode_records(
        {
            "sensor": lit(name),
            "signal_value": col(name).cast("double"),
            "repeats": col(f"_repeats_{name}"),
            "is_repeated": col(f"_repeated_{name}"),
        }
        for name in sensors
    )
    constant_runs = (
        build_timeline(readings, *sensors)
        .nearby(build_repeat_flags, before=1, after=1)
        .select(sensor_rows)
        .where(col("repeats") | col("is_repeated"))
        .split_by("sensor")
        .runs(
            ~col("repeats"),
            ["signal_value"],
            end_epoch=max_fold(TIME),
            events=total(lit(1)),
        )
    )
    return constant_runs.rows.where(col("events") >= min_readings).select(
        "sensor",
        col(SEQ).alias("first_seq"),
        REACTOR,
        col(TIME).alias("start_epoch"),
        "end_epoch",
        "signal_value",
        "events",
    )


def sweep_watermark_delays(
    readings: DataFrame, delays_s: Sequence[int] = (0, 5, 30, 300, 3600)
) -> DataFrame:
    """Count the late readings for each delay, under fleet-wide and per-reactor watermarks."""
    epoch_second = whole_seconds(TIME).alias("second")
    event_times = readings.where(is_valid_epoch(TIME)).select(
        lit("all").alias("fleet"), REACTOR, SEQ, epoch_second
    )

    def count_late_readings(partition_key: str, output_col: str) -> DataFrame:
        series = Series.of(event_times, partition_key, [SEQ]).preceding(
            newest=max_fold("second")
        )
        late_counts = [
            count_if(col("newest") - col("second") > delay) for delay in delays_s
        ]
        by_delay = map_from_arrays(
            lit(list(delays_s)).cast("array<bigint>"), array(*late_counts)
        )
        counts = series.rows.agg(count("*").alias("events"), by_delay.alias("late"))
        return counts.select("events", explode("late").alias("delay_s", output_col))

    fleet_counts = count_late_readings("fleet", "late_in_fleet")
    return fleet_counts.join(
        count_late_readings(REACTOR, "late_in_reactor"), ["delay_s", "events"]
    )
