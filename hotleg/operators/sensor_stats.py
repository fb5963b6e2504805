"""Baseline sensor statistics: quantiles, correlations, calibration and operating points."""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    floor,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from hotleg.functions.columns import (
    ColumnOrName,
    all_of,
    alias_columns,
    explode_records,
    all_not_null,
)
from hotleg.functions.numbers import clamp, finite_or_null, is_finite, varies
from hotleg.operators.joins import lookup_join
from hotleg.operators.timeline import filter_timeline_readings
from hotleg.schema import (
    FLUX,
    POWER,
    PRESSURE,
    REACTOR,
    SCORED_SENSORS,
    SENSORS,
    SEQ,
    TEMPERATURE,
    TIME,
)
from hotleg.sources.storage import checkpoint_to_shared_dir

# Minimum sample size for a meaningful sensor statistic.
MIN_VALUES = 30
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def aggregate_per_sensor(
    readings: DataFrame,
    group_cols: Sequence[ColumnOrName],
    sensors: Sequence[str],
    build_aggregates: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group and ``sensor``, applying ``build_aggregates`` to its values.

    Sensors are aggregated in wide format and only the results are unpivoted, which avoids
    exploding the input rows.
    """
    summaries = {
        name: struct(*alias_columns(build_aggregates(col(name).cast("double"))))
        for name in sensors
    }
    wide = readings.groupBy(*group_cols).agg(*alias_columns(summaries))
    key_names = wide.drop(*sensors).columns
    sensor_rows = explode_records(
        {"sensor": lit(name), "figures": col(name)} for name in sensors
    )
    return wide.select(*key_names, sensor_rows).select(
        *key_names, "sensor", "figures.*"
    )


def latest_finite_value(value: Column) -> Column:
    """Aggregate to the latest finite value by time, then arrival, as ``(ts_epoch, seq, value)``."""
    return F.max(when(is_finite(value), struct(TIME, SEQ, value.alias("value"))))


def get_latest_values(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Return the latest finite value per reactor and sensor, for batch or streaming input."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        latest = latest_finite_value(value)
        return {"signal_value": latest["value"], TIME: latest[TIME], SEQ: latest[SEQ]}

    return aggregate_per_sensor(
        filter_timeline_readings(readings), [REACTOR], sensors, build_aggregates
    ).where(all_not_null(SEQ))


def estimate_sensor_quantiles(
    readings: DataFrame,
    sensors: Sequence[str] = SCORED_SENSORS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate :data:`QUANTILES` of finite values per reactor and sensor with mergeable sketches."""
    accuracy = round(1 / rank_error)

    def build_aggregates(value: Column) -> dict[str, Column]:
        estimates = percentile_approx(
            finite_or_null(value), list(QUANTILES.values()), accuracy
        )
        quantiles = {name: estimates[i] for i, name in enumerate(QUANTILES)}
        return {"value_count": count(finite_or_null(value)), **quantiles}

    summaries = aggregate_per_sensor(
        readings.where(all_not_null(REACTOR)), [REACTOR], sensors, build_aggregates
    )
    return summaries.where(col("value_count") > 0)


def compute_sensor_correlations(
    readings: DataFrame, sensors: Sequence[str] = SCORED_SENSORS
) -> DataFrame:
    """Compute the Pearson correlation per reactor and sensor pair, over rows where both are finite.

    The correlation is null if there are too few values or either sensor is constant.
    """

    def summarize_pair(sensor_a: str, sensor_b: str) -> Column:
        both_finite = is_finite(sensor_a) & is_finite(sensor_b)
        a = when(both_finite, col(sensor_a))
        b = when(both_finite, col(sensor_b))
        is_defined = (count(a) >= MIN_VALUES) & varies(a) & varies(b)
        pearson = finite_or_null(
            try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        )
        aggregates = {
            "pairs": count(a),
            "correlation": when(is_defined, clamp(pearson, 1.0)),
        }
        return struct(
            *alias_columns(
                {"sensor_a": lit(sensor_a), "sensor_b": lit(sensor_b), **aggregates}
            )
        )

    pair_summaries = array(
        *[summarize_pair(*pair) for pair in combinations(sensors, 2)]
    )
    wide = (
        readings.where(all_not_null(REACTOR))
        .groupBy(REACTOR)
        .agg(pair_summaries.alias("summaries"))
    )
    return wide.select(REACTOR, inline("summaries"))


def fit_power_calibration(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of electrical output on neutron flux per reactor, with RMSE.

    Residuals are computed in a second pass, because deriving the RMSE from the moments would lose
    floating-point precision when the fit is good.
    """
    points = readings.where(all_not_null(REACTOR) & is_finite(FLUX) & is_finite(POWER))
    slope = try_divide(covar_pop(FLUX, POWER), var_pop(FLUX))
    coefficients = points.groupBy(REACTOR).agg(
        when((count("*") >= MIN_VALUES) & varies(FLUX), slope).alias("slope"),
        (avg(POWER) - slope * avg(FLUX)).alias("intercept"),
    )
    residual = col(POWER) - col("intercept") - col("slope") * col(FLUX)
    return (
        lookup_join(points, checkpoint_to_shared_dir(coefficients), [REACTOR], SEQ)
        .where(all_not_null("slope"))
        .groupBy(REACTOR, "slope", "intercept")
        .agg(count("*").alias("events"), sqrt(avg(residual * residual)).alias("rmse"))
        .select(REACTOR, "events", "slope", "intercept", "rmse")
    )


def find_frequent_operating_points(
    readings: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the grid cells that contain at least ``min_share`` of the readings.

    Each cell spans 0.1 MPa, 1 degree and 5 points of flux. So few cells are occupied that partial
    aggregation leaves little to shuffle, which allows exact counts without a sketch.
    """
    scaled = {
        "pressure_cell": col(PRESSURE) * 10,
        "temp_cell": col(TEMPERATURE),
        "flux_cell": col(FLUX) / 5,
    }
    in_bigint_range = all_of(
        (value >= -(2.0**63)) & (value < 2.0**63) for value in scaled.values()
    )
    cell_cols = alias_columns({name: floor(value) for name, value in scaled.items()})
    cell_counts = (
        readings.where(in_bigint_range)
        .groupBy(*cell_cols)
        .agg(count("*").alias("events"))
    )
    return cell_counts.where(
        col("events") / cell_counts.agg(F.sum("events")).scalar() >= min_share
    )
