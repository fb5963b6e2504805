"""The trend analyser: limit breaches, slopes, forecasts and stabilisation notices.

It sees a reactor's readings in the order of their arrival, late and repeated ones included,
because that is what operators saw. A *rated* reading has ``dt`` and a slope for each signal.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from hotleg.functions.columns import (
    any_of,
    arrival_order_columns,
    first_match,
    is_true,
    explode_records,
    all_not_null,
)
from hotleg.functions.numbers import comparable, finite_or_null, is_finite
from hotleg.functions.text import join_matching_names
from hotleg.operators.series import Series
from hotleg.plant import SLOPE_WINDOW_ROWS, DEFAULT_SIGNALS, Signal
from hotleg.schema import REACTOR, SEQ, TIME


def slope_name(signal: Signal) -> str:
    """The name of the signal's slope in rated readings."""
    return f"{signal.name}_slope"


def breach_conditions(signal: Signal) -> dict[str, tuple[float, Column]]:
    """By breach name, each hard limit of the signal and whether a reading is at or beyond it.

    The tests are plain comparisons, which a scan can skip data by. NaN lies above infinity.
    """
    value, tests = col(signal.sensor), {}
    if signal.low is not None:
        tests[f"{signal.breach}_LOW"] = signal.low, value.isNotNull() & (
            value <= signal.low
        )
    if signal.high is not None:
        is_high = value.isNotNull() & value.between(signal.high, math.inf)
        tests[f"{signal.breach}_HIGH"] = signal.high, is_high
    return tests


def is_breach(signals: Sequence[Signal] = DEFAULT_SIGNALS) -> Column:
    """Whether a reading is at or beyond any hard limit. Null and NaN breach nothing."""
    return any_of(
        test for signal in signals for _, test in breach_conditions(signal).values()
    )


def breach_names(signals: Sequence[Signal] = DEFAULT_SIGNALS) -> Column:
    """The limits that a reading breaches, joined by commas."""
    return join_matching_names(
        (name, test)
        for signal in signals
        for name, (_, test) in breach_conditions(signal).items()
    )


def deviation(signal: Signal) -> Column:
    """The signed distance from the setpoint."""
    return comparable(signal.sensor) - signal.target


def in_band(signal: Signal) -> Column:
    """Whether the signal lies in the stable band around its setpoint."""
    return is_true(F.abs(deviation(signal)) <= signal.margin)


def is_eligible(signals: Sequence[Signal] = DEFAULT_SIGNALS) -> Column:
    """Whether a rated reading is analysed: time has moved on, and no breach overrides trends."""
    return is_true(col("dt") > 0) & ~is_breach(signals)


def direction(signal: Signal) -> Column:
    """STABLE, DIVERGING from the setpoint, CONVERGING on it, or NEUTRAL."""
    slope = col(slope_name(signal))
    above = deviation(signal) > 0
    below = deviation(signal) < 0
    leaves = (above & (slope > signal.diverging_above)) | (
        below & (slope < -signal.diverging_below)
    )
    nears = (above & (slope < -signal.converging_above)) | (
        below & (slope > signal.converging_below)
    )
    cases = [(in_band(signal), "STABLE"), (leaves, "DIVERGING"), (nears, "CONVERGING")]
    return first_match(cases, "NEUTRAL")


def limit_ahead(signal: Signal) -> Column:
    """The hard limit that the signal's slope points at, if there is one."""
    slope = col(slope_name(signal))
    return when(slope > 0, signal.high).when(slope < 0, signal.low).cast("double")


def seconds_to_limit(signal: Signal) -> Column:
    """When the signal would reach that limit if it went on in a straight line."""
    return try_divide(
        limit_ahead(signal) - comparable(signal.sensor), slope_name(signal)
    )


def with_outlook(rated: Series, signals: Sequence[Signal] = DEFAULT_SIGNALS) -> Series:
    """Add ``<signal>_direction``, ``<signal>_eta_s`` and ``<signal>_severity`` to rated readings.

    The severity is RAPID or CREEPING if the signal diverges and its limit is near for that speed.
    """
    course, severities = {}, {}
    for signal in signals:
        heading = f"{signal.name}_direction"
        eta = f"{signal.name}_eta_s"
        course |= {heading: direction(signal), eta: seconds_to_limit(signal)}
        speed = F.abs(slope_name(signal))
        severities[f"{signal.name}_severity"] = first_match(
            [
                ((col(heading) != "DIVERGING") | (col(eta) <= 0), None),
                (
                    speed >= signal.rapid,
                    when(col(eta) < signal.rapid_horizon_s, "RAPID"),
                ),
                (
                    (speed >= signal.creeping) & (col(eta) < signal.creeping_horizon_s),
                    "CREEPING",
                ),
            ]
        )
    return rated.with_columns(**course).with_columns(**severities)


def find_limit_breaches(
    readings: DataFrame, signals: Sequence[Signal] = DEFAULT_SIGNALS
) -> DataFrame:
    """The readings that breach a hard limit, with the names of the ``breaches``."""
    return readings.where(is_breach(signals)).withColumn(
        "breaches", breach_names(signals)
    )


def compute_setpoint_deviation(
    readings: DataFrame, signals: Sequence[Signal] = DEFAULT_SIGNALS
) -> DataFrame:
    """Each reading's distance from the setpoints, and whether it lies in the stable bands."""
    columns = []
    for signal in signals:
        columns.append(finite_or_null(deviation(signal)).alias(f"{signal.name}_dev"))
        columns.append(in_band(signal).alias(f"{signal.name}_in_band"))
    return readings.select(SEQ, REACTOR, *columns)


def filter_usable_readings(
    readings: DataFrame, sensors: Sequence[str], *keep: str
) -> DataFrame:
    """The readings with a reactor, a finite time and all ``sensors``, cut down to these."""
    usable = readings.where(all_not_null(REACTOR, *sensors) & is_finite(TIME))
    return usable.select(
        REACTOR, *arrival_order_columns(readings), TIME, *sensors, *keep
    )


def order_by_arrival(
    readings: DataFrame | Series, sensors: Sequence[str] = (), *keep: str
) -> Series:
    """Each reactor's :func:`usable_readings` in the order of arrival.

    Given such a series, this narrows it and keeps its cuts. So several analyses of one table need
    to measure its keys only once.
    """
    if isinstance(readings, Series):
        return readings.where(all_not_null(*sensors)).select(TIME, *sensors, *keep)
    return Series.of(
        filter_usable_readings(readings, sensors, *keep),
        REACTOR,
        arrival_order_columns(readings),
    )


def with_slopes(
    series: Series, slopes: Mapping[str, str], rows_back: int = SLOPE_WINDOW_ROWS
) -> Series:
    """Add ``dt`` since the reading ``rows_back`` earlier and, by name, each sensor's slope.

    A slope joins the two end points and is null unless time has moved forward between them.
    """
    earlier = {f"_earlier_{name}": name for name in (TIME, *slopes.values())}
    dt = col(TIME) - col(f"_earlier_{TIME}")
    rates = {
        name: when(dt > 0, comparable((col(sensor) - col(f"_earlier_{sensor}")) / dt))
        for name, sensor in slopes.items()
    }
    return series.lag(rows_back, **earlier).with_columns(dt=dt, **rates).drop(*earlier)


def build_rate_series(
    readings: DataFrame | Series,
    signals: Sequence[Signal] = DEFAULT_SIGNALS,
    *keep: str,
) -> Series:
    """The readings that have every signal, as rated series in the order of arrival."""
    slopes = {slope_name(signal): signal.sensor for signal in signals}
    return with_slopes(order_by_arrival(readings, list(slopes.values()), *keep), slopes)


def analyse_readings(readings: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """The eligible readings with their slopes and outlook."""
    eligible = build_rate_series(readings, signals).where(is_eligible(signals))
    return with_outlook(eligible, signals).to_frame()


def compute_rates_of_change(
    readings: DataFrame, signals: Sequence[Signal] = DEFAULT_SIGNALS
) -> DataFrame:
    """Each usable reading's ``dt`` and finite slopes."""
    slopes = [
        finite_or_null(slope_name(signal)).alias(slope_name(signal))
        for signal in signals
    ]
    return build_rate_series(readings, signals).rows.select(
        SEQ, REACTOR, TIME, "dt", *slopes
    )


def classify_trend_directions(
    readings: DataFrame, signals: Sequence[Signal] = DEFAULT_SIGNALS
) -> DataFrame:
    """The :func:`direction` of each signal at each eligible reading."""
    directions = [f"{signal.name}_direction" for signal in signals]
    return analyse_readings(readings, signals).select(SEQ, REACTOR, TIME, *directions)


def forecast_time_to_limit(
    readings: DataFrame, signals: Sequence[Signal] = DEFAULT_SIGNALS
) -> DataFrame:
    """A straight-line forecast for each eligible reading and signal that heads for a limit.

    Those with a ``severity`` are the analyser's warnings, before any rate limit.
    """
    forecasts = explode_records(
        {
            "sensor": lit(signal.sensor),
            "severity": col(f"{signal.name}_severity"),
            "signal_value": col(signal.sensor).cast("double"),
            "slope": col(slope_name(signal)),
            "limit_value": limit_ahead(signal),
            "eta_s": col(f"{signal.name}_eta_s"),
        }
        for signal in signals
    )
    rows = analyse_readings(readings, signals).select(SEQ, REACTOR, TIME, forecasts)
    return rows.where(is_finite("slope") & all_not_null("limit_value"))


def get_forecast_warnings(
    readings: DataFrame, signals: Sequence[Signal] = DEFAULT_SIGNALS
) -> DataFrame:
    """The forecasts in which a signal leaves its setpoint and will soon reach a limit."""
    return forecast_time_to_limit(readings, signals).where(all_not_null("severity"))
