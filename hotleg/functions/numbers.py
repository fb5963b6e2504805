"""Numeric expressions that handle dirty sensor values safely.

Spark orders NaN above every number, so ``NaN > 17`` is true. Pass sensor values through
:func:`comparable` or :func:`finite_or_null` before comparing them with a threshold.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    nanvl,
    nullif,
    rint,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from hotleg.functions.columns import ColumnOrName, to_column

_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

_MILLION = 1_000_000
# Below this magnitude, the sum of ten billion values scaled to millionths fits in 38 digits.
_EXACT_SUM_LIMIT = 1e22
# Leaves enough headroom that the indices of adjacent cells also fit in 64 bits.
_MAX_CELL_INDEX = 2.0**62


def comparable(value: ColumnOrName) -> Column:
    """Replace NaN with null so that it never satisfies a comparison."""
    return nanvl(value, lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), to_column(value))


def floor_at(value: Column, low: float = 0.0) -> Column:
    """Clamp the value to a minimum of ``low``. Unlike ``greatest``, this preserves nulls."""
    return when(value < low, low).otherwise(value)


def clamp(value: Column, size: float) -> Column:
    """Clamp the value to ``[-size, size]``, preserving nulls."""
    return when(value < -size, -size).when(value > size, size).otherwise(value)


def grid_cell_index(value: ColumnOrName, width: Column | float) -> Column:
    """Return the value's grid cell index, clamping extreme values to the outermost cells."""
    return floor(clamp(to_column(value) / width, _MAX_CELL_INDEX))


def typed_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double; return null if it is invalid.

    Stricter than a cast, which would also accept ``NaN``, ``1d`` and hexadecimal notation.
    """
    text = to_column(text)
    return finite_or_null(when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")))


def varies(value: ColumnOrName) -> Column:
    """Aggregate: check for multiple distinct values, avoiding the rounding error of a variance."""
    return F.min(value) < F.max(value)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers exactly and round half away from zero.

    Returns null if the denominator is 0. Integer arithmetic avoids the double rounding that
    floating-point or decimal division would introduce.
    """
    scale = 10**places
    dividend = F.abs(numerator).cast("decimal(32,0)")
    divisor = denominator.cast("decimal(32,0)")
    quotient = call_function("div", dividend * (2 * scale) + divisor, divisor * 2)
    return when(
        denominator > 0,
        when(numerator < 0, -quotient).otherwise(quotient) / float(scale),
    )


def exact_mean(value: ColumnOrName, places: int) -> Column:
    """Aggregate: return the rounded mean of finite values, each first rounded to six decimals."""
    return mean_from_sums(*map(F.sum, mean_terms(value).values()), places)


def mean_terms(value: ColumnOrName) -> dict[str, Column]:
    """Return the per-row terms of the three sums used to compute an exact mean.

    Fixed-point sums (integer millionths) are independent of row order, partitioning and micro-batch
    boundaries. Only values too large for Spark's widest decimal are summed separately, as doubles.
    """
    value = finite_or_null(value)
    scaled = value * float(_MILLION)
    magnitude = F.abs(value)
    # Use the slow decimal conversion only for large values and those near a rounding tie.
    use_fast_path = (F.abs(scaled - rint(scaled)) < 0.25) & (magnitude < 1e8)
    scaled_decimal = (value.try_cast("decimal(28,6)") * _MILLION).cast("decimal(28,0)")
    millionths = when(use_fast_path, rint(scaled).cast("bigint")).otherwise(
        scaled_decimal
    )
    return {
        "count": value.isNotNull().cast("bigint"),
        "millionths": when(magnitude < _EXACT_SUM_LIMIT, millionths),
        "vast": when(magnitude >= _EXACT_SUM_LIMIT, value / _EXACT_SUM_LIMIT),
    }


def mean_from_sums(
    count: Column, millionths: Column, overflow_sum: Column, places: int
) -> Column:
    """Compute the mean from summed :func:`mean_terms`, rounding half away from zero; null if empty."""
    divisor = nullif(count, lit(0)) * 10 ** (6 - places)
    dividend = F.abs(zeroifnull(millionths)) + shiftright(divisor, 1)
    quotient = ((dividend - dividend % divisor) / divisor).cast("decimal(30,0)")
    scaled_mean = when(millionths < 0, -quotient).otherwise(quotient).cast("double")
    return (
        scaled_mean / float(10**places)
        + zeroifnull(try_divide(overflow_sum, count)) * _EXACT_SUM_LIMIT
    )
