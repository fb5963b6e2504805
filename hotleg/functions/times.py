"""Conversions from epoch seconds. All use UTC, regardless of the session time zone.

Producer clocks are unreliable, so each conversion returns null outside the years 1970 to 9999.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    replace,
    substring_index,
    timestamp_seconds,
    when,
)

from hotleg.functions.columns import ColumnOrName, to_column

DAY_S = 86_400
_YEAR_10000 = 253_402_300_800


def is_valid_epoch(epoch: ColumnOrName) -> Column:
    """Check whether the epoch falls within the years 1970 to 9999."""
    return (to_column(epoch) >= 0) & (to_column(epoch) < _YEAR_10000)


def is_on_day(epoch: ColumnOrName, day: date) -> Column:
    """Check whether the epoch falls on ``day``, using a range for Parquet predicate pushdown."""
    midnight = (day - date(1970, 1, 1)).days * DAY_S
    return (to_column(epoch) >= midnight) & (to_column(epoch) < midnight + DAY_S)


def whole_seconds(epoch: ColumnOrName) -> Column:
    """Truncate the epoch to whole seconds."""
    return when(is_valid_epoch(epoch), floor(epoch))


def event_time(epoch: ColumnOrName) -> Column:
    """Convert the epoch to a timestamp, truncated to whole seconds."""
    return timestamp_seconds(whole_seconds(epoch))


def utc_day(epoch: ColumnOrName) -> Column:
    """Convert the epoch to a UTC date."""
    return date_from_unix_date(floor(whole_seconds(epoch) / DAY_S).cast("int"))


def format_utc(epoch: ColumnOrName) -> Column:
    """Format the epoch as a date and time, e.g. ``2025-01-31 07:05:09``."""
    since_midnight = make_dt_interval(secs=whole_seconds(epoch) % DAY_S)
    return (utc_day(epoch).cast("timestamp_ntz") + since_midnight).cast("string")


def iso_time(epoch: ColumnOrName) -> Column:
    """Format the epoch as ISO 8601, e.g. ``2025-01-31T07:05:09Z``."""
    return concat(replace(format_utc(epoch), lit(" "), lit("T")), lit("Z"))


def clock_time(epoch: ColumnOrName) -> Column:
    """Format the epoch as a time of day, e.g. ``07:05:09``."""
    return substring_index(format_utc(epoch), " ", -1)
