"""Readings ordered by event time (the sender's clock) for historical analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hotleg.functions.columns import ColumnOrName, is_true, all_not_null
from hotleg.functions.numbers import is_finite
from hotleg.operators.series import Series
from hotleg.schema import REACTOR, SEQ, TIME

# Readings arrive about once per second; an interval longer than this counts as a gap in the data.
MAX_STEP_S = 5.0


def filter_timeline_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null reactor and a finite timestamp."""
    return readings.where(all_not_null(REACTOR) & is_finite(TIME))


def build_timeline(readings: DataFrame, *columns: ColumnOrName) -> Series:
    """Build a per-reactor series of ``columns`` from valid readings, by time and then arrival."""
    valid_df = filter_timeline_readings(readings).select(REACTOR, TIME, SEQ, *columns)
    return Series.of(valid_df, REACTOR, [TIME, SEQ])


def deduplicate_by_timestamp(series: Series) -> Series:
    """Keep the last reading to arrive for each timestamp, since it corrects the earlier ones."""
    latest = series.lead(_next_time=TIME).where(
        ~is_true(col("_next_time") == col(TIME))
    )
    return latest.drop("_next_time")
