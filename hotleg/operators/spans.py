"""Gap-based merging (sessionization) of timestamps and time spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, unix_micros

from hotleg.functions.columns import ColumnOrName, is_true
from hotleg.operators.series import Fold, Series, max_fold

_MICROS_PER_SECOND = 1_000_000


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds between two timestamps."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND


def merge_spans(spans: DataFrame, key: str, gap_s: float, **folds: Fold) -> Series:
    """Merge each key's ``[first_time, last_time]`` spans that are at most ``gap_s`` apart.

    Each fold must read the column it is named after, so the result can be merged again with later
    input. Spans that start in the same ``gap_s``-wide time bucket always merge, so they are
    pre-aggregated before the shuffle.
    """
    folds = {"last_time": max_fold("last_time"), **folds}
    bucket = call_function(
        "div", unix_micros("first_time"), lit(max(1, int(gap_s * _MICROS_PER_SECOND)))
    )
    buckets = spans.groupBy(key, bucket.alias("cell")).agg(
        F.min("first_time").alias("first_time"),
        *[fold.aggregate(fold.value).alias(name) for name, fold in folds.items()],
    )
    series = Series.of(buckets, key, ["first_time"]).preceding(
        _until=max_fold("last_time")
    )
    return series.runs(
        ~is_true(seconds_between("_until", "first_time") <= gap_s), **folds
    )
