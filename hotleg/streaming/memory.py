"""Helpers for prepending state rows from previous micro-batches to the current one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from hotleg.operators.codec import decode_telemetry
from hotleg.operators.score_stats import recent_events
from hotleg.operators.series import Series
from hotleg.operators.slicing import SLICE
from hotleg.schema import ARRIVAL, REACTOR, SEQ, TIME

IS_NEW = "is_new"
_STATE_ARRIVAL = -(2**62)


def decode_stream_readings(messages: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Decode messages, defaulting ``arrival`` to 0 for sources ordered by ``seq`` alone."""
    if ARRIVAL not in messages.columns:
        messages = messages.withColumn(ARRIVAL, lit(0).cast("bigint"))
    decoded_df = decode_telemetry(messages, sensors)
    return decoded_df.select(REACTOR, ARRIVAL, SEQ, TIME, "event_time", *sensors)


def select_state_rows(series: Series, n: int) -> DataFrame:
    """Return each reactor's last ``n`` rows, backdating ``arrival`` to precede later batches."""
    positioned_df = series.rows.withColumn("_position", struct(ARRIVAL, SEQ))
    # If no key is split, each slice is a whole reactor and rows are already partitioned by slice.
    partition_cols = [REACTOR, SLICE] if series.is_cut is None else [REACTOR]
    recent_df = recent_events(positioned_df, *partition_cols, n=n, order="_position")
    return recent_df.withColumn(ARRIVAL, col("place") + _STATE_ARRIVAL)


def union_with_state(
    batch: DataFrame | Series, state_df: DataFrame
) -> DataFrame | Series:
    """Union a batch with state rows, distinguished by ``is_new``. Missing columns are null.

    A batch that is already a ``Series`` keeps its slice boundaries, so skew detection is not rerun.
    """
    flagged_state_df = state_df.withColumn(IS_NEW, lit(False))
    if isinstance(batch, Series):
        return batch.with_columns(**{IS_NEW: lit(True)}).prepend(flagged_state_df)
    return batch.withColumn(IS_NEW, lit(True)).unionByName(
        flagged_state_df, allowMissingColumns=True
    )
