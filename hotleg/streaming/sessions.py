"""Streaming sessionization of limit breaches and detection of producer outages.

Both jobs must accept arbitrarily late rows, including ones that bridge two existing sessions.
Spark's ``session_window`` supports that only in complete mode, which rewrites every session on
each trigger. Instead, these jobs merge each micro-batch with the stored sessions it can affect and
write only the changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from hotleg.functions.columns import all_not_null
from hotleg.functions.numbers import finite_or_null
from hotleg.operators.codec import flatten_telemetry
from hotleg.operators.series import max_fold, min_fold, total
from hotleg.operators.spans import merge_spans, seconds_between
from hotleg.operators.trends import is_breach
from hotleg.schema import PRESSURE, REACTOR, TEMPERATURE
from hotleg.sources.storage import cached
from hotleg.streaming.jobs import StreamJob
from hotleg.streaming.sinks import UpsertTable, to_unix_day, collect_distinct_days

_ACTIVITY_SCHEMA = (
    "msg_key string, first_time timestamp, last_time timestamp, resumed_at timestamp, "
    "silent_s double"
)


def build_breach_sessions_job(
    messages: DataFrame, output_dir: str, gap_s: float = 30.0
) -> StreamJob:
    """Build a job that sessionizes each reactor's breaches into the ``sessions`` table.

    Breaches at most ``gap_s`` apart form one session. Sessions are split at midnight for storage
    and merged on read, so a late breach only touches the rows for its own reactor and day.
    """
    readings = flatten_telemetry(messages, [PRESSURE, TEMPERATURE])
    breaches = readings.where(all_not_null(REACTOR, "event_time") & is_breach()).select(
        REACTOR,
        *_as_span("event_time"),
        lit(1).cast("bigint").alias("events"),
        finite_or_null(PRESSURE).alias("min_pressure"),
        finite_or_null(PRESSURE).alias("max_pressure"),
        finite_or_null(TEMPERATURE).alias("max_temp_hot"),
    )
    aggregations = {
        "events": total("events"),
        "min_pressure": min_fold("min_pressure"),
        "max_pressure": max_fold("max_pressure"),
        "max_temp_hot": max_fold("max_temp_hot"),
    }
    day = to_unix_day(unix_seconds("first_time"))
    keys = [REACTOR, "first_time"]
    table = UpsertTable(
        messages.sparkSession, f"{output_dir}/sessions", breaches.schema, keys, day=day
    )
    reactor_day = concat_ws(" ", day, REACTOR)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("reactor_day", reactor_day)) as new_spans:
            affected_partitions = table.read(
                before=batch_id, days=collect_distinct_days(new_spans, day)
            )
            stored_spans = affected_partitions.withColumn(
                "reactor_day", reactor_day
            ).join(
                new_spans.select("reactor_day").distinct(), "reactor_day", "left_semi"
            )
            spans = new_spans.unionByName(stored_spans)
            merged = merge_spans(
                spans,
                "reactor_day",
                gap_s,
                reactor_id=min_fold(REACTOR),
                **aggregations,
            )
            table.replace(stored_spans, merged.rows, batch_id)

    def read_sessions() -> DataFrame:
        return merge_spans(table.read(), REACTOR, gap_s, **aggregations).to_frame()

    return StreamJob(breaches, merge_batch, output_dir, read_sessions)


def build_outages_job(
    messages: DataFrame, output_dir: str, timeout_s: float = 10.0
) -> StreamJob:
    """Build a job that reports ongoing and resolved producer outages longer than ``timeout_s``.

    ``activity`` stores each producer's spans of continuous activity and the gap after each one.
    The current time is the topic's latest arrival time rather than the wall clock, so a replay
    produces the same outages.
    """
    heartbeats = messages.select("msg_key", *_as_span("appended_at"))
    table = UpsertTable(
        messages.sparkSession,
        f"{output_dir}/activity",
        _ACTIVITY_SCHEMA,
        ["msg_key", "first_time"],
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            is_affected = col("resumed_at") >= _collect_timestamp_literal(
                batch_df, F.min("first_time")
            )
            stored_spans = table.read(
                before=batch_id, where=isnull("resumed_at") | is_affected
            )
            spans = batch_df.unionByName(stored_spans.select(*batch_df.columns))
            latest_arrival = _collect_timestamp_literal(spans, F.max("last_time"))
            idle_s = seconds_between(
                "last_time", coalesce("resumed_at", latest_arrival)
            )
            merged = merge_spans(spans, "msg_key", timeout_s).lead(
                resumed_at="first_time"
            )
            table.replace(
                stored_spans, merged.rows.withColumn("silent_s", idle_s), batch_id
            )

    def read_outages() -> DataFrame:
        outages = table.read().where(
            all_not_null("msg_key") & (col("silent_s") > timeout_s)
        )
        return outages.select(
            "msg_key", col("last_time").alias("last_heard"), "resumed_at", "silent_s"
        )

    return StreamJob(heartbeats, merge_batch, output_dir, read_outages)


def _as_span(time_col: str) -> Sequence[Column]:
    return col(time_col).alias("first_time"), col(time_col).alias("last_time")


def _collect_timestamp_literal(rows: DataFrame, agg_expr: Column) -> Column:
    """Collect an aggregated timestamp as a literal, so filters on it can be pushed down."""
    (micros,) = rows.agg(unix_micros(agg_expr)).first()
    return timestamp_micros(lit(micros).cast("bigint"))
