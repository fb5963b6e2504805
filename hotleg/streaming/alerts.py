"""Streaming trend analysis of the telemetry topic.

Each micro-batch runs through the same operators as an archive replay, combined with state from
previous batches held in two small tables. The rules are therefore defined once and run in the JVM,
and a reactor that dominates a batch is sliced like any skewed key. Per-key state in
``applyInPandasWithState`` would send all of that reactor's rows to one Python worker.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hotleg.functions.columns import all_not_null
from hotleg.operators import alerts, trends
from hotleg.operators.log_lines import (
    format_event_line,
    normalize_log_events,
    format_console_lines,
)
from hotleg.operators.series import Series, latest
from hotleg.plant import (
    SLOPE_WINDOW_ROWS,
    DEFAULT_SIGNALS,
    DEFAULT_COOLDOWN,
    AlertCooldown,
    Signal,
)
from hotleg.schema import ARRIVAL, REACTOR, SENSOR_TYPES, SEQ, TIME
from hotleg.sources.storage import cached
from hotleg.streaming.jobs import StreamJob
from hotleg.streaming.memory import (
    IS_NEW,
    union_with_state,
    decode_stream_readings,
    select_state_rows,
)
from hotleg.streaming.sinks import AppendTable, UpsertTable

_COOLDOWN_SCHEMA = "channel string, reactor_id string, ts_epoch double"
_ALERT_SCHEMA = (
    f"arrival bigint, seq bigint, {_COOLDOWN_SCHEMA}, severity string, signal_value double, slope double, "
    "eta_s double, breaches string"
)


def trend_alerts(
    messages: DataFrame,
    folder: str,
    signals: Sequence[Signal] = DEFAULT_SIGNALS,
    cooldown: AlertCooldown = DEFAULT_COOLDOWN,
) -> StreamJob:
    """Build a job that appends rate-limited alerts to ``alerts``, skipping invalid messages."""
    analyser = StreamingAnalyser(messages.sparkSession, folder, signals, cooldown)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            analyser.take(batch, batch_id)

    def get_console_output(batch_id: int) -> list[DataFrame]:
        return [
            format_console_lines(
                normalize_log_events(analyser.feed.read_batches([batch_id])),
                format_event_line(),
            )
        ]

    def read_alerts() -> DataFrame:
        return analyser.feed.read().drop(ARRIVAL)

    readings = decode_stream_readings(messages, [signal.sensor for signal in signals])
    return StreamJob(
        readings, process_batch, folder, read_alerts, news=get_console_output
    )


class StreamingAnalyser:
    """A trend analyser that stores its output and state tables under ``folder``.

    ``recent`` holds each reactor's latest readings and the resulting band flags. ``clocks`` holds
    the last alert time per reactor and channel.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        signals: Sequence[Signal] = DEFAULT_SIGNALS,
        cooldown: AlertCooldown = DEFAULT_COOLDOWN,
    ) -> None:
        self._signals = signals
        self._spacing = cooldown
        self._latches = alerts.band_latches(signals)
        state_fields = [
            "reactor_id string, arrival bigint, seq bigint, ts_epoch double",
            *(f"{signal.sensor} {SENSOR_TYPES[signal.sensor]}" for signal in signals),
            *(f"{name} boolean" for name in self._latches),
        ]
        self.feed = AppendTable(spark, f"{folder}/alerts", _ALERT_SCHEMA)
        self._recent = UpsertTable(
            spark, f"{folder}/recent", ", ".join(state_fields), [SEQ]
        )
        self._clocks = UpsertTable(
            spark, f"{folder}/clocks", _COOLDOWN_SCHEMA, [REACTOR, "channel"]
        )

    def take(self, batch: DataFrame | Series, batch_id: int) -> DataFrame:
        """Process a cached micro-batch of readings and return its alerts."""
        flags = {
            name: when(col(IS_NEW), flag).otherwise(col(name))
            for name, flag in self._latches.items()
        }
        readings = union_with_state(batch, self._recent.read(before=batch_id))
        flagged_series = trends.build_rate_series(
            readings, self._signals, IS_NEW, *flags
        ).with_columns(**flags)
        with cached(flagged_series.rows):
            new_alerts = self._raise_alerts(flagged_series, batch_id)
            forward_filled = flagged_series.running(
                **{name: latest(name) for name in flags}
            )
            self._recent.overwrite(
                select_state_rows(forward_filled, SLOPE_WINDOW_ROWS), batch_id
            )
        return new_alerts

    def _raise_alerts(self, flagged_series: Series, batch_id: int) -> DataFrame:
        """Append rate-limited alerts and update the cooldown state.

        Each channel's previous alert is prepended, so it passes the rate limiter again and
        restores the channel's cooldown.
        """
        candidates = alerts.alert_candidates(
            flagged_series, self._signals, IS_NEW
        ).where(col(IS_NEW))
        candidates_with_state = candidates.prepend(self._clocks.read(before=batch_id))
        rate_limited_df = alerts.rate_limit(candidates_with_state, self._spacing)
        new_alerts = self.feed.append(
            rate_limited_df.where(all_not_null(IS_NEW)), batch_id
        )
        last_alert_times = new_alerts.groupBy(REACTOR, "channel").agg(
            F.max(TIME).alias(TIME)
        )
        self._clocks.upsert(last_alert_times, batch_id)
        return new_alerts
