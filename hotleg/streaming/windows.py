"""Windowed aggregations over streaming readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, struct, unix_seconds

from hotleg.functions.columns import all_of, alias_columns
from hotleg.operators import windows
from hotleg.operators.codec import flatten_telemetry
from hotleg.operators.fleet import attach_sites
from hotleg.operators.scoring import score_events
from hotleg.schema import SCORED_SENSORS
from hotleg.sources.storage import cached
from hotleg.streaming.jobs import StreamJob
from hotleg.streaming.sinks import (
    AppendTable,
    UpsertTable,
    to_unix_day,
    collect_distinct_days,
    force_state_commit,
)

ALLOWED_LATENESS = "5 seconds"


def with_watermark(
    readings: DataFrame, delay: str | None = ALLOWED_LATENESS
) -> DataFrame:
    """Set a watermark on ``event_time``; a ``delay`` of ``None`` allows unbounded lateness."""
    return readings if delay is None else readings.withWatermark("event_time", delay)


def build_window_stats_job(
    readings: DataFrame,
    output_dir: str,
    mode: str = "update",
    lateness: str | None = None,
    duration: str = windows.WINDOW_LENGTH,
) -> StreamJob:
    """Build a job that maintains windowed statistics of the readings in the ``windows`` table.

    Args:
        mode: The output mode. ``update`` writes the windows changed by a micro-batch and
            ``complete`` writes all windows; both leave the table up to date after each trigger.
            ``append`` writes each window once the watermark passes it, then evicts its state.
        lateness: The watermark delay. If ``None``, arbitrarily late readings still update their
            windows and ``update`` needs no state store. ``complete`` always accepts late readings
            and retains the state of every window.
    """
    return _build_window_job(
        readings, windows.build_reactor_metrics(duration), output_dir, mode, lateness
    )


def build_site_risk_job(
    messages: DataFrame,
    registry: DataFrame,
    output_dir: str,
    mode: str = "update",
    lateness: str | None = None,
) -> StreamJob:
    """Build a job that aggregates risk per site over sliding windows.

    See :func:`build_window_stats_job` for the options.
    """
    scored = attach_sites(
        score_events(flatten_telemetry(messages, SCORED_SENSORS)), registry
    )
    return _build_window_job(
        scored, windows.build_risk_metrics("site"), output_dir, mode, lateness
    )


class IncrementalWindowTable:
    """A day-partitioned table of window aggregates that accepts arbitrarily late rows.

    Partial aggregates are stored alongside the final metrics. Each micro-batch merges its partial
    aggregates into those of the affected windows and reads only their partitions.
    """

    def __init__(
        self, rows: DataFrame, figures: windows.WindowMetrics, path: str
    ) -> None:
        self._figures = figures
        self._day = to_unix_day(unix_seconds("window_start"))
        schema = self._stored(figures.partial(rows)).schema
        self._table = UpsertTable(
            rows.sparkSession, path, schema, figures.keys, day=self._day
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table."""
        partial_aggs = self._figures.partial(batch_df)
        keys = self._figures.keys
        if self._table.is_new():
            self._table.upsert(self._stored(partial_aggs), batch_id)
            return
        with cached(partial_aggs):
            stored_windows = self._table.read(
                before=batch_id, days=collect_distinct_days(partial_aggs, self._day)
            )
            join_condition = all_of(
                stored_windows[key].eqNullSafe(partial_aggs[key]) for key in keys
            )
            previous_aggs = stored_windows.join(
                partial_aggs, join_condition, "left_semi"
            ).select(*keys, "parts.*")
            merged_aggs = self._figures.merged(partial_aggs.unionByName(previous_aggs))
            self._table.upsert(self._stored(merged_aggs), batch_id)

    def read(self) -> DataFrame:
        """Read the final metrics of all windows."""
        return self._table.read().drop("parts")

    def news(self, batch_id: int) -> list[DataFrame]:
        """Return the windows in the latest day partition, newest first."""
        latest = self._table.read(days=self._table.days()[-1:]).drop("parts")
        return [latest.orderBy(desc("window_start"), self._figures.by)]

    def _stored(self, partial_aggs: DataFrame) -> DataFrame:
        partials_struct = struct(*self._figures.parts).alias("parts")
        return partial_aggs.select(
            *self._figures.keys, *alias_columns(self._figures.measures), partials_struct
        )


def _build_window_job(
    rows: DataFrame,
    figures: windows.WindowMetrics,
    output_dir: str,
    mode: str,
    lateness: str | None,
) -> StreamJob:
    spark = rows.sparkSession
    path = f"{output_dir}/windows"
    if mode == "update" and lateness is None:
        incremental_table = IncrementalWindowTable(rows, figures, path)
        return StreamJob(
            rows,
            incremental_table.take,
            output_dir,
            incremental_table.read,
            news=incremental_table.news,
        )

    stats = figures.of(with_watermark(rows, lateness))
    if mode == "append":
        append_table = AppendTable(spark, path, stats.schema)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if append_table.has(batch_id):
                force_state_commit(batch_df)
            append_table.append(batch_df, batch_id)

        return StreamJob(stats, append_batch, output_dir, append_table.read, mode)
    if mode == "complete":
        table = UpsertTable(spark, path, stats.schema, figures.keys)
        return StreamJob(stats, table.overwrite, output_dir, table.read, mode)
    day = to_unix_day(unix_seconds("window_start"))
    table = UpsertTable(spark, path, stats.schema, figures.keys, day=day)
    return StreamJob(stats, table.upsert, output_dir, table.read, mode)
