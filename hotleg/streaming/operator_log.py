"""A human-readable streaming log of every score, trend alert and safety command."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from hotleg.functions.times import clock_time, iso_time
from hotleg.operators import log_lines
from hotleg.operators.control import CONTROL_SENSORS
from hotleg.operators.scoring import route_alerts, score_events
from hotleg.operators.series import Series, total
from hotleg.operators.trends import order_by_arrival
from hotleg.operators.windows import build_reactor_metrics
from hotleg.schema import ARRIVAL, REACTOR, SCORED_SENSORS, SEQ, TIME
from hotleg.sources.storage import AtomicDirectory, cached
from hotleg.streaming.alerts import StreamingAnalyser
from hotleg.streaming.control import StreamingController
from hotleg.streaming.jobs import StreamJob
from hotleg.streaming.memory import decode_stream_readings
from hotleg.streaming.sinks import AppendTable, UpsertTable
from hotleg.streaming.windows import IncrementalWindowTable

SCORE_CHANNEL = "SCORE"
_LINE_SCHEMA = (
    "seq bigint, channel string, reactor_id string, line_no bigint, iso_time string, "
    "clock_time string, message string"
)


def build_operator_log_job(messages: DataFrame, folder: str) -> StreamJob:
    """Build a job that writes the operator log and updates window statistics.

    Numbered lines are appended to the ``lines`` table and written as text to ``log``. Each message
    is decoded once for the scorer, analyser, controller and window statistics, and the analyser and
    controller share one skew detection pass. ``lengths`` stores the line count per reactor.
    """
    spark = messages.sparkSession
    analyser = StreamingAnalyser(spark, f"{folder}/analyser")
    controller = StreamingController(spark, f"{folder}/controller")
    readings = decode_stream_readings(messages, SCORED_SENSORS)
    window_table = IncrementalWindowTable(
        readings, build_reactor_metrics(), f"{folder}/windows"
    )
    lines_table = AppendTable(spark, f"{folder}/lines", _LINE_SCHEMA)
    log_dir = AtomicDirectory(spark, f"{folder}/log")
    line_counts_table = UpsertTable(
        spark, f"{folder}/lengths", "reactor_id string, lines bigint", [REACTOR]
    )

    def generate_log_events(batch: DataFrame, batch_id: int) -> DataFrame:
        series = order_by_arrival(batch, (), *CONTROL_SENSORS)
        alerts = analyser.take(series, batch_id)
        commands = controller.take(series, batch_id)
        scores = route_alerts(score_events(batch)).withColumn(
            "channel", lit(SCORE_CHANNEL)
        )
        columns = (REACTOR, ARRIVAL, SEQ, "channel", TIME, lit(1).alias("lines"))
        return scores.select(
            *columns, log_lines.format_score_line().alias("message")
        ).union(
            log_lines.normalize_log_events(alerts, commands).select(
                *columns, log_lines.format_event_line()
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            window_table.take(batch, batch_id)
            events = Series.of(
                generate_log_events(batch, batch_id), REACTOR, [ARRIVAL, SEQ, "channel"]
            )
            events_with_state = events.prepend(line_counts_table.read(before=batch_id))
            numbered_events = events_with_state.running(line_no=total("lines"))
            timestamped_events = numbered_events.with_columns(
                iso_time=iso_time(TIME), clock_time=clock_time(TIME)
            )
            new_lines = lines_table.append(
                timestamped_events.rows.where(isnotnull(SEQ)), batch_id
            )
            line_counts_table.upsert(
                _get_updated_line_counts(events_with_state.rows), batch_id
            )
        if not log_dir.has(f"{batch_id:012d}"):
            log_dir.add(
                f"{batch_id:012d}",
                log_lines.render_log_text(new_lines).write.format("text"),
            )

    def read_log_text(batch_id: int, rows: int | None) -> DataFrame:
        """Read a batch's log text, using only its first file if sufficient, to avoid a sort."""
        files = log_dir.names(f"{batch_id:012d}")
        if files and rows is not None:
            first_file_df = spark.read.schema("line string").text(
                log_dir.child(f"{batch_id:012d}/{files[0]}")
            )
            if len(files) == 1 or len(first_file_df.take(rows + 1)) > rows:
                return first_file_df
        return log_lines.render_log_text(lines_table.read_batches([batch_id]))

    def get_console_output(batch_id: int, rows: int | None = None) -> list[DataFrame]:
        return [read_log_text(batch_id, rows), *window_table.news(batch_id)]

    return _LogJob(
        readings,
        process_batch,
        folder,
        lambda: lines_table.read().drop("iso_time"),
        news=get_console_output,
    )


class _LogJob(StreamJob):
    """A job that passes the display row limit to its ``news`` callback."""

    def shown(self, rows: int = 20) -> StreamJob:
        return StreamJob.shown(replace(self, news=partial(self.news, rows=rows)), rows)


def _get_updated_line_counts(lines: DataFrame) -> DataFrame:
    """Sum ``lines`` for each reactor with new lines. Previous counts have a null ``seq``."""
    totals = lines.groupBy(REACTOR).agg(
        F.sum("lines").alias("lines"), count(SEQ).alias("new")
    )
    return totals.where(col("new") > 0)
