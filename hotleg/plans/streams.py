"""Jobs that run a streaming query over the stored tables until all available data is processed.

Each job returns its query's output. A rerun with the same ``out_dir`` processes only the files
added since the last run. For an unbounded topic, start the jobs in :mod:`hotleg.streaming`.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hotleg.functions.times import event_time
from hotleg.operators.codec import flatten_telemetry
from hotleg.operators.score_stats import flat_report
from hotleg.operators.windows import WINDOW_SENSORS
from hotleg.schema import REACTOR, TIME
from hotleg.sources.storage import resolve_output_dir
from hotleg.sources.tables import read_table, stream_in_order, stream_table
from hotleg.sources.topics import FileTopic, replay_in_two_batches
from hotleg.streaming import alerts, control, feeds, monitor, scores, sessions, windows
from hotleg.streaming.operator_log import build_operator_log_job


def stream_decode_display(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode and flatten each message, and display every micro-batch."""
    folder = resolve_output_dir(spark, out_dir, "stream_decode_display")
    return feeds.build_display_job(_stream_messages(spark, data_dir), folder).catch_up()


def stream_deduplicate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the topic's readings, which producer retries can repeat."""
    folder = resolve_output_dir(spark, out_dir, "stream_deduplicate")
    return feeds.build_dedup_job(
        _stream_ordered_messages(spark, data_dir, folder), folder
    ).catch_up()


def stream_latest_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each sensor's latest valid value."""
    folder = resolve_output_dir(spark, out_dir, "stream_latest_values")
    return feeds.build_latest_values_job(
        stream_table(spark, data_dir, "readings"), folder
    ).catch_up()


def stream_score_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every message, append it to a persistent history and report the warnings."""
    folder = resolve_output_dir(spark, out_dir, "stream_score_history")
    return scores.build_score_history_job(
        _stream_messages(spark, data_dir), folder
    ).catch_up()


def stream_running_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain cumulative score statistics, risk level counts and rule counts."""
    folder = resolve_output_dir(spark, out_dir, "stream_running_stats")
    return scores.build_running_stats_job(
        _stream_messages(spark, data_dir), folder
    ).catch_up()


def stream_stats_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the full scoring report: totals, risk levels, top rules and latest events."""
    folder = resolve_output_dir(spark, out_dir, "stream_stats_report")
    return flat_report(
        scores.build_report_job(_stream_messages(spark, data_dir), folder).catch_up()
    )


def stream_catalogue_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every message against user-defined rule catalogues, reloaded for each micro-batch."""
    folder = resolve_output_dir(spark, out_dir, "stream_catalogue_scores")
    load_rules = partial(read_table, spark, data_dir, "risk_rules")
    return scores.build_catalogue_scores_job(
        _stream_messages(spark, data_dir), folder, load_rules
    ).catch_up()


def stream_window_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ten statistics per reactor and 30-second window from the topic."""
    folder = resolve_output_dir(spark, out_dir, "stream_window_stats")
    readings = flatten_telemetry(_stream_messages(spark, data_dir), WINDOW_SENSORS)
    return windows.build_window_stats_job(readings, folder).catch_up()


def stream_window_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert 30-second statistics of flattened readings, so late data updates its window."""
    folder = resolve_output_dir(spark, out_dir, "stream_window_upsert")
    readings = stream_table(spark, data_dir, "readings").withColumn(
        "event_time", event_time(TIME)
    )
    return windows.build_window_stats_job(readings, folder).catch_up()


def stream_closed_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each 30-second window once, using a five-second watermark, then evict its state."""
    folder = resolve_output_dir(spark, out_dir, "stream_closed_windows")
    readings = flatten_telemetry(
        _stream_ordered_messages(spark, data_dir, folder), WINDOW_SENSORS
    )
    return windows.build_window_stats_job(
        readings, folder, "append", windows.ALLOWED_LATENESS
    ).catch_up()


def stream_sliding_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each site's risk over a two-minute window that slides every 30 seconds."""
    folder = resolve_output_dir(spark, out_dir, "stream_sliding_risk")
    reactors = read_table(spark, data_dir, "reactors")
    return windows.build_site_risk_job(
        _stream_messages(spark, data_dir), reactors, folder
    ).catch_up()


def stream_trend_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit rate-limited breach alerts, warnings and stabilisation notices from the topic."""
    folder = resolve_output_dir(spark, out_dir, "stream_trend_alerts")
    return alerts.trend_alerts(
        _stream_ordered_messages(spark, data_dir, folder), folder
    ).catch_up()


def stream_breach_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise limit breaches into incidents, so that each burst needs only one ticket."""
    folder = resolve_output_dir(spark, out_dir, "stream_breach_sessions")
    return sessions.build_breach_sessions_job(
        _stream_messages(spark, data_dir), folder
    ).catch_up()


def stream_silent_reactors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Open an outage when a producer is idle for over ten seconds; close it when it resumes."""
    folder = resolve_output_dir(spark, out_dir, "stream_silent_reactors")
    return sessions.build_outages_job(
        _stream_ordered_messages(spark, data_dir, folder), folder
    ).catch_up()


def stream_safety_controller(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the safety controller on the topic and publish a command whenever the action changes."""
    folder = resolve_output_dir(spark, out_dir, "stream_safety_controller")
    messages = _stream_ordered_messages(spark, data_dir, folder)
    return control.build_safety_controller_job(
        messages, folder, FileTopic(f"{folder}/topic")
    ).catch_up()


def stream_monitoring_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Show the live controller's warm-up, and its values and slopes while no action is active."""
    folder = resolve_output_dir(spark, out_dir, "stream_monitoring_status")
    return (
        control.build_monitoring_status_job(
            _stream_ordered_messages(spark, data_dir, folder), folder
        )
        .shown()
        .catch_up()
    )


def stream_operator_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine all scores, trend alerts and safety commands into a human-readable operator log."""
    folder = resolve_output_dir(spark, out_dir, "stream_operator_log")
    return (
        build_operator_log_job(
            _stream_ordered_messages(spark, data_dir, folder), folder
        )
        .shown()
        .catch_up()
    )


def stream_current_action(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each reactor's latest safety command, as consumed by the plant."""
    folder = resolve_output_dir(spark, out_dir, "stream_current_action")
    return control.build_current_actions_job(
        _stream_ordered_messages(spark, data_dir, folder), folder
    ).catch_up()


def stream_current_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each reactor's commanded settings as operator commands arrive."""
    folder = resolve_output_dir(spark, out_dir, "stream_current_settings")
    commands = stream_in_order(spark, data_dir, "control_commands", folder)
    return control.current_settings(commands, folder).catch_up()


def stream_scram_confirmation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join shutdown commands to readings to confirm that the rods dropped within ten seconds."""
    folder = resolve_output_dir(spark, out_dir, "stream_scram_confirmation")
    commands = stream_table(spark, data_dir, "control_commands")
    readings = stream_table(spark, data_dir, "readings")
    return control.build_scram_confirmations_job(commands, readings, folder).catch_up()


def monitor_entry_point(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a monitor restart in both modes and return output counts and totals per reactor.

    The stored messages are replayed to a topic in two batches, with the monitor stopped in between.
    """
    folder = resolve_output_dir(spark, out_dir, "monitor_entry_point")
    topic, outputs = FileTopic(f"{folder}/topic"), {}
    for _ in replay_in_two_batches(
        read_table(spark, data_dir, "telemetry_messages"), topic
    ):
        for mode in monitor.MODES:
            outputs[mode] = monitor.run_monitor(
                spark, topic, folder, mode, "earliest", availableNow=True
            )

    total_exprs = {
        "display": count("event_time"),
        "scores": F.sum("score"),
        "windows": F.sum("events_count"),
    }
    metrics = [
        df.groupBy(
            lit(name).alias("output_name"), REACTOR, lit(mode).alias("mode")
        ).agg(count("*").alias("row_count"), total_exprs[name].alias("total"))
        for mode, mode_outputs in outputs.items()
        for name, df in mode_outputs.items()
    ]
    return reduce(DataFrame.unionByName, metrics)


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "telemetry_messages")


def _stream_ordered_messages(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    return stream_in_order(spark, data_dir, "telemetry_messages", folder)
