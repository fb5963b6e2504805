"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when

from hotleg.functions.times import event_time
from hotleg.operators.codec import flatten_telemetry
from hotleg.operators.score_stats import flat_report
from hotleg.plans import ingest_sql, reports_sql, streams, streams_sql
from hotleg.sources.tables import read_table, stream_table
from hotleg.sources.topics import FileTopic
from hotleg.streaming import alerts, control, feeds, scores, sessions, windows
from hotleg.streaming.operator_log import build_operator_log_job
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    fail_before_commit,
    new_session,
    run_sql,
    side_by_side,
)

STREAM_ORDER_COLUMNS = {
    "telemetry_messages": "seq",
    "readings": "seq",
    "control_commands": "command_id",
}
# Jobs that include rows from earlier micro-batches in a series.
STATEFUL_JOBS = ("log", "alerts", "controller", "settings", "outages")
SPLIT_FRACTIONS = (0.0, 0.02, 0.41, 0.4115, 1.0)


class PlantStreams:
    """Replays the input tables as file streams in sequential chunks."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self._data_dir = data_dir
        self._inbox = folder / "inbox"
        self.out = str(folder / "out")
        for table_name in STREAM_ORDER_COLUMNS:
            (self._inbox / f"{table_name}.parquet").mkdir(parents=True)
        self.messages, self.readings, self.commands = (
            stream_table(spark, str(self._inbox), table_name)
            for table_name in STREAM_ORDER_COLUMNS
        )
        self.register = read_table(spark, data_dir, "reactors")

    def deliver(self, start_fraction: float, end_fraction: float):
        for table_name, order_col in STREAM_ORDER_COLUMNS.items():
            table = pq.read_table(f"{self._data_dir}/{table_name}.parquet").sort_by(
                order_col
            )
            start_row = int(start_fraction * len(table))
            end_row = int(end_fraction * len(table))
            num_redelivered = (
                min(start_row, 3) if table_name == "control_commands" else 0
            )
            chunk = table[start_row - num_redelivered : end_row].sort_by(
                [(order_col, "descending")]
            )
            pq.write_table(
                chunk,
                self._inbox / f"{table_name}.parquet" / f"{start_fraction}.parquet",
            )


def with_result_transform(transform, job):
    return replace(job, result=lambda: transform(job.result()))


def fixed_wording(log):
    return log.withColumn("message", when(col("channel") == "SCORE", col("message")))


JOBS = {
    "log": (
        lambda p: with_result_transform(
            fixed_wording, build_operator_log_job(p.messages, p.out)
        ),
        streams_sql.STREAM_OPERATOR_LOG,
    ),
    "report": (
        lambda p: with_result_transform(
            flat_report, scores.build_report_job(p.messages, p.out)
        ),
        streams_sql.TOPIC_REPORT,
    ),
    "status": (
        lambda p: control.build_monitoring_status_job(p.messages, p.out),
        streams_sql.STREAM_STATUS,
    ),
    "display": (
        lambda p: feeds.build_display_job(p.messages, p.out),
        ingest_sql.DECODED_MESSAGES,
    ),
    "first copies": (
        lambda p: feeds.build_dedup_job(p.messages, p.out),
        streams_sql.DEDUPLICATED_READINGS,
    ),
    "latest values": (
        lambda p: feeds.build_latest_values_job(p.readings, p.out),
        streams_sql.LATEST_VALUES,
    ),
    "history": (
        lambda p: scores.build_score_history_job(p.messages, p.out),
        streams_sql.MESSAGE_SCORES,
    ),
    "running stats": (
        lambda p: scores.build_running_stats_job(p.messages, p.out),
        streams_sql.RUNNING_STATS,
    ),
    "whole windows": (
        lambda p: windows.build_window_stats_job(
            flatten_telemetry(p.messages), p.out, "complete"
        ),
        streams_sql.TOPIC_WINDOWS,
    ),
    "upserted windows": (
        lambda p: windows.build_window_stats_job(
            p.readings.withColumn("event_time", event_time("ts_epoch")), p.out
        ),
        reports_sql.WINDOW_STATS,
    ),
    "site risk": (
        lambda p: windows.build_site_risk_job(p.messages, p.register, p.out),
        streams_sql.SLIDING_RISK,
    ),
    "alerts": (
        lambda p: alerts.trend_alerts(p.messages, p.out),
        streams_sql.TOPIC_ALERTS,
    ),
    "sessions": (
        lambda p: sessions.build_breach_sessions_job(p.messages, p.out),
        streams_sql.BREACH_SESSIONS,
    ),
    "outages": (
        lambda p: sessions.build_outages_job(p.messages, p.out),
        streams_sql.OUTAGES,
    ),
    "controller": (
        lambda p: control.build_safety_controller_job(
            p.messages, p.out, FileTopic(f"{p.out}/topic")
        ),
        streams_sql.TOPIC_COMMANDS,
    ),
    "actions": (
        lambda p: control.build_current_actions_job(p.messages, p.out),
        streams_sql.STREAM_ACTIONS,
    ),
    "settings": (
        lambda p: control.current_settings(p.commands, p.out),
        streams_sql.CURRENT_SETTINGS,
    ),
    "confirmations": (
        lambda p: control.build_scram_confirmations_job(p.commands, p.readings, p.out),
        streams_sql.SCRAM_CONFIRMATIONS,
    ),
}


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, odd_dir, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("restarts")

    def run_with_restarts(name, settings):
        build_job, reference_sql = JOBS[name]
        session = new_session(spark, settings)
        plant_streams = PlantStreams(
            session, odd_dir, root_dir / f"{name}-{len(settings)}"
        )
        for start_fraction, end_fraction in zip(SPLIT_FRACTIONS, SPLIT_FRACTIONS[1:]):
            plant_streams.deliver(start_fraction, end_fraction)
            if start_fraction == SPLIT_FRACTIONS[1]:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    fail_before_commit(build_job(plant_streams)).catch_up()
            result_df = build_job(plant_streams).catch_up()
        assert_same_rows(result_df.drop("received_at"), run_sql(reference_sql, odd_dir))

    with side_by_side(request, run_with_restarts) as futures:
        yield futures


@pytest.mark.parametrize(
    ("name", "settings"),
    [
        *[pytest.param(name, {}, id=name) for name in JOBS],
        *[
            pytest.param(name, LARGE_SCALE_SETTINGS, id=f"{name}, sliced")
            for name in STATEFUL_JOBS
        ],
    ],
)
def test_results_match_reference_sql_after_restarts(
    request, interrupted_runs, name, settings
):
    interrupted_runs[request.node.nodeid].result()
