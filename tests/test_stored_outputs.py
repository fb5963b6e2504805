"""Tests for the output files written by batch jobs."""

import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from hotleg.plans import control, control_sql, ingest, reports, scoring, sensors
from hotleg.session import session_settings
from tests.support import (
    START_EPOCH,
    assert_same_rows,
    make_reading_rows,
    run_sql,
    read_input_rows,
    collect_sorted_tuples,
    write_tables,
)


def read_output_lines(output_dir):
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]


def test_published_files_are_globally_sorted_by_seq(spark, odd_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ingest.publish_telemetry(spark, odd_dir, str(tmp_path))
    files = sorted(tmp_path.rglob("*.parquet"))
    seqs = [seq for path in files for seq in pq.read_table(path)["seq"].to_pylist()]
    assert len(files) > 1 and seqs == sorted(seqs)


def test_publish_failure_is_propagated(spark, odd_dir, tmp_path):
    (tmp_path / "topic").write_text("a file where the topic should be")
    with pytest.raises(Exception, match="topic"):
        ingest.publish_telemetry(spark, odd_dir, str(tmp_path))


def test_each_message_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    ingest.message_quarantine(spark, odd_dir, str(tmp_path))
    payload_by_seq = {
        row["seq"]: row["payload"]
        for row in read_input_rows(odd_dir, "telemetry_messages")
    }
    valid_rows = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/messages/outlet=valid"),
        "seq",
        "ts_epoch",
        "day",
    )
    quarantined_rows = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/messages/outlet=quarantine"), "seq", "payload"
    )
    assert sorted(row[0] for row in valid_rows + quarantined_rows) == sorted(
        payload_by_seq
    )
    assert all(payload == payload_by_seq[seq] for seq, payload in quarantined_rows)
    assert all(
        (day - date(1970, 1, 1)).days == epoch // 86_400 for _, epoch, day in valid_rows
    )


def test_request_intake_writes_history_quarantine_and_responses(spark, tmp_path):
    # Synthetic requests: one valid and one truncated.
    requests = [
        {"request_id": 1, "payload": '{"power_mwe": 0}'},
        {"request_id": 2, "payload": '{"pow'},
    ]
    output_dir = tmp_path / "out"
    scoring.score_request_intake(
        spark, write_tables(tmp_path, score_requests=requests), str(output_dir)
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/requests/outlet=history"),
        "request_id",
        "score",
    ) == [(1, 30)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/requests/outlet=quarantine"), "payload"
    ) == [('{"pow',)]
    (response,) = map(json.loads, read_output_lines(output_dir / "replies"))
    assert (
        response["risk_level"],
        response["triggered_rules"],
        len(response["details"]),
    ) == (
        "MEDIUM",
        ["POWER_ZERO"],
        1,
    )
    assert response["timestamp_api"].endswith("Z")


def test_stats_report_writes_single_json_document(spark, odd_dir, tmp_path):
    row = scoring.stats_report(spark, odd_dir, str(tmp_path)).first()
    (report,) = map(json.loads, read_output_lines(tmp_path / "report"))
    assert (
        sum(report["risk_distribution"].values())
        == report["total_events"]
        == row.total_events
    )
    assert [len(event) for event in report["recent_events"]] == [10] * 5


def test_feeds_are_partitioned_by_route_and_never_overwritten(spark, tmp_path):
    data_dir = write_tables(tmp_path, readings=make_reading_rows(flow_pct=[100.0, 5.0]))
    output_dir = f"{tmp_path}/out"
    scoring.risk_alert_routing(spark, data_dir, output_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        scoring.risk_alert_routing(spark, data_dir, output_dir)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/feeds/route=OK"), "seq"
    ) == [(1,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/feeds/route=WARNING"), "seq"
    ) == [(2,)]


def test_backfill_overwrites_only_requested_day_partition(spark, tmp_path):
    timestamps = [START_EPOCH + 86_399.9, START_EPOCH + 86_400]
    output_dir = f"{tmp_path}/out"
    reports.window_stats_backfill(
        spark,
        write_tables(tmp_path, readings=make_reading_rows(ts_epoch=timestamps)),
        output_dir,
    )
    corrected_dir = write_tables(
        tmp_path, readings=make_reading_rows(ts_epoch=timestamps, power_mwe=1.0)
    )
    stats_df = reports.window_stats_backfill(
        spark, corrected_dir, output_dir, days=[date(2024, 1, 2)]
    )
    assert [
        power
        for _, power in collect_sorted_tuples(stats_df, "window_start", "avg_power_mwe")
    ] == [600, 1]


def test_operator_log_contains_all_alerts_and_commands_in_order(
    spark, odd_dir, tmp_path, large_scale_plans
):
    log_df = control.operator_log_lines(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        log_df.drop("message"), run_sql(control_sql.OPERATOR_LOG_ENTRIES, odd_dir)
    )
    entries = collect_sorted_tuples(log_df, "reactor_id", "line_no", "message")
    for line, (reactor_id, line_no, message) in zip(
        read_output_lines(tmp_path / "log"), entries, strict=True
    ):
        assert line.startswith(f"{reactor_id} {line_no} ") and line.endswith(message)
        assert message and "null" not in message.lower()


def test_log_lines_include_only_populated_event_fields(spark, tmp_path):
    rows = make_reading_rows(
        pressure_mpa=[15.07] * 15 + [14.67, 12.0], status="OPERATIONAL"
    )
    data_dir = write_tables(tmp_path, readings=rows)
    log_df = control.operator_log_lines(spark, data_dir)
    assert collect_sorted_tuples(log_df, "line_no", "clock_time", "message") == [
        (1, "00:00:04", "Settled in the stable band | value 15.07"),
        (2, "00:00:04", "Settled in the stable band | value 305.40"),
        (
            3,
            "00:00:15",
            "Heading for a limit | RAPID | value 14.67 | slope -0.100/s | limit in 16.7 s",
        ),
        (4, "00:00:16", "Hard limit breached | PRESSURE_LOW"),
        (5, "00:00:16", "Safety command | EMERGENCY_BORON | LEAK_DETECTED"),
    ]


def test_reading_formats_as_one_line_despite_missing_values_and_newlines(
    spark, tmp_path
):
    rows = make_reading_rows(
        ts_epoch=[START_EPOCH, None],
        power_mwe=[600.0, math.nan],
        status=["two\r\nlines", None],
    )
    lines_df = sensors.reading_log_lines(spark, write_tables(tmp_path, readings=rows))
    assert collect_sorted_tuples(lines_df, "line") == [
        ("00:00:00 | flux 59.000 % | output 600.00 MW | two lines",),
        ("flux 59.000 % | output ? MW",),
    ]
