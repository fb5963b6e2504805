"""Tests for topics, the monitor, late data handling and incremental streaming outputs."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import get_json_object, timestamp_seconds, unix_seconds

from hotleg.operators import series
from hotleg.operators.codec import encode_telemetry, flatten_telemetry
from hotleg.operators.slicing import cut_into_slices
from hotleg.operators.windows import compute_window_stats
from hotleg.plans import streams, streams_sql
from hotleg.session import session_settings
from hotleg.sources import topics
from hotleg.sources.topics import FileTopic
from hotleg.streaming import control, feeds, scores, sessions, windows
from hotleg.streaming.jobs import start_foreach_batch, run_concurrently
from hotleg.streaming.monitor import run_monitor
from hotleg.streaming.operator_log import build_operator_log_job
from hotleg.streaming.sinks import AppendTable
from tests.support import (
    START_EPOCH,
    assert_same_rows,
    with_read_counter,
    fail_before_commit,
    make_input_df,
    readings,
    run_sql,
    collect_sorted_tuples,
)


class ReadingPublisher:
    """Publishes readings (for one reactor by default) with arrival time equal to event time."""

    def __init__(self, spark, folder):
        self._spark, self._sent = spark, 0
        self.topic = FileTopic(f"{folder}/topic")
        self.out = f"{folder}/out"
        self.messages = self.topic.subscribe(spark, f"{folder}/consumer", "earliest")

    def send(self, seconds, **overrides):
        seqs = list(range(self._sent, self._sent + len(seconds)))
        readings_df = readings(
            self._spark,
            seq=seqs,
            ts_epoch=[START_EPOCH + second for second in seconds],
            **overrides,
        )
        event_time = timestamp_seconds(
            get_json_object("payload", "$.metadata.timestamp").cast("double")
        )
        self.topic.publish(
            encode_telemetry(readings_df)
            .withColumn("appended_at", event_time)
            .coalesce(1)
        )
        self._sent += len(seconds)


@pytest.fixture
def sender(spark, tmp_path):
    return ReadingPublisher(spark, tmp_path)


def seconds_since_start(col_name):
    return unix_seconds(col_name) - int(START_EPOCH)


@pytest.mark.parametrize(
    ("mode", "counts"),
    [
        ("complete", [(0, 3), (30, 1), (60, 2)]),
        ("update", [(0, 2), (30, 1), (60, 2)]),
        ("append", [(0, 2), (30, 1)]),
    ],
)
def test_late_reading_is_counted_only_in_complete_mode(sender, mode, counts):
    job = windows.build_window_stats_job(
        flatten_telemetry(sender.messages), sender.out, mode, "5 seconds"
    )
    for seconds in ([0, 29, 30, 70], [71, 10]):
        sender.send(seconds)
        stats_df = job.catch_up()
    assert (
        collect_sorted_tuples(
            stats_df, seconds_since_start("window_start"), "events_count"
        )
        == counts
    )


def test_closed_windows_are_evicted_from_state_store(sender):
    sender.send([0, 30, 60, 90, 94])
    job = windows.build_window_stats_job(
        flatten_telemetry(sender.messages), sender.out, "append", "5 seconds"
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert collect_sorted_tuples(job.result(), seconds_since_start("window_start")) == [
        (0,),
        (30,),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_display_prints_twenty_rows_and_passes_full_batch_to_callback(sender, capsys):
    sender.send(range(25), reactor_id="A-REACTOR-WITH-A-VERY-LONG-NAME")
    feeds.build_display_job(sender.messages, f"{sender.out}/shown").catch_up()
    stdout = capsys.readouterr().out
    assert (
        "Micro-batch 0" in stdout
        and stdout.count("A-REACTOR-WITH-A-VERY-LONG-NAME") == 20
    )

    batch_row_counts = {}
    feeds.build_display_job(
        sender.messages,
        sender.out,
        lambda batch_df, batch_id: batch_row_counts.update(
            {batch_id: batch_df.count()}
        ),
    ).catch_up()
    assert batch_row_counts == {0: 25}


def test_complete_mode_prints_all_windows_on_each_trigger(sender, capsys):
    stats_df = compute_window_stats(flatten_telemetry(sender.messages))
    for second in (0, 30):
        sender.send([second])
        start_foreach_batch(
            stats_df, feeds.show_batch, sender.out, "complete", availableNow=True
        ).awaitTermination()
    assert capsys.readouterr().out.split("Micro-batch 1")[1].count("UNIT-0") == 2


def test_warnings_include_triggered_rules(spark, sender):
    sender.send([0, 1], flow_pct=[100.0, 10.0])
    history_df = scores.build_score_history_job(sender.messages, sender.out).catch_up()
    assert history_df.where("received_at > now() - INTERVAL 1 HOUR").count() == 2
    assert collect_sorted_tuples(
        spark.read.parquet(f"{sender.out}/warnings"), "line"
    ) == [
        (
            "WARNING [HIGH] score=45 | P=15.07MPa T=305.4C Rad=0.1200 | Rules: FLOW_CRITICAL_LOW",
        )
    ]


def test_command_is_published_exactly_once_despite_crash(spark, sender):
    command_topic = FileTopic(f"{sender.out}/plant")
    sender.send(range(17), flow_pct=10.0)
    with pytest.raises(StreamingQueryException):
        fail_before_commit(
            control.build_safety_controller_job(
                sender.messages, sender.out, command_topic
            )
        ).catch_up()
    control.build_safety_controller_job(
        sender.messages, sender.out, command_topic
    ).catch_up()
    ((key, payload),) = collect_sorted_tuples(
        command_topic.read(spark), "msg_key", "payload"
    )
    assert (key, json.loads(payload)) == ("UNIT-0", {"safety_system": "SCRAM"})


def test_outage_stays_open_until_messages_resume(sender):
    job = sessions.build_outages_job(sender.messages, sender.out)
    columns = (
        "msg_key",
        seconds_since_start("last_heard"),
        seconds_since_start("resumed_at"),
        "silent_s",
    )
    sender.send([0, 10, 25], reactor_id=["QUIET", "QUIET", "OTHER"])
    assert collect_sorted_tuples(job.catch_up(), *columns) == [("QUIET", 10, None, 15)]
    sender.send([31], reactor_id="QUIET")
    assert collect_sorted_tuples(job.catch_up(), *columns) == [("QUIET", 10, 31, 21)]


def test_late_breach_merges_two_sessions(sender):
    job = sessions.build_breach_sessions_job(sender.messages, sender.out)
    sender.send([0, 60, 91], pressure_mpa=12.0)
    assert job.catch_up().count() == 3
    sender.send([30], pressure_mpa=11.0)
    assert collect_sorted_tuples(
        job.catch_up(), seconds_since_start("first_time"), "events", "min_pressure"
    ) == [
        (0, 3, 11),
        (91, 1, 12),
    ]


def test_running_stream_reloads_updated_catalogue(spark, sender):
    rule = {
        "rule_no": 1,
        "rule_set": "own",
        "rule_id": "ANY",
        "points": 10,
        "conditions": [("flow_pct", ">", 0.0)],
    }
    job = scores.build_catalogue_scores_job(
        sender.messages, sender.out, lambda: make_input_df(spark, "risk_rules", [rule])
    )
    query = job.start()
    try:
        for points in (10, 50, 10):
            rule["points"] = points
            sender.send([0])
            query.processAllAvailable()
    finally:
        query.stop()
    _, points, versions = zip(
        *collect_sorted_tuples(job.result(), "seq", "score", "catalogue_version")
    )
    assert points == (10, 50, 10) and versions[0] == versions[2] != versions[1]
    snapshots_df = spark.read.parquet(f"{sender.out}/catalogues")
    assert collect_sorted_tuples(snapshots_df, "points", "catalogue_version") == [
        (10, versions[0]),
        (50, versions[1]),
    ]


def test_mid_batch_catalogue_update_preserves_scores_and_versions(
    spark, sender, tmp_path
):
    read_marker_dir = tmp_path / "reads"
    read_marker_dir.mkdir()

    def update_points_on_each_read(batches):
        (read_marker_dir / str(len(list(read_marker_dir.iterdir())))).touch()
        for rules_pdf in batches:
            yield rules_pdf.assign(points=10 * len(list(read_marker_dir.iterdir())))

    rule = {
        "rule_no": 1,
        "rule_set": "own",
        "rule_id": "ANY",
        "conditions": [("flow_pct", ">", 0)],
    }
    rules_df = make_input_df(spark, "risk_rules", [rule]).coalesce(1)
    loaders = [
        lambda: rules_df.limit(0),
        lambda: rules_df.mapInPandas(update_points_on_each_read, rules_df.schema),
        lambda: rules_df.limit(0),
        lambda: spark.read.parquet(f"{tmp_path}/being-replaced"),
    ]
    sender.send([0])
    with pytest.raises(StreamingQueryException, match="no rule catalogue"):
        scores.build_catalogue_scores_job(
            sender.messages, sender.out, loaders[0]
        ).catch_up()
    for loader in loaders[1:]:
        sender.send([0])
        scored_df = scores.build_catalogue_scores_job(
            sender.messages, sender.out, loader
        ).catch_up()
    snapshots = collect_sorted_tuples(
        spark.read.parquet(f"{sender.out}/catalogues"), "points", "catalogue_version"
    )
    assert collect_sorted_tuples(scored_df, "score", "catalogue_version") == [
        snapshots[0],
        snapshots[1],
        snapshots[1],
        snapshots[1],
    ]


def test_window_stats_without_watermark_use_no_state_store(sender):
    sender.send([0, 86_400 * 90])
    job = windows.build_window_stats_job(flatten_telemetry(sender.messages), sender.out)
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators and job.result().count() == 2


def test_operator_log_is_printed_and_written_as_text(spark, sender, capsys):
    sender.send(range(16), flow_pct=10.0)
    build_operator_log_job(sender.messages, sender.out).shown().catch_up()
    stdout = capsys.readouterr().out
    assert (
        "Safety command | SCRAM | COOLING_LOST" in stdout and "avg_pressure" in stdout
    )
    lines = [
        line.split() for (line,) in spark.read.text(f"{sender.out}/log/*").collect()
    ]
    assert [int(fields[1]) for fields in lines] == list(range(1, len(lines) + 1))
    assert [fields[3] for fields in lines[-2:]] == ["COMMAND", "SCORE"]


def test_operator_log_rereads_lines_only_to_sort_text_output(
    spark, sender, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)
    slice_orderings = []
    original_read_batches = AppendTable.read_batches

    def read_batches_spy(table, batch_ids):
        df = original_read_batches(table, batch_ids)
        return with_read_counter(df, read_counter) if "line_no" in df.columns else df

    def cut_into_slices_spy(df, key, order):
        slice_orderings.append(order)
        return cut_into_slices(df, key, order)

    monkeypatch.setattr(AppendTable, "read_batches", read_batches_spy)
    monkeypatch.setattr(series, "cut_into_slices", cut_into_slices_spy)
    sender.send(range(30))
    log_df = build_operator_log_job(sender.messages, sender.out).shown().catch_up()
    assert read_counter.value <= 2 * log_df.count()
    assert slice_orderings == [["arrival", "seq"], ["arrival", "seq", "channel"]]


def test_operator_log_counts_and_prints_malformed_and_duplicate_messages(
    spark, sender, capsys
):
    # Synthetic null, empty and truncated payloads; each message is published twice.
    payloads = [None, "", '{"metadata": {']
    job = build_operator_log_job(sender.messages, sender.out)
    # Split the text output across files so the first has only enough lines for the smaller row limit.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for batch_id, row_limit in enumerate([1, 20]):
            messages = [
                {"seq": 12 * batch_id + n, "payload": payloads[n % 3]}
                for n in range(12)
            ]
            sender.topic.publish(
                make_input_df(spark, "telemetry_messages", messages * 2)
            )
            log_df = job.shown(row_limit).catch_up()
            stdout = capsys.readouterr().out
            job.news(batch_id)[0].show(row_limit, truncate=False)
            assert capsys.readouterr().out in stdout
    assert collect_sorted_tuples(log_df, "reactor_id", "line_no", "seq") == [
        (None, n + 1, n // 2) for n in range(48)
    ]


def test_report_job_publishes_initial_empty_report_then_updates(spark, sender):
    job = scores.build_report_job(sender.messages, sender.out)
    sender.send(range(7), flow_pct=10.0)
    job.catch_up()
    initial_report, updated_report = (
        json.loads(
            spark.read.text(f"{sender.out}/reports/{version:012d}").first().value
        )
        for version in (0, 1)
    )
    assert initial_report["total_events"] == 0 and initial_report["message"]
    assert updated_report["top_triggered_rules"] == [
        {"rule": "FLOW_CRITICAL_LOW", "count": 7}
    ]
    assert [record["seq"] for record in updated_report["recent_events"]] == [
        2,
        3,
        4,
        5,
        6,
    ]


def test_monitor_starts_from_latest_only_on_first_run(spark, sender):
    sender.send([0, 1])
    assert run_monitor(spark, sender.topic, sender.out, availableNow=True)[
        "display"
    ].isEmpty()
    sender.send([2])
    assert collect_sorted_tuples(
        run_monitor(spark, sender.topic, sender.out, availableNow=True)["display"],
        "seq",
    ) == [(2,)]


@pytest.mark.parametrize("choice", [{"mode": "batch"}, {"start": "middle"}])
def test_monitor_rejects_invalid_options(spark, sender, choice):
    with pytest.raises(ValueError, match="must be one of"):
        run_monitor(spark, sender.topic, sender.out, **choice)


def test_query_failure_stops_concurrent_queries(spark, sender):
    sender.send([0])
    healthy_job = replace(
        feeds.build_display_job(sender.messages, f"{sender.out}/healthy"),
        on_batch=lambda *_: None,
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_concurrently(
            [
                healthy_job,
                fail_before_commit(
                    replace(healthy_job, folder=f"{sender.out}/failing")
                ),
            ]
        )
    assert not spark.streams.active


def test_streaming_catalogue_scores_match_reference_sql(spark, odd_dir):
    scored_df = streams.stream_catalogue_scores(spark, odd_dir).drop(
        "catalogue_version"
    )
    expected_triggered_df = spark.createDataFrame(
        run_sql(streams_sql.FIRED_CATALOGUE_SCORES, odd_dir)
    )
    assert_same_rows(
        scored_df.join(expected_triggered_df, ["seq", "rule_set"], "left_semi"),
        expected_triggered_df,
    )
    untriggered_df = scored_df.join(
        expected_triggered_df, ["seq", "rule_set"], "left_anti"
    )
    assert set(
        collect_sorted_tuples(untriggered_df, "score", "risk_level", "triggered_rules")
    ) == {(0, "LOW", "")}


def test_messages_round_trip_through_kafka_records(spark):
    rows = [{"seq": seq, "msg_key": "RX‑1", "payload": f"µ{seq}"} for seq in (3, 1, 2)]
    producer_records = topics.to_kafka_records(
        make_input_df(spark, "telemetry_messages", rows)
    ).collect()
    assert [bytes(record.headers[0].value) for record in producer_records] == [
        b"1",
        b"2",
        b"3",
    ]
    consumer_records = [
        (record.key, record.value, 5, offset, datetime.now(UTC))
        for offset, record in enumerate(producer_records)
    ]
    kafka_df = spark.createDataFrame(
        consumer_records,
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    messages = collect_sorted_tuples(
        topics.from_kafka_records(kafka_df), "seq", "msg_key", "payload"
    )
    assert [message[1:] for message in messages] == [
        ("RX‑1", "µ1"),
        ("RX‑1", "µ2"),
        ("RX‑1", "µ3"),
    ]


def test_open_topic_parses_uris():
    assert topics.open_topic("kafka://a:9092,b:9092/plant") == topics.KafkaTopic(
        "a:9092,b:9092", "plant"
    )
    assert topics.open_topic("hdfs:///topics/plant") == FileTopic(
        "hdfs:///topics/plant"
    )
    with pytest.raises(ValueError, match="kafka://"):
        topics.open_topic("kafka://a:9092")
