"""Streaming risk-scoring jobs for the telemetry topic."""

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    count,
    current_timestamp,
    desc,
    format_string,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
    xxhash64,
)

from hotleg.operators import score_stats, scoring
from hotleg.operators.catalogues import score_by_catalogues
from hotleg.operators.codec import flatten_telemetry
from hotleg.operators.log_lines import format_score_line, format_console_lines
from hotleg.plant import DEFAULT_RULES, Rule
from hotleg.schema import HISTORY_SENSORS, REACTOR, SCORED_SENSORS, SEQ, TIME
from hotleg.sources.storage import AtomicDirectory, cached
from hotleg.streaming.jobs import StreamJob
from hotleg.streaming.sinks import AppendTable, UpsertTable

_WARNING_SCHEMA = (
    "seq bigint, reactor_id string, event_time timestamp, risk_level string, "
    "triggered_rules string, line string"
)
_COUNTS_SCHEMA = "triggered_rules string, score bigint, risk_level string, events bigint, first bigint"
_CATALOGUE_SCORE_SCHEMA = (
    "seq bigint, rule_set string, reactor_id string, score bigint, risk_level string, "
    "triggered_rules string, catalogue_version string"
)


def build_score_history_job(
    messages: DataFrame,
    output_dir: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sensors: Sequence[str] = SCORED_SENSORS,
) -> StreamJob:
    """Build a job that appends every scored message to ``history`` and alerts to ``warnings``.

    ``sensors`` lists the sensors to decode; extend it if the rules reference others.
    """
    records = scoring.score_events(flatten_telemetry(messages, sensors), rules).select(
        SEQ,
        REACTOR,
        "event_time",
        "score",
        "risk_level",
        "triggered_rules",
        "is_alert",
        *HISTORY_SENSORS,
        current_timestamp().alias("received_at"),
    )
    history_table = AppendTable(
        messages.sparkSession, f"{output_dir}/history", records.schema
    )
    warnings_table = AppendTable(
        messages.sparkSession, f"{output_dir}/warnings", _WARNING_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = scoring.route_alerts(
            history_table.append(batch_df, batch_id).where("is_alert")
        )
        warnings_table.append(alerts.withColumn("line", format_score_line()), batch_id)

    def get_console_output(batch_id: int) -> list[DataFrame]:
        routed = scoring.route_alerts(history_table.read_batches([batch_id]))
        return [
            format_console_lines(
                routed.withColumn(TIME, unix_seconds("event_time")), format_score_line()
            )
        ]

    return StreamJob(
        records, write_batch, output_dir, history_table.read, news=get_console_output
    )


def build_running_stats_job(
    messages: DataFrame,
    output_dir: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sensors: Sequence[str] = SCORED_SENSORS,
) -> StreamJob:
    """Build a job that publishes cumulative score statistics, risk-level counts and rule counts.

    Results are written after each trigger. The state is a single row of counters, regardless of
    how long the stream has run.
    """

    def compute_counters(df: DataFrame) -> DataFrame:
        return score_stats.compute_score_counters(flatten_telemetry(df, sensors), rules)

    spark = messages.sparkSession
    counters = compute_counters(messages)
    table = UpsertTable(
        spark, f"{output_dir}/figures", counters.schema, ["section", "name"]
    )

    def read_stats() -> DataFrame:
        stored = table.read()
        return (
            stored
            if stored.inputFiles()
            else compute_counters(spark.createDataFrame([], messages.schema))
        )

    return StreamJob(counters, table.overwrite, output_dir, read_stats, "complete")


def build_report_job(
    messages: DataFrame,
    output_dir: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    n: int = 5,
) -> StreamJob:
    """Build a job that publishes the full scoring report to ``reports`` after each trigger.

    Each report is a single JSON document written atomically, so the last one in name order is
    always complete. The only state is a count per combination of triggered rules and the latest
    ``n`` records.
    """
    spark = messages.sparkSession
    scored = scoring.score_events(flatten_telemetry(messages, SCORED_SENSORS), rules)
    history = scoring.select_score_history(
        scored.withColumn("received_at", current_timestamp())
    )
    counts_table = UpsertTable(
        spark, f"{output_dir}/tally", _COUNTS_SCHEMA, ["triggered_rules"]
    )
    latest_table = UpsertTable(spark, f"{output_dir}/last", history.schema, [SEQ])
    reports_dir = AtomicDirectory(spark, f"{output_dir}/reports")

    def build_report_before(batch_id: int) -> DataFrame:
        return score_stats.build_report_from_summary(
            counts_table.read(batch_id), latest_table.read(batch_id)
        )

    def publish_report(num_batches: int) -> None:
        if not reports_dir.has(f"{num_batches:012d}"):
            report_json = score_stats.report_to_json(build_report_before(num_batches))
            reports_dir.add(f"{num_batches:012d}", report_json.write.format("text"))
        reports_dir.discard(f"{num_batches - 2:012d}")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts, records = score_stats.summarize_history(batch_df, n=n)
            counts = score_stats.merge_score_counts(
                counts.unionByName(counts_table.read(before=batch_id))
            )
            counts_table.overwrite(counts, batch_id)
            records = records.unionByName(latest_table.read(before=batch_id))
            latest_table.overwrite(records.orderBy(desc(SEQ)).limit(n), batch_id)
        publish_report(batch_id + 1)

    if not reports_dir.names():
        publish_report(0)
    return StreamJob(
        history,
        merge_batch,
        output_dir,
        lambda: build_report_before(int(reports_dir.names()[-1])),
    )


def build_catalogue_scores_job(
    messages: DataFrame, output_dir: str, load_catalogues: Callable[[], DataFrame]
) -> StreamJob:
    """Build a job that scores every message against rule catalogues that can change at runtime.

    The catalogues are loaded once per micro-batch and snapshotted to ``catalogues``, which retains
    every version used for auditing. Scores are computed from the snapshot and record its hash as
    ``catalogue_version``. If the catalogues are empty or unreadable, e.g. during a save, the job
    falls back to the last valid version. If there is none, the micro-batch fails to avoid data loss.
    """
    spark = messages.sparkSession
    scores_table = AppendTable(spark, f"{output_dir}/scores", _CATALOGUE_SCORE_SCHEMA)
    snapshots = AtomicDirectory(spark, f"{output_dir}/catalogues")
    version_log = AtomicDirectory(spark, f"{output_dir}/switches")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if scores_table.has(batch_id) or batch_df.isEmpty():
            return
        active_version = next(
            (name.split("-")[1] for name in reversed(version_log.names())), None
        )
        version = _snapshot_catalogues(load_catalogues, snapshots) or active_version
        if version is None:
            raise RuntimeError("there is no rule catalogue to score with")
        if version != active_version:
            version_log.create(f"{len(version_log.names()):06d}-{version}")
        catalogues = spark.read.parquet(snapshots.child(f"catalogue_version={version}"))
        scored = score_by_catalogues(batch_df, catalogues, [SEQ, REACTOR])
        scores_table.append(
            scored.withColumn("catalogue_version", lit(version)), batch_id
        )

    return StreamJob(
        flatten_telemetry(messages), score_batch, output_dir, scores_table.read
    )


def _snapshot_catalogues(
    load_catalogues: Callable[[], DataFrame], snapshots: AtomicDirectory
) -> str | None:
    """Snapshot the catalogues and return their version, or ``None`` if empty or the copy fails."""
    try:
        catalogues = load_catalogues()
        staging_dir = snapshots.draft(catalogues.write.format("parquet"))
    except (OSError, Py4JJavaError, PySparkException) as error:
        logging.getLogger(__name__).warning(
            "could not load the rule catalogues: %s", error
        )
        return None
    snapshot_df = catalogues.sparkSession.read.schema(catalogues.schema).parquet(
        snapshots.child(staging_dir)
    )
    content_hash = bit_xor(xxhash64(to_json(struct("*"))))
    (version,) = snapshot_df.agg(
        when(count("*") > 0, format_string("v%016x", content_hash))
    ).first()
    if version and not snapshots.has(f"catalogue_version={version}"):
        snapshots.reveal(staging_dir, f"catalogue_version={version}")
    snapshots.discard(staging_dir)
    return version
