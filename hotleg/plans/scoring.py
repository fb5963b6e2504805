"""Jobs that compute and summarize risk scores for readings and scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hotleg.operators import catalogues, log_lines, score_stats, scoring
from hotleg.schema import HISTORY_SENSORS, REACTOR, SEQ
from hotleg.sources.storage import checkpoint_to_shared_dir, resolve_output_dir
from hotleg.sources.tables import read_table, write_table

_OUTCOME_COLUMNS = ("score", "risk_level", "triggered_rules")


def reading_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived reading against the standard rules, with risk level and details."""
    return _load_scored_readings(spark, data_dir).select(
        SEQ, REACTOR, *_OUTCOME_COLUMNS, "details"
    )


def scoring_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scoring input columns, filling missing sensors with nominal values."""
    return scoring.prepare_scoring_input(read_table(spark, data_dir, "readings"))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the score history from the archive, including sensor values for each score."""
    return scoring.select_score_history(_load_scored_readings(spark, data_dir))


def risk_alert_routing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a log line per scored reading to the ``route=WARNING`` or ``route=OK`` partition."""
    routed = scoring.route_alerts(_load_scored_readings(spark, data_dir))
    lines = routed.select(
        SEQ, REACTOR, "route", log_lines.format_score_line().alias("line")
    )
    return write_table(
        lines,
        f"{resolve_output_dir(spark, out_dir, 'risk_alert_routing')}/feeds",
        "route",
    )


def custom_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived readings against custom rule catalogues, keeping rows where a rule fires."""
    readings = read_table(spark, data_dir, "readings")
    rules = read_table(spark, data_dir, "risk_rules")
    scored = catalogues.score_by_catalogues(readings, rules, [SEQ, REACTOR])
    return scored.where("any_fired").select(SEQ, "rule_set", REACTOR, *_OUTCOME_COLUMNS)


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each custom catalogue against the standard rules and count risk level changes."""
    readings = read_table(spark, data_dir, "readings")
    rules = read_table(spark, data_dir, "risk_rules")
    return catalogues.compare_with_standard(readings, rules)


def score_request_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and store raw requests, writing a score and a response for each valid one.

    A single write produces the ``outlet=history`` and ``outlet=quarantine`` partitions; the
    latter preserves the raw payloads of rejected requests.
    """
    job_dir = resolve_output_dir(spark, out_dir, "score_request_intake")
    is_accepted = col("accepted")
    columns = [
        "request_id",
        "received_at",
        "accepted",
        REACTOR,
        *_OUTCOME_COLUMNS,
        *HISTORY_SENSORS,
    ]
    routed_requests = scoring.score_requests(
        read_table(spark, data_dir, "score_requests")
    ).select(
        *columns,
        "evidence",
        when(~is_accepted, col("payload")).alias("payload"),
        when(is_accepted, "history").otherwise("quarantine").alias("outlet"),
    )
    stored_requests = write_table(routed_requests, f"{job_dir}/requests", "outlet")
    responses = scoring.build_score_responses(
        stored_requests.where(col("outlet") == "history"), "request_id"
    )
    responses.write.option("timeZone", "UTC").json(
        f"{job_dir}/replies", ignoreNullFields=False
    )
    return stored_requests.select(*columns)


def stats_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a JSON report on scored requests: totals, risk levels, top rules and recent events."""
    requests = scoring.score_requests(read_table(spark, data_dir, "score_requests"))
    history = scoring.select_score_history(requests.where("accepted"), "request_id")
    report = checkpoint_to_shared_dir(
        score_stats.build_stats_report(history, "request_id")
    )
    score_stats.report_to_json(report).write.text(
        f"{resolve_output_dir(spark, out_dir, 'stats_report')}/report"
    )
    return score_stats.flat_report(report, "request_id")


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the risk scores of all archived readings in one row."""
    return score_stats.summarize_scores(_load_scored_readings(spark, data_dir))


def score_summary_by_reactor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reactor's risk scores and identify its highest-scoring reading."""
    return score_stats.summarize_scores(_load_scored_readings(spark, data_dir), REACTOR)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived readings at each risk level."""
    return score_stats.risk_distribution(_load_scored_readings(spark, data_dir))


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count firings per standard rule, omitting rules that never fired."""
    return score_stats.count_rule_firings(_load_scored_readings(spark, data_dir)).drop(
        "first_place"
    )


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten rules that fire most often."""
    return score_stats.get_top_rules(_load_scored_readings(spark, data_dir))


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule co-occurrence to identify fault signatures and redundant rules."""
    return score_stats.compute_rule_cooccurrence(_load_scored_readings(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reactor's five most recently received readings with their scores."""
    recent_readings = score_stats.recent_events(
        read_table(spark, data_dir, "readings"), REACTOR
    )
    return scoring.score_events(recent_readings).select(
        SEQ, REACTOR, "place", "received_at", *_OUTCOME_COLUMNS, *HISTORY_SENSORS
    )


def _load_scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_events(read_table(spark, data_dir, "readings"))
