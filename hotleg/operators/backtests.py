"""Backtests of the scorer, trend analyser and controller against observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from hotleg.functions.columns import alias_columns, explode_records, all_not_null
from hotleg.functions.numbers import is_finite
from hotleg.operators import control, trends
from hotleg.operators.alerts import is_alarm, trend_alerts
from hotleg.operators.joins import as_of_join
from hotleg.operators.scoring import score_events
from hotleg.plant import NONE, DEFAULT_POLICY, DEFAULT_SIGNALS, ControlPolicy, Signal
from hotleg.schema import POWER, REACTOR, SCORED_SENSORS, SEQ, TIME
from hotleg.sources.storage import checkpoint_to_shared_dir

_DETECTORS = ("score", "trend", "control")


def evaluate_forecast_accuracy(
    readings: DataFrame,
    signals: Sequence[Signal] = DEFAULT_SIGNALS,
    horizon_s: float = 120.0,
) -> DataFrame:
    """Report whether and when each warning's limit was reached within ``horizon_s`` seconds."""
    limit_id = concat_ws(" ", "sensor", "limit_value").alias("limit_id")
    warnings = trends.get_forecast_warnings(readings, signals).select(
        SEQ, "sensor", REACTOR, "severity", "eta_s", TIME, limit_id
    )
    limit_checks = explode_records(
        {
            "sensor": lit(signal.sensor),
            "limit_value": lit(float(limit)),
            "is_hit": condition,
        }
        for signal in signals
        for limit, condition in trends.breach_conditions(signal).values()
    )
    candidates = readings.where(trends.is_breach(signals)).select(
        REACTOR, SEQ, TIME, limit_checks
    )
    breaches = candidates.where("is_hit").select(REACTOR, SEQ, TIME, limit_id)
    joined = as_of_join(
        checkpoint_to_shared_dir(warnings),
        breaches,
        col(TIME),
        kind="limit_id",
        forward=True,
        strict=True,
    )
    time_to_breach = col("match") - col(TIME)
    actual = when(time_to_breach <= horizon_s, time_to_breach)
    error = actual - col("eta_s")
    metrics = {"came_true": actual.isNotNull(), "actual_s": actual, "error_s": error}
    return joined.withColumns(metrics).drop(TIME, "limit_id", "match")


def compute_detection_delays(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the seconds from the start of each labelled fault to each detector's first detection."""
    start = col("start_epoch")
    end = col("end_epoch")
    faults = labels.where(
        all_not_null(REACTOR) & is_finite(start) & is_finite(end) & (start < end)
    )
    detector = explode(lit(list(_DETECTORS))).alias("detector")
    joined = as_of_join(
        faults.select("label_id", REACTOR, "fault", start.alias(TIME), end, detector),
        _get_detections(readings),
        struct(TIME, "action"),
        row_id="label_id",
        kind="detector",
        forward=True,
    )
    is_during_fault = col("match")[TIME] < end
    delay = when(is_during_fault, col("match")[TIME] - col(TIME))
    delays = [
        F.min(when(col("detector") == name, delay)).alias(f"{name}_delay_s")
        for name in _DETECTORS
    ]
    action = F.min(when(is_during_fault, col("match.action"))).alias("first_action")
    return joined.groupBy("label_id", REACTOR, "fault").agg(*delays, action)


def find_blind_spots(
    readings: DataFrame, policy: ControlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find rule combinations for which the scorer alerted while the controller stayed idle."""
    states = control.compute_safety_states(readings, policy, POWER)
    alerts = score_events(states.to_frame().where(~col("is_warmup"))).where("is_alert")
    is_unhandled = col("state") == NONE
    combinations = alerts.groupBy("triggered_rules", "score").agg(
        count("*").alias("events"),
        count_if(is_unhandled).alias("unhandled_events"),
        count_distinct(when(is_unhandled, col(REACTOR))).alias("reactors"),
        F.min(when(is_unhandled, col(SEQ))).alias("first_seq"),
    )
    return combinations.where(col("unhandled_events") > 0)


def _get_detections(readings: DataFrame) -> DataFrame:
    """Return all detection events, tagged with the ``detector`` and any controller ``action``."""

    def tag_detections(detector: str, df: DataFrame) -> DataFrame:
        action = col("action") if detector == "control" else lit(None).cast("string")
        return df.select(
            REACTOR,
            SEQ,
            TIME,
            *alias_columns({"detector": lit(detector), "action": action}),
        )

    series = trends.order_by_arrival(readings, (), *SCORED_SENSORS).settled()
    warnings = tag_detections("score", score_events(series.rows).where("is_alert"))
    alarms = tag_detections("trend", trend_alerts(series).where(is_alarm()))
    commands = tag_detections(
        "control",
        control.build_command_series(series).rows.where(col("action") != NONE),
    )
    return checkpoint_to_shared_dir(warnings.union(alarms).union(commands))
