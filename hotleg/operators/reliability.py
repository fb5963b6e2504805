"""Reliability metrics: failure frequency and duration over each reactor's observed time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, try_divide, when

from hotleg.functions.columns import is_true, explode_records, all_not_null
from hotleg.functions.numbers import is_finite
from hotleg.operators.series import Series, max_fold, latest
from hotleg.operators.timeline import MAX_STEP_S, build_timeline
from hotleg.schema import REACTOR, TIME
from hotleg.sources.storage import checkpoint_to_shared_dir


def compute_reliability(
    readings: DataFrame, labels: DataFrame, max_step_s: float = MAX_STEP_S
) -> DataFrame:
    """Compute the failure count, MTTR, MTBF and availability of each observed reactor.

    A reactor is observed between readings at most ``max_step_s`` apart. Overlapping or adjacent
    labels are merged into one failure, which counts if any part of it was observed. A single
    sweep-line pass over observation and failure boundaries measures overlap without a range join.
    """
    boundaries = _get_observation_boundaries(readings, max_step_s).unionByName(
        _get_failure_boundaries(labels), allowMissingColumns=True
    )
    intervals = (
        Series.of(checkpoint_to_shared_dir(boundaries), REACTOR, [TIME, "kind"])
        .lead(until=TIME)
        .running(observed=latest("observed"), failure=latest("failure"))
    )
    seconds = col("seconds")
    repair_s = col("failure.length")
    observed_s, faulty_s, failures = map(col, ("observed_s", "faulty_s", "failures"))
    return (
        intervals.rows.where(col("observed") & (col("until") > col(TIME)))
        .groupBy(REACTOR, "failure")
        .agg(F.sum(col("until") - col(TIME)).alias("seconds"))
        .groupBy(REACTOR)
        .agg(
            F.sum(seconds).alias("observed_s"),
            F.sum(when(repair_s.isNotNull(), seconds).otherwise(0.0)).alias("faulty_s"),
            count(repair_s).alias("failures"),
            avg(repair_s).alias("mean_repair_s"),
        )
        .withColumn("mean_uptime_s", try_divide(observed_s - faulty_s, failures))
        .withColumn("availability", 1 - faulty_s / observed_s)
    )


def _get_observation_boundaries(readings: DataFrame, max_step_s: float) -> DataFrame:
    """Return a start row (``observed`` true) and an end row (false) per observation interval."""
    with_prev_time = build_timeline(readings).preceding(_then=max_fold(TIME))
    intervals = with_prev_time.runs(
        ~is_true(col(TIME) - col("_then") <= max_step_s), end=max_fold(TIME)
    ).rows
    boundaries = explode_records(
        {TIME: col(time_col), "observed": lit(time_col == TIME)}
        for time_col in (TIME, "end")
    )
    return intervals.where(col(TIME) < col("end")).select(
        REACTOR, lit(0).alias("kind"), boundaries
    )


def _get_failure_boundaries(labels: DataFrame) -> DataFrame:
    """Return a start and an end row per merged failure; ``failure.length`` is null on end rows."""
    start = col("start_epoch")
    end = col("end_epoch")
    valid_labels = labels.where(
        all_not_null(REACTOR) & is_finite(start) & is_finite(end) & (start < end)
    )
    with_prev_end = Series.of(
        valid_labels, REACTOR, ["start_epoch", "label_id"]
    ).preceding(_until=max_fold(end))
    failures = with_prev_end.runs(
        ~is_true(start <= col("_until")), end_epoch=max_fold(end)
    ).rows
    boundaries = explode_records(
        {
            TIME: time_col,
            "failure": struct(start.alias("start"), duration.alias("length")),
        }
        for time_col, duration in (
            (start, end - start),
            (end, lit(None).cast("double")),
        )
    )
    return failures.select(REACTOR, lit(1).alias("kind"), boundaries)
