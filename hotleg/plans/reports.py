"""Jobs that aggregate archived readings by window, day, site and reactor."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from hotleg.functions.columns import any_of
from hotleg.functions.times import DAY_S, event_time, is_on_day, utc_day
from hotleg.operators import fleet, reliability, windows
from hotleg.operators.scoring import score_events
from hotleg.schema import REACTOR, TIME
from hotleg.sources.storage import resolve_output_dir
from hotleg.sources.tables import DAY, read_table, replace_days, write_table

TIERS_S = (300, 3600, DAY_S)


def window_stats_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill 30-second window statistics from the archive, partitioned by UTC day.

    If ``days`` is given, only those days are read and overwritten; other partitions are unchanged.
    """
    readings = read_table(spark, data_dir, "readings")
    if days is not None:
        readings = readings.where(any_of(is_on_day(TIME, day) for day in days))
    stats = windows.compute_window_stats(
        readings.withColumn("event_time", event_time(TIME))
    )
    path = f"{resolve_output_dir(spark, out_dir, 'window_stats_backfill')}/windows"
    return replace_days(
        stats.withColumn(DAY, utc_day(unix_seconds("window_start"))), path
    ).drop(DAY)


def window_rollup_tiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write five-minute, hourly and daily rollups for charts, each built from the previous tier."""
    job_dir = resolve_output_dir(spark, out_dir, "window_rollup_tiers")
    base_tier_s, *coarser_tiers_s = TIERS_S
    readings = read_table(spark, data_dir, "readings")
    tiers = [
        write_table(
            windows.aggregate_base_tier(readings, base_tier_s),
            f"{job_dir}/tier_{base_tier_s}",
        )
    ]
    for tier_s in coarser_tiers_s:
        tiers.append(
            write_table(
                windows.roll_up_tier(tiers[-1], tier_s), f"{job_dir}/tier_{tier_s}"
            )
        )
    metric_columns = (
        "value_count",
        "mean_value",
        "min_value",
        "max_value",
        "closing_value",
    )
    return reduce(DataFrame.unionByName, tiers).select(
        "tier_s", REACTOR, "window_start", "sensor", *metric_columns
    )


def fleet_daily_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily energy, dose and alert duration at site, grid zone and fleet level."""
    scored = score_events(read_table(spark, data_dir, "readings"))
    report = fleet.build_daily_report(scored, read_table(spark, data_dir, "reactors"))
    return replace_days(
        report, f"{resolve_output_dir(spark, out_dir, 'fleet_daily_report')}/report"
    )


def riskiest_reactors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reactors per day by total risk score."""
    return fleet.rank_reactors_by_risk(
        score_events(read_table(spark, data_dir, "readings"))
    )


def unit_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breaches of unit-specific and standard hard limits per reactor."""
    return fleet.count_unit_limit_breaches(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "reactors")
    )


def reactor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure count, mean time to repair, mean uptime and availability per reactor."""
    return reliability.compute_reliability(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "fault_labels"),
    )


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of reporting reactors and covered reactor-seconds."""
    return fleet.estimate_reporting_coverage(read_table(spark, data_dir, "readings"))
