"""Jobs for sensor data quality, statistics and time series processing."""

from pyspark.sql import DataFrame, SparkSession

from hotleg.operators import (
    anomalies,
    drift,
    log_lines,
    quality,
    sensor_stats,
    setpoints,
    traces,
)
from hotleg.schema import REACTOR, SEQ
from hotleg.sources.storage import resolve_output_dir
from hotleg.sources.tables import read_table, write_table


def reading_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading as a log line with its time, flux and power output."""
    readings = read_table(spark, data_dir, "readings")
    return readings.select(SEQ, REACTOR, log_lines.format_reading_line().alias("line"))


def sensor_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, non-finite counts and value ranges per reactor and sensor."""
    return quality.profile_sensors(read_table(spark, data_dir, "readings"))


def frozen_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors stuck on one value, which can hide trends from the analyser and controller."""
    return quality.detect_frozen_sensors(read_table(spark, data_dir, "readings"))


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be dropped as late for each candidate watermark delay."""
    return quality.sweep_watermark_delays(read_table(spark, data_dir, "readings"))


def resample_one_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample pressure and temperature to one-second intervals, interpolating short gaps."""
    return traces.resample_to_seconds(read_table(spark, data_dir, "readings"))


def pressure_trace_compression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compress and store each pressure trace with a maximum reconstruction error of 0.02 MPa."""
    points = traces.compress_trace(read_table(spark, data_dir, "readings"))
    return write_table(
        points,
        f"{resolve_output_dir(spark, out_dir, 'pressure_trace_compression')}/points",
    )


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers against each reactor's rolling one-minute baseline, even if within limits."""
    return anomalies.rolling_anomalies(read_table(spark, data_dir, "readings"))


def pressure_drift_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained pressure drift using a CUSUM of deviations outside the stable band."""
    return drift.detect_drift(read_table(spark, data_dir, "readings"))


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations per reactor to identify decoupled sensors."""
    return sensor_stats.compute_sensor_correlations(
        read_table(spark, data_dir, "readings")
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sensor quantiles per reactor as a basis for thresholds."""
    return sensor_stats.estimate_sensor_quantiles(
        read_table(spark, data_dir, "readings")
    )


def approx_frequent_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fleet's most frequent combinations of pressure, temperature and flux."""
    return sensor_stats.find_frequent_operating_points(
        read_table(spark, data_dir, "readings")
    )


def clipped_setpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate setpoints and standard deviations per reactor using iterative sigma clipping."""
    return setpoints.compute_clipped_setpoints(read_table(spark, data_dir, "readings"))


def power_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress power output on flux per reactor to compare efficiency and detect faulty meters."""
    return sensor_stats.fit_power_calibration(read_table(spark, data_dir, "readings"))
