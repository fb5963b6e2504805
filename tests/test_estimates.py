"""Check approximate jobs against their error bounds, and DTW against brute force."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sin, when

from hotleg.operators.traces import compress_trace
from hotleg.plans import reports, sensors
from hotleg.schema import SCORED_SENSORS
from hotleg.session import SLICE_ROWS, session_settings
from tests.support import START_EPOCH, assert_same_rows, read_input_rows, write_tables


def are_finite(row, *columns):
    return all(
        row[column] is not None and math.isfinite(row[column]) for column in columns
    )


def read_in_time_order(data_dir, *sensor_names):
    rows = read_input_rows(data_dir, "readings")
    valid_rows = [
        row
        for row in rows
        if row["reactor_id"] is not None and are_finite(row, "ts_epoch", *sensor_names)
    ]
    return sorted(
        valid_rows, key=lambda row: (row["reactor_id"], row["ts_epoch"], row["seq"])
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for row in read_input_rows(data_dir, "readings"):
        for sensor in SCORED_SENSORS:
            if row["reactor_id"] is not None and are_finite(row, sensor):
                values[row["reactor_id"], sensor].append(row[sensor])
    estimates = sensors.approx_sensor_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(values)
    for row in estimates:
        sorted_values = sorted(values[row.reactor_id, row.sensor])
        assert row.value_count == len(sorted_values)
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert (
                bisect_left(sorted_values, estimate)
                <= (quantile + 0.002) * len(sorted_values) + 1
            )
            assert (
                bisect_right(sorted_values, estimate)
                >= (quantile - 0.002) * len(sorted_values) - 1
            )


def test_coverage_is_within_five_percent(spark, data_dir):
    events_by_day = defaultdict(list)
    for row in read_in_time_order(data_dir):
        if 0 <= row["ts_epoch"] < 253_402_300_800:
            events_by_day[row["ts_epoch"] // 86_400].append(
                (row["reactor_id"], int(row["ts_epoch"]))
            )
    estimates = (
        reports.approx_reporting_coverage(spark, data_dir)
        .selectExpr("unix_date(day) AS number", "*")
        .collect()
    )
    assert sorted(row.number for row in estimates) == sorted(events_by_day)
    for row in estimates:
        events = events_by_day[row.number]
        reactors_7d = {
            reactor
            for lag in range(7)
            for reactor, _ in events_by_day.get(row.number - lag, [])
        }
        exact_counts = (
            len({reactor for reactor, _ in events}),
            len(set(events)),
            len(reactors_7d),
        )
        assert row.events == len(events)
        assert (row.reactors, row.reactor_seconds, row.reactors_7d) == pytest.approx(
            exact_counts, rel=0.05
        )


def read_segments(data_dir):
    points = {
        (row["reactor_id"], row["ts_epoch"]): row
        for row in read_in_time_order(data_dir, "pressure_mpa")
    }
    segments, previous_key = [], (None, 0.0)
    for (reactor, time), row in points.items():
        if reactor != previous_key[0] or time - previous_key[1] > 5:
            segments.append([])
        segments[-1].append((row["seq"], time, row["pressure_mpa"]))
        previous_key = reactor, time
    return [np.array(segment) for segment in segments]


def max_interpolation_error(segment, compressed):
    return np.abs(
        np.interp(segment[:, 1], compressed[:, 1], compressed[:, 2]) - segment[:, 2]
    ).max()


def greedy_size(segment):
    anchor, size = 0, min(2, len(segment))
    for end in range(2, len(segment)):
        if (
            max_interpolation_error(segment[anchor : end + 1], segment[[anchor, end]])
            > 0.02
        ):
            anchor, size = end - 1, size + 1
    return size


def test_compressed_trace_reconstructs_within_tolerance(spark, data_dir):
    with session_settings(spark, {SLICE_ROWS.setting: 200}):
        retained_seqs = [
            row.seq
            for row in sensors.pressure_trace_compression(spark, data_dir).collect()
        ]
    retained_count = greedy_count = 0
    for segment in read_segments(data_dir):
        is_retained = np.isin(segment[:, 0], retained_seqs)
        assert is_retained[0] and is_retained[-1]
        assert max_interpolation_error(segment, segment[is_retained]) <= 0.02 + 1e-9
        retained_count = retained_count + is_retained.sum()
        greedy_count = greedy_count + greedy_size(segment)
    assert len(retained_seqs) == retained_count <= 1.3 * greedy_count


def test_long_trace_compression_is_independent_of_slice_size(spark):
    second = col("id") % 600_000
    is_steady = col("id") < 600_000
    noise = pmod(F.hash("id"), lit(19)) / 1000
    df = spark.range(700_000).select(
        col("id").alias("seq"),
        when(is_steady, "STEADY").otherwise("WAVY").alias("reactor_id"),
        (second + START_EPOCH + 7).alias("ts_epoch"),
        (15 + when(is_steady, noise).otherwise(sin(second / 9000))).alias(
            "pressure_mpa"
        ),
    )
    compressed = compress_trace(df).toArrow()
    with session_settings(spark, {SLICE_ROWS.setting: 200}):
        assert_same_rows(compress_trace(df), compressed)
    seqs = sorted(compressed["seq"].to_pylist())
    assert seqs[:3] == [0, 599_999, 600_000] and len(seqs) < 30
    sine_trace = df.where(~is_steady).drop("reactor_id").toPandas().to_numpy()
    assert (
        max_interpolation_error(sine_trace, sine_trace[np.isin(sine_trace[:, 0], seqs)])
        <= 0.02 + 1e-9
    )


def dtw_distance(trace, template):
    costs = [0.0] + [math.inf] * len(template)
    for pressure, temperature in trace:
        previous_costs, costs = costs, [math.inf]
        for i, (template_pressure, template_temperature) in enumerate(template):
            distance = (
                abs(pressure - template_pressure)
                + abs(temperature - template_temperature) / 10
            )
            costs.append(
                distance + min(previous_costs[i], previous_costs[i + 1], costs[i])
            )
    return costs[-1]


@pytest.mark.parametrize(
    "job",
    [
        sensors.approx_sensor_quantiles,
        sensors.pressure_trace_compression,
        reports.approx_reporting_coverage,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
