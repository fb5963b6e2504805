"""Tests that sliced series match standard window functions regardless of slice boundaries."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    first,
    lag,
    last,
    lead,
    lit,
    row_number,
    when,
)

from hotleg.operators import slicing
from hotleg.operators.series import Series, earliest, max_fold, latest, min_fold, total
from hotleg.operators.slicing import SLICE
from hotleg.session import SLICE_ROWS, session_settings
from tests.support import assert_same_rows

ORDER = ["time", "id"]


def reference_window():
    return Window.partitionBy("key").orderBy(*ORDER)


def make_synthetic_df(spark, num_single_row_keys):
    rng = random.Random(1)
    keys = ["heavy"] * 5 + [None] * 3 + ["", 'it\'s "odd"']
    times = [*map(float, range(20)), *[7.0] * 15, None, math.nan, math.inf, -math.inf]
    row_keys = [*rng.choices(keys, k=300), *map(str, range(num_single_row_keys))]
    data = [
        (key, rng.choice(times), row_id, rng.choice([None, None, *range(4)]))
        for row_id, key in enumerate(row_keys)
    ]
    return spark.createDataFrame(
        data, "key string, time double, id long, value long"
    ).cache()


@pytest.fixture(
    scope="module",
    params=[(1, 1), (3, 400), (40, 1), (10_000, 1)],
    ids=lambda sizes: "slices of {}, {} light keys".format(*sizes),
)
def series(request, spark):
    slice_rows, num_single_row_keys = request.param
    with session_settings(spark, {SLICE_ROWS.setting: slice_rows}):
        return Series.of(make_synthetic_df(spark, num_single_row_keys), "key", ORDER)


@pytest.fixture
def rows(series):
    return series.to_frame()


def test_lag_lead_and_moving_sum_span_slices(rows, series):
    def build_window_columns(window):
        return {
            "earlier": lag("id", 4).over(window),
            "later": lead("value", 2).over(window),
            "moving": F.sum("value").over(window.rowsBetween(-4, 2)),
        }

    assert_same_rows(
        series.nearby(build_window_columns, before=4, after=2).to_frame(),
        rows.withColumns(build_window_columns(reference_window())),
    )


@pytest.mark.parametrize(
    ("method", "end"), [(Series.running, 0), (Series.preceding, -1)]
)
def test_cumulative_aggregates_span_slices(rows, series, method, end):
    window = reference_window().rowsBetween(Window.unboundedPreceding, end)
    reference_aggs = {
        "sum": F.sum("value"),
        "max": F.max("id"),
        "min": F.min("id"),
        "last": last("value", True),
        "first": first("value", True),
    }
    aggregated = method(
        series,
        sum=total("value"),
        max=max_fold("id"),
        min=min_fold("id"),
        last=latest("value"),
        first=earliest("value"),
    )
    assert_same_rows(
        aggregated.to_frame(),
        rows.withColumns(
            {name: agg.over(window) for name, agg in reference_aggs.items()}
        ),
    )


def test_runs_are_merged_across_slices(rows, series):
    is_run_start = (col("place") == 1) | (col("id") % 17 == 0)
    runs = series.numbered("place").runs(
        is_run_start, ["place"], rows=total(lit(1)), sum=total("value")
    )
    numbered_df = rows.withColumn("place", row_number().over(reference_window()))
    run_ids_df = numbered_df.withColumn(
        "place", F.max(when(is_run_start, col("place"))).over(reference_window())
    )
    expected_df = run_ids_df.groupBy("key", "place").agg(
        count("*").alias("rows"), F.sum("value").alias("sum")
    )
    assert_same_rows(runs.rows.select(*expected_df.columns), expected_df)


def test_consecutive_duplicates_are_collapsed_and_counted(rows, series):
    deduplicated_rows = (
        series.without_repeats("value").rows.orderBy("key", *ORDER).collect()
    )
    expanded_rows = [
        (row.key, row.value) for row in deduplicated_rows for _ in range(row.repeats)
    ]
    assert expanded_rows == [
        (row.key, row.value) for row in rows.orderBy("key", *ORDER).collect()
    ]


def test_map_slices_passes_ordered_rows_in_bounded_batches(spark, series):
    def add_row_numbers(batches):
        row_count = 0
        for batch in batches:
            assert len(batch) <= 7
            row_numbers = range(
                row_count + 1, (row_count := row_count + len(batch)) + 1
            )
            yield batch.append_column("place", pa.array(row_numbers, pa.int32()))

    slice_window = Window.partitionBy("key", SLICE).orderBy(*ORDER)
    expected_df = series.rows.withColumn("place", row_number().over(slice_window))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            series.map_slices(add_row_numbers, expected_df.schema.toNullable()).rows,
            expected_df,
        )


def make_skewed_fleet(spark):
    """Build a DataFrame with a constant timestamp and a third of its rows on one hot key."""
    key = when(col("id") % 3 == 0, "stalled").otherwise(
        (col("id") % 500).cast("string")
    )
    return spark.range(60_000).select(key.alias("key"), lit(5.0).alias("time"), "id")


def test_hot_key_with_constant_timestamp_is_split_across_slices(spark):
    with session_settings(spark, {SLICE_ROWS.setting: 1000}):
        slice_sizes = (
            Series.of(make_skewed_fleet(spark), "key", ORDER)
            .rows.groupBy("key", SLICE)
            .count()
            .collect()
        )
    assert max(row["count"] for row in slice_sizes) < 2500
    assert {row[SLICE] for row in slice_sizes if row.key != "stalled"} == {0}


def test_slices_stay_balanced_when_capped_by_max_slices(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_SLICES", 10)
    with session_settings(spark, {SLICE_ROWS.setting: 400}):
        series = Series.of(make_skewed_fleet(spark), "key", ORDER)
    hot_key_df = series.numbered("place").rows.where(series.is_cut)
    slice_stats_df = hot_key_df.groupBy(SLICE).agg(
        count("*"), every(col("id") == 3 * col("place") - 3)
    )
    _, counts, row_numbers_match = zip(*slice_stats_df.collect())
    assert 5 <= len(counts) <= 10 and max(counts) < 2 * sum(counts) / len(counts)
    assert all(row_numbers_match)
