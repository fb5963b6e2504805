"""Check temporal joins and connected components against brute-force results."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from hotleg.operators.components import connected_components
from hotleg.operators.joins import (
    as_of_join,
    skew_join,
    interval_join,
    join_within_window,
)
from hotleg.operators.labels import attach_labels
from hotleg.session import BROADCAST_ROWS, session_settings
from tests.support import (
    START_EPOCH,
    assert_same_rows,
    make_input_df,
    readings,
    collect_sorted_tuples,
)

EDGE_CASE_TIMES = [None, math.nan, math.inf, -math.inf, 1e300, -0.0]
SCHEMA = "seq long, reactor_id string, ts_epoch double"


def make_timestamped_rows(seed, count):
    rng = random.Random(seed)
    timestamps = [*(step * 2.5 for step in range(-20, 40)), *EDGE_CASE_TIMES]
    return [
        (seq - 5, rng.choice(["A", "A", "A", "B", None]), rng.choice(timestamps))
        for seq in range(count)
    ]


def is_finite(time):
    return time is not None and math.isfinite(time)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_event(spark, large_scale_plans, forward, strict):
    rows = make_timestamped_rows(1, 150)
    events = make_timestamped_rows(2, 80)
    sign = 1 if forward else -1

    def find_nearest_seq(reactor, time):
        candidates = [
            (sign * (event_time - time), sign * seq, seq)
            for seq, event_reactor, event_time in events
            if event_reactor
            and event_reactor == reactor
            and is_finite(event_time)
            and is_finite(time)
        ]
        matches = [
            entry
            for entry in candidates
            if entry[0] > 0 or (entry[0] == 0 and not strict)
        ]
        return min(matches)[2] if matches else None

    left_df = spark.createDataFrame(rows, SCHEMA)
    right_df = spark.createDataFrame(events, SCHEMA)
    joined_df = as_of_join(
        left_df, right_df, col("seq"), forward=forward, strict=strict
    )
    assert collect_sorted_tuples(joined_df, "seq", "match") == [
        (seq, find_nearest_seq(reactor, time)) for seq, reactor, time in rows
    ]


def test_join_within_window_returns_each_pair_in_range_once(spark):
    rows = make_timestamped_rows(3, 150)
    anchors = make_timestamped_rows(4, 40)
    anchors_df = spark.createDataFrame(
        anchors, "anchor long, reactor_id string, at double"
    )
    pairs_df = join_within_window(
        spark.createDataFrame(rows, SCHEMA), anchors_df, "at", 10, 25
    )
    assert collect_sorted_tuples(
        pairs_df.where("ts_epoch - at BETWEEN -10 AND 25"), "seq", "anchor"
    ) == [
        (seq, anchor)
        for seq, reactor, time in rows
        for anchor, anchor_reactor, anchor_time in anchors
        if reactor
        and reactor == anchor_reactor
        and is_finite(time)
        and is_finite(anchor_time)
        if -10 <= time - anchor_time <= 25
    ]


def test_interval_join_handles_intervals_of_any_length(spark):
    rows = make_timestamped_rows(5, 200)
    intervals = [
        (-math.inf, math.inf),
        (-1e12, 0.0),
        (-4000.0, 50.0),
        (10.0, 30.0),
        (10.0, 30.0),
        (25.0, 27.5),
    ]
    intervals += [
        (90.0, 2e300),
        (30.0, 10.0),
        (5.0, 5.0),
        (0.0, math.nan),
        (math.nan, 9.0),
        (None, 9.0),
    ]
    labels = [
        {
            "label_id": label_id,
            "reactor_id": "A",
            "start_epoch": start,
            "end_epoch": end,
        }
        for label_id, (start, end) in enumerate(intervals)
    ]
    expected_pairs = [
        (seq, label_id)
        for seq, reactor, time in rows
        for label_id, (start, end) in enumerate(intervals)
        if reactor == "A" and None not in (start, time) and start <= time < end
    ]
    readings_df = spark.createDataFrame(rows, SCHEMA)
    intervals_df = make_input_df(spark, "fault_labels", labels)
    assert (
        collect_sorted_tuples(
            interval_join(readings_df, intervals_df, "start_epoch", "end_epoch"),
            "seq",
            "label_id",
        )
        == expected_pairs
    )
    last_label_by_seq = dict(expected_pairs)
    assert collect_sorted_tuples(
        attach_labels(readings_df, intervals_df), "seq", "label_id"
    ) == [(seq, last_label_by_seq.get(seq)) for seq, _, _ in rows]


def test_connected_components_resolves_long_shuffled_chain(spark):
    chain = random.Random(6).sample(range(150), 150)
    star_edges = [(1000, leaf) for leaf in range(900, 950)]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star_edges, (2000, 2000)], "a long, b long"
    )
    star_component = [(node, 900) for node in (*range(901, 950), 1000)]
    assert (
        collect_sorted_tuples(connected_components(edges_df))
        == [(node, 0) for node in range(1, 150)] + star_component
    )


def test_deeply_nested_labels_resolve_to_innermost(spark):
    label_id = col("id")
    labels_df = spark.range(2000).select(
        label_id.alias("label_id"),
        lit("UNIT-0").alias("reactor_id"),
        (START_EPOCH + label_id).alias("start_epoch"),
        (START_EPOCH + 4000 - label_id).alias("end_epoch"),
        lit("LEAK").alias("fault"),
    )
    actual = collect_sorted_tuples(
        attach_labels(readings(spark, 4001), labels_df), "seq", "label_id"
    )
    assert [label for _, label in actual] == [
        *range(2000),
        *reversed(range(2000)),
        None,
    ]


def test_skew_join_spreads_hot_key_of_large_table_across_partitions(spark):
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500).alias("key")
    df = spark.range(6000).select(join_key, "id")
    counts_df = df.where("key != 7").groupBy("key").count()
    disabled_optimizations = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(
        spark, {BROADCAST_ROWS.setting: 20, **disabled_optimizations}
    ):
        joined_df = skew_join(df, counts_df, ["key"], "count", spread_by="id")
        result = joined_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(result.drop_columns("task"), df.join(counts_df, "key", "left"))
    assert len({row["task"] for row in result.to_pylist() if row["key"] == -1}) == 4
