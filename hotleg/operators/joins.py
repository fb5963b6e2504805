"""Lookup joins and temporal joins that Spark lacks, designed to handle skewed reactor keys."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    isnan,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hotleg.functions.columns import ColumnOrName, all_not_null
from hotleg.functions.numbers import (
    grid_cell_index,
    comparable,
    finite_or_null,
    is_finite,
)
from hotleg.operators.series import Series, latest
from hotleg.schema import REACTOR, SEQ, TIME
from hotleg.session import BROADCAST_ROWS

SALT = "_salt"
_NUM_SALTS = 64
# Each interval is assigned to the finest bin level at which it spans at most this many bins.
_BINS_PER_INTERVAL = 64
_MIN_BIN_WIDTH_S = 30.0
_MAX_BIN_LEVEL = 8


def add_salt(
    rows: DataFrame, spread_by: ColumnOrName, num_salts: int = _NUM_SALTS
) -> DataFrame:
    """Add a salt by hashing a column. Unlike a random salt, it is deterministic across retries."""
    return rows.withColumn(SALT, pmod(xxhash64(spread_by), lit(num_salts)).cast("int"))


def replicate_per_salt(rows: DataFrame, num_salts: int = _NUM_SALTS) -> DataFrame:
    """Replicate each row once per salt value, for joining to the output of :func:`add_salt`."""
    return rows.withColumn(SALT, explode(sequence(lit(0), lit(num_salts - 1))))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    spread_by: str,
    size: int | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per key to rows whose keys may be skewed.

    The table is broadcast if its ``size``, by default its row count, is small. Otherwise the
    join is salted by ``spread_by``, which can be any high-cardinality column of ``rows``.
    """
    if (table.count() if size is None else size) <= BROADCAST_ROWS.of(
        table.sparkSession
    ):
        return rows.join(broadcast(table), join_keys, "left")
    replicated_df = replicate_per_salt(table).hint("merge")
    return (
        add_salt(rows, spread_by)
        .join(replicated_df, [*join_keys, SALT], "left")
        .drop(SALT)
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    count_col: str,
    spread_by: ColumnOrName,
    weight: Column | None = None,
) -> DataFrame:
    """Left-join a lookup table of any size that has one row per key and a key frequency column.

    A small table is broadcast in full. For a large table, only the hot keys are broadcast; their
    frequency threshold guarantees that they fit the same limit. Rows with hot keys are then salted
    by ``spread_by``, and the rest are matched in a shuffle join. The table is read several times,
    so it should be materialised.

    Args:
        count_col: column of ``table`` holding the number of ``rows`` with each key.
        weight: memory cost of a table row, measured in ordinary rows; 1 by default.
    """
    broadcast_limit = BROADCAST_ROWS.of(table.sparkSession)
    weight = lit(1) if weight is None else weight
    table_size, total_matches = table.agg(F.sum(weight), F.sum(count_col)).first()
    if table_size is None or table_size <= broadcast_limit:
        return rows.join(broadcast(table), join_keys, "left")

    values = struct(*[name for name in table.columns if name not in join_keys])
    is_hot_key = col(count_col) / total_matches * broadcast_limit > weight
    hot_keys_df = table.where(is_hot_key).select(*join_keys, values.alias("_frequent"))
    # Always 0, but a literal would be constant-folded, removing the salt from the join keys.
    zero_salt = least(col(count_col), lit(0)).cast("int").alias(SALT)
    cold_keys_df = table.where(~is_hot_key).select(
        *join_keys, zero_salt, values.alias("_rare")
    )
    salt = when(col("_frequent").isNull(), 0).otherwise(F.hash(spread_by))
    return (
        rows.join(broadcast(hot_keys_df), join_keys, "left")
        .withColumn(SALT, salt)
        .join(cold_keys_df, [*join_keys, SALT], "left")
        .withColumn("_found", coalesce("_frequent", "_rare"))
        .select(
            *join_keys,
            *[name for name in rows.columns if name not in join_keys],
            "_found.*",
        )
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    value_expr: Column,
    *,
    time: ColumnOrName = TIME,
    row_id: str = SEQ,
    event_id: str = SEQ,
    kind: str | None = None,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add a ``match`` column with ``value_expr`` from the reactor's latest event as of each row.

    Rows and events are unioned into one sorted series and event values are forward-filled, so no
    row-event pairs are generated. ``match`` is null if a row has no such event or no finite time.

    Args:
        row_id: tie-breaker for rows with the same time, so they can fall into different slices.
        event_id: tie-breaker for events with the same time: the highest is used when looking
            backward, the lowest when looking forward.
        kind: an additional low-cardinality join key.
        forward: match the next event instead of the previous one.
        strict: ignore events at exactly the row's time.
    """
    join_keys = [REACTOR, kind] if kind else [REACTOR]
    sort_time = (-finite_or_null(time) if forward else finite_or_null(time)).alias(
        "_instant"
    )
    event_rank = bitwise_not(event_id) if forward else col(event_id)
    left_df = rows.select(
        "*", sort_time, lit(0).alias("_side"), col(row_id).alias("_rank")
    )
    right_df = events.where(all_not_null(*join_keys) & is_finite(time)).select(
        *join_keys,
        sort_time,
        lit(1 if strict else -1).alias("_side"),
        event_rank.alias("_rank"),
        value_expr.alias("_event"),
    )
    unioned_df = left_df.unionByName(right_df, allowMissingColumns=True)
    series = Series.of(unioned_df, REACTOR, ["_instant", "_side", "_rank"]).spread()
    if kind:
        series = series.split_by(kind)
    joined_df = series.running(match=latest("_event")).rows.where(col("_side") == 0)
    return joined_df.select(*rows.columns, "match")


def join_within_window(
    readings: DataFrame,
    anchors: DataFrame,
    anchor_time: str,
    before_s: float,
    after_s: float,
    join_keys: Sequence[str] = (REACTOR,),
) -> DataFrame:
    """Join each anchor to its reactor's readings from ``before_s`` before to ``after_s`` after.

    Joining on reactor and time bin spreads a skewed reactor across partitions. The result contains
    every pair in the range once, plus some just outside it, so callers must apply their exact
    bounds. Both sides may be streams.
    """
    bin_width = (before_s + after_s) / 2 + 1
    start = col(anchor_time) - (before_s + 1)
    end = col(anchor_time) + (after_s + 1)
    binned_anchors_df = anchors.where(is_finite(anchor_time)).withColumn(
        "_cell", _explode_bins(start, end, bin_width)
    )
    binned_readings_df = readings.where(is_finite(TIME)).withColumn(
        "_cell", grid_cell_index(TIME, bin_width)
    )
    return binned_readings_df.join(binned_anchors_df, [*join_keys, "_cell"]).drop(
        "_cell"
    )


def interval_join(
    points: DataFrame, intervals: DataFrame, start: str, end: str
) -> DataFrame:
    """Join each interval to its reactor's points whose time lies in ``[start, end)``.

    Intervals may be of any length. Longer ones use coarser time bins, so none is replicated more
    than a few dozen times, and points probe only the bin levels in use.
    """
    num_bins = least(
        (col(end) - col(start)) / _MIN_BIN_WIDTH_S, lit(sys.float_info.max)
    )
    bin_level = log(float(_BINS_PER_INTERVAL), greatest(num_bins, lit(1.0))).cast("int")
    valid_intervals_df = intervals.where(col(start) < comparable(end))
    with_level_df = valid_intervals_df.withColumn(
        "_grid", least(bin_level, lit(_MAX_BIN_LEVEL))
    )
    used_levels = [
        level for (level,) in with_level_df.select("_grid").distinct().collect()
    ]

    def get_binning_time(time: str) -> Column:
        """Return the time, or 0 at the coarsest level, where one bin holds even unbounded intervals."""
        return when(col("_grid") < _MAX_BIN_LEVEL, col(time)).otherwise(0.0)

    bin_width = F.pow(lit(_BINS_PER_INTERVAL), "_grid") * _MIN_BIN_WIDTH_S
    binned_intervals_df = with_level_df.withColumn(
        "_cell",
        _explode_bins(get_binning_time(start), get_binning_time(end), bin_width),
    )
    binned_points_df = (
        points.where(~isnan(TIME))
        .withColumn("_grid", explode(lit(used_levels or [0])))
        .withColumn("_cell", grid_cell_index(get_binning_time(TIME), bin_width))
    )
    is_in_interval = (col(start) <= col(TIME)) & (col(TIME) < col(end))
    return (
        binned_points_df.join(binned_intervals_df, [REACTOR, "_grid", "_cell"])
        .where(is_in_interval)
        .drop("_grid", "_cell")
    )


def _explode_bins(start: Column, end: Column, bin_width: Column | float) -> Column:
    """Generate one row per bin that overlaps the range from ``start`` to ``end``."""
    return explode(
        sequence(grid_cell_index(start, bin_width), grid_cell_index(end, bin_width))
    )
