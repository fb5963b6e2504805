"""Match readings to labelled fault intervals."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    sequence,
    struct,
)

from hotleg.functions.numbers import clamp, comparable
from hotleg.operators.joins import as_of_join, lookup_join
from hotleg.operators.series import Series
from hotleg.schema import REACTOR, SEQ, TIME
from hotleg.sources.storage import checkpoint_to_shared_dir, staged


def attach_labels(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label_id`` and ``fault`` from the most recently entered label covering each reading.

    A label covers ``[start_epoch, end_epoch)``. Overlaps are resolved at the interval boundaries
    before the join, so they never duplicate readings.
    """
    start = _clamp_time("start_epoch")
    end = _clamp_time("end_epoch")
    boundaries_df = labels.where(start < end).select(
        REACTOR, "label_id", "fault", explode(array(start, end)).alias(TIME)
    )
    boundaries_df = checkpoint_to_shared_dir(
        Series.of(boundaries_df, REACTOR, [TIME, "label_id"]).numbered(SEQ).to_frame()
    )
    active_labels_df = checkpoint_to_shared_dir(_resolve_active_labels(boundaries_df))
    joined_df = as_of_join(
        readings, active_labels_df, struct("label"), time=_clamp_time(TIME)
    )
    return joined_df.select(*readings.columns, "match.label.*")


def _resolve_active_labels(boundaries: DataFrame) -> DataFrame:
    """Return the most recently entered ``label`` active after each numbered interval boundary.

    Each reactor's boundaries form a segment tree of aligned blocks of size 1, 2, 4 and so on. At
    each level, a label is assigned to the outermost blocks it fully covers, and a boundary looks up
    the block containing it. The work per label is logarithmic regardless of how many overlap.
    """
    intervals_df = boundaries.groupBy(
        REACTOR, struct("label_id", "fault").alias("label")
    ).agg(F.min(SEQ).alias("opens"), F.max(SEQ).alias("closes"))
    (max_span,) = intervals_df.agg(F.max(col("closes") - col("opens"))).first()
    levels = explode(sequence(lit(0), lit((max_span or 1).bit_length() - 1)))

    def get_block_index(seq: Column) -> Column:
        return call_function("shiftright", seq, col("level"))

    first_block = get_block_index(col("opens") - 1) + 1
    last_block = get_block_index(col("closes")) - 1
    block_keys = [REACTOR, "level", "block"]
    block_labels_df = staged(
        intervals_df.withColumn("level", levels)
        .where(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
        .groupBy(*block_keys)
        .agg(F.max("label").alias("label"))
    )
    boundary_blocks_df = boundaries.withColumn("level", levels).withColumn(
        "block", get_block_index(col(SEQ))
    )
    candidates_df = lookup_join(boundary_blocks_df, block_labels_df, block_keys, SEQ)
    return candidates_df.groupBy(REACTOR, TIME, SEQ).agg(F.max("label").alias("label"))


def _clamp_time(time_col: str) -> Column:
    """Clamp infinite times to the finite range so that unbounded labels match correctly."""
    return clamp(comparable(time_col), sys.float_info.max)
