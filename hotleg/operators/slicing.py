"""Range partitioning of skewed keys into ordered slices of similar size.

Slice boundaries are sampled and then embedded in the plan as literals. A row's slice ID is
therefore deterministic: it is the same in every branch of a plan and across task retries. A poor
sample can unbalance the slices, but never changes a result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    from_json,
    get,
    grouping,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from hotleg.functions.columns import is_true
from hotleg.session import SLICE_ROWS
from hotleg.sources.storage import cached

SLICE = "_slice"

# Caps the number of skewed keys and of boundaries, which bounds every table with one row per slice.
# Beyond this limit all slices grow evenly; no operator holds an entire slice in memory.
MAX_SLICES = 2**17
_SAMPLES_PER_SLICE = 16
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}


def cut_into_slices(
    rows: DataFrame, key: str, order: Sequence[str]
) -> tuple[DataFrame, Column | None, int]:
    """Add a slice ID that is non-decreasing in ``order`` within a key, and 0 for non-skewed keys.

    Boundaries can fall between any two sort keys, so even rows sharing a timestamp can be split.

    Also returns a predicate matching the split keys, or ``None`` if there are none. If those keys
    hold most of the rows, the predicate matches everything: a pass over the split keys then has
    the same input as the main pass, so Spark reuses the shuffle. The third return value is the
    estimated total row count across all keys, in units of slices.
    """
    slice_rows = SLICE_ROWS.of(rows.sparkSession)
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    with cached(
        rows.select(key, *order).sample(samples_per_slice / slice_rows, seed=0)
    ) as sample:
        sizes = sample.rollup(key).agg(
            count("*").alias("count"), grouping(key).alias("_total")
        )
        ranked_df = sizes.where(col("count") > samples_per_slice).orderBy(desc("count"))
        top_keys = ranked_df.limit(MAX_SLICES + 1).collect()
        skewed_keys = {
            value: size for value, size, is_total in top_keys if not is_total
        }
        total_size = sum(size for _, size, is_total in top_keys if is_total)
        estimated_slices = math.ceil(total_size / samples_per_slice)
        if not skewed_keys:
            return rows.withColumn(SLICE, lit(0)), None, estimated_slices
        is_skewed = col(key).isin([value for value in skewed_keys if value is not None])
        if None in skewed_keys:
            is_skewed |= col(key).isNull()
        skewed_size = sum(skewed_keys.values())
        is_cut = lit(True) if skewed_size > total_size / 2 else is_skewed
        in_subsample = (
            pmod(xxhash64(key, *order), lit(skewed_size))
            < MAX_SLICES * samples_per_slice
        )
        sort_keys = _collect_sorted_sample(sample.where(is_skewed & in_subsample))

    num_slices = min(math.ceil(len(sort_keys) / samples_per_slice), MAX_SLICES)
    boundaries = [
        sort_keys[index * len(sort_keys) // num_slices]
        for index in range(1, num_slices)
    ]
    keyed_df = rows.withColumn("_position", when(is_skewed, struct(key, *order)))
    return (
        _assign_slice_ids(keyed_df, boundaries).drop("_position"),
        is_cut,
        estimated_slices,
    )


def _collect_sorted_sample(sample: DataFrame) -> list[str]:
    """Collect a bounded sample as JSON strings, in Spark's sort order."""
    sorted_df = sample.repartition(1).sortWithinPartitions(*sample.columns)
    return [
        text
        for (text,) in sorted_df.select(to_json(struct("*"), _JSON_OPTIONS)).collect()
    ]


def _assign_slice_ids(rows: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Assign slice IDs by binary search over the boundaries, using one projection per level."""
    pivots_type = ArrayType(rows.schema["_position"].dataType)
    rows = rows.withColumn(SLICE, lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)])
        pivot = get(from_json(lit(f"[{pivots}]"), pivots_type, _JSON_OPTIONS), SLICE)
        in_upper_half = is_true(col("_position") >= pivot)
        rows = rows.withColumn(SLICE, col(SLICE) * 2 + in_upper_half.cast("int"))
    return rows
