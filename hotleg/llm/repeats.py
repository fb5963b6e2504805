"""Find duplicate windows across a corpus and remove their later occurrences.

Identical windows have the same winnowed anchor, so anchors partition the corpus into shards that
can be matched independently:

1. Count the anchors. A window whose anchor occurs once is unique and needs no further processing.
2. Assign each remaining anchor to a shard by the segment where it first occurs. The anchors of a
   copied passage mostly share that segment, so their windows are shuffled together as one excerpt.
3. Within a shard, deduplicate identical spans around an anchor, keeping the earliest. A
   :class:`Matcher` finds the duplicate windows among the distinct spans. The text itself is
   compared, so hash collisions cannot affect the result.

A hot anchor with ``n`` occurrences, too many for one task, is salted across ``sqrt(n)`` buckets.
Each bucket emits only the first occurrence of a window. These are repartitioned by longer anchors,
which include the differing text around a common line, and by their full text if those are hot too.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    floor,
    isnull,
    lit,
    log2,
    pmod,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hotleg.functions.columns import is_true, alias_columns
from hotleg.llm.arrays import (
    binary_array,
    iter_blocks,
    sizes_to_offsets,
    min_by_group,
    list_array,
    numbered,
    is_run_start,
    sizes_to_parent_indices,
    run_starts,
    copy_byte_ranges,
    struct_array,
)
from hotleg.llm.documents import ID, TEXT, document_id, text_or_empty
from hotleg.llm.winnowing import Anchors
from hotleg.operators.joins import skew_join
from hotleg.session import BROADCAST_ROWS, PlanThreshold, get_shuffle_partitions
from hotleg.sources.storage import staged

# Anchors with more occurrences than this are salted across multiple tasks.
ANCHOR_ROWS = PlanThreshold("spark.hotleg.llm.anchorRows", 1_000)
# Approximate number of excerpt bytes a task passes to its matcher per call.
SHARD_BYTES = PlanThreshold("spark.hotleg.llm.shardBytes", 2**20)

# The variant is a hash of the text that distinguishes different texts with the same id.
_DOCUMENT_COLUMNS = [ID, "variant"]
_SPAN_SCHEMA = f"{ID} bigint, variant int, start int, size int"
_ROWS_PER_BATCH = 20_000
_SAMPLED_OCCURRENCES = 10
# Length of a document segment in window lengths, and maximum length of an excerpt in segments.
_PLACE_WINDOWS = 20
_EXCERPT_PLACES = 4

Batches = Iterator[pa.RecordBatch]


class Units(Protocol):
    """The bytes or words of a block of texts, indexed consecutively, with each text's start index."""

    data: np.ndarray
    firsts: np.ndarray

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the byte offsets in ``data`` of the units at the given indices."""


class Windows(NamedTuple):
    """All windows of a set of excerpts, in order. Windows share a class if and only if equal."""

    excerpts: np.ndarray
    starts: np.ndarray
    classes: np.ndarray


class Matcher(Protocol):
    """Strategy for splitting text into windows and finding duplicates within a shard.

    Attributes:
        window: the window length in units.
        within_document: whether matching an earlier window of the same document counts as a repeat.
    """

    window: int
    within_document: bool

    def split(self, texts: pa.Array) -> Units:
        """Split the texts into units."""

    def anchors(self, units: Units, gram: int | None = None) -> Anchors:
        """Return the anchors of all windows. ``gram`` overrides the default length in units."""

    def classify(self, excerpts: pa.Array) -> Windows:
        """Group the windows of a shard into equivalence classes."""


def remove_repeats(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Remove every unit covered by a window that also occurs earlier in the input.

    Returns:
        One row per input row: ``doc_id``, its number of ``units``, the maximal ``removed`` spans as
        ``start`` and ``end`` (zero-based, end exclusive), and the ``kept`` data.
    """
    texts = docs.select(
        document_id(), F.hash(text_or_empty()).alias("variant"), text_or_empty()
    )
    excerpts = _recurring_excerpts(texts.where(col(ID).isNotNull()), matcher)
    first_pass = staged(
        _compare_excerpts(
            excerpts, matcher, next_gram=matcher.window - matcher.window // 5
        )
    )
    second_pass = staged(
        _compare_excerpts(
            _salt_skewed_routes(_first_per_salted_route(first_pass)),
            matcher,
            next_gram=matcher.window,
        )
    )
    third_pass = _compare_excerpts(
        _first_per_salted_route(second_pass), matcher, next_gram=matcher.window
    )
    repeats = (
        first_pass.union(second_pass).union(third_pass).where(col("excerpt").isNull())
    )
    spans = repeats.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list(struct("start", "size"))).alias("spans")
    )
    return texts.join(staged(spans), _DOCUMENT_COLUMNS, "left").mapInArrow(
        partial(_remove_spans, matcher=matcher),
        f"{ID} bigint, units bigint, removed array<struct<start bigint, end bigint>>, kept binary",
    )


def _recurring_excerpts(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the excerpts around recurring anchors, with the columns from :func:`_routing_columns`."""
    count = col("occurrences")
    seed = struct(
        "start",
        "size",
        *alias_columns(_routing_columns(texts.sparkSession, "home", count)),
    )
    seeds = staged(
        _count_anchors(texts, matcher)
        .where(count > 1)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_set(seed)).alias("spans"))
    )
    with_seeds = texts.join(seeds.hint("merge"), _DOCUMENT_COLUMNS).dropDuplicates(
        _DOCUMENT_COLUMNS
    )
    schema = f"{_SPAN_SCHEMA}, excerpt binary, route bigint, in_lane boolean"
    return staged(
        with_seeds.mapInArrow(partial(_extract_excerpts, matcher=matcher), schema)
    )


def _count_anchors(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return every anchor with its number of ``occurrences`` and its first segment, ``home``.

    Anchors are shuffled and counted exactly, unless a sample identifies them as hot keys. Those are
    salted and use the sample's estimates, which affects only partitioning and never the result.
    """
    spark = texts.sparkSession
    schema = f"{_SPAN_SCHEMA}, anchor bigint"
    find_anchors = partial(_find_anchors, matcher=matcher)
    segment = floor(col("start") / (_PLACE_WINDOWS * matcher.window))
    first_segment = F.min(shiftleft(ID, 16).bitwiseXOR(segment))

    scale = math.ceil(ANCHOR_ROWS.of(spark) / _SAMPLED_OCCURRENCES)
    hot_anchors = staged(
        texts.sample(1 / scale, seed=0)
        .mapInArrow(find_anchors, schema)
        .groupBy("anchor")
        .agg(
            (F.count("*") * scale).alias("estimate"), first_segment.alias("sample_home")
        )
        .where(col("estimate") > ANCHOR_ROWS.of(spark))
        .orderBy(desc("estimate"))
        .limit(BROADCAST_ROWS.of(spark))
    )
    shuffle_key = when(isnull("estimate"), col("anchor")).otherwise(
        xxhash64("anchor", ID)
    )
    by_anchor = Window.partitionBy("anchor")
    return (
        texts.mapInArrow(find_anchors, schema)
        .join(broadcast(hot_anchors), "anchor", "left")
        .withColumn("anchor", shuffle_key)
        .withColumns(
            {
                "occurrences": coalesce("estimate", F.count("*").over(by_anchor)),
                "home": coalesce("sample_home", first_segment.over(by_anchor)),
            }
        )
    )


def _routing_columns(
    spark: SparkSession, key_column: str, count: Column
) -> dict[str, Column]:
    """Build the partition key ``route`` and the ``in_lane`` flag, which marks salted hot keys."""
    # Round up to a power of two so that anchors of similar frequency get the same salts.
    num_salts = F.pow(lit(2), ceil(log2(count) * 0.55)).cast("bigint")
    is_salted = is_true(count > ANCHOR_ROWS.of(spark))
    salt = when(is_salted, pmod(xxhash64(ID), num_salts))
    return {"route": xxhash64(key_column, salt), "in_lane": is_salted}


def _first_per_salted_route(compared: DataFrame) -> DataFrame:
    return compared.where(col("excerpt").isNotNull()).withColumn("in_lane", lit(False))


def _salt_skewed_routes(excerpts: DataFrame) -> DataFrame:
    """Salt the skewed routes of ``excerpts``, which should already be materialised."""
    spark = excerpts.sparkSession
    count = col("count")
    skewed_routes = staged(
        excerpts.groupBy("route").count().where(count > ANCHOR_ROWS.of(spark))
    )
    with_counts = skew_join(excerpts, skewed_routes, ["route"], "count", spread_by=ID)
    return with_counts.withColumns(_routing_columns(spark, "route", count)).select(
        *excerpts.columns
    )


def _compare_excerpts(
    excerpts: DataFrame, matcher: Matcher, next_gram: int
) -> DataFrame:
    """Return duplicate spans (null ``excerpt``) and each salted route's first occurrences, rekeyed."""
    spark = excerpts.sparkSession
    compare = partial(
        _compare_batches,
        matcher=matcher,
        gram=next_gram,
        shard_bytes=SHARD_BYTES.of(spark),
    )
    partitioned = excerpts.repartition(
        get_shuffle_partitions(spark), "route"
    ).sortWithinPartitions("route")
    return partitioned.mapInArrow(
        compare, f"{_SPAN_SCHEMA}, excerpt binary, route bigint"
    )


def _to_repeat_batch(spans: pa.RecordBatch) -> pa.RecordBatch:
    without_text = spans.append_column("excerpt", pa.nulls(len(spans), pa.binary()))
    return without_text.append_column("route", pa.nulls(len(spans), pa.int64()))


def _build_span_batch(
    rows: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    **extra_columns: object,
) -> pa.RecordBatch:
    """Build a batch with one row per span, taking the document columns from its source row."""
    doc_columns = {name: rows[name].take(row_indices) for name in _DOCUMENT_COLUMNS}
    span_columns = {"start": starts.astype(np.int32), "size": sizes.astype(np.int32)}
    return pa.record_batch(doc_columns | span_columns | extra_columns)


def _slice_texts(units: Units, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return copy_byte_ranges(units.data, units.offsets(starts), units.offsets(ends))


def _flatten_spans(block: pa.RecordBatch, units: Units) -> tuple[np.ndarray, ...]:
    """Flatten the ``spans`` lists into row indices and block-wide start and end unit indices."""
    spans = block["spans"].flatten()
    row_indices = sizes_to_parent_indices(
        block["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts = units.firsts[row_indices] + spans.field("start").to_numpy()
    return row_indices, starts, starts + spans.field("size").to_numpy()


def _find_anchors(batches: Batches, matcher: Matcher) -> Batches:
    for block in iter_blocks(batches, TEXT):
        units = matcher.split(block[TEXT])
        anchors = matcher.anchors(units)
        starts = anchors.starts - units.firsts[anchors.texts]
        yield _build_span_batch(
            block,
            anchors.texts,
            starts,
            anchors.ends - anchors.starts,
            anchor=anchors.hashes,
        )


def _extract_excerpts(batches: Batches, matcher: Matcher) -> Batches:
    for block in iter_blocks(batches, TEXT):
        units = matcher.split(block[TEXT])
        seeds = block["spans"].flatten()
        row_indices, starts, ends = _flatten_spans(block, units)
        routes = seeds.field("route").to_numpy()
        contiguous_starts = np.roll(ends, 1) - matcher.window + 1
        is_new_run = is_run_start(row_indices, routes) | (starts != contiguous_starts)
        run_offsets = starts - np.maximum.accumulate(starts * is_new_run)
        max_length = _EXCERPT_PLACES * _PLACE_WINDOWS * matcher.window
        first_spans = np.flatnonzero(
            is_new_run | is_run_start(run_offsets // max_length)
        )
        row_indices = row_indices[first_spans]
        starts = starts[first_spans]
        ends = np.maximum.reduceat(ends, first_spans)
        yield _build_span_batch(
            block,
            row_indices,
            starts - units.firsts[row_indices],
            ends - starts,
            excerpt=_slice_texts(units, starts, ends),
            route=routes[first_spans],
            in_lane=seeds.field("in_lane").take(first_spans),
        )


def _compare_batches(
    batches: Batches, matcher: Matcher, gram: int, shard_bytes: int
) -> Batches:
    shard, buffered_bytes = [], 0
    for rows in _rebatch_by_route(batches):
        duplicates, candidates = _split_off_duplicates(rows, matcher)
        yield duplicates
        shard.append(candidates)
        buffered_bytes += candidates["excerpt"].nbytes
        if buffered_bytes >= shard_bytes:
            yield from _match_shard(pa.concat_batches(shard), matcher, gram)
            shard, buffered_bytes = [], 0
    if shard:
        yield from _match_shard(pa.concat_batches(shard), matcher, gram)


def _rebatch_by_route(batches: Batches) -> Batches:
    """Rebatch the rows so that no route is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in iter_blocks(batches, "excerpt"):
        if last_route_start := int(run_starts(batch["route"].to_numpy())[-1]):
            yield pa.concat_batches([*buffered, batch[:last_route_start]])
            buffered = []
        buffered.append(batch[last_route_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _split_off_duplicates(
    rows: pa.RecordBatch, matcher: Matcher
) -> list[pa.RecordBatch]:
    """Return the fully duplicated anchor spans and the excerpts that need window-level matching."""
    units = matcher.split(rows["excerpt"])
    anchors = matcher.anchors(units)
    row_indices = anchors.texts
    offsets = anchors.starts - units.firsts[anchors.texts]
    content_ids = numbered(_slice_texts(units, anchors.starts, anchors.ends))
    is_duplicate = _has_earlier_match(
        rows, Windows(row_indices, offsets, content_ids), matcher
    )
    anchor_ids = numbered(
        pa.array(anchors.hashes ^ rows["route"].to_numpy()[row_indices])
    )
    is_salted = np.asarray(rows["in_lane"])[row_indices]
    is_candidate = ~is_duplicate & (
        is_salted | (np.bincount(anchor_ids, ~is_duplicate)[anchor_ids] > 1)
    )

    first_spans = run_starts(row_indices, is_duplicate, is_candidate)
    starts = anchors.starts[first_spans]
    ends = np.maximum.reduceat(anchors.ends, first_spans)
    doc_offsets = (
        rows["start"].to_numpy()[row_indices[first_spans]] + offsets[first_spans]
    )
    spans = _build_span_batch(
        rows, row_indices[first_spans], doc_offsets, ends - starts
    )
    needs_matching = is_candidate[first_spans]
    return [
        _to_repeat_batch(spans.filter(is_duplicate[first_spans])),
        spans.append_column("in_lane", is_salted[first_spans])
        .filter(needs_matching)
        .append_column(
            "excerpt", _slice_texts(units, starts[needs_matching], ends[needs_matching])
        ),
    ]


def _has_earlier_match(
    rows: pa.RecordBatch, windows: Windows, matcher: Matcher
) -> np.ndarray:
    """Return a mask of the windows that have an earlier occurrence in their equivalence class."""
    sort_columns = [*_DOCUMENT_COLUMNS, "start"] if matcher.within_document else [ID]
    keys = [rows[name].to_numpy() for name in sort_columns]
    order = np.lexsort(keys[::-1])
    ranks = np.empty(len(rows), np.int64)
    ranks[order] = np.cumsum(is_run_start(*(key[order] for key in keys)))
    window_ranks = (
        ranks[windows.excerpts] << 32 | windows.starts * matcher.within_document
    )
    return window_ranks > min_by_group(windows.classes, window_ranks)


def _match_shard(rows: pa.RecordBatch, matcher: Matcher, gram: int) -> Batches:
    if not len(rows):
        return
    row_indices, offsets, _ = windows = matcher.classify(rows["excerpt"])
    is_repeat = _has_earlier_match(rows, windows, matcher)
    starts = rows["start"].to_numpy()[row_indices] + offsets

    runs, sizes = _find_window_runs(is_repeat, matcher.window, row_indices)
    yield _to_repeat_batch(
        _build_span_batch(rows, row_indices[runs], starts[runs], sizes)
    )

    needs_next_pass = ~is_repeat & np.asarray(rows["in_lane"])[row_indices]
    if needs_next_pass.any():
        units = matcher.split(rows["excerpt"])
        next_anchors = matcher.anchors(units, gram)
        routes = np.repeat(
            next_anchors.hashes,
            next_anchors.ends - next_anchors.starts - matcher.window + 1,
        )
        runs, sizes = _find_window_runs(
            needs_next_pass, matcher.window, row_indices, routes
        )
        for i in range(0, len(runs), _ROWS_PER_BATCH):
            batch_runs = runs[i : i + _ROWS_PER_BATCH]
            batch_sizes = sizes[i : i + _ROWS_PER_BATCH]
            unit_starts = units.firsts[row_indices[batch_runs]] + offsets[batch_runs]
            excerpts = _slice_texts(units, unit_starts, unit_starts + batch_sizes)
            yield _build_span_batch(
                rows,
                row_indices[batch_runs],
                starts[batch_runs],
                batch_sizes,
                excerpt=excerpts,
                route=routes[batch_runs],
            )


def _find_window_runs(
    is_selected: np.ndarray, window: int, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start index and length in units of each run of selected windows with equal keys."""
    runs = run_starts(is_selected, *keys)
    sizes = np.diff(runs, append=len(is_selected)) + window - 1
    return runs[is_selected[runs]], sizes[is_selected[runs]]


def _remove_spans(batches: Batches, matcher: Matcher) -> Batches:
    for block in iter_blocks(batches, TEXT):
        units = matcher.split(block[TEXT])
        row_indices, starts, ends = _flatten_spans(block, units)
        max_ends = np.maximum.accumulate(ends)
        is_new_run = is_run_start(row_indices) | (starts > np.roll(max_ends, 1))
        row_indices = row_indices[is_new_run]
        starts = starts[is_new_run]
        ends = max_ends[np.roll(is_new_run, -1)]
        span_counts = np.bincount(row_indices, minlength=len(block))
        removed = struct_array(
            start=starts - units.firsts[row_indices],
            end=ends - units.firsts[row_indices],
        )

        split_offsets = units.offsets(np.column_stack([starts, ends]).ravel())
        slice_sizes = np.diff(split_offsets, prepend=0, append=len(units.data))
        retained_bytes = units.data[
            np.repeat(np.arange(len(slice_sizes)) % 2 == 0, slice_sizes)
        ]
        retained_offsets = (
            units.offsets(units.firsts)
            - sizes_to_offsets(slice_sizes[1::2])[sizes_to_offsets(span_counts)]
        )
        yield pa.record_batch(
            {
                ID: block[ID],
                "units": np.diff(units.firsts),
                "removed": list_array(removed, span_counts),
                "kept": binary_array(retained_bytes, retained_offsets),
            }
        )
