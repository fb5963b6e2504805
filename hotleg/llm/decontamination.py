"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are winnowed and joined on their fingerprints. Each seed match is then
extended word by word in both directions, and its words are flagged if it spans at least one window.
Every occurrence of a window contains the fingerprint selected for it in the benchmark item, so
there are no false negatives. The words are compared directly, so there are no false positives.

The corpus is scanned once and is not shuffled: a size-bounded bitmap of the benchmark fingerprints
filters out nearly all non-matching fingerprints on the map side.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    greatest,
    inline,
    lit,
    reverse,
    sequence,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from hotleg.llm.arrays import list_array, concat_ranges, struct_array, make_text_udf
from hotleg.llm.documents import (
    ID,
    DOCUMENT_KEY,
    drop_documents,
    document_key,
    text_or_empty,
)
from hotleg.llm.winnowing import Anchors, word_anchors
from hotleg.llm.words import ALPHANUMERIC, Words
from hotleg.operators.joins import lookup_join
from hotleg.sources.storage import staged

# A k-gram is this many words shorter than the window, provided the window is long enough.
_SLACK = 3
_BITS_PER_FINGERPRINT = 1024
_MAX_BITMAP_BITS = 2**27
_SEEDS_SCHEMA = """n_words bigint, seeds array<struct<
    window int, fingerprint bigint, place bigint,
    gram binary, before array<binary>, after array<binary>>>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find the words in each document that are part of a window shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    with fewer than ``window`` words is treated as one window; null texts and texts without words
    have none. Items with the same id are reported once, and an item with a null id flags words but
    is not listed. Each document row is checked in full and independently, regardless of its id.
    Other columns are ignored. An empty benchmark yields no matches, and an empty corpus yields an
    empty result.

    Args:
        benchmark: the test items, with columns ``item_id`` and ``text``.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``hit_words`` (ascending zero-based word
        indices), ``item_ids`` (sorted as strings), ``contaminated`` and the document key
        ``identity``.
    """
    item_seeds_udf = make_text_udf(
        partial(_extract_item_seeds, window=window), _SEEDS_SCHEMA
    )
    items = benchmark.select(
        col("item_id").cast("string"), item_seeds_udf(text_or_empty()).alias("all")
    )
    items = staged(items.select("item_id", inline("all.seeds")))
    seed_count, windows = items.agg(count("*"), collect_set("window")).first()
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_bitmap(items, seed_count))

    extract_candidates = partial(
        _extract_candidate_seeds, windows=windows or [window], bitmap=bitmap
    )
    seeds = make_text_udf(extract_candidates, _SEEDS_SCHEMA)(text_or_empty()).alias(
        "all"
    )
    scanned = staged(docs.select(document_key(), seeds).select(DOCUMENT_KEY, "all.*"))
    matches = _extend_seed_matches(
        scanned.select(DOCUMENT_KEY, inline("seeds")), items, seed_count
    )
    matches_by_doc = matches.groupBy(DOCUMENT_KEY).agg(
        sort_array(array_distinct(flatten(collect_set("words")))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return scanned.join(matches_by_doc, DOCUMENT_KEY, "left").select(
        col(DOCUMENT_KEY)[ID].alias(ID),
        "n_words",
        coalesce("hit_words", array()).alias("hit_words"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("hit_words").isNotNull().alias("contaminated"),
        DOCUMENT_KEY,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return drop_documents(
        docs, find_contamination(docs, benchmark, window).where("contaminated")
    )


def _extend_seed_matches(
    doc_seeds: DataFrame, item_seeds: DataFrame, size: int
) -> DataFrame:
    """Return the document key, item id and word indices of matches that extend to a full window."""
    join_keys = ["window", "fingerprint", "gram"]
    item_contexts = item_seeds.select(
        *join_keys, "item_id", struct("before", "after").alias("item")
    )
    pairs = lookup_join(
        doc_seeds, item_contexts, join_keys, spread_by=DOCUMENT_KEY, size=size
    )
    gram_size = greatest(col("window") - _SLACK, lit(1))
    start = col("place") - _common_prefix_length(
        reverse("before"), reverse("item.before")
    )
    end = (
        col("place")
        + gram_size
        + _common_prefix_length(col("after"), col("item.after"))
    )
    return pairs.where(col("item").isNotNull() & (end - start >= col("window"))).select(
        DOCUMENT_KEY, "item_id", sequence(start, end - 1).alias("words")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return array_position(concat(is_equal, lit([False])), False) - 1


def _build_bitmap(item_seeds: DataFrame, size: int) -> np.ndarray:
    """Build a membership bitmap of at most 16 MB, indexed by the low bits of each fingerprint."""
    num_bits = min(_BITS_PER_FINGERPRINT << size.bit_length(), _MAX_BITMAP_BITS)
    bit_index = col("fingerprint").bitwiseAND(num_bits - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    blocks = (
        item_seeds.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bitmap


def _extract_item_seeds(texts: pa.Array, window: int) -> pa.Array:
    words = Words.of(texts, ALPHANUMERIC)
    item_windows = np.minimum(words.counts, window)
    windows = sorted({window, *item_windows.tolist()} - {0})
    return _extract_seeds(
        words, windows, lambda anchors, size: item_windows[anchors.texts] == size
    )


def _extract_candidate_seeds(
    texts: pa.Array, windows: Sequence[int], bitmap: Broadcast
) -> pa.Array:
    def is_in_bitmap(anchors: Anchors, _: int) -> np.ndarray:
        bit_indices = anchors.hashes & (64 * len(bitmap.value) - 1)
        return bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1

    return _extract_seeds(Words.of(texts, ALPHANUMERIC), windows, is_in_bitmap)


def _extract_seeds(
    words: Words,
    windows: Sequence[int],
    anchor_filter: Callable[[Anchors, int], np.ndarray],
) -> pa.Array:
    """Return each text's word count and filtered anchors, with context words for match extension."""
    spaced_words = words.spaced()
    seeds = []
    parent_indices = []
    for window in windows:
        gram_size = max(window - _SLACK, 1)
        anchors, positions = word_anchors(words, window, gram_size)
        mask = anchor_filter(anchors, window)
        text_indices = anchors.texts[mask]
        starts = positions[mask]
        num_before = np.minimum(starts - words.firsts[text_indices], window - gram_size)
        num_after = np.minimum(
            words.firsts[text_indices + 1] - starts - gram_size, window - gram_size
        )
        parent_indices.append(text_indices)
        seeds.append(
            struct_array(
                window=np.full(len(text_indices), window, np.int32),
                fingerprint=anchors.hashes[mask],
                place=starts - words.firsts[text_indices],
                gram=words.phrases(starts, starts + gram_size),
                before=list_array(
                    spaced_words.take(concat_ranges(starts - num_before, num_before)),
                    num_before,
                ),
                after=list_array(
                    spaced_words.take(concat_ranges(starts + gram_size, num_after)),
                    num_after,
                ),
            )
        )
    parent_indices = np.concatenate(parent_indices)
    sorted_seeds = pa.concat_arrays(seeds).take(
        np.argsort(parent_indices, kind="stable")
    )
    seed_counts = np.bincount(parent_indices, minlength=len(words.counts))
    return struct_array(
        n_words=words.counts, seeds=list_array(sorted_seeds, seed_counts)
    )
