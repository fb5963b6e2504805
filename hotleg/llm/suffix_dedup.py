"""Remove duplicate byte sequences using suffix arrays.

A suffix array is built for each shard of :mod:`hotleg.llm.repeats` by external induced sorting.
Suffixes that start with the same window are adjacent in it, and a longest common prefix (LCP)
shorter than the window marks the start of the next group.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hotleg.llm.arrays import byte_view, sizes_to_parent_indices, concat_ranges
from hotleg.llm.induced_sort import sort_suffixes
from hotleg.llm.repeats import Windows, remove_repeats
from hotleg.llm.winnowing import Anchors, byte_anchors


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove spans of at least ``min_bytes`` UTF-8 bytes that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Matches
    are found in the full original texts and may overlap, but never cross documents. A null text is
    treated as empty. Rows with a null id cannot be ordered, so they are left intact and excluded
    from matching. Duplicate rows count as one document and get the same result, and different texts
    with the same id are ordered by hash. Other columns are ignored, and empty input gives an empty
    result.

    Returns:
        One row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start``
        and ``end``, and the ``kept`` bytes. A span boundary may split a multi-byte character.
    """
    return remove_repeats(docs, _SuffixMatcher(min_bytes)).withColumnRenamed(
        "units", "n_bytes"
    )


@dataclass(frozen=True)
class _ByteUnits:
    data: np.ndarray
    firsts: np.ndarray

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        return indices


@dataclass(frozen=True)
class _SuffixMatcher:
    window: int
    within_document = True

    def split(self, texts: pa.Array) -> _ByteUnits:
        return _ByteUnits(*byte_view(texts))

    def anchors(self, units: _ByteUnits, gram: int | None = None) -> Anchors:
        default_gram = min(48, (self.window + 1) // 2)
        return byte_anchors(units.data, units.firsts, self.window, gram or default_gram)

    def classify(self, excerpts: pa.Array) -> Windows:
        data, bounds = byte_view(excerpts)
        suffixes, lcp = sort_suffixes(data, depth=self.window)
        groups = np.empty(len(data), np.int32)
        groups[suffixes] = np.cumsum(lcp < self.window, dtype=np.int32)
        # Suffixes whose window would cross into the next excerpt are sorted too, but not returned.
        window_counts = np.diff(bounds) - self.window + 1
        excerpt_indices = sizes_to_parent_indices(window_counts)
        starts = concat_ranges(0, window_counts)
        return Windows(
            excerpt_indices, starts, groups[bounds[excerpt_indices] + starts]
        )
