"""Remove passages that also appear in earlier documents, using seed-and-extend matching.

Documents are grouped by their winnowed anchors (:mod:`hotleg.llm.repeats`), which serve as seeds.
Matches are extended left and right from a seed, one word at a time. All occurrences are extended
together and split into groups where their words differ, which avoids pairwise comparisons for
common seeds. A match is accepted once its total length reaches the threshold. The next seed
continues it, and adjacent or overlapping matches are merged into maximal repeats.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from hotleg.llm.arrays import numbered
from hotleg.llm.documents import ID
from hotleg.llm.repeats import Windows, remove_repeats
from hotleg.llm.winnowing import Anchors, word_anchors
from hotleg.llm.words import CASE_SENSITIVE, Words


def remove_repeated_words(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim across the full original texts. A null
    text has no words. Rows with the same id are never deduplicated against each other, and rows
    with a null id are left intact and excluded from matching. Other columns are ignored, and empty
    input gives an empty result.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, the maximal ``removed`` spans as ``start``
        and ``end`` word offsets, and the ``kept`` words joined by single spaces.
    """
    deduplicated = remove_repeats(
        docs, _SeedMatcher(min_words, seed=max(1, min_words // 2))
    )
    retained_text = rtrim(col("kept").cast("string"))
    return deduplicated.select(
        ID, col("units").alias("n_words"), "removed", retained_text.alias("kept")
    )


@dataclass(frozen=True)
class _SeedMatcher:
    window: int
    seed: int
    within_document = False

    def split(self, texts: pa.Array) -> Words:
        return Words.of(texts, CASE_SENSITIVE)

    def anchors(self, units: Words, gram: int | None = None) -> Anchors:
        return word_anchors(units, self.window, gram or self.seed)[0]

    def classify(self, excerpts: pa.Array) -> Windows:
        words = self.split(excerpts)
        anchors, seed_starts = word_anchors(words, self.window, self.seed)
        word_ids = numbered(words.spaced())
        max_extension = self.window - self.seed

        def extend_matches(groups: np.ndarray, offset: int) -> np.ndarray:
            return _intersect_groups(
                groups, word_ids.take(seed_starts + offset, mode="clip")
            )

        seed_ids = numbered(words.phrases(seed_starts, seed_starts + self.seed))
        left_groups = list(
            accumulate(
                range(-1, -max_extension - 1, -1), extend_matches, initial=seed_ids
            )
        )
        right_groups = list(
            accumulate(range(self.seed, self.window), extend_matches, initial=seed_ids)
        )
        # One column per window alignment around the seed, from fully left to fully right.
        matches = np.column_stack(
            list(map(_intersect_groups, reversed(left_groups), right_groups))
        )
        alignments = np.arange(max_extension + 1)
        starts = seed_starts[:, None] - max_extension + alignments
        in_bounds = (starts >= anchors.starts[:, None]) & (
            starts + self.window <= anchors.ends[:, None]
        )
        excerpt_indices = np.repeat(anchors.texts, in_bounds.sum(axis=1))
        classes = matches * len(alignments) + alignments
        return Windows(
            excerpt_indices,
            starts[in_bounds] - words.firsts[excerpt_indices],
            classes[in_bounds],
        )


def _intersect_groups(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a group id to each distinct ``(first, second)`` pair of ids."""
    return numbered(pa.array(first << 32 | second))
