"""Winnowing: select the minimum k-gram hash in each sliding window as its anchor (fingerprint).

Selection depends only on the window's contents, so identical windows select the same anchor at any
position, and texts that share a span of at least one window share an anchor. Adjacent windows
usually select the same anchor, so anchors are sparse. See Schleimer, Wilkerson and Aiken,
"Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hotleg.llm.arrays import sliding_uint64, is_run_start, concat_ranges, splitmix64
from hotleg.llm.words import Words

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# In periodic text all windows have the same hash, so split runs after this many windows.
_MAX_RUN_LENGTH = 4096


@dataclass(frozen=True)
class Anchors:
    """Parallel arrays with one element per run of windows that share an anchor.

    Positions are relative to the block, not to the individual text.

    Attributes:
        hashes: the anchor's hash, signed to match Spark's bigint.
        texts: the index of the text that contains the run.
        starts: the start position of the run's first window.
        ends: the end position of the run's last window.
    """

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_anchors(words: Words, window: int, gram: int) -> tuple[Anchors, np.ndarray]:
    """Return the anchors of all ``window``-word windows and each anchor's starting word index.

    Ties within a window are broken by selecting the leftmost hash.
    """
    word_hashes = np.pad(words.hashes(), (0, window))
    gram_hashes = _gram_hashes(word_hashes, range(gram))
    min_positions = sliding_window_view(gram_hashes, window - gram + 1).argmin(axis=1)
    min_positions += np.arange(len(min_positions))
    text_indices, starts, ends = _window_runs(
        is_run_start(min_positions), words.firsts, window
    )
    anchor_positions = min_positions[starts]
    return (
        Anchors(
            gram_hashes[anchor_positions].view(np.int64), text_indices, starts, ends
        ),
        anchor_positions,
    )


def byte_anchors(
    data: np.ndarray, text_offsets: np.ndarray, window: int, gram: int
) -> Anchors:
    """Return the anchors of all ``window``-byte windows in the texts delimited by ``text_offsets``.

    In periodic text a run spans many occurrences of its anchor and may contain duplicate windows.
    The first occurrence always gets its own run, so that the anchor is detected as repeated.
    """
    chunks = sliding_uint64(np.pad(data, (0, window))) << 8 * max(8 - gram, 0)
    min_hashes = gram_hashes = _gram_hashes(
        splitmix64(chunks), [*range(0, gram - 8, 8), max(gram - 8, 0)]
    )
    grams_covered = 1
    grams_per_window = window - gram + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        grams_covered += step
    start_mask = is_run_start(min_hashes)
    num_splits = np.diff(text_offsets) // _MAX_RUN_LENGTH + 1
    start_mask[
        np.repeat(text_offsets[:-1], num_splits)
        + concat_ranges(0, num_splits) * _MAX_RUN_LENGTH
    ] = True
    starts_with_anchor = gram_hashes[: len(data)] == min_hashes[: len(data)]
    after_anchor = np.append(np.flatnonzero(starts_with_anchor) + 1, len(data))
    start_mask[
        after_anchor[
            np.searchsorted(after_anchor[:-1], np.flatnonzero(start_mask), "right")
        ]
    ] = True
    text_indices, starts, ends = _window_runs(start_mask, text_offsets, window)
    return Anchors(min_hashes[starts].view(np.int64), text_indices, starts, ends)


def _gram_hashes(unit_hashes: np.ndarray, offsets: range | list[int]) -> np.ndarray:
    """Compute each position's k-gram hash from the unit hashes at the given relative offsets."""
    hashes = np.zeros(len(unit_hashes) - offsets[-1], np.uint64)
    for offset in offsets:
        hashes += unit_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _window_runs(
    start_mask: np.ndarray, text_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each run's text index, start and end, excluding windows that cross a text boundary."""
    first_invalid_starts = np.maximum(text_offsets[1:] - window + 1, text_offsets[:-1])
    start_mask[text_offsets] = start_mask[first_invalid_starts] = True
    run_offsets = np.flatnonzero(start_mask[: text_offsets[-1] + 1])
    text_indices = np.searchsorted(text_offsets, run_offsets[:-1], side="right") - 1
    is_valid = run_offsets[:-1] < first_invalid_starts[text_indices]
    return (
        text_indices[is_valid],
        run_offsets[:-1][is_valid],
        run_offsets[1:][is_valid] + window - 1,
    )
