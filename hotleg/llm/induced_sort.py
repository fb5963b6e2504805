"""External-memory suffix array and LCP (longest common prefix) construction by induced sorting.

A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An *LMS*
(leftmost S-type) suffix, or valley, is an S-type suffix that follows an L-type one. Given the
sorted LMS suffixes, a forward pass over a priority queue sorts the L-type suffixes, and a backward
pass sorts the S-type ones. Each queued suffix stores its LCP with its predecessor. The LMS suffixes
are sorted by naming (ranking) the LMS substrings and recursing on the reduced string of names.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009),
and Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). Here
the queues pop suffixes in batches so that NumPy can vectorize the work. Only one batch is held in
memory; the rest is in memory-mapped files, which the OS caches as memory allows.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from hotleg.llm.arrays import is_run_start

Batch = tuple[np.ndarray, np.ndarray]
_EMPTY_SLOT = -1
_SMALL_BUCKET = 16


@dataclass(frozen=True)
class MemoryBudget:
    """Memory limits for a suffix sort.

    Attributes:
        batch: number of suffixes processed per batch.
        array_bytes: size above which an array spills to disk.
        last_level: maximum reduced string length for the in-memory base case of the recursion.
    """

    batch: int = 2**14
    array_bytes: int = 2**20
    last_level: int = 2**20

    def zeros(self, size: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate zeros. Large arrays map a self-deleting temp file in Spark's spill directory."""
        if size * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(size, dtype)
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        with tempfile.TemporaryFile(dir=spill_dir) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def spans(self, size: int, backwards: bool = False) -> Iterator[slice]:
        """Yield slices that split an array of the given size into batches."""
        starts = range(0, size, self.batch)[:: -1 if backwards else 1]
        return (slice(start, min(start + self.batch, size)) for start in starts)


def sort_suffixes(
    text: np.ndarray,
    depth: int,
    alphabet_size: int = 256,
    space: MemoryBudget = MemoryBudget(),
) -> Batch:
    """Return the suffix array and LCP array of ``text``.

    Suffixes are fully sorted; only the LCP values are capped at ``depth``.
    """
    if not len(text):
        return np.zeros(0, int), np.zeros(0, int)
    level = _Level(text, depth, alphabet_size, space)
    unsorted_lms = ((lms, np.zeros_like(lms)) for lms in level.valley_batches())
    names, order, n_unique = level.name_valleys(
        level.induce(unsorted_lms, with_prefixes=False)[0]
    )
    # LMS positions are at least two symbols apart, so half as many names cover the same depth.
    name_depth = (depth + 1) // 2
    if n_unique >= len(names):
        lcp = space.zeros(len(order), np.uint8)
    elif len(names) <= min(space.last_level, _SMALL_BUCKET * n_unique):
        order, lcp = _sort_by_doubling(names, name_depth)
    else:
        order, lcp = sort_suffixes(names, name_depth, n_unique, space)
    return level.induce(level.ordered_valleys(order, lcp), with_prefixes=True)


def _sort_by_doubling(names: np.ndarray, depth: int) -> Batch:
    """Sort by prefix doubling, the base case when buckets are too small to pop in large batches.

    The prefix length doubles each round until all ranks are distinct. The last name is unique, so
    no comparison runs past it.
    """
    ranks = names.astype(np.int64)
    ranks_by_width = {}
    width = 1
    n_unique = 0
    while n_unique < len(names):
        if width <= depth:
            ranks_by_width[width] = ranks.astype(np.int32)
        keys = ranks << 32 | np.roll(ranks, -width)
        order = keys.argsort()
        dense_ranks = np.cumsum(is_run_start(keys.take(order)))
        ranks[order], width, n_unique = dense_ranks, 2 * width, dense_ranks[-1]
    lcp = np.zeros(len(names), np.int64)
    for width, ranks in reversed(ranks_by_width.items()):
        is_match = ranks.take(order[:-1] + lcp[1:]) == ranks.take(order[1:] + lcp[1:])
        lcp[1:] += width * is_match
    return order, np.minimum(lcp, depth)


class _DiskPriorityQueue:
    """A stable, disk-backed priority queue with a known number of suffixes per priority.

    Each priority has a contiguous bucket in the file. Pushes append to a bucket, and pops read the
    file sequentially. Nothing may be pushed before an entry that has already been popped.
    """

    def __init__(self, capacities: np.ndarray, level: "_Level") -> None:
        self._batch = level.space.batch
        self._tails = level.space.zeros(len(capacities) + 1, np.int64)
        np.cumsum(capacities, out=self._tails[1:])
        self.suffixes = level.space.zeros(self._tails[-1], level.position_type)
        self.suffixes.fill(_EMPTY_SLOT)
        self.shared = level.space.zeros(self._tails[-1] + 1, level.runs.dtype)

    def push(
        self, priorities: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray | int
    ) -> None:
        """Append suffixes to their buckets. The input must be grouped by priority."""
        indices = np.arange(len(priorities))
        group_offsets = indices - np.maximum.accumulate(
            indices * is_run_start(priorities)
        )
        slots = self._tails.take(priorities) + group_offsets
        self.suffixes[slots], self.shared[slots] = suffixes, lcp
        self._tails.put(priorities, slots + 1)

    def drain(self) -> Iterator[slice]:
        """Pop all entries in batches, never reading past the first unfilled slot."""
        head, lookahead = 0, self._batch
        while head < len(self.suffixes):
            window = self.suffixes[head : head + lookahead]
            min_index = int(window.argmin())
            n_ready = min_index if window[min_index] == _EMPTY_SLOT else len(window)
            yield slice(head, head + n_ready)
            head = head + n_ready
            lookahead = min(self._batch, 4 * n_ready + 1024)


class _LcpTracker:
    """Computes the LCP of each induced suffix with its predecessor in the same bucket.

    This is one more than the LCP of their inducing suffixes, which is the minimum LCP value popped
    between those two.
    """

    def __init__(self, n_priorities: int, level: "_Level") -> None:
        self._depth = level.depth
        self._after_last_inducer = level.space.zeros(n_priorities, np.int64)
        self._last_at_most = np.full(level.depth + 1, -1)

    def enter(
        self,
        popped: slice,
        lcp: np.ndarray,
        inducers: np.ndarray,
        priorities: np.ndarray,
    ) -> np.ndarray:
        """Record a popped batch and return induced LCPs. Inducers must be grouped by priority."""
        ends = inducers + 1
        starts = self._after_last_inducer.take(priorities) - popped.start
        starts[1:] = np.where(priorities[1:] == priorities[:-1], ends[:-1], starts[1:])
        spans = np.array([np.maximum(starts, 0), ends]).ravel("F")
        batch_min = np.minimum.reduceat(np.concatenate([lcp, lcp[:1]]), spans)[::2]
        prior_min = self._last_at_most.searchsorted(starts + popped.start)

        self._after_last_inducer.put(priorities, ends + popped.start)
        self._last_at_most.put(lcp, np.arange(popped.start, popped.stop))
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        return np.minimum(np.minimum(batch_min, prior_min) + 1, self._depth)


class _Level:
    """The text and sorting state for one recursion level.

    Attributes:
        keys: primary sort key of each suffix: twice its first symbol, plus one if it is S-type.
        runs: length of the run of equal symbols starting at each position, capped at ``depth``.
        valleys: LMS positions, followed by the text length as a sentinel.
    """

    def __init__(
        self, text: np.ndarray, depth: int, n_symbols: int, space: MemoryBudget
    ) -> None:
        self.text = text
        self.depth = depth
        self.space = space
        self.position_type = np.int32 if len(text) < 2**31 - 1 else np.int64
        self.keys = space.zeros(len(text), np.min_scalar_type(2 * n_symbols))
        self.runs = space.zeros(len(text), np.min_scalar_type(depth))
        self._classify()

        self._upward_counts = space.zeros(2 * n_symbols, np.int64)
        self._key_counts = space.zeros(2 * n_symbols, np.int64)
        lms = space.zeros(len(text) // 2 + 1, self.position_type)
        n_found = 0
        for span in space.spans(len(text)):
            keys = self.keys[span]
            batch_lms = self._valleys_among(np.arange(span.start, span.stop))
            np.add.at(self._key_counts, keys, 1)
            np.add.at(self._upward_counts, self.keys[batch_lms], 1)
            lms[n_found : n_found + len(batch_lms)] = batch_lms
            n_found += len(batch_lms)
        self._upward_counts[::2] = self._key_counts[::2]
        lms[n_found] = len(text)
        self.valleys = lms[: n_found + 1]

    def valley_batches(self) -> Iterator[np.ndarray]:
        """Yield batches of LMS positions in text order."""
        return (self.valleys[span] for span in self.space.spans(len(self.valleys) - 1))

    def induce(self, lms_batches: Iterable[Batch], with_prefixes: bool) -> Batch:
        """Induce the suffix and LCP arrays, sorted to the same extent as the input LMS suffixes."""
        last_suffix = (np.array([len(self.text) - 1]), np.zeros(1, int))
        forward_queue = _DiskPriorityQueue(self._upward_counts, self)
        self._seed(forward_queue, [last_suffix], backwards=False)
        self._seed(forward_queue, lms_batches, backwards=False)
        self._run(forward_queue, with_prefixes, backwards=False)

        backward_queue = _DiskPriorityQueue(self._key_counts[::-1], self)
        self._seed(
            backward_queue, self._falling_backwards(forward_queue), backwards=True
        )
        self._run(backward_queue, with_prefixes, backwards=True)
        return backward_queue.suffixes[::-1], backward_queue.shared[:0:-1]

    def name_valleys(
        self, substring_order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Rank the LMS substrings and return their names, sort order and distinct count."""
        n_lms = len(self.valleys) - 1
        names, order = (self.space.zeros(n_lms, self.position_type) for _ in range(2))
        lms_indices = self.space.zeros(len(self.text) // 2 + 1, self.position_type)
        for span in self.space.spans(n_lms):
            lms_indices[self.valleys[span] // 2] = np.arange(span.start, span.stop)
        n_found = 0
        for span in self.space.spans(len(self.text)):
            batch_indices = lms_indices.take(
                self._valleys_among(substring_order[span]) // 2
            )
            order[n_found : n_found + len(batch_indices)] = batch_indices
            n_found += len(batch_indices)

        max_name = 0
        for span in self.space.spans(n_lms - 1):
            batch_order = order[span.start : span.stop + 1]
            starts = self.valleys.take(batch_order).astype(np.int64)
            sizes = self.valleys.take(batch_order + 1) - starts + 1
            limits = np.where(sizes[1:] == sizes[:-1], sizes[1:], 0)
            differs = self._matching(starts[:-1], starts[1:], limits) < sizes[1:]
            names[batch_order[1:]] = max_name + np.cumsum(differs)
            max_name += int(differs.sum())
        return names, order, max_name + 1

    def ordered_valleys(
        self, order: np.ndarray, name_lcp: np.ndarray
    ) -> Iterator[Batch]:
        """Yield LMS positions in the given order, converting their LCPs from names to symbols."""
        yield self.valleys[order[:1]], name_lcp[:1]
        for span in self.space.spans(len(order) - 1):
            batch_order = order[span.start : span.stop + 1].astype(np.int64)
            starts = self.valleys.take(batch_order).astype(np.int64)
            lcp = self.valleys.take(batch_order[1:] + name_lcp[1:][span]) - starts[1:]
            extension = self._matching(
                starts[:-1] + lcp, starts[1:] + lcp, self.depth - lcp
            )
            yield starts[1:], np.minimum(lcp + extension, self.depth)

    def _classify(self) -> None:
        """Fill ``keys`` and ``runs`` right to left. Equal adjacent symbols share a run and type."""
        next_symbol, next_is_s, next_run = -1, False, 0
        for span in self.space.spans(len(self.text), backwards=True):
            symbols = self.text[span].astype(np.int64)
            successors = np.append(symbols[1:], next_symbol)
            indices = np.arange(len(symbols))
            boundaries = np.where(symbols != successors, indices, len(symbols))
            run_ends = np.minimum.accumulate(boundaries[::-1])[::-1]
            is_s_type = np.append(symbols < successors, next_is_s)[run_ends]
            runs = run_ends - indices + np.where(run_ends < len(symbols), 1, next_run)
            self.keys[span], self.runs[span] = 2 * symbols + is_s_type, np.minimum(
                runs, self.depth
            )
            next_symbol = symbols[0]
            next_is_s = is_s_type[0]
            next_run = runs[0]

    def _valleys_among(self, suffixes: np.ndarray) -> np.ndarray:
        preceding = np.maximum(suffixes - 1, 0)
        return suffixes.compress(
            self.keys.take(suffixes) & ~self.keys.take(preceding) & 1 == 1
        )

    def _matching(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length for each pair of positions, capped at its limit."""
        limits = np.minimum(limits, len(self.text) - np.maximum(left, right))
        lengths = np.zeros(len(left), np.int64)
        pairs = np.flatnonzero(limits > 0)
        offset = 0
        while len(pairs):
            text = self.text[offset:]
            pairs = pairs.compress(
                text.take(left.take(pairs)) == text.take(right.take(pairs))
            )
            offset += 1
            lengths[pairs] = offset
            pairs = pairs.compress(limits.take(pairs) > offset)
        return lengths

    def _falling_backwards(self, forward_queue: _DiskPriorityQueue) -> Iterator[Batch]:
        suffixes = forward_queue.suffixes[::-1]
        lcp = forward_queue.shared[:0:-1]
        for span in self.space.spans(len(suffixes)):
            is_l_type = self.keys.take(suffixes[span]) & 1 == 0
            yield suffixes[span].compress(is_l_type), lcp[span].compress(is_l_type)

    def _by_priority(self, keys: np.ndarray, backwards: bool) -> Batch:
        """Return the stable sort order of the keys and their priorities in that order."""
        order = keys.argsort(kind="stable")
        sorted_keys = keys.take(order).astype(np.int64)
        return order, (
            len(self._key_counts) - 1 - sorted_keys if backwards else sorted_keys
        )

    def _seed(
        self, queue: _DiskPriorityQueue, batches: Iterable[Batch], backwards: bool
    ) -> None:
        for suffixes, lcp in batches:
            order, priorities = self._by_priority(self.keys.take(suffixes), backwards)
            queue.push(priorities, suffixes[order], lcp[order])

    def _run(
        self, queue: _DiskPriorityQueue, with_prefixes: bool, backwards: bool
    ) -> None:
        """Pop each suffix and push its text predecessor if L-type (S-type when ``backwards``)."""
        lcp_tracker = (
            _LcpTracker(len(self._key_counts), self) if with_prefixes else None
        )
        for popped in queue.drain():
            preceding = queue.suffixes[popped].astype(np.int64) - 1
            keys = self.keys.take(preceding)
            (inducers,) = ((keys & 1 == backwards) & (preceding >= 0)).nonzero()
            order, priorities = self._by_priority(keys.take(inducers), backwards)
            inducers, lcp = inducers.take(order), 0
            if lcp_tracker:
                self._mend_bucket_heads(queue, popped)
                lcp = lcp_tracker.enter(
                    popped, queue.shared[popped], inducers, priorities
                )
            queue.push(priorities, preceding.take(inducers), lcp)

    def _mend_bucket_heads(self, queue: _DiskPriorityQueue, popped: slice) -> None:
        """Set LCPs at bucket boundaries: the shorter run length if the symbols match, else 0."""
        start = max(popped.start - 1, 0)
        batch = queue.suffixes[start : popped.stop]
        keys = self.keys.take(batch)
        (tails,) = (keys[1:] != keys[:-1]).nonzero()
        heads = tails + 1
        min_runs = np.minimum(
            self.runs.take(batch.take(tails)), self.runs.take(batch.take(heads))
        )
        queue.shared[start + heads] = min_runs * (
            keys.take(tails) ^ keys.take(heads) == 1
        )
