"""A byte-level BPE vocabulary and an encoder from pre-tokens to token ids."""

import base64
import heapq
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np

from hotleg.llm.arrays import sizes_to_offsets, sizes_to_parent_indices, run_starts

# Pre-tokenization pattern used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = 2**31 - 1
_SHORT_PIECE_BYTES = 48
_MAX_CACHE_BYTES = 48 * 2**20
_CACHE_ENTRY_BYTES = 150


@dataclass(frozen=True)
class Vocabulary:
    """Tokens with their ranks, which are also their ids.

    Attributes:
        ranks: token-to-rank mapping; must include all 256 single bytes.
        pattern: regex that splits text into pre-tokens. It must cover any input completely, use no
            lookbehind, and look ahead no further than the next two matches.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def build_merge_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Build a two-row lookup table of sorted, bit-packed token pairs and their merged token ids."""
    merges = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array([*sorted(merges), (2**63 - 1, _NO_MERGE)]).T.copy()


class PieceEncoder:
    """Encodes pre-tokens (pieces), keeping recent results in a memory-bounded cache.

    A piece found in the vocabulary is encoded as one token. Otherwise, the adjacent pair with the
    lowest merge rank is merged, leftmost first on ties, until no mergeable pair remains.
    """

    def __init__(self, ranks: Mapping[bytes, int], merges: np.ndarray) -> None:
        self._ranks = ranks
        self._pairs, self._merged = merges
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokenized texts; return the flattened ids and the token count per text."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        self._learn(set(chain.from_iterable(texts)).difference(self._known))
        packed = [b"".join(map(self._known.__getitem__, pieces)) for pieces in texts]
        sizes = np.array([len(ids) // 4 for ids in packed])
        return np.frombuffer(b"".join(packed), np.int32), sizes

    def _learn(self, pieces: Iterable[str]) -> None:
        short_pieces: dict[str, bytes] = {}
        for piece in pieces:
            raw = piece.encode()
            self._known_bytes += _CACHE_ENTRY_BYTES + 2 * len(raw)
            if raw in self._ranks:
                self._known[piece] = np.int32(self._ranks[raw]).tobytes()
            elif len(raw) > _SHORT_PIECE_BYTES:
                self._known[piece] = np.array(self._merge_long(raw), np.int32).tobytes()
            else:
                short_pieces[piece] = raw
        if short_pieces:
            self._known.update(
                zip(short_pieces, self._merge_side_by_side(list(short_pieces.values())))
            )

    def _merge_side_by_side(self, pieces: list[bytes]) -> list[bytes]:
        """Batch-encode short pieces as packed ids, with one merge per unfinished piece per pass."""
        tokens = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece_ids = sizes_to_parent_indices(np.array([len(piece) for piece in pieces]))
        merges = self._merges_at(np.arange(len(tokens)), tokens, piece_ids)
        finished = []
        while len(tokens):
            starts = run_starts(piece_ids)
            best_merges = np.minimum.reduceat(
                merges << 32 | np.arange(len(tokens)), starts
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            keep_mask = np.repeat(has_merge, np.diff(starts, append=len(tokens)))
            finished.append([piece_ids[~keep_mask], tokens[~keep_mask]])

            indices = best_merges[has_merge] & (2**32 - 1)
            tokens[indices], merges[indices], keep_mask[indices + 1] = (
                merges[indices],
                -1,
                False,
            )
            tokens, piece_ids, merges = (
                tokens[keep_mask],
                piece_ids[keep_mask],
                merges[keep_mask],
            )
            indices = np.flatnonzero(merges < 0)
            stale_indices = np.concatenate([indices, np.maximum(indices - 1, 0)])
            merges[stale_indices] = self._merges_at(stale_indices, tokens, piece_ids)
        piece_ids, tokens = np.hstack(finished)
        packed = tokens[np.argsort(piece_ids, kind="stable")].astype(np.int32).tobytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                (4 * sizes_to_offsets(np.bincount(piece_ids))).tolist()
            )
        ]

    def _merges_at(
        self, indices: np.ndarray, tokens: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge of each indexed token with the next in its piece, or ``_NO_MERGE``."""
        next_indices = np.minimum(indices + 1, len(tokens) - 1)
        pairs = tokens[indices] << 32 | tokens[next_indices]
        table_indices = np.searchsorted(self._pairs, pairs)
        has_next = (next_indices > indices) & (
            piece_ids[indices] == piece_ids[next_indices]
        )
        return np.where(
            has_next & (self._pairs[table_indices] == pairs),
            self._merged[table_indices],
            _NO_MERGE,
        )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode one piece of any length using a min-heap of candidate merges."""
        ends = {start: start + 1 for start in range(len(piece))}
        starts = {end: start for start, end in ends.items()}
        candidates: list[tuple[int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if boundary in starts and boundary in ends:
                rank = self._ranks.get(piece[starts[boundary] : ends[boundary]])
                if rank is not None:
                    heapq.heappush(candidates, (rank, starts[boundary], ends[boundary]))

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            boundary = ends.get(start)
            if ends.get(boundary) == end:
                del ends[boundary], starts[boundary]
                ends[start], starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in ends.items()]
