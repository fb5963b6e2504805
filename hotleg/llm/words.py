"""Vectorized word tokenization of a block of texts, without creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hotleg.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    byte_view,
    sliding_uint64,
    concat_ranges,
    splitmix64,
    copy_byte_ranges,
)

SPACE = 0x20


def make_translation_table(separators: Iterable[int], lower_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    separator_bytes = {SPACE, *separators}
    table = bytes(SPACE if byte in separator_bytes else byte for byte in range(256))
    return table.lower() if lower_case else table


# Split on ASCII whitespace, either preserving case or lowercasing.
CASE_SENSITIVE = make_translation_table(b"\t\n\v\f\r", lower_case=False)
LOWER_CASE = make_translation_table(b"\t\n\v\f\r", lower_case=True)
# Words are runs of ASCII letters (lowercased), digits and any non-ASCII characters.
ALPHANUMERIC = make_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)


@dataclass(frozen=True)
class Words:
    """A block of tokenized texts, with words indexed consecutively across all texts.

    Attributes:
        data: the bytes of all words, each followed by one space.
        bounds: the byte offset of each word in ``data``, followed by the total byte length.
        firsts: the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts using one of this module's translation tables."""
        raw_bytes, text_offsets = byte_view(texts)
        delimited = np.insert(raw_bytes, text_offsets[1:], SPACE)
        normalized = np.frombuffer(
            delimited.tobytes().translate(translation_table), np.uint8
        )
        is_word_byte = normalized != SPACE
        follows_word_byte = np.concatenate([[False], is_word_byte])[:-1]
        word_ends = np.flatnonzero(follows_word_byte & ~is_word_byte)
        data = normalized[is_word_byte | follows_word_byte]
        return cls(
            data,
            np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]),
            np.searchsorted(word_ends, text_offsets + np.arange(len(text_offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the byte offsets in ``data`` of the words at the given indices."""
        return self.bounds[indices]

    def spaced(self) -> pa.Array:
        """Return each word with its trailing space."""
        return binary_array(self.data, self.bounds)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each non-empty range, joined by spaces."""
        return copy_byte_ranges(self.data, self.bounds[starts], self.bounds[ends] - 1)

    def hashes(self) -> np.ndarray:
        """Compute an unsigned 64-bit hash over all bytes of each word."""
        word_lengths = np.diff(self.bounds) - 1
        chunk_counts = (word_lengths + 7) // 8
        chunk_offsets = sizes_to_offsets(chunk_counts)
        byte_offsets = concat_ranges(0, chunk_counts) * 8
        chunks = sliding_uint64(self.data)[
            np.repeat(self.bounds[:-1], chunk_counts) + byte_offsets
        ]
        chunks[chunk_offsets[1:] - 1] <<= (-word_lengths % 8 * 8).view(np.uint64)
        weighted_hashes = splitmix64(chunks) * (byte_offsets + 1).view(np.uint64)
        return np.add.reduceat(weighted_hashes, chunk_offsets[:-1])
