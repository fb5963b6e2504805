"""NumPy views of Arrow string arrays, processed in blocks that fit in a CPU core's cache."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 2**18
_REUSED_BYTES = 30 * 2**20


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' contiguous bytes and the ``len(texts) + 1`` offsets that delimit them."""
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offset_dtype = np.int64 if is_large_type else np.int32
    stop = texts.offset + len(texts) + 1
    offsets = np.frombuffer(offset_buffer, offset_dtype, stop)[texts.offset :].astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy the byte ranges, which may overlap, into an Arrow binary array."""
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split the values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array with the given arrays as its fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def block_spans(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of about ``size`` bytes. Texts are never split, so a block may be larger."""
    _raise_malloc_threshold()
    starts = run_starts(byte_view(texts)[1][:-1] // size)
    return (slice(*span) for span in pairwise([*starts.tolist(), len(texts)]))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks containing about ``size`` bytes of ``column``."""
    return (
        batch[span] for batch in batches for span in block_spans(batch[column], size)
    )


def make_text_udf(
    block_fn: Callable[[pa.Array], pa.Array], return_type: str, size: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``block_fn`` to blocks of texts, which must be non-null."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_fn(texts[span]) for span in block_spans(texts, size)]
        )

    return arrow_udf(apply_to_blocks, return_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the sizes, with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal elements."""
    return np.flatnonzero(is_run_start(*columns))


def numbered(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values as dense non-negative integer ids."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each element's group minimum. Group ids must be small non-negative integers."""
    group_mins = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _raise_malloc_threshold() -> None:
    """Raise malloc's dynamic threshold so blocks reuse memory instead of faulting in new pages.

    glibc returns freed memory to the OS unless a larger allocation has already been freed.
    This allocation is never accessed, so it uses no physical memory.
    """
    np.empty(_REUSED_BYTES, np.uint8)
