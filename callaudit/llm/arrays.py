"""NumPy views of Arrow batches for vectorized text processing within a task.

Ragged arrays are stored as a flat array plus `offsets`: row `i` is the slice `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the non-empty `sorted_keys`. Return a match mask and indices, valid only for matches."""
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return sorted_keys[indices] == values, indices


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return filter_per_row(values, offsets, is_first[:-1])


def filter_per_row(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values selected by `mask` and their new offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's items into one binary value, which Spark copies as opaque bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * items.itemsize),
        pa.py_buffer(np.ascontiguousarray(items).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    items: np.ndarray | dict[str, np.ndarray | pa.Array], offsets: np.ndarray
) -> pa.Array:
    """Convert a ragged array to an Arrow list array. A dict of arrays produces lists of structs."""
    values = (
        pa.record_batch(items).to_struct_array()
        if isinstance(items, dict)
        else pa.array(items)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with at most `limit_bytes` of `text` plus one row.

    Workers are reused across tasks, so unused Arrow memory is released to the OS between slices.
    """
    for batch in batches:
        starts = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(starts // limit_bytes).tolist()):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def slice_texts(texts: pa.Array, limit_bytes: int) -> Iterator[pa.Array]:
    return (
        batch["text"]
        for batch in slice_batches([pa.record_batch({"text": texts})], limit_bytes)
    )
