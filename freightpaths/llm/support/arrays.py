"""Ragged NumPy array utilities and conversion to and from Arrow.

A ragged array is a pair of ``values`` and ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

#: Target size of a text slice, chosen so that its temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 32


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``start, start + 1, ..., start + length - 1`` for each row."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    prefix_sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive runs in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the first element, is at most ``limit``."""
    for start, stop in pairwise(find_run_bounds(np.cumsum(weights) // limit).tolist()):
        yield slice(start, stop)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return batch[name].to_numpy(zero_copy_only=False)


def pack_ragged(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column, which Spark transfers much faster than an array column."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_ragged(
    array: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the bytes of a string or binary column into a ragged array. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def list_to_ragged(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric list column to a ragged array. Nulls become empty rows."""
    return array.flatten().to_numpy(), lengths_to_bounds(
        array.value_lengths().fill_null(0).to_numpy()
    )


def rebatch_by_text_size(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with about ``target_bytes`` bytes of ``text`` each, without splitting any text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes + _ROW_OVERHEAD_BYTES, target_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows already sorted by ``keys`` so that no key spans two batches. Yield each batch and its run bounds."""
    pending_run: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending_run, batch])
        bounds = find_run_bounds(*(column_to_numpy(rows, key) for key in keys))
        pending_run = [rows[bounds[-2] :]]
        if len(bounds) > 2:
            yield rows[: bounds[-2]], bounds[:-1]
    for rows in pending_run:
        yield rows, np.array([0, len(rows)])
