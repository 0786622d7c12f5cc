"""Conversions between Arrow columns and flat NumPy arrays, and vectorized index helpers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def mix_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit hashes in `state` with `values` mixed in element-wise."""
    state = (state ^ values) * _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(32))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of `lists` and their offsets. Nulls are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of `texts` and their offsets. Nulls are treated as empty."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0)
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        lengths.to_numpy()
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map `func` over the characters, calling it once per distinct code point."""
    code_points = code_points.astype(np.intp)
    counts = np.bincount(code_points)
    distinct_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_points] = [func(chr(code_point)) for code_point in distinct_points]
    return lookup.take(code_points)


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per list, zero-padded to the length of the longest list."""
    values, offsets = flatten_values(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split `values` at `offsets` and return each segment's raw bytes in an Arrow binary array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. `roots` maps each item to its set's minimum."""
    while len(left):
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
        unmerged = roots[left] != roots[right]
        left, right = left[unmerged], right[unmerged]
