"""Vectorized helpers that process all rows of a batch as one flat array, avoiding a NumPy call per row."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_binary_column(
    column: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values, the row index of each value, and the row offsets."""
    sizes = pc.binary_length(column).to_numpy() // dtype.itemsize
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values, np.arange(len(sizes)).repeat(sizes), np.append(0, sizes.cumsum())


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges, in order."""
    return np.arange(sizes.sum()) + (starts + sizes - sizes.cumsum()).repeat(sizes)


def rolling_sums(flags: np.ndarray, window_size: int) -> np.ndarray:
    prefix_sums = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, dtype=np.int32, out=prefix_sums[1:])
    return prefix_sums[window_size:] - prefix_sums[:-window_size]


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that marks the positions covered by any half-open interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return deltas.cumsum(dtype=np.int32)[:-1] > 0
