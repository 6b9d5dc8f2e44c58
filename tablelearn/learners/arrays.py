"""Executor-side NumPy helpers for Arrow conversion and deterministic pseudo-random numbers."""

import numpy as np
import pyarrow as pa

# The increment, shifts and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_ROUNDS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)
_SPLITMIX_FINAL_SHIFT = 31


def to_vector(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric Arrow column to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray, n_cols: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return to_vector(list_array.flatten()).reshape(len(list_array), n_cols)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def gather(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the values at flat indices, which must be in bounds. Uses wrap mode for speed."""
    return values.take(places, mode="wrap")


def hash_uniform(*keys: int | np.ndarray) -> np.ndarray:
    """Hash integer keys, broadcast against each other, to uniform values in [0, 1).

    Unlike samples from a stateful RNG, the values are stable across repartitioning and task retries.
    """
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = (
            state ^ np.asarray(key, np.int64).view(np.uint64)
        ) + _SPLITMIX_INCREMENT
        for shift, multiplier in _SPLITMIX_ROUNDS:
            state ^= state >> shift
            state *= multiplier
        state ^= state >> _SPLITMIX_FINAL_SHIFT
    return (state >> 11).view(np.int64) * 2.0**-53


def midpoints(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent values, or the lower value if no double lies between them."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)


def add_threshold_tolerance(threshold: np.ndarray | float) -> np.ndarray | float:
    """Pad a threshold so that values equal to it go left despite rounding error from scaling."""
    return threshold + 1e-12 * abs(threshold)
