"""Vectorised building blocks for the work inside a task.

A ragged array is a flat array of values and `bounds`: row i is `values[bounds[i]:bounds[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into well-spread unsigned 64-bit hashes. Different values stay different."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def hash_to_bucket(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Which of `n_slots` equal ranges each hash lies in."""
    return (((hashes >> 32) * np.uint64(n_slots)) >> 32).view(np.int64)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """True for each value that differs from the one before it."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(is_run_start(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or booleans; 0 for an empty row."""
    running = np.cumulative_sum(values, include_initial=True)
    return np.diff(running[bounds])


def window_fits_in_row(bounds: np.ndarray, width: int) -> np.ndarray:
    """True for each value that begins a window of `width` values within its row."""
    lengths = np.diff(bounds)
    n_windows = np.maximum(lengths - width + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, with the new bounds."""
    ordered = values.copy()
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        ordered[first:end].sort()
    fresh = is_run_start(ordered)
    fresh[bounds[bounds < len(values)]] = True
    return ordered[fresh], lengths_to_offsets(row_sums(fresh, bounds))


def factorize(values: np.ndarray) -> np.ndarray:
    """Number the distinct values from 0 in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def to_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Arrow strings or binaries without nulls, as a ragged array of bytes."""
    wide = strings.cast(pa.large_binary())
    wide = wide.combine_chunks() if isinstance(wide, pa.ChunkedArray) else wide
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One Arrow binary per row, holding the raw bytes of its values."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One Arrow list per row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each byte, the little-endian integer of the eight bytes from there on, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    data, bounds = to_bytes(strings)
    lengths = np.diff(bounds)
    piece_bounds = lengths_to_offsets((lengths + 7) // 8)
    rows = offsets_to_row_indices(piece_bounds)
    place = 8 * (np.arange(len(rows)) - piece_bounds[rows])
    surplus_bits = (8 * np.maximum(place + 8 - lengths[rows], 0)).astype(np.uint64)
    pieces = read_uint64_windows(data)[bounds[rows] + place] << surplus_bits
    return mix64(
        row_sums(mix64(pieces ^ mix64(place)), piece_bounds) + lengths.astype(np.uint64)
    )
