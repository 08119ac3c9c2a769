"""Ragged-array helpers for use inside tasks: variable-length runs stored in flat NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_indices(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to the run index of each element in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run delimited by ``offsets``, which must cover all values. Empty runs sum to 0."""
    dtype = {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, np.int64)
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def pack_runs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Encode each run as one binary value holding the low 32 bits of each number, little-endian."""
    buffers = [
        (4 * counts_to_offsets(counts)).astype(np.int32),
        values.astype("<u4", copy=False),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, *map(pa.py_buffer, buffers)]
    )
