"""Vectorized word splitting and hashing for batches of texts within a task.

A word is a run of characters other than ASCII whitespace. Words, lines and word windows are
compared by 64-bit hash, so a collision occurs about once in 10^19 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.runs import (
    counts_to_offsets,
    counts_to_run_indices,
    concat_ranges,
    sums,
)

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(1, 9)], np.uint64)


def iter_text_batches(texts: pa.Array, batch_bytes: int = 2**19) -> Iterator[pa.Array]:
    """Yield batches of whole texts, each at most ``batch_bytes`` plus one text. Null becomes ''."""
    batch_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1) // batch_bytes
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    ):
        # Copy the slice, because some Arrow kernels misread strings at a nonzero buffer offset.
        yield pa.concat_arrays(
            [texts[start:stop].cast(pa.large_string()).fill_null("")]
        )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each word's dictionary index, and each text's word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    # Leading or trailing whitespace produces an empty string, which is not a word.
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    codes = encoded.indices.to_numpy()
    keep_mask = is_word[codes]
    word_indices = counts_to_offsets(is_word)[codes[keep_mask]]
    return (
        encoded.dictionary.filter(is_word),
        word_indices,
        counts_to_offsets(keep_mask)[word_lists.offsets.to_numpy()],
    )


class WordBatch:
    """A batch of texts concatenated into one buffer, each terminated by a newline.

    Text ``t`` spans bytes ``byte_bounds[t]:byte_bounds[t + 1]`` of ``data`` and words
    ``bounds[t]:bounds[t + 1]``. The per-word arrays are ``starts``, ``ends``, ``hashes`` and
    ``owners`` (the index of the word's text).
    """

    def __init__(self, texts: pa.Array) -> None:
        empty, newline = pa.array(["", "\n"], texts.type)
        terminated = pc.binary_join_element_wise(texts, empty, newline)
        self.byte_bounds = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, self.byte_bounds[-1]
        )
        self.is_space = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        word_boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = counts_to_run_indices(self.counts)
        self.hashes = self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each non-empty span of ``data``, reading eight bytes at a time."""
        lengths = ends - starts
        n_blocks = (lengths + 7) >> 3
        offsets = counts_to_offsets(n_blocks)
        block_indices = concat_ranges(0, n_blocks)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        unaligned_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        blocks = unaligned_view[np.repeat(starts, n_blocks) + 8 * block_indices]
        blocks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[(lengths - 1) & 7]
        mixed = mix64(blocks + block_indices.view(np.uint64) * _GOLDEN_RATIO_64)
        return mix64(sums(mixed, offsets) + lengths.view(np.uint64))

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words in any ``width``-word window that repeats within its text."""
        starts = concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
        starts = starts[
            find_duplicates_in_group(
                compute_window_hashes(self.hashes, width)[starts], self.owners[starts]
            )
        ]
        is_covered = np.zeros(len(self.hashes), bool)
        for offset in range(width):
            is_covered[starts + offset] = True
        return is_covered


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def salt_hashes_by_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Salt hashes with their group id so that they match only within the same group."""
    return hashes + groups.view(np.uint64) * _GOLDEN_RATIO_64


def find_duplicates_in_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes duplicated within their group, including first occurrences."""
    keys = salt_hashes_by_group(hashes, groups)
    order = np.argsort(keys)
    pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return is_duplicate
