"""A tree of bitmap signatures over one task's sets, with dual-tree traversal for candidate pairs.

Each node stores the bitwise OR of its sets' bitmaps and the range of their sizes. These give an
upper bound on the overlap between a set under one node and a set under another. If that bound is
too low for a match, all pairs under the two nodes are pruned at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

BITMAP_WORDS = 128

_FAN_OUT = 4
_PAIRS_PER_BATCH = 2048
_SIZE_CLASSES_PER_DOUBLING = 4


class _TreeLevel(NamedTuple):
    """One tree level. ``hidden`` is the most tokens any set under a node lost to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> _TreeLevel:
        offsets = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _TreeLevel(
            *(
                reducer.reduceat(x, offsets)
                for reducer, x in zip(reducers, self, strict=True)
            )
        )

    def could_link(self, pairs: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the node pairs that pass the size filter and then the bitmap filter."""
        pairs = pairs[
            :, self._suffices(self.largest[pairs].min(axis=0), pairs, threshold)
        ]
        common_bits = np.bitwise_count(self.bitmaps[pairs[0]] & self.bitmaps[pairs[1]])
        max_overlap = common_bits.sum(axis=1, dtype=np.int64) + self.hidden[pairs].min(
            axis=0
        )
        return pairs[:, self._suffices(max_overlap, pairs, threshold)]

    def _suffices(
        self, max_overlap: np.ndarray, pairs: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        min_union = (
            np.maximum(self.smallest[pairs], max_overlap).sum(axis=0) - max_overlap
        )
        return max_overlap * threshold.denominator >= min_union * threshold.numerator


class SignatureTree:
    """A balanced tree over non-empty sorted sets of 64-bit hashes.

    Leaves are sorted by size class and then by minimum hash. This places near duplicates next to
    each other, which keeps the OR of their bitmaps sparse.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        sizes = np.array([len(tokens) for tokens in sets])
        size_classes = np.floor(_SIZE_CLASSES_PER_DOUBLING * np.log2(sizes))
        self.order = np.lexsort(
            (np.array([tokens[0] for tokens in sets]), size_classes)
        )
        bits = np.zeros((len(sets), 64 * BITMAP_WORDS), bool)
        for row_bits, tokens in zip(bits, sets, strict=True):
            row_bits[(tokens % len(row_bits)).view(np.int64)] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)[self.order]
        sizes = sizes[self.order]
        n_collisions = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [_TreeLevel(bitmaps, sizes, sizes, n_collisions)]
        while len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def candidates(
        self, threshold: Fraction, *groupings: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield pairs of sets that may reach the Jaccard ``threshold`` and differ in all groupings.

        A grouping holds a group id for each set. The caller may merge groups in place while
        iterating: the traversal is depth-first and then skips subtrees that fall within one group.
        """
        child_offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
        stack = [(len(self.levels) - 1, np.zeros((2, 1), np.int64))]
        while stack:
            height, pairs = stack.pop()
            leaf_offsets = np.arange(0, len(self.order), _FAN_OUT**height)
            for group_ids in groupings:
                min_group_id = np.minimum.reduceat(group_ids[self.order], leaf_offsets)[
                    pairs
                ].min(axis=0)
                max_group_id = np.maximum.reduceat(group_ids[self.order], leaf_offsets)[
                    pairs
                ].max(axis=0)
                pairs = pairs[:, min_group_id < max_group_id]
            pairs = self.levels[height].could_link(pairs, threshold)
            if not height:
                yield from self.order[pairs[:, pairs[0] < pairs[1]]].T.tolist()
                continue
            child_pairs = (pairs[:, :, None] * _FAN_OUT + child_offsets).reshape(2, -1)
            n_nodes = len(self.levels[height - 1].bitmaps)
            child_pairs = child_pairs[
                :, (child_pairs[0] <= child_pairs[1]) & (child_pairs[1] < n_nodes)
            ]
            for start in range(0, child_pairs.shape[1], _PAIRS_PER_BATCH):
                stack.append(
                    (height - 1, child_pairs[:, start : start + _PAIRS_PER_BATCH])
                )
