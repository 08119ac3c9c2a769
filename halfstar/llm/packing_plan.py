"""Plan sequence packing from a length histogram: which lengths share a window, and how often.

Implements non-negative least squares histogram packing (Krell, Kosec, Perez and Fitzgibbon,
Efficient Sequence Packing without Cross-contamination, 2021). Its cost depends only on the window
size, not on the number of chunks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from halfstar.functions.runs import counts_to_run_indices, concat_ranges

_TOLERANCE = 1e-9


class PackingStrategy(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``pieces[length]`` chunks of each length."""

    pieces: Mapping[int, int]
    repeats: int
    solved: bool


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int = 3, n_classes: int = 512
) -> list[PackingStrategy]:
    """Return strategies that use every chunk in ``histogram`` (length: count) exactly once.

    Lengths are rounded up into ``n_classes`` size classes. All combinations of at most ``depth``
    classes that fill the window are enumerated, and their repeat counts are solved for and rounded;
    the resulting strategies are marked ``solved``. The rest is packed greedily, longest first.
    """
    if not all(0 < length <= window for length in histogram):
        raise ValueError(f"every piece must have from 1 to {window} tokens")
    n_classes = min(n_classes, window)
    demand = np.zeros(n_classes + 1)
    for length, count in histogram.items():
        demand[math.ceil(length * n_classes / window)] += count
    combinations = enumerate_combinations(n_classes, depth)
    repeats = np.rint(solve_repeats(combinations, demand))

    remaining = _RemainingChunks(histogram, window)
    strategies = []
    for row in np.flatnonzero(repeats)[::-1]:
        classes = [size for size in combinations[row].tolist() if size]
        length_ranges = [
            ((size - 1) * window // n_classes, size * window // n_classes)
            for size in classes
        ]
        repeats_left = int(repeats[row])
        while repeats_left and (chunks := remaining.choose(length_ranges)):
            strategies.append(
                PackingStrategy(
                    chunks, remaining.take(chunks, repeats_left), solved=True
                )
            )
            repeats_left -= strategies[-1].repeats
    while chunks := remaining.choose(()):
        strategies.append(
            PackingStrategy(chunks, remaining.take(chunks, math.inf), solved=False)
        )
    return strategies


def enumerate_combinations(total: int, depth: int) -> np.ndarray:
    """Enumerate the integer partitions of ``total`` into ``depth`` non-increasing parts, allowing 0."""
    rows = np.zeros((1, 0), np.int64)
    remainder = np.array([total])
    max_part = np.array([total])
    for n_parts_left in range(depth, 0, -1):
        min_part = -(-remainder // n_parts_left)
        n_choices = np.minimum(max_part, remainder) - min_part + 1
        parents = counts_to_run_indices(n_choices)
        max_part = concat_ranges(min_part, n_choices)
        rows = np.column_stack([rows[parents], max_part])
        remainder = remainder[parents] - max_part
    return rows


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Find non-negative repeat counts minimizing the squared per-class token error to ``demand``.

    Uses Lawson and Hanson's active-set method. It selects at most as many combinations as there are
    classes, so rounding error is small. The inverse of their Gram matrix is updated incrementally.
    """
    weights = np.arange(len(demand)) / (len(demand) - 1)
    target = weights * demand
    classes_by_slot = np.ascontiguousarray(combinations.T)
    selected = np.zeros(0, np.int64)
    coefs = np.zeros(0)
    gram_inv, best_error = np.zeros((0, 0)), math.inf

    def matvec(rows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        slot_repeats = np.repeat(repeats, combinations.shape[1])
        return weights * np.bincount(
            combinations[rows].ravel(), slot_repeats, len(demand)
        )

    def rmatvec(vector: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        return (weights * vector)[classes_by_slot[:, rows]].sum(axis=0)

    while (
        error := np.linalg.norm(residual := target - matvec(selected, coefs))
    ) < best_error:
        best_error = error * (1 - _TOLERANCE)
        gains = rmatvec(residual, slice(None))
        entering = gains.argmax(keepdims=True)
        column = matvec(entering, np.ones(1))
        gram_column = rmatvec(column, selected)
        border = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ border[:-1]
        if (
            gains[entering[0]] <= _TOLERANCE * target.max()
            or schur_complement <= _TOLERANCE
        ):
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / schur_complement
        )
        selected = np.append(selected, entering)
        coefs = np.append(coefs, 0)
        while True:
            delta = gram_inv @ rmatvec(target - matvec(selected, coefs), selected)
            infeasible = np.flatnonzero(coefs + delta < 0)
            if not len(infeasible):
                coefs = coefs + delta
                break
            # Step only until the first coefficient reaches 0, then deselect that combination.
            step_sizes = coefs[infeasible] / -delta[infeasible]
            leaving = infeasible[step_sizes.argmin()]
            keep_mask = np.arange(len(selected)) != leaving
            pivot = gram_inv[leaving]
            gram_inv = gram_inv - np.outer(pivot, pivot / pivot[leaving])
            gram_inv = gram_inv[keep_mask][:, keep_mask]
            selected = selected[keep_mask]
            coefs = (coefs + step_sizes.min() * delta)[keep_mask].clip(min=0)
    return np.bincount(selected, coefs, len(combinations))


class _RemainingChunks:
    """Counts, by length, of the chunks not yet assigned to a strategy."""

    def __init__(self, histogram: Mapping[int, int], window: int) -> None:
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)
        self.window = window

    def choose(self, length_ranges: Sequence[tuple[int, int]]) -> Counter[int]:
        """Select one chunk per length range (lower, upper], then the longest chunks that still fit.

        Returns an empty counter if any range has no available chunk.
        """
        chunks, capacity = Counter(), self.window
        for lower, upper in length_ranges:
            length = self._longest(upper, chunks)
            if length <= lower:
                return Counter()
            chunks[length] += 1
            capacity -= length
        while length := self._longest(capacity, chunks):
            count = min(capacity // length, self.counts[length] - chunks[length])
            chunks[length] += count
            capacity -= count * length
        return chunks

    def take(self, chunks: Mapping[int, int], max_repeats: float) -> int:
        """Consume ``chunks`` as often as available, up to ``max_repeats``, and return that count."""
        repeats = min(
            max_repeats,
            *(self.counts[length] // count for length, count in chunks.items()),
        )
        for length, count in chunks.items():
            self.counts[length] -= repeats * count
            if not self.counts[length]:
                self.lengths.remove(length)
        return repeats

    def _longest(self, max_length: int, reserved: Counter[int]) -> int:
        for index in reversed(range(bisect_right(self.lengths, max_length))):
            if self.counts[length := self.lengths[index]] > reserved[length]:
                return length
        return 0
