"""Memory-bounded processing of very long texts.

The vectorized word routines use about 30 times their input size in memory. Long texts are therefore
processed in slices, retaining only a hash and an offset per word. Nothing is truncated, so results
match unsliced processing. Slices end at whitespace, so words are never split.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.words import WordBatch, iter_text_batches, compute_window_hashes

LONG_BYTES = 2**20
SLICE_BYTES = 2**19
SLICE_WORDS = 2**16

_WORD_END_PATTERN = re.compile(rb"\s|\Z")


class LongText:
    """A text's raw bytes (``data``), with the offsets (``starts``) and ``hashes`` of its words."""

    def __init__(self, data: pa.Buffer, lowered: bool = False) -> None:
        self.data = data
        starts, hashes = bytearray(), bytearray()
        for offset, text_slice in self.slices():
            words = WordBatch(pc.ascii_lower(text_slice) if lowered else text_slice)
            starts += (words.starts + offset).astype(np.uint32).tobytes()
            hashes += words.hashes.tobytes()
        self.starts = np.frombuffer(starts, np.uint32)
        self.hashes = np.frombuffer(hashes, np.uint64)

    def slices(self) -> Iterator[tuple[int, pa.Array]]:
        """Yield consecutive slices of the text as (byte offset, single-element array) pairs."""
        start = 0
        while start < len(self.data):
            stop = _WORD_END_PATTERN.search(
                self.data, min(start + SLICE_BYTES, len(self.data))
            ).end()
            yield start, self._piece(start, stop)
            start = stop

    def letters(self) -> Iterator[str]:
        """Decode the text incrementally into consecutive non-empty strings."""
        starts = range(0, len(self.data), SLICE_BYTES)
        blocks = (
            self.data[start : start + SLICE_BYTES].to_pybytes() for start in starts
        )
        return codecs.iterdecode(blocks, "utf-8")

    def words(self, start: int, stop: int) -> WordBatch:
        """Return the words in ``[start, stop)``, each with its trailing whitespace."""
        end = self.starts[stop] if stop < len(self.starts) else len(self.data)
        return WordBatch(
            self._piece(int(self.starts[start] if start < stop else end), int(end))
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` words."""
        window_hashes = np.empty(max(len(self.hashes) - width + 1, 0), np.uint64)
        for start, stop in runs(len(window_hashes)):
            window_hashes[start:stop] = compute_window_hashes(
                self.hashes[start : stop + width - 1], width
            )
        return window_hashes

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a ``width``-word window that repeats in the text."""
        windows = self.windows(width)
        covered = np.zeros(len(self.hashes), bool)
        order = np.argsort(windows)
        for start, stop in runs(len(order)):
            indices = order[start : stop + 1]
            duplicates = np.flatnonzero(np.diff(windows[indices]) == 0)
            window_starts = indices[np.concatenate([duplicates, duplicates + 1])]
            covered[window_starts[:, None] + np.arange(width)] = True
        return covered

    def _piece(self, start: int, stop: int) -> pa.Array:
        return pa.array([self.data[start:stop].to_pybytes()]).cast(
            pa.large_string(), safe=False
        )


def iter_bounded_batches(
    texts: pa.Array, lowered: bool = False
) -> Iterator[pa.Array | LongText]:
    """Yield all texts in order: short ones in batches, and each long one as a ``LongText``.

    With ``lowered``, A to Z are lowercased before words are extracted.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    start = 0
    for stop in [*np.flatnonzero(sizes > LONG_BYTES).tolist(), len(texts)]:
        if start < stop or not len(texts):
            for batch in iter_text_batches(texts[start:stop]):
                yield pc.ascii_lower(batch) if lowered else batch
        if stop < len(texts):
            yield LongText(texts[stop].as_buffer(), lowered)
        start = stop + 1


def runs(n_items: int, words_per_item: int = 1) -> Iterator[tuple[int, int]]:
    """Split ``n_items`` into consecutive (start, stop) ranges of about ``SLICE_WORDS`` words."""
    step = max(SLICE_WORDS // words_per_item, 1)
    return ((start, min(start + step, n_items)) for start in range(0, n_items, step))
