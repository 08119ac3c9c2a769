"""Prune similarity join candidates by shuffling compact signatures instead of full sets.

A signature is a bitmap of two to four bits per token, versus 64 for the set itself. Each bit that
differs between two signatures implies a token found in only one of the sets (Sandes, Teodoro and
Melo, Bitmap Filter, Information Systems 88, 2020). Too many differing bits rule out a match.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORDS_PER_BATCH = 2**17


def signature(tokens: np.ndarray) -> bytes:
    """Return the bitmap of a set of hashes. Its power-of-two width lets it be OR-folded smaller."""
    bits = np.zeros(max(64, 2 ** (2 * len(tokens) - 1).bit_length()), bool)
    bits[(tokens & len(bits) - 1).view(np.int64)] = True
    return np.packbits(bits).tobytes()


class _SignatureGroup(NamedTuple):
    """Sets with the same signature width. ``bitmaps`` has one column per set."""

    rows: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray
    tiles: np.ndarray
    bitmaps: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> _SignatureGroup:
        return _SignatureGroup(
            *(np.ascontiguousarray(values[..., indexer]) for values in self)
        )

    def folded(self, n_words: int) -> _SignatureGroup:
        segments = self.bitmaps.reshape(-1, n_words, len(self.rows))
        return self._replace(bitmaps=np.bitwise_or.reduce(segments))

    def dwarfs(self, other: _SignatureGroup, threshold: Fraction) -> bool:
        return threshold * int(self.sizes.min()) > int(other.sizes.max())

    def could_link(self, other: _SignatureGroup, threshold: Fraction) -> np.ndarray:
        differing_bits = np.bitwise_count(
            self.bitmaps[:, :, None] ^ other.bitmaps[:, None, :]
        )
        sizes, (numerator, denominator) = (
            self.sizes[:, None],
            threshold.as_integer_ratio(),
        )
        min_distance = np.maximum(
            differing_bits.sum(axis=0, dtype=np.uint32), np.abs(sizes - other.sizes)
        )
        within_bound = min_distance * (denominator + numerator) <= (
            sizes + other.sizes
        ) * (denominator - numerator)
        return within_bound & (self.labels[:, None] != other.labels)


def filter_candidate_tiles(sets: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return each set's ``tiles``, keeping those where it may match a set of the other ``side``.

    ``tiles`` is a bitmask of the tiles that a probe-side set (side 1) requests, or of the tile that
    a build-side set (side 0) belongs to. Each set also has ``n_shingles``, a ``signature`` and a
    ``label``. Pairs with the same label need no link and are skipped.
    """
    tile_masks = np.zeros(len(sets), np.int64)
    for probe, build in product(
        _group_by_signature_width(sets, side=1), _group_by_signature_width(sets, side=0)
    ):
        if probe.dwarfs(build, threshold) or build.dwarfs(probe, threshold):
            continue
        n_words = min(len(probe.bitmaps), len(build.bitmaps))
        probe, build = probe.folded(n_words), build.folded(n_words)
        for tile in np.unique(build.tiles):
            tile_probe, tile_build = (
                group.take(group.tiles & tile != 0) for group in (probe, build)
            )
            batch_size = max(_WORDS_PER_BATCH // tile_build.bitmaps.size, 1)
            for start in range(0, len(tile_probe.rows), batch_size):
                batch = tile_probe.take(slice(start, start + batch_size))
                is_candidate = batch.could_link(tile_build, threshold)
                tile_masks[batch.rows[is_candidate.any(axis=1)]] |= tile
                tile_masks[tile_build.rows[is_candidate.any(axis=0)]] |= tile
    return tile_masks


def _group_by_signature_width(sets: pa.Table, side: int) -> list[_SignatureGroup]:
    widths = pc.binary_length(sets["signature"]).to_numpy()
    side_mask = sets["side"].to_numpy() == side
    groups = []
    for width in np.unique(widths[side_mask]):
        rows = np.flatnonzero(side_mask & (widths == width))
        group_sets = sets.take(rows)
        bitmap_words = np.frombuffer(
            b"".join(group_sets["signature"].to_pylist()), np.uint64
        )
        columns = (
            group_sets[name].to_numpy() for name in ("n_shingles", "label", "tiles")
        )
        groups.append(
            _SignatureGroup(rows, *columns, bitmap_words.reshape(len(rows), -1).T)
        )
    return groups
