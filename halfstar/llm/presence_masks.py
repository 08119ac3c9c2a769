"""Top-k retrieval over one task's documents, pruned with term presence bitmasks.

Each query term is assigned a bit, which is set in the mask of every document containing the term.
Documents with equal masks form a group, whose scores are bounded by the sum of its terms' maximum
impacts. Groups are evaluated in descending order of upper bound. The search stops once a bound is
below the current k-th best score, since no later group can change the result.
"""

from __future__ import annotations

import math

import numpy as np

from halfstar.functions.runs import counts_to_offsets, concat_ranges, sums

_HIT_DTYPE = np.dtype([("score", np.int64), ("unnamed", bool), ("doc_id", np.int64)])
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[None], axis=0, bitorder="little"
)


class TopKHits:
    """The current top ``k`` ``hits`` in rank order, and the number of documents scored so far."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.hits = np.zeros(0, _HIT_DTYPE)
        self.n_scored = 0

    @property
    def threshold(self) -> int:
        """The minimum score that can enter the top k. Inclusive, as the smaller id wins ties."""
        return self.hits["score"][-1] if len(self.hits) == self.k else 1

    def admit(
        self, scores: np.ndarray, is_null_id: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Merge scored documents into the top k."""
        self.n_scored += len(scores)
        meets_threshold = scores >= self.threshold
        if meets_threshold.any():
            new_hits = np.zeros(meets_threshold.sum(), _HIT_DTYPE)
            for name, values in zip(
                _HIT_DTYPE.names, (scores, is_null_id, doc_ids), strict=True
            ):
                new_hits[name] = values[meets_threshold]
            hits = np.concatenate([self.hits, new_hits])
            order = np.lexsort((hits["doc_id"], hits["unnamed"], -hits["score"]))
            self.hits = hits[order[: self.k]]


class IndexSegment:
    """An inverted index over a set of documents, storing each posting's score contribution (impact).

    Input posting ``i`` records that document ``doc_indices[i]`` contains ``terms[i]``.
    ``is_null_id`` (stored as ``unnamed``) flags documents without an id.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        is_null_id: np.ndarray,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self.doc_ids = doc_ids
        self.unnamed = is_null_id
        self.size = len(doc_ids)
        keys = (terms.astype(np.int64) * self.size + doc_indices)[impacts > 0]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.impacts = impacts[impacts > 0][order]
        sorted_terms, self.holders = np.divmod(self.keys, self.size)
        starts = np.flatnonzero(np.diff(sorted_terms, prepend=-1))
        self.terms = sorted_terms[starts]
        self.bounds = np.append(starts, len(keys))
        self.ceilings = np.maximum.reduceat(self.impacts, starts)

    def search(self, terms: np.ndarray, top_k: TopKHits) -> None:
        """Update ``top_k`` with every document that could rank in it. ``terms`` must be distinct."""
        positions = np.searchsorted(self.terms, terms)
        term_indices = positions[
            np.searchsorted(self.terms, terms, side="right") > positions
        ]
        if self.ceilings[term_indices].sum() < top_k.threshold:
            return
        masks, sorted_docs, starts, sizes = self._groups(term_indices)
        upper_bounds = self._upper_bounds(masks, term_indices)
        candidates = np.flatnonzero(upper_bounds >= top_k.threshold)
        queue = candidates[np.argsort(-upper_bounds[candidates])]
        batch_size = top_k.k
        while len(queue) and upper_bounds[queue[0]] >= top_k.threshold:
            groups = queue[:batch_size]
            queue = queue[batch_size:]
            batch_size = 2 * batch_size
            groups = groups[upper_bounds[groups] >= top_k.threshold]
            docs = sorted_docs[concat_ranges(starts[groups], sizes[groups])]
            scores = self._scores(
                docs, np.repeat(masks[groups], sizes[groups], axis=0), term_indices
            )
            top_k.admit(scores, self.unnamed[docs], self.doc_ids[docs])

    def _groups(self, term_indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the distinct masks as bytes, documents sorted by mask, and group starts and sizes."""
        words = np.zeros((math.ceil(len(term_indices) / 64), self.size), "<u8")
        posting_ranges = np.column_stack(
            [self.bounds[term_indices], self.bounds[term_indices + 1]]
        ).tolist()
        for bit, (start, stop) in enumerate(posting_ranges):
            words[bit // 64][self.holders[start:stop]] |= np.uint64(1 << bit % 64)
        sorted_docs = np.argsort(words[0]) if len(words) == 1 else np.lexsort(words)
        sorted_words = words[:, sorted_docs]
        starts = np.flatnonzero(np.append(True, np.diff(sorted_words).any(axis=0)))
        masks = sorted_words[:, starts].T.copy().view(np.uint8)
        return masks, sorted_docs, starts, np.diff(starts, append=self.size)

    def _upper_bounds(self, masks: np.ndarray, term_indices: np.ndarray) -> np.ndarray:
        """Sum the maximum impacts of each mask's terms, using one lookup table per mask byte."""
        max_impacts_by_byte = np.pad(
            self.ceilings[term_indices], (0, -len(term_indices) % 8)
        ).reshape(-1, 8)
        tables = max_impacts_by_byte @ _BYTE_TO_BITS
        return tables[np.arange(len(tables)), masks[:, : len(tables)]].sum(axis=1)

    def _scores(
        self, docs: np.ndarray, masks: np.ndarray, term_indices: np.ndarray
    ) -> np.ndarray:
        """Score each document, fetching only the postings indicated by its mask."""
        bits = np.unpackbits(masks, axis=1, count=len(term_indices), bitorder="little")
        rows, set_bits = np.nonzero(bits)
        postings = np.searchsorted(
            self.keys, self.terms[term_indices[set_bits]] * self.size + docs[rows]
        )
        return sums(self.impacts[postings], counts_to_offsets(bits.sum(axis=1)))
