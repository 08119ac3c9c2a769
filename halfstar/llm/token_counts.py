"""Token counting with a unigram vocabulary, using dynamic programming over a shared trie.

A pre-token is a word prefixed with the word marker. Its tokens are its most likely segmentation
(Kudo, Subword Regularization, ACL 2018). The forward score after ``n`` characters depends only on
that prefix, so each task builds a trie of its distinct pre-tokens, scores each node once, and reads
the counts at the terminal nodes. A text's count is the sum over its words. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.runs import (
    counts_to_offsets,
    counts_to_run_indices,
    concat_ranges,
    sums,
)
from halfstar.llm.words import dictionary_encode_words, iter_text_batches

WORD_MARKER = "▁"

# Costs are negative log probabilities in integer millionths, so ties compare exactly.
_COST_UNIT = 1e-6
_NO_PIECE_COST = 2**62
# Each byte of an out-of-vocabulary character costs this many nats more than the rarest piece.
_BYTE_PENALTY = 10.0
_N_CODE_POINTS = 0x110000
_UTF8_LENGTH_THRESHOLDS = np.array([0, 0x80, 0x800, 0x10000])
# Bytes of text per trie, which bounds a task's memory usage.
_TRIE_BYTES = 6 * 2**20
# At or below this many branches, a scalar loop is faster than vectorized calls for every level.
_BRANCH_THRESHOLD = 8


class Vocabulary:
    """Subword pieces and their log probabilities, stored as a character-level automaton.

    State 0 is the start of a piece. ``edges`` holds ``state * _N_CODE_POINTS + code_point`` in
    ascending order, and edge ``i`` leads to state ``i + 1``.
    """

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        prefixes = {
            piece[:n] for piece in log_probabilities for n in range(1, len(piece) + 1)
        }
        if not prefixes:
            raise ValueError("a vocabulary needs at least one piece")
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(["", *sorted_prefixes])}
        edges = [
            states[prefix[:-1]] * _N_CODE_POINTS + ord(prefix[-1])
            for prefix in sorted_prefixes
        ]
        self.edges = np.array(edges)
        self.costs = np.full(len(states), _NO_PIECE_COST)
        for piece, log_probability in log_probabilities.items():
            self.costs[states[piece]] = round(-log_probability / _COST_UNIT)
        self.byte_cost = round(
            (_BYTE_PENALTY - min(log_probabilities.values())) / _COST_UNIT
        )

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next state for each code point, or 0 if there is no such transition."""
        edge_keys = states * _N_CODE_POINTS + code_points
        next_states = np.searchsorted(self.edges, edge_keys, side="right")
        return np.where(self.edges[next_states - 1] == edge_keys, next_states, 0)


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log probabilities.

    A unigram model stores log probabilities directly. A BPE model only ranks its pieces, so ranks
    are converted using Zipf's law; the resulting token counts only approximate that model's own.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, np.round(scores)):
        zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(zipf_weights / zipf_weights.sum())
    return dict(zip(map(model.id_to_piece, ids), scores.tolist(), strict=True))


def count_tokens(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``n_words``, ``n_tokens`` and ``log_probability`` for each full text.

    Ties between segmentations go to the one with the fewest tokens. An out-of-vocabulary character
    takes one token per UTF-8 byte. Null, empty or blank text gives zeros. Word length is unlimited.
    """

    @F.arrow_udf("n_words long, n_tokens long, log_probability double")
    def count(texts: pa.Array) -> pa.Array:
        counts = [
            _count_batch_tokens(batch, vocabulary)
            for batch in iter_text_batches(texts, _TRIE_BYTES)
        ]
        return pa.concat_arrays(counts)

    return count(text)


def _count_batch_tokens(texts: pa.Array, vocabulary: Vocabulary) -> pa.StructArray:
    words, word_indices, offsets = dictionary_encode_words(texts)
    costs, token_counts = _score_words(words, vocabulary)
    log_probabilities = -sums(costs[word_indices], offsets) * _COST_UNIT
    columns = [
        np.diff(offsets),
        sums(token_counts[word_indices], offsets),
        log_probabilities,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_tokens", "log_probability"]
    )


def _score_words(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each distinct word's cost and token count by traversing the trie level by level.

    Words that share a prefix are adjacent in sorted order, so a new node starts wherever the
    parent or the next character changes.
    """
    separator = pa.scalar("", words.type)
    concatenated = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(words)], words), separator
    )[0]
    code_points = np.frombuffer(concatenated.as_py().encode("utf-32-le"), np.int32)
    offsets = counts_to_offsets(pc.utf8_length(words).to_numpy())
    costs, token_counts = np.zeros((2, len(words)), np.int64)

    root = np.zeros(1, np.int64)
    level = _TrieLevel(root, root).children(
        root, np.array([ord(WORD_MARKER)]), vocabulary
    )
    active = pc.sort_indices(words).to_numpy().astype(np.int64)
    cursors = offsets[active]
    ends = offsets[active + 1]
    nodes = np.zeros(len(words), np.int64)
    while len(active) > _BRANCH_THRESHOLD:
        next_code_points = code_points[cursors]
        is_new = np.diff(nodes * _N_CODE_POINTS + next_code_points, prepend=-1) != 0
        level = level.children(nodes[is_new], next_code_points[is_new], vocabulary)
        cursors = cursors + 1
        nodes = np.cumsum(is_new) - 1
        is_finished = cursors == ends
        has_next = cursors < ends
        finished = active[is_finished]
        terminals = nodes[is_finished]
        costs[finished], token_counts[finished] = (
            level.costs[terminals],
            level.tokens[terminals],
        )
        active = active[has_next]
        cursors = cursors[has_next]
        ends = ends[has_next]
        nodes = nodes[has_next]

    transitions = {
        edge: state for state, edge in enumerate(vocabulary.edges.tolist(), 1)
    }
    for word, start, end, node in zip(active, cursors, ends, nodes, strict=True):
        costs[word], token_counts[word] = level.follow(
            node, code_points[start:end], vocabulary, transitions
        )
    return costs, token_counts


class _TrieLevel:
    """The trie nodes at one depth, each with its forward score: minimum ``costs`` and ``tokens``.

    A node's partial matches are columns ``open_bounds[node]:open_bounds[node + 1]`` of ``open``.
    Each holds the automaton state and the forward score of the node where the match started.
    """

    def __init__(
        self,
        costs: np.ndarray,
        token_counts: np.ndarray,
        partial_matches: np.ndarray | None = None,
        node_indices: np.ndarray | None = None,
    ) -> None:
        node_indices = np.zeros(0, np.int64) if node_indices is None else node_indices
        self.costs, self.tokens = costs, token_counts
        self.open_bounds = counts_to_offsets(
            np.bincount(node_indices, minlength=len(costs)) + 1
        )
        self.open = np.zeros((3, self.open_bounds[-1]), np.int64)
        self.open[1, self.open_bounds[1:] - 1] = costs
        self.open[2, self.open_bounds[1:] - 1] = token_counts
        if len(node_indices):
            self.open[:, np.arange(len(node_indices)) + node_indices] = partial_matches

    def children(
        self, parents: np.ndarray, code_points: np.ndarray, vocabulary: Vocabulary
    ) -> _TrieLevel:
        """Build the next level from the parent and code point of each of its nodes."""
        n_open = np.diff(self.open_bounds)[parents]
        inherited = concat_ranges(self.open_bounds[parents], n_open)
        node_indices = counts_to_run_indices(n_open)
        states = vocabulary.step(self.open[0][inherited], code_points[node_indices])
        matched = np.flatnonzero(states)
        partial_matches = self.open.take(inherited[matched], axis=1)
        node_indices = node_indices[matched]
        partial_matches[0] = states[matched]

        n_bytes = np.searchsorted(_UTF8_LENGTH_THRESHOLDS, code_points, side="right")
        fallback_costs = self.costs[parents] + n_bytes * vocabulary.byte_cost
        piece_costs = partial_matches[1] + vocabulary.costs[partial_matches[0]]
        costs = fallback_costs.copy()
        np.minimum.at(costs, node_indices, piece_costs)
        token_counts = np.where(
            fallback_costs == costs, self.tokens[parents] + n_bytes, _NO_PIECE_COST
        )
        best = np.flatnonzero(piece_costs == costs[node_indices])
        np.minimum.at(token_counts, node_indices[best], partial_matches[2][best] + 1)
        return _TrieLevel(costs, token_counts, partial_matches, node_indices)

    def follow(
        self,
        node: int,
        code_points: np.ndarray,
        vocabulary: Vocabulary,
        transitions: Mapping[int, int],
    ) -> tuple[int, int]:
        """Return the forward score at the end of a single branch below ``node``."""
        partial_matches = self.open[
            :, self.open_bounds[node] : self.open_bounds[node + 1]
        ].T.tolist()
        score = (int(self.costs[node]), int(self.tokens[node]))
        get_cost = vocabulary.costs.item
        utf8_lengths = np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, code_points, side="right"
        )
        for code_point, n_bytes in zip(
            code_points.tolist(), utf8_lengths.tolist(), strict=True
        ):
            partial_matches = [
                (next_state, cost, n_tokens)
                for state, cost, n_tokens in partial_matches
                if (next_state := transitions.get(state * _N_CODE_POINTS + code_point))
            ]
            fallback_score = (
                score[0] + n_bytes * vocabulary.byte_cost,
                score[1] + n_bytes,
            )
            score = min(
                [
                    fallback_score,
                    *(
                        (cost + get_cost(state), n + 1)
                        for state, cost, n in partial_matches
                    ),
                ]
            )
            partial_matches.append((0, *score))
        return score
