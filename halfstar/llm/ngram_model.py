"""Logistic regression on hashed word and character n-grams, with calibrated probabilities.

The features are the relative frequencies of word unigrams, word bigrams, character bigrams and
character trigrams, normalized within each n-gram type. Scoring therefore reduces to averaging
weights, and needs no per-text count table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.runs import counts_to_offsets, counts_to_run_indices, sums
from halfstar.llm.learning import (
    Adam,
    TrainingSample,
    iter_minibatches,
    prior_logit,
    sigmoid,
)
from halfstar.llm.long_texts import LongText, runs
from halfstar.llm.words import WordBatch, mix64, iter_text_batches

_BUCKET_BITS = 15
_N_BUCKETS = 2**_BUCKET_BITS
_N_NGRAM_TYPES = 4
# A prime near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
_LINE_FEED = ord("\n")
# Every n-th row is held out of training and used for calibration.
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class NgramModel:
    """A linear model with one row of weights per n-gram type, already scaled by the calibration."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, sample: TrainingSample, n_steps: int = 300, learning_rate: float = 5.0
    ) -> NgramModel:
        """Fit on 75% of the sample and calibrate on the rest. Without labels, it predicts 0.5."""
        vectors = [
            vector
            for batch in iter_text_batches(sample.texts)
            for vector in _iter_sparse_vectors(batch)
        ]
        is_holdout = (
            np.arange(len(vectors)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
        )
        train_rows = np.flatnonzero(~is_holdout)
        holdout_rows = np.flatnonzero(is_holdout)
        weights = np.zeros(_N_NGRAM_TYPES * _N_BUCKETS)
        bias = prior_logit(sample.labels)
        optimizer = Adam({"ngrams": weights}, decay=0.002)
        for lr_scale, batch_indices in iter_minibatches(
            len(train_rows), n_steps, size=64
        ):
            rows = train_rows[batch_indices]
            buckets, frequencies = map(
                np.concatenate, zip(*(vectors[r] for r in rows), strict=True)
            )
            sizes = np.array([len(vectors[row][0]) for row in rows])
            logits = bias + sums(
                weights[buckets] * frequencies, counts_to_offsets(sizes)
            )
            errors = np.repeat(sigmoid(logits) - sample.labels[rows], sizes) / len(rows)
            gradient = np.bincount(buckets, errors * frequencies, len(weights))
            optimizer.step({"ngrams": gradient}, learning_rate * lr_scale)

        logits = np.array(
            [bias + weights[vectors[r][0]] @ vectors[r][1] for r in holdout_rows]
        )
        slope, intercept = fit_platt_scaling(logits, sample.labels[holdout_rows])
        calibrated_weights = (
            (slope * weights).reshape(_N_NGRAM_TYPES, _N_BUCKETS).astype(np.float32)
        )
        return cls(calibrated_weights, slope * bias + intercept)

    def probabilities(self, texts: pa.Array, words: WordBatch) -> np.ndarray:
        """Return the probability of label 1 for each text in a batch, given the batch's words."""
        logits = np.full(len(texts), self.bias)
        for weights, (buckets, offsets) in zip(
            self.weights, _hash_ngrams(texts, words), strict=True
        ):
            logits += sums(weights.take(buckets), offsets) / np.maximum(
                np.diff(offsets), 1
            )
        return sigmoid(logits)

    def long_probability(self, text: LongText) -> np.ndarray:
        """Return the probability of label 1 for one long text, summing weights slice by slice."""
        totals, sizes = np.zeros((2, _N_NGRAM_TYPES))
        for ngram_type, buckets in _hash_long_text_ngrams(text):
            totals[ngram_type] += (
                self.weights[ngram_type].take(buckets).sum(dtype=float)
            )
            sizes[ngram_type] += len(buckets)
        return sigmoid(self.bias + (totals / np.maximum(sizes, 1)).sum(keepdims=True))


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate ``logits`` (Platt, Probabilistic Outputs, 1999).

    A weak prior at slope 1 and intercept 0 keeps both finite if the labels are few or separable.
    """
    inputs = np.column_stack([logits, np.ones(len(logits))])
    prior = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        fitted = inputs @ params
        return (
            np.sum(np.logaddexp(0, fitted) - labels * fitted)
            + np.sum((params - prior) ** 2) / 2
        )

    params = prior
    while True:
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
        newton_step = np.linalg.solve(
            hessian, (probs - labels) @ inputs + params - prior
        )
        candidate = min(
            (params - newton_step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(candidate) > loss(params) - 1e-9:
            return float(params[0]), float(params[1])
        params = candidate


def _hash_ngrams(
    texts: pa.Array, words: WordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each type, yield the bucket of the n-gram ending at each position, and the text offsets."""
    for buckets in _hash_word_ngrams(words.hashes, words.bounds[:-1][words.counts > 0]):
        yield buckets, words.bounds
    offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    for buckets in _hash_char_ngrams(words.data.tobytes().decode(), offsets[:-1]):
        yield buckets, offsets


def _hash_long_text_ngrams(text: LongText) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (n-gram type, buckets) per slice. Slices overlap to cover n-grams that span them."""
    for start, stop in runs(len(text.hashes)):
        n_overlap = min(start, 1)
        for ngram_type, buckets in enumerate(
            _hash_word_ngrams(text.hashes[start - n_overlap : stop], 0)
        ):
            yield ngram_type, buckets[n_overlap:]
    overlap = ""
    for chars in chain(text.letters(), "\n"):
        for ngram_type, buckets in enumerate(
            _hash_char_ngrams(overlap + chars, 0), start=2
        ):
            yield ngram_type, buckets[len(overlap) :]
        overlap = (overlap + chars)[-2:]


def _hash_word_ngrams(
    hashes: np.ndarray, text_starts: np.ndarray | int
) -> Iterator[np.ndarray]:
    yield (hashes >> 64 - _BUCKET_BITS).view(np.int64)
    previous = np.roll(hashes, 1)
    previous[text_starts] = 0
    # Hashing the difference maps all doubled words to one bucket, so the model can learn from it.
    yield (mix64(hashes - previous) >> 64 - _BUCKET_BITS).view(np.int64)


def _hash_char_ngrams(
    joined_text: str, text_starts: np.ndarray | int
) -> Iterator[np.ndarray]:
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
    hashes = code_points * _HASH_MULTIPLIER
    for _ in ("pairs", "triples"):
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = _LINE_FEED
        hashes = (hashes + code_points) * _HASH_MULTIPLIER
        yield hashes >> 32 - _BUCKET_BITS


def _iter_sparse_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature indices (across all types) and relative frequencies."""
    flat_indices, frequencies = [], []
    for ngram_type, (buckets, offsets) in enumerate(
        _hash_ngrams(texts, WordBatch(texts))
    ):
        sizes = np.diff(offsets)
        keys = (
            counts_to_run_indices(sizes) * _N_NGRAM_TYPES + ngram_type
        ) * _N_BUCKETS + buckets
        unique_keys, counts = np.unique(keys, return_counts=True)
        flat_indices.append(unique_keys)
        frequencies.append(counts / sizes[unique_keys // (_N_NGRAM_TYPES * _N_BUCKETS)])
    order = np.argsort(np.concatenate(flat_indices))
    text_indices, features = np.divmod(
        np.concatenate(flat_indices)[order], _N_NGRAM_TYPES * _N_BUCKETS
    )
    features = features.astype(np.int32)
    values = np.concatenate(frequencies)[order].astype(np.float32)
    for start, stop in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1))
    ):
        yield features[start:stop], values[start:stop]
