"""A quality classifier that learns which passages matter from document-level labels.

This is multiple-instance learning with gated attention (Ilse, Tomczak and Welling, Attention-based
Deep Multiple Instance Learning, ICML 2018). Every passage of a text is encoded, the encodings are
pooled with attention weights, and the pooled vector is scored. The text is the only input.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.runs import (
    counts_to_offsets,
    counts_to_run_indices,
    concat_ranges,
)
from halfstar.llm.learning import (
    Adam,
    TrainingSample,
    iter_minibatches,
    prior_logit,
    sigmoid,
)
from halfstar.llm.long_texts import LongText, iter_bounded_batches, runs
from halfstar.llm.words import WordBatch, iter_text_batches, find_duplicates_in_group

PASSAGE_WORDS = 32

_LETTERS = [string.ascii_lowercase, string.ascii_uppercase]
_BYTE_CLASSES = [*_LETTERS, string.digits, *" \n", *string.punctuation]
# Class 0 covers all other bytes.
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(b) in chars
        )
        for b in range(256)
    ]
)
_N_LENGTH_BUCKETS = 12
_N_WORD_BUCKETS = 64
_N_FEATURES = len(_BYTE_CLASSES) + 1 + _N_LENGTH_BUCKETS + _N_WORD_BUCKETS + 5
_N_ENCODED, _N_ATTENDING = 32, 16
_REPEAT_NGRAM_SIZE = 4


class _ForwardPass(NamedTuple):
    """Forward pass outputs: four per-passage arrays, then two per-document arrays."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A model of a few thousand trained weights, serialized with the scoring tasks."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, sample: TrainingSample, n_steps: int = 400, learning_rate: float = 0.02
    ) -> QualityClassifier:
        """Jointly train the encoder, attention and scorer. Without labels, every score is 0.5."""
        rng = np.random.default_rng(0)
        shapes = {
            "encoder": (_N_FEATURES, _N_ENCODED),
            "content": (_N_ENCODED, _N_ATTENDING),
            "gate": (_N_ENCODED, _N_ATTENDING),
            "attention": (_N_ATTENDING,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "scorer": np.zeros(_N_ENCODED),
            "bias": np.array([prior_logit(sample.labels)]),
        }
        model = cls(weights)
        optimiser = Adam(weights, decay=0.05)

        feature_batches = [
            extract_passage_features(batch) for batch in iter_text_batches(sample.texts)
        ]
        features, counts = (
            np.concatenate(arrays) for arrays in zip(*feature_batches, strict=True)
        )
        offsets = counts_to_offsets(counts)
        for lr_scale, rows in iter_minibatches(len(counts), n_steps, size=64):
            bags = features[concat_ranges(offsets[rows], counts[rows])]
            optimiser.step(
                model.gradients(bags, counts[rows], sample.labels[rows]),
                learning_rate * lr_scale,
            )
        return model

    def assess(self, text: Column | str) -> Column:
        """Return a struct column of ``score`` (0 to 1), ``n_passages`` and ``top_passage``.

        ``top_passage`` is the index of the passage with the highest attention; ties go to the
        first. Texts are never truncated: very long ones are encoded in slices. A null, empty or
        blank text is treated as one empty passage.
        """

        @F.arrow_udf("score double, n_passages long, top_passage long")
        def assess(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._assess(batch) for batch in iter_bounded_batches(texts)]
            )

        return assess(text)

    def forward(self, features: np.ndarray, counts: np.ndarray) -> _ForwardPass:
        """Score documents from their concatenated passage features and passage ``counts``."""
        weights = self.weights
        offsets = counts_to_offsets(counts)[:-1]
        doc_indices = counts_to_run_indices(counts)
        encoded, content, gate, logits = self._encode(features)
        attention = np.exp(logits - np.maximum.reduceat(logits, offsets)[doc_indices])
        attention /= np.add.reduceat(attention, offsets)[doc_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = sigmoid(pooled @ weights["scorer"] + weights["bias"])
        return _ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each weight array."""
        weights = self.weights
        doc_indices = counts_to_run_indices(counts)
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, counts
        )
        errors = (scores - labels) / len(labels)
        passage_errors = errors[doc_indices] * attention
        grad_logits = passage_errors * (
            (encoded - pooled[doc_indices]) @ weights["scorer"]
        )
        grad_product = np.outer(grad_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(passage_errors, weights["scorer"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": features.T.astype(float) @ (grad_encoded * (1 - encoded**2)),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_logits @ (content * gate),
            "scorer": errors @ pooled,
            "bias": errors.sum(keepdims=True),
        }

    def _encode(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self.weights
        encoded = np.tanh(features.astype(float) @ weights["encoder"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        return encoded, content, gate, (content * gate) @ weights["attention"]

    def _assess(self, texts: pa.Array | LongText) -> pa.StructArray:
        columns = (
            self._score_long(texts)
            if isinstance(texts, LongText)
            else self._score(texts)
        )
        return pa.StructArray.from_arrays(
            columns, ["score", "n_passages", "top_passage"]
        )

    def _score(self, texts: pa.Array) -> list[np.ndarray]:
        features, counts = extract_passage_features(texts)
        result = self.forward(features, counts)
        offsets = counts_to_offsets(counts)[:-1]
        top_passages = (
            np.lexsort((-result.attention, counts_to_run_indices(counts)))[offsets]
            - offsets
        )
        return [result.scores, counts, top_passages]

    def _score_long(self, text: LongText) -> list[np.ndarray]:
        """Score one long text in slices.

        The scorer is linear, so each encoding is reduced to its dot product with the scorer.
        """
        encodings = map(self._encode, _extract_long_text_features(text))
        slice_outputs = [
            (encoded @ self.weights["scorer"], logits)
            for encoded, *_, logits in encodings
        ]
        values, logits = np.concatenate(slice_outputs, axis=1)
        attention = np.exp(logits - logits.max())
        score = sigmoid(attention @ values / attention.sum() + self.weights["bias"])
        return [score, np.array([len(logits)]), attention.argmax(keepdims=True)]


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. The features are:

    - square roots of the normalized histograms of byte classes, word lengths and word hashes;
    - the fractions of words that repeat the previous word, a word in the same passage, or an
      n-gram in the same text;
    - the word count relative to ``PASSAGE_WORDS``;
    - a constant bias term of 1.
    """
    words = WordBatch(texts)
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = counts_to_offsets(counts)
    doc_indices = words.owners
    passage_ids = (
        offsets[doc_indices]
        + concat_ranges(0, words.counts)
        * counts[doc_indices]
        // words.counts[doc_indices]
    )
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        concat_ranges(0, words.counts) > 0
    )
    in_repeated_ngram = words.in_repeated_window(_REPEAT_NGRAM_SIZE)
    return (
        _build_feature_matrix(
            words, passage_ids, offsets[-1], repeats_previous, in_repeated_ngram
        ),
        counts,
    )


def _extract_long_text_features(text: LongText) -> Iterator[np.ndarray]:
    """Yield the ``extract_passage_features`` rows of one long text, in batches of passages."""
    n_words = len(text.hashes)
    in_repeated_ngram = text.in_repeated_window(_REPEAT_NGRAM_SIZE)
    n_passages = max(-(-n_words // PASSAGE_WORDS), 1)
    repeats_previous = np.concatenate([[False], text.hashes[1:] == text.hashes[:-1]])
    for start, end in runs(n_passages, PASSAGE_WORDS):
        word_start, word_end = (
            -(-passage * n_words // n_passages) for passage in (start, end)
        )
        passage_ids = np.arange(word_start, word_end) * n_passages // n_words - start
        repeat_masks = (
            mask[word_start:word_end] for mask in (repeats_previous, in_repeated_ngram)
        )
        yield _build_feature_matrix(
            text.words(word_start, word_end), passage_ids, end - start, *repeat_masks
        )


def _build_feature_matrix(
    words: WordBatch,
    passage_ids: np.ndarray,
    n_passages: int,
    repeats_previous: np.ndarray,
    in_repeated_ngram: np.ndarray,
) -> np.ndarray:
    lengths = words.ends - words.starts

    def compute_histograms(
        row_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        flat_counts = np.bincount(
            row_ids * n_bins + bin_ids, minlength=n_passages * n_bins
        )
        bin_counts = flat_counts.reshape(n_passages, n_bins)
        return bin_counts / np.maximum(bin_counts.sum(axis=1, keepdims=True), 1)

    # Each word's bytes include the first whitespace byte that follows it.
    word_bytes = words.data[~(words.is_space & np.roll(words.is_space, 1))]
    repeat_masks = (
        repeats_previous,
        find_duplicates_in_group(words.hashes, passage_ids),
        in_repeated_ngram,
    )
    histograms = (
        compute_histograms(
            passage_ids.repeat(lengths + 1),
            _BYTE_TO_CLASS.take(word_bytes),
            len(_BYTE_CLASSES) + 1,
        ),
        compute_histograms(
            passage_ids, np.minimum(lengths, _N_LENGTH_BUCKETS) - 1, _N_LENGTH_BUCKETS
        ),
        compute_histograms(
            passage_ids,
            (words.hashes % _N_WORD_BUCKETS).view(np.int64),
            _N_WORD_BUCKETS,
        ),
    )
    columns = [
        *map(np.sqrt, histograms),
        *(compute_histograms(passage_ids, mask, 2)[:, 1] for mask in repeat_masks),
        np.bincount(passage_ids, minlength=n_passages) / PASSAGE_WORDS,
        np.ones(n_passages),
    ]
    return np.column_stack(columns).astype(np.float32)
