"""Fixed document-level quality rules: two based on counts, one on a calibrated n-gram model.

Each Arrow batch is tokenized once for both kinds of rule. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.runs import sums
from halfstar.llm.long_texts import LongText, iter_bounded_batches
from halfstar.llm.ngram_model import NgramModel
from halfstar.llm.words import WordBatch, salt_hashes_by_group

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_NON_BLANK_LINE_PATTERN = re.compile(rb"(?m)^[^\S\n]*\S.*")
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on word count, repetition and quality probability that a text must meet."""

    model: NgramModel
    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the ``measure`` metrics, ``base_failed``, ``kept`` and ``probability``.

        ``base_failed`` is true if a count-based rule rejects the text. Thresholds are inclusive.
        A null text is treated as empty: all its counts are 0 and it fails. Very long texts are
        read in slices but evaluated as a whole.
        """

        @F.arrow_udf(_RESULT_SCHEMA)
        def judge(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judge(batch) for batch in iter_bounded_batches(texts)]
            )

        return judge(text)

    def _judge(self, texts: pa.Array | LongText) -> pa.StructArray:
        if isinstance(texts, LongText):
            metrics = _compute_long_text_metrics(texts)
            probability = self.model.long_probability(texts)
        else:
            words = WordBatch(texts)
            metrics = measure(words)
            probability = self.model.probabilities(texts, words)
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < self.min_words) | is_repetitive
        passed = ~base_failed & (probability >= self.min_probability)
        columns = {
            **metrics,
            "base_failed": base_failed,
            "kept": passed,
            "probability": probability,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def measure(words: WordBatch) -> dict[str, np.ndarray]:
    """Count each text's words, code points within words, ``SYMBOLS``, non-blank lines that duplicate
    an earlier line, and words in an n-gram of ``REPEAT_NGRAM_SIZE`` words that repeats in the text.
    """
    return {
        **_compute_additive_counts(words),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": sums(
            words.in_repeated_window(REPEAT_NGRAM_SIZE), words.bounds
        ),
    }


def _compute_long_text_metrics(text: LongText) -> dict[str, np.ndarray]:
    totals = Counter()
    for _, text_slice in text.slices():
        totals.update(
            {
                name: n.item()
                for name, n in _compute_additive_counts(WordBatch(text_slice)).items()
            }
        )
    line_hashes = np.fromiter(
        (hash(line[0]) for line in _NON_BLANK_LINE_PATTERN.finditer(text.data)),
        np.int64,
    )
    line_hashes.sort()
    totals["n_dup_lines"] = np.count_nonzero(line_hashes[1:] == line_hashes[:-1])
    totals["n_repeat_words"] = np.count_nonzero(
        text.in_repeated_window(REPEAT_NGRAM_SIZE)
    )
    return {name: np.array([total]) for name, total in totals.items()}


def _compute_additive_counts(words: WordBatch) -> dict[str, np.ndarray]:
    is_code_point_start = (words.data & 0xC0) != 0x80
    return {
        "n_words": words.counts,
        "word_chars": sums(is_code_point_start & ~words.is_space, words.byte_bounds),
        "n_symbols": sums(_IS_SYMBOL.take(words.data), words.byte_bounds),
    }


def _count_duplicate_lines(words: WordBatch) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts = np.concatenate([[0], ends + 1])[:-1][has_word]
    ends = ends[has_word]
    doc_indices = np.searchsorted(words.byte_bounds, starts, side="right") - 1
    _, first_indices = np.unique(
        salt_hashes_by_group(words.hash_spans(starts, ends), doc_indices),
        return_index=True,
    )
    return np.bincount(
        np.delete(doc_indices, first_indices), minlength=len(words.counts)
    )
