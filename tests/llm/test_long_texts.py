"""Test that processing long texts in slices matches whole-text results and bounds memory use."""

import tracemalloc
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from halfstar.llm import long_texts, shingles
from halfstar.llm.learning import TrainingSample
from halfstar.llm.long_texts import iter_bounded_batches
from halfstar.llm.ngram_model import NgramModel
from halfstar.llm.quality_classifier import QualityClassifier
from halfstar.llm.quality_rules import QualityRules
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, sentences

TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "A ", "b#\n", "é", "🙂 ", " ", "\n", "\r\n", "\x1c", "c d e f g "]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=120).map("".join), max_size=5
)
SAMPLE_TEXTS = [
    *EDGE_CASE_TEXTS,
    " " * 99,
    "two  words" + " " * 30,
    sentences(0, 300) * 2,
]


@pytest.fixture(scope="module")
def steps():
    """Return each operator's per-task text processing function, keyed by name."""
    texts = [sentences(n, 60).upper() if n % 2 else sentences(n, 60) for n in range(40)]
    sample = TrainingSample(pa.array(texts), np.arange(40) % 2.0)
    classifier = QualityClassifier.fit(sample, n_steps=5)
    rules = QualityRules(NgramModel.fit(sample, n_steps=3))

    def make_batch_scorer(score_fn):
        return lambda texts: pa.concat_arrays(
            [*map(score_fn, iter_bounded_batches(texts))]
        ).to_pylist()

    def rank_shingles(texts):
        ones = np.ones(len(texts), int)
        chunk = pa.table(
            {"doc_id": ones.cumsum(), "text": texts, "n_rows": ones, "chunk": ones}
        )
        responses = shingles._build_frequency_responses(
            shingles._build_frequency_requests(chunk, 5, n_buckets=1)
        )
        return shingles._rank_shingles(chunk, responses, 5, Fraction(4, 5)).to_pylist()

    return {
        "classifier": make_batch_scorer(classifier._assess),
        "rules": make_batch_scorer(rules._judge),
        "sets": rank_shingles,
    }


@pytest.mark.parametrize("name", ["classifier", "rules", "sets"])
@settings(deadline=None, max_examples=60)
@given(texts=TEXTS, n_bytes=st.integers(1, 30), n_words=st.integers(1, 70))
@example(texts=SAMPLE_TEXTS, n_bytes=7, n_words=3)
def test_slicing_does_not_change_results(steps, name, texts, n_bytes, n_words):
    duplicated_texts = pa.array(["first", *texts, *texts], pa.string())
    size_overrides = {
        "LONG_BYTES": n_bytes,
        "SLICE_BYTES": n_bytes,
        "SLICE_WORDS": n_words,
    }
    with patch.multiple(long_texts, **size_overrides):
        sliced_results = steps[name](duplicated_texts)
    for actual, expected in zip(
        sliced_results, steps[name](duplicated_texts), strict=True
    ):
        # Skip top_passage because floating-point rounding breaks ties between similar passages.
        for column in expected.keys() - {"top_passage"}:
            value = expected[column]
            assert actual[column] == (
                pytest.approx(value) if isinstance(value, float) else value
            )


@pytest.fixture(scope="module")
def long_text():
    words = np.array(generate_text(0, 5000), object)
    return pa.array([" ".join(np.random.default_rng(0).choice(words, 3_000_000))])


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", ["classifier", "rules"])
def test_scoring_long_text_has_bounded_peak_memory(steps, long_text, name):
    assert measure_peak_memory(lambda: steps[name](long_text)) < 5 * long_text.nbytes


def test_shingling_long_text_has_bounded_peak_memory(long_text):
    texts = pa.chunked_array([long_text])
    assert (
        measure_peak_memory(lambda: shingles.compute_shingle_hashes(texts, 5))
        < 5 * long_text.nbytes
    )
