"""Tests for vectorized word operations against a pure Python reference."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.words import WordBatch, dictionary_encode_words, iter_text_batches
from tests.llm.support import reference_split_words

TEXTS = st.lists(st.none() | st.text("ab \n\t\x00é🙂", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    (batch,) = iter_text_batches(pa.array(texts, pa.string()))
    words = WordBatch(batch)
    expected = [word for text in texts for word in reference_split_words(text)]
    assert words.counts.tolist() == [len(reference_split_words(text)) for text in texts]
    word_hash_pairs = set(zip(expected, words.hashes.tolist(), strict=True))
    assert len(word_hash_pairs) == len(set(expected)) == len(set(words.hashes))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_batching_and_dictionary_encoding_are_lossless(texts, batch_bytes):
    actual = []
    for batch in iter_text_batches(pa.array(texts, pa.string()), batch_bytes):
        dictionary, indices, offsets = dictionary_encode_words(pc.ascii_lower(batch))
        decoded = dictionary.take(indices).to_pylist()
        actual += [decoded[offsets[n] : offsets[n + 1]] for n in range(len(batch))]
    assert actual == [reference_split_words(text) for text in texts]
