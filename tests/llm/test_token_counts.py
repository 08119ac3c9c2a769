"""Tests for trie-based token counts against a Viterbi reference and an independent tokenizer."""

import random

import pytest
from tokenizers import Tokenizer, models

from halfstar.llm import jobs
from halfstar.llm.token_counts import (
    WORD_MARKER,
    Vocabulary,
    count_tokens,
    load_piece_scores,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_struct_column,
    reference_split_words,
    sentences,
    add_conflicting_columns,
)

# Integer scores force ties between segmentations: "ab" scores the same as "a" + "b".
PIECE_SCORES = {
    "▁": -2,
    "a": -1,
    "b": -2,
    "ab": -3,
    "▁a": -4,
    "bab": -3,
    "abba": -1,
    "xx": -1,
    "aé": -5,
}


def find_best_segmentation(word):
    word, best = WORD_MARKER + word, [(0, 0)]
    for end, char in enumerate(word, 1):
        n_bytes = len(char.encode())
        candidates = [(best[-1][0] + 15 * n_bytes, best[-1][1] + n_bytes)]
        for piece, score in PIECE_SCORES.items():
            if word.endswith(piece, 0, end):
                candidates.append(
                    (best[-len(piece)][0] - score, best[-len(piece)][1] + 1)
                )
        best.append(min(candidates))
    return best[-1]


def test_token_counts_match_viterbi_reference(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices("aaabbé🙂 ", k=200)) for _ in range(60)
    ]
    actual = evaluate_struct_column(
        spark, texts, count_tokens("text", Vocabulary(PIECE_SCORES))
    )
    for text, counts in zip(texts, actual, strict=True):
        segmentations = [
            find_best_segmentation(word) for word in reference_split_words(text)
        ]
        assert (counts.n_words, counts.n_tokens) == (
            len(segmentations),
            sum(n for _, n in segmentations),
        )
        assert counts.log_probability == pytest.approx(
            -sum(cost for cost, _ in segmentations)
        )


def test_token_counts_match_unigram_tokenizer_with_same_vocabulary(spark):
    scores = load_piece_scores(jobs.resolve_tokenizer_path(jobs.TOKEN_COUNT_MODEL))
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], unk_id=0))
    texts = [sentences(seed, 300) for seed in range(10)] + [sentences(10, 60_000)]
    actual = evaluate_struct_column(
        spark, texts, count_tokens("text", Vocabulary(scores))
    )
    for text, counts in zip(texts, actual, strict=True):
        prefixed_words = [WORD_MARKER + word for word in reference_split_words(text)]
        assert counts.n_tokens == len(
            tokenizer.encode(prefixed_words, is_pretokenized=True)
        )


def test_handles_empty_input_and_conflicting_columns(spark):
    counts_col = count_tokens("text", Vocabulary(PIECE_SCORES))
    assert make_documents_df(spark, []).select(counts_col).collect() == []
    docs = add_conflicting_columns(
        make_documents_df(spark, ["abba"]), "n_tokens", "n_words"
    )
    assert docs.select("n_tokens", counts_col["n_tokens"]).first() == ("mine", 2)
