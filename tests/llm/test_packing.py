"""Test that packed sequences contain every document token exactly once, with little padding."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import jobs, tokenizing
from halfstar.llm.packing import pack_chunks, assemble_sequences
from halfstar.llm.packing_plan import (
    enumerate_combinations,
    plan_packing,
    solve_repeats,
)
from halfstar.llm.tokenizing import CachingEncoder, tokenize_to_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sentences,
    add_conflicting_columns,
)
from tests.support import work_done

PIECES_SCHEMA = "doc_id long, start long, length long"


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(
        Tokenizer.from_file(
            jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
        ).to_str()
    )


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    path = jobs.resolve_tokenizer_path(name)
    context_length = 128
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b it's",
        *(sentences(n, n % 70) for n in range(300)),
    ]
    texts.append(sentences(300, 20_000))
    packed = pack_chunks(
        tokenize_to_chunks(make_documents_df(spark, texts), path, 2, context_length),
        context_length,
    )
    rows = sorted(assemble_sequences(packed, context_length, pad_id=9).collect())
    chunks_by_doc = defaultdict(dict)
    for row in rows:
        ids, end_offset = np.frombuffer(row.ids, "<u2").tolist(), 0
        for chunk in row.pieces:
            assert chunk.offset == end_offset
            end_offset += chunk.length
            chunks_by_doc[chunk.doc_id][chunk.start] = ids[chunk.offset : end_offset]
        assert row.n_tokens == end_offset and ids[end_offset:] == [9] * (
            context_length - end_offset
        )
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert chunks_by_doc[doc_id] == {
            n: ids[n : n + context_length] for n in range(0, len(ids), context_length)
        }
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert sum(row.n_tokens for row in rows) > 0.99 * context_length * len(rows)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(" \n'sAΣe\u0301\u00a0\u0085.1İ"), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.large_string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.goes_by_words
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize(
    ("old", "new"),
    [("<|startoftext|>", "New York"), ("'s|", "'s| ?a|"), ('"Lowercase"', '"NFKC"')],
    ids=["added_token", "pattern", "normalizer"],
)
def test_whitespace_sensitive_tokenizer_disables_per_word_encoding(encoder, old, new):
    assert not CachingEncoder(encoder.definition.replace(old, new)).goes_by_words


def test_word_cache_size_is_bounded(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    for text in (sentences(seed, 200) for seed in range(40)):
        ids, _ = encoder.encode(pa.array([text], pa.large_string()))
        assert (
            ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert encoder.known.nbytes < 40_000


def test_solve_repeats_returns_optimal_solution():
    combinations = enumerate_combinations(24, 3)
    demand = np.random.default_rng(0).integers(0, 1000, 25) * 1.0
    assert len(combinations) == 61 and (combinations.sum(axis=1) == 24).all()
    repeats = solve_repeats(combinations, demand)
    length_counts = np.array([np.bincount(row, minlength=25) for row in combinations])
    gradient = length_counts @ (np.arange(25) ** 2 * (repeats @ length_counts - demand))
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


@settings(deadline=None, max_examples=50)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 10**12)),
    st.sampled_from([7, 32, 512]),
)
def test_plan_assigns_every_chunk_exactly_once(histogram, n_classes):
    assigned_counts = Counter()
    for pattern in plan_packing(histogram, 100, n_classes=n_classes):
        assert sum(length * count for length, count in pattern.pieces.items()) <= 100
        assigned_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert assigned_counts == histogram


def test_solver_outperforms_greedy_packing():
    patterns = plan_packing({40: 1000, 30: 2000}, 100)
    assert patterns == [({40: 1, 30: 2}, 1000, True)]


def test_handles_ties_duplicate_rows_and_conflicting_columns(spark, either_join):
    rows = [(n, 0, 1) for n in range(500)] + [
        (None, 0, 4),
        (None, 0, 4),
        (7, 0, 1),
        (7, 0, 3),
    ]
    chunks = add_conflicting_columns(
        spark.createDataFrame(rows, PIECES_SCHEMA), "offset", "piece", "number"
    )
    packed = pack_chunks(chunks, 8).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert sorted(
        8 * r.sequence_id + r.offset + n for r in packed for n in range(r.length)
    ) == [*range(512)]
    assert {(row.piece, row.number) for row in packed} == {("mine", "mine")}
    assert Counter(packed) == Counter(pack_chunks(chunks.repartition(5), 8).collect())


def test_chunks_are_assigned_without_shuffle(spark, either_join):
    packed = pack_chunks(
        spark.createDataFrame([(n, 0, 1 + n % 8) for n in range(200)], PIECES_SCHEMA), 8
    )
    with work_done(spark) as metrics:
        assert len(packed.collect()) == 200
    assert not metrics["shuffled"]


def test_accepts_empty_table_and_rejects_oversized_chunk(spark):
    assert jobs.tokenize_and_pack(make_documents_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        pack_chunks(spark.createDataFrame([(1, 0, 9)], PIECES_SCHEMA), 8)
