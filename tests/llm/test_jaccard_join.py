"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.jaccard_join import JaccardJoin
from halfstar.llm.screening import filter_candidate_tiles, signature
from halfstar.llm.shingles import build_shingle_sets
from halfstar.llm.signature_tree import SignatureTree
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower,
    reference_split_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import work_done

# Small enough that groups span many tiles and probe rows are processed in multiple batches.
SMALL_CHUNK_OPTIONS = {"max_chunk_bytes": 20_000, "tile_shingles": 900}


def make_shingles(text):
    words = reference_split_words(lower(text))
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(sets, percent=80):
    return {
        (high, low)
        for (low, left), (high, right) in combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    }


def reference_connected_components(n_docs, edges):
    labels = list(range(n_docs))
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    base = generate_text(1, 110)
    chain = generate_text(2, 400)
    word_lists = [chain[start : start + 94] for start in range(0, 200, 10)]
    for seed in range(70):
        word_lists.append(
            [f"edit{seed}" if rng.random() < 0.02 else word for word in base]
        )
    word_lists += [
        generate_text(3, 64) + generate_text(100 + seed, seed % 20)
        for seed in range(50)
    ]
    word_lists += [generate_text(4, 104)[:n] for n in (104, 84, 67)] + [
        generate_text(seed, 40) for seed in range(5, 25)
    ]
    word_lists += [generate_text(30, 12_000), generate_text(30, 10_000)]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["ONE ", "again " * 5, "É", "é"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("sizes", [{}, SMALL_CHUNK_OPTIONS], ids=["roomy", "cramped"])
def test_components_match_brute_force(spark, texts, sizes, request):
    if sizes:
        request.getfixturevalue("no_broadcasts")
    sets = [make_shingles(text) for text in texts]
    labels = reference_connected_components(len(sets), brute_force_similar_pairs(sets))
    actual = JaccardJoin(**sizes).components(make_documents_df(spark, texts))
    assert sorted(actual.collect()) == [
        (n, len(sets[n]), labels[n]) for n in range(len(sets))
    ]


@pytest.mark.parametrize("percent", [80, 55])
def test_each_edge_between_distinct_sets_is_returned_once(spark, texts, percent):
    sets = [make_shingles(text) for text in texts]
    first_indices = [sets.index(shingles) for shingles in sets]
    expected = [
        (
            high,
            low,
            pytest.approx(len(sets[high] & sets[low]) / len(sets[high] | sets[low])),
        )
        for high, low in sorted(brute_force_similar_pairs(sets, percent))
        if first_indices[low] == low and first_indices[high] in (high, low)
    ]
    actual = JaccardJoin(threshold=percent / 100, **SMALL_CHUNK_OPTIONS).links(
        make_documents_df(spark, texts)
    )
    assert sorted(map(tuple, actual.collect())) == expected


def make_templated_texts(n_texts):
    """Sample 15 of 40 sentences per text, so texts share shingles but are rarely near-duplicates."""
    rng = random.Random(0)
    sentence_pool = [" ".join(generate_text(seed, 12)) for seed in range(40)]
    return [" ".join(rng.sample(sentence_pool, 15)) for _ in range(n_texts)]


def test_finds_near_duplicates_among_templated_texts(spark):
    texts = make_templated_texts(300)
    texts += [text.split(" ", 25 + n % 20)[-1] for n, text in enumerate(texts[:60])]
    sets = [make_shingles(text) for text in texts]
    labels = reference_connected_components(len(sets), brute_force_similar_pairs(sets))
    actual = JaccardJoin(tile_shingles=1500).components(make_documents_df(spark, texts))
    assert [row.component_id for row in sorted(actual.collect())] == labels
    assert 300 < len(set(labels)) < 360


def test_shuffle_size_scales_roughly_linearly_on_templated_texts(spark):
    def measure_shuffle_bytes(n_texts):
        with work_done(spark) as metrics:
            JaccardJoin().components(
                make_documents_df(spark, make_templated_texts(n_texts))
            ).collect()
        return metrics["shuffled_bytes"]

    assert 0 < measure_shuffle_bytes(12_000) <= 2.5 * measure_shuffle_bytes(6_000)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.integers(1, 150), st.integers(0, 5)),
        min_size=1,
    ),
    st.sampled_from([30, 80, 100]),
)
def test_candidate_tile_filter_has_no_false_negatives(spans, percent):
    tokens = np.random.default_rng(0).integers(2**64, size=170, dtype=np.uint64)
    sets = [tokens[start : start + size] for start, size, _ in spans]
    sides = [placement % 2 for *_, placement in spans]
    tiles = [0b011 if placement % 2 else 1 << placement // 2 for *_, placement in spans]
    columns = {"n_shingles": [*map(len, sets)], "signature": [*map(signature, sets)]}
    table = pa.table(
        {**columns, "label": range(len(sets)), "side": sides, "tiles": tiles}
    )
    candidate_tiles = filter_candidate_tiles(table, Fraction(percent, 100))
    assert not (candidate_tiles & ~np.array(tiles)).any()
    for left, right in brute_force_similar_pairs(
        [set(hashes) for hashes in sets], percent
    ):
        if sides[left] != sides[right]:
            assert (
                candidate_tiles[left] & candidate_tiles[right]
                == tiles[left] & tiles[right]
            )


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (2**62, "a b"),
        *[(-5, "A  b")] * 2,
        (7, "c"),
        (7, "a b"),
        (8, "c"),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame([*rows, (9, None)], DOCS_SCHEMA), "root", "row", "chunk"
    )
    deduplicated = JaccardJoin().keep_first(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated.collect()) == [
        "-5",
        "-5",
        "9",
        "None",
    ]


def test_duplicate_rows_are_shingled_once_and_all_preserved(spark):
    docs = make_documents_df(spark, ["a  b", "c"]).union(
        spark.range(70_000).selectExpr("5L", "'A b'")
    )
    assert build_shingle_sets(docs, 5, Fraction(4, 5), 2**20).count() == 3
    actual = (
        JaccardJoin()
        .components(docs)
        .groupBy("doc_id", "n_shingles", "component_id")
        .count()
    )
    assert sorted(actual.collect()) == [(0, 1, 0, 1), (1, 1, 1, 1), (5, 1, 0, 70_000)]


def test_empty_table(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=40))
def test_signature_tree_never_prunes_similar_pairs(sets):
    # These tokens collide in the signature bits, which the pruning bound must account for.
    tree = SignatureTree(
        [np.array(sorted(tokens), np.uint64) * 4096 for tokens in sets]
    )
    candidates = [
        (max(p), min(p)) for p in tree.candidates(Fraction(4, 5), np.arange(len(sets)))
    ]
    assert len(candidates) == len(set(candidates)) and set(
        candidates
    ) >= brute_force_similar_pairs(sets)


def test_signature_tree_prunes_dissimilar_sets_and_merged_components():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(2**63, size=200, dtype=np.uint64)) for _ in range(500)
    ]
    assert not list(SignatureTree(sets).candidates(Fraction(4, 5), np.arange(500)))
    labels, n_candidates = np.arange(500), 0
    for left, right in SignatureTree([sets[0]] * 500).candidates(
        Fraction(4, 5), labels
    ):
        labels[labels == labels[left]] = labels[right]
        n_candidates += 1
    assert len(set(labels)) == 1 and n_candidates < 500 * 499 / 2 / 4
